"""What to watch next, from what other members went on to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators.ranked_lists import first_unseen
from reelrank.operators.sessions import sessionize
from reelrank.plans.inputs import Inputs
from reelrank.storage import save_table
from reelrank.streaming.pings import PINGS_CTE


def movie_steps(pings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """(last_movie_id, movie_id, n_members): how many members went from one movie to another within a session."""
    sessions = sessionize(pings, gap_minutes, ts="pinged_at", tie="ping_id").where("movie_id IS NOT NULL")
    in_session = Window.partitionBy("user_id", "session_no").orderBy("pinged_at", "ping_id")
    steps = sessions.select("user_id", "movie_id", F.lag("movie_id").over(in_session).alias("last_movie_id")).where("movie_id <> last_movie_id")
    return steps.distinct().groupBy("last_movie_id", "movie_id").agg(F.count("*").alias("n_members"))


def recommend_next_movie(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each member, up to ``k`` movies that most members watched after its last movie and that it has not watched.

    The movies after one movie are ranked once; members take the first ones that
    they have not seen, so a movie that everybody watched last costs no more.
    """
    pings = Inputs(spark, data_dir).table("player_pings").select("ping_id", "user_id", "movie_id", "pinged_at").distinct()
    watched = pings.where("movie_id IS NOT NULL")
    order = Window.partitionBy("last_movie_id").orderBy(F.desc("n_members"), "movie_id")
    ranking = save_table(movie_steps(pings).withColumn("rank", F.row_number().over(order)), "movies_watched_next")
    members = watched.groupBy("user_id").agg(F.max_by("movie_id", F.struct("pinged_at", "ping_id")).alias("last_movie_id")).withColumn("n_free", F.lit(k))
    lists = first_unseen(members, watched.select("user_id", "movie_id").distinct(), ranking, by=["last_movie_id"])
    return (lists.drop("movie_id").join(members, "user_id").join(ranking, ["last_movie_id", "rank"])
            .select("user_id", F.col("nth").alias("position"), "last_movie_id", "movie_id", "n_members"))


RECOMMEND_NEXT_MOVIE_SQL = f"""
WITH {PINGS_CTE},
gaps AS (SELECT *, coalesce(pinged_at - lag(pinged_at) OVER mine > INTERVAL 30 MINUTE, true) AS begins FROM pings
         WINDOW mine AS (PARTITION BY user_id ORDER BY pinged_at, ping_id)),
numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY pinged_at, ping_id) AS session_no FROM gaps),
steps AS (SELECT user_id, lag(movie_id) OVER (PARTITION BY user_id, session_no ORDER BY pinged_at, ping_id) AS a, movie_id AS b
          FROM numbered WHERE movie_id IS NOT NULL),
counts AS (SELECT a, b, count(DISTINCT user_id) AS n_members FROM steps WHERE a <> b GROUP BY a, b),
last AS (SELECT user_id, arg_max(movie_id, (pinged_at, ping_id)) AS a FROM pings WHERE movie_id IS NOT NULL GROUP BY user_id),
offers AS (
  SELECT l.user_id, l.a, c.b, c.n_members, row_number() OVER (PARTITION BY l.user_id ORDER BY c.n_members DESC, c.b) AS position
  FROM last l JOIN counts c ON l.a = c.a WHERE NOT EXISTS (SELECT 1 FROM pings p WHERE p.user_id = l.user_id AND p.movie_id = c.b))
SELECT user_id, CAST(position AS INTEGER) AS position, a AS last_movie_id, b AS movie_id, n_members FROM offers WHERE position <= 10"""
