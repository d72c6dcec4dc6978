"""Playback behaviour: interaction strengths, implicit-feedback lists, sessions, funnels and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.calendar import utc_date
from reelrank.operators import als
from reelrank.operators.factor_topk import top_k_dot
from reelrank.operators.sessions import session_summary, sessionize
from reelrank.operators.topk import top_k
from reelrank.plans.common_sql import with_ctes
from reelrank.plans.factor_tables import dense_ids
from reelrank.plans.inputs import Inputs
from reelrank.storage import save_table

# Interest weight of each event type; any other type weighs 0.
EVENT_WEIGHTS = {"play": 1.0, "finish": 2.0, "add_to_list": 1.5, "remove_from_list": -1.5}


def event_weight(col: str = "event_type"):
    w = F.lit(0.0)
    for name, value in reversed(list(EVENT_WEIGHTS.items())):
        w = F.when(F.col(col) == name, F.lit(value)).otherwise(w)
    return w


INTERACTION_COLUMNS = ("user_id", "movie_id", "event_type")


def interactions(events: DataFrame) -> DataFrame:
    """(user_id, movie_id, strength, n_events) with strength > 0 from de-duplicated events."""
    return (events.where(F.col("movie_id").isNotNull())
            .groupBy("user_id", "movie_id")
            .agg(F.sum(event_weight()).alias("strength"), F.count(F.lit(1)).alias("n_events"))
            .where(F.col("strength") > 0))


def implicit_interaction_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weighted interest strength per member and movie from playback and list events."""
    return interactions(Inputs(spark, data_dir).events(*INTERACTION_COLUMNS))


INTERACTIONS_CTE = """
events AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id) AS rn FROM watch_events) WHERE rn = 1),
interactions AS (
  SELECT user_id, movie_id,
         sum(CASE event_type WHEN 'play' THEN 1.0 WHEN 'finish' THEN 2.0 WHEN 'add_to_list' THEN 1.5
                             WHEN 'remove_from_list' THEN -1.5 ELSE 0.0 END) AS strength,
         count(*) AS n_events
  FROM events WHERE movie_id IS NOT NULL GROUP BY user_id, movie_id)"""

IMPLICIT_INTERACTION_STRENGTH_SQL = with_ctes(INTERACTIONS_CTE,
                                              body="SELECT * FROM interactions WHERE strength > 0")


def implicit_als_recommendations(spark: SparkSession, data_dir: str, k: int = 10, rank: int = 10,
                                 reg: float = 0.1, alpha: float = 40.0, max_iter: int = 10, seed: int = 42,
                                 write: bool = True) -> DataFrame:
    """Top-k catalogued movies per member from implicit-feedback ALS over interaction strengths.

    Preference is 1 for an observed pair and confidence ``1 + alpha * strength``.
    """
    inp = Inputs(spark, data_dir)
    pairs = save_table(interactions(inp.events(*INTERACTION_COLUMNS)), "interactions")
    users = dense_ids(pairs, "user_id").select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "idx")
    movies = dense_ids(pairs, "movie_id").select(F.lit("movie").alias("side"), F.col("movie_id").alias("id"), "idx")
    id_map = save_table(users.unionByName(movies), "interaction_id_map")
    model = als.fit_als(als.to_indexed(pairs, id_map), rank, max_iter, reg, seed, implicit=True, alpha=alpha,
                        rating_col="strength")
    user_vecs = als.user_factor_table(model, id_map).withColumnRenamed("user_id", "id")
    items = (als.item_factor_table(model, id_map).join(inp.catalogue.select("movie_id"), "movie_id", "left_semi")
             .withColumnRenamed("movie_id", "id"))
    seen = pairs.select(F.col("user_id").alias("id"), F.col("movie_id").alias("other"))
    recs = top_k_dot(user_vecs, items, k, exclude=seen).select(
        F.col("qid").alias("user_id"), F.col("position").cast("int"), F.col("cid").alias("movie_id"),
        F.col("score").cast("float"))
    return save_table(recs, "implicit_recommendations") if write else recs


def watch_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Viewing sessions per member, split where more than ``gap_minutes`` pass without events."""
    events = Inputs(spark, data_dir).events("user_id", "movie_id", "event_type", "event_at")
    return session_summary(sessionize(events, gap_minutes))


WATCH_SESSIONS_CTE = """
sessions_in AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY event_at, event_id ROWS UNBOUNDED PRECEDING) AS session_no
  FROM (SELECT *, lag(event_at) OVER (PARTITION BY user_id ORDER BY event_at, event_id) AS prev FROM session_events))"""

WATCH_SESSIONS_SQL = with_ctes(INTERACTIONS_CTE, "session_events AS (SELECT * FROM events)", WATCH_SESSIONS_CTE, body="""
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(event_at) AS session_start, max(event_at) AS session_end,
       count(*) AS n_events, count(DISTINCT movie_id) AS n_movies, count(*) FILTER (WHERE event_type = 'play') AS n_plays
FROM sessions_in GROUP BY user_id, session_no""")


def movie_watch_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie, members who saw it offered, started it and finished it, with conversion rates.

    Members are counted once, so redelivered events need no step of their own.
    """
    events = Inputs(spark, data_dir).raw_events.where(F.col("movie_id").isNotNull())
    steps = (events.where(F.col("event_type").isin("impression", "play", "finish"))
             .select("movie_id", "user_id", "event_type").distinct())
    funnel = steps.groupBy("movie_id").agg(
        F.count_if(F.col("event_type") == "impression").alias("n_impressed"),
        F.count_if(F.col("event_type") == "play").alias("n_played"),
        F.count_if(F.col("event_type") == "finish").alias("n_finished"))
    every = events.select("movie_id").distinct()
    out = every.join(funnel, "movie_id", "left").select(
        "movie_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_impressed", "n_played", "n_finished")])
    return out.select("*", F.when(F.col("n_impressed") > 0, F.col("n_played") / F.col("n_impressed")).alias("play_rate"),
                      F.when(F.col("n_played") > 0, F.col("n_finished") / F.col("n_played")).alias("finish_rate"))


MOVIE_WATCH_FUNNEL_SQL = with_ctes(INTERACTIONS_CTE, body="""
, f AS (SELECT movie_id,
               count(DISTINCT user_id) FILTER (WHERE event_type = 'impression') AS n_impressed,
               count(DISTINCT user_id) FILTER (WHERE event_type = 'play') AS n_played,
               count(DISTINCT user_id) FILTER (WHERE event_type = 'finish') AS n_finished
        FROM events WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT *, CASE WHEN n_impressed > 0 THEN n_played / n_impressed END AS play_rate,
          CASE WHEN n_played > 0 THEN n_finished / n_played END AS finish_rate FROM f""")


def daily_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct members and events per device class (UTC days; device trimmed, lower-cased)."""
    events = Inputs(spark, data_dir).events("user_id", "event_at", "device")
    device = F.coalesce(F.lower(F.trim(F.col("device"))), F.lit("unknown"))
    return (events.select(utc_date("event_at").alias("day"), device.alias("device"), "user_id")
            .groupBy("day", "device")
            .agg(F.count_distinct("user_id").alias("n_members"), F.count(F.lit(1)).alias("n_events")))


DAILY_ACTIVE_MEMBERS_SQL = with_ctes(INTERACTIONS_CTE, body="""
SELECT CAST(timezone('UTC', event_at) AS DATE) AS day, coalesce(lower(trim(device)), 'unknown') AS device,
       count(DISTINCT user_id) AS n_members, count(*) AS n_events
FROM events GROUP BY 1, 2""")


HLL_LG_K = 14


def approx_distinct_viewers(spark: SparkSession, data_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct members who played each movie, from a HyperLogLog sketch per movie.

    The sketch (2^lg_k buckets, about 0.8 % standard error at lg_k 14, exact
    in its sparse mode for small counts) is the per-movie state; redelivered
    events add nothing to it, so no de-duplication pass is needed.
    """
    plays = Inputs(spark, data_dir).raw_events.where((F.col("event_type") == "play") & F.col("movie_id").isNotNull())
    est = plays.groupBy("movie_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("est"))
    return est.select("movie_id", F.greatest(F.col("est"), F.lit(1)).cast("bigint").alias("est_viewers"))


def heavy_hitter_movies(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k movies with the most events (one per event id), exact counts.

    Counting is a hash aggregation combined map-side, so the promoted movie's
    events are pre-summed in every task; state is one counter per movie.
    """
    events = Inputs(spark, data_dir).events("movie_id").where(F.col("movie_id").isNotNull())
    counts = events.groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_events"))
    return top_k(counts, [F.col("est_events").desc(), F.col("movie_id").asc()], k).select(
        F.col("position").cast("int"), "movie_id", "est_events")


HEAVY_HITTER_MOVIES_SQL = with_ctes(INTERACTIONS_CTE, body="""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, movie_id) AS INTEGER) AS position, movie_id, count(*) AS est_events
FROM events WHERE movie_id IS NOT NULL GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 20""")


def approx_rating_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of current ratings per genre, in one aggregation pass."""
    inp = Inputs(spark, data_dir)
    rated = inp.current.join(inp.catalogue.select("movie_id", F.explode("genres").alias("genre")), "movie_id")
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (rated.groupBy("genre").agg(F.count(F.lit(1)).alias("n_ratings"), q.alias("q"))
            .select("genre", "n_ratings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
