"""Member activity, calendar trends and sparsity of the rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.calendar import utc_month
from reelrank.plans.common_sql import CATALOGUE_CTE, CURRENT_RATINGS_CTE, with_ctes
from reelrank.plans.inputs import Inputs


def user_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member: number, mean, spread and time range of its current ratings."""
    return (Inputs(spark, data_dir).current.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
                 F.min("rated_at").alias("first_rated_at"), F.max("rated_at").alias("last_rated_at")))


USER_ACTIVITY_STATS_SQL = with_ctes(CURRENT_RATINGS_CTE, body="""
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating, min(rating) AS min_rating,
       max(rating) AS max_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM current_ratings GROUP BY user_id""")


def member_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many members of each sign-up month have an event in the months that follow (UTC months).

    Events are reduced to one row per member and month before they meet the
    members.  Months without an active member have no row.
    """
    inp = Inputs(spark, data_dir)
    members = inp.members.select("user_id", utc_month("signup_at").alias("cohort_month")).distinct()
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("n_members"))
    active = inp.raw_events.select("user_id", utc_month("event_at").alias("month")).distinct()
    since = F.round(F.months_between("month", "cohort_month")).cast("int")
    counts = (active.join(members, "user_id").where(F.col("month") >= F.col("cohort_month"))
              .groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n_active")))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "n_members", "n_active",
                                                     (F.col("n_active") / F.col("n_members")).alias("retention"))


MEMBER_RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(timezone('UTC', signup_at) AS DATE)) AS DATE) AS cohort_month FROM members),
sizes AS (SELECT cohort_month, count(*) AS n_members FROM m GROUP BY 1),
e AS (SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(timezone('UTC', event_at) AS DATE)) AS DATE) AS month FROM watch_events)
SELECT m.cohort_month, CAST(date_diff('month', m.cohort_month, e.month) AS INTEGER) AS months_since, any_value(s.n_members) AS n_members,
       count(*) AS n_active, count(*) / any_value(s.n_members) AS retention
FROM m JOIN e ON m.user_id = e.user_id AND e.month >= m.cohort_month JOIN sizes s ON s.cohort_month = m.cohort_month
GROUP BY 1, 2"""


def monthly_rating_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, active members and movies, mean rating and newly active members (UTC months)."""
    current = Inputs(spark, data_dir).current.withColumn("month", utc_month("rated_at"))
    monthly = (current.groupBy("month")
               .agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
                    F.count_distinct("movie_id").alias("n_movies"), F.avg("rating").alias("avg_rating")))
    first = (current.groupBy("user_id").agg(F.min("month").alias("month"))
             .groupBy("month").agg(F.count(F.lit(1)).alias("n_new_users")))
    return (monthly.join(first, "month", "left")
            .select("month", "n_ratings", "n_users", "n_movies", "avg_rating",
                    F.coalesce("n_new_users", F.lit(0)).cast("bigint").alias("n_new_users")))


MONTHLY_RATING_VOLUME_SQL = with_ctes(CURRENT_RATINGS_CTE, body="""
, r AS (SELECT *, date_trunc('month', CAST(timezone('UTC', rated_at) AS DATE)) AS month FROM current_ratings),
firsts AS (SELECT month, count(*) AS n FROM (SELECT user_id, min(month) AS month FROM r GROUP BY user_id) GROUP BY month)
SELECT CAST(r.month AS DATE) AS month, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating, coalesce(any_value(f.n), 0) AS n_new_users
FROM r LEFT JOIN firsts f ON r.month = f.month GROUP BY r.month""")


def sparsity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row describing how sparse the member-by-movie matrix of current ratings is.

    Medians are exact; Spark's percentile keeps a value-to-frequency map, so
    its memory follows the number of distinct per-member counts, not members.
    """
    current = Inputs(spark, data_dir).current
    per_user = current.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    per_movie = current.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    users = per_user.agg(F.count(F.lit(1)).alias("n_users"), F.sum("n").alias("n_ratings"),
                         F.median("n").alias("median_per_user"), F.max("n").alias("max_per_user"))
    movies = per_movie.agg(F.count(F.lit(1)).alias("n_movies"), F.median("n").alias("median_per_movie"),
                           F.max("n").alias("max_per_movie"))
    n_movies = movies.select("n_movies").scalar()
    med_movie = movies.select("median_per_movie").scalar()
    max_movie = movies.select("max_per_movie").scalar()
    density = F.when(F.col("n_users") > 0,
                     F.col("n_ratings") / (F.col("n_users").cast("double") * n_movies))
    return users.select(
        "n_users", n_movies.alias("n_movies"), F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"),
        density.alias("density"), F.col("median_per_user").cast("double"),
        med_movie.cast("double").alias("median_per_movie"), F.col("max_per_user").cast("bigint"),
        max_movie.cast("bigint").alias("max_per_movie"))


SPARSITY_PROFILE_SQL = with_ctes(CURRENT_RATINGS_CTE, body="""
, pu AS (SELECT user_id, count(*) AS n FROM current_ratings GROUP BY user_id),
pm AS (SELECT movie_id, count(*) AS n FROM current_ratings GROUP BY movie_id)
SELECT (SELECT count(*) FROM pu) AS n_users, (SELECT count(*) FROM pm) AS n_movies,
       (SELECT count(*) FROM current_ratings) AS n_ratings,
       (SELECT count(*) FROM current_ratings) / ((SELECT count(*) FROM pu) * (SELECT count(*) FROM pm))::DOUBLE AS density,
       (SELECT median(n) FROM pu)::DOUBLE AS median_per_user, (SELECT median(n) FROM pm)::DOUBLE AS median_per_movie,
       (SELECT max(n) FROM pu) AS max_per_user, (SELECT max(n) FROM pm) AS max_per_movie""")


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's ratings per genre: count, mean and share of its catalogued ratings."""
    inp = Inputs(spark, data_dir)
    rated = inp.current.join(inp.catalogue.select("movie_id", "genres"), "movie_id")
    totals = rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("_total"))
    per_genre = (rated.select("user_id", "rating", F.explode("genres").alias("genre"))
                 .groupBy("user_id", "genre")
                 .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))
    return (per_genre.join(totals, "user_id")
            .select("user_id", "genre", "n_ratings", "avg_rating",
                    (F.col("n_ratings") / F.col("_total")).alias("share")))


USER_GENRE_PROFILE_SQL = with_ctes(CURRENT_RATINGS_CTE, CATALOGUE_CTE, body="""
, rated AS (SELECT r.user_id, r.rating, c.genres FROM current_ratings r JOIN catalogue c ON r.movie_id = c.movie_id),
totals AS (SELECT user_id, count(*) AS t FROM rated GROUP BY user_id)
SELECT g.user_id, g.genre, count(*) AS n_ratings, avg(g.rating) AS avg_rating, count(*) / any_value(t.t) AS share
FROM (SELECT user_id, rating, unnest(genres) AS genre FROM rated) g JOIN totals t ON g.user_id = t.user_id
GROUP BY g.user_id, g.genre""")


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rating volume and mean per genre, with the genre's share of that month's ratings."""
    inp = Inputs(spark, data_dir)
    rated = (inp.current.join(inp.catalogue.select("movie_id", "genres"), "movie_id")
             .withColumn("month", utc_month("rated_at")))
    totals = rated.groupBy("month").agg(F.count(F.lit(1)).alias("_total"))
    per_genre = (rated.select("month", "rating", F.explode("genres").alias("genre"))
                 .groupBy("genre", "month")
                 .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))
    return (per_genre.join(totals, "month")
            .select("genre", "month", "n_ratings", "avg_rating",
                    (F.col("n_ratings") / F.col("_total")).alias("share")))


GENRE_MONTHLY_TREND_SQL = with_ctes(CURRENT_RATINGS_CTE, CATALOGUE_CTE, body="""
, rated AS (SELECT r.rating, c.genres, CAST(date_trunc('month', CAST(timezone('UTC', r.rated_at) AS DATE)) AS DATE) AS month
            FROM current_ratings r JOIN catalogue c ON r.movie_id = c.movie_id),
totals AS (SELECT month, count(*) AS t FROM rated GROUP BY month)
SELECT g.genre, g.month, count(*) AS n_ratings, avg(g.rating) AS avg_rating, count(*) / any_value(t.t) AS share
FROM (SELECT month, rating, unnest(genres) AS genre FROM rated) g JOIN totals t ON g.month = t.month
GROUP BY g.genre, g.month""")
