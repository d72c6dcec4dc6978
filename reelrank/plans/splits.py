"""Train / validation / test splits, their profiles and the non-personal baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.evaluation import rmse_agg
from reelrank.operators.splits import TEST, TRAIN, cold_flags, hash_split, latest_holdout
from reelrank.operators.stats import mean_rating
from reelrank.operators.topk import global_row_number
from reelrank.plans.common_sql import CURRENT_RATINGS_CTE, with_ctes
from reelrank.plans.inputs import Inputs

SPLIT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "split"]


def split_table(inp: Inputs, seed: int = 42) -> DataFrame:
    """Current ratings with their hash bucket and split, stored once for all fits and evaluations."""
    return inp.built_from("ratings", f"split-{seed}", lambda: hash_split(inp.current, seed=seed).select(*SPLIT_COLUMNS, "bucket"))


def split_ratings(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every current rating in train, validation or test (60/20/20) by a seeded hash of member and movie.

    The rows come from the stored table that fits and evaluations read too.
    """
    return split_table(Inputs(spark, data_dir), seed).select(*SPLIT_COLUMNS)


SPLIT_BUCKET_SQL = "CAST(('0x' || substr(md5(concat_ws(':', '42', user_id, movie_id)), 1, 8)) AS BIGINT) % 100"

SPLIT_CTE = f"""
split_ratings AS (
  SELECT user_id, movie_id, rating, rated_at, {SPLIT_BUCKET_SQL} AS bucket,
         CASE WHEN {SPLIT_BUCKET_SQL} < 60 THEN 'train'
              WHEN {SPLIT_BUCKET_SQL} < 80 THEN 'validation' ELSE 'test' END AS split
  FROM current_ratings)"""

SPLIT_RATINGS_SQL = with_ctes(CURRENT_RATINGS_CTE, SPLIT_CTE,
                              body="SELECT user_id, movie_id, rating, rated_at, split FROM split_ratings")


def split_sizes(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Rows, members, movies and mean rating per split, and rows a train-only model cannot score."""
    split = split_table(Inputs(spark, data_dir), seed)
    flagged = cold_flags(split, split.where(F.col("split") == TRAIN))
    cold = ~(F.col("user_known") & F.col("movie_known"))
    return (flagged.groupBy("split")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("movie_id").alias("n_movies"), F.avg("rating").alias("avg_rating"),
                 F.count_if(cold).alias("n_cold")))


SPLIT_SIZES_SQL = with_ctes(CURRENT_RATINGS_CTE, SPLIT_CTE, body="""
, tu AS (SELECT DISTINCT user_id FROM split_ratings WHERE split = 'train'),
tm AS (SELECT DISTINCT movie_id FROM split_ratings WHERE split = 'train')
SELECT split, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating,
       count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM tu) OR movie_id NOT IN (SELECT movie_id FROM tm)) AS n_cold
FROM split_ratings GROUP BY split""")


def mean_baseline_rmse(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """RMSE of predicting the training mean for every test rating, cold rows included."""
    split = split_table(Inputs(spark, data_dir), seed)
    mu = mean_rating(split.where(F.col("split") == TRAIN))
    test = split.where(F.col("split") == TEST)
    return test.agg(F.count(F.lit(1)).alias("n_test"),
                    rmse_agg(F.col("rating"), mu).alias("rmse")).select(
        mu.alias("train_mean"), "n_test", "rmse")


MEAN_BASELINE_RMSE_SQL = with_ctes(CURRENT_RATINGS_CTE, SPLIT_CTE, body="""
, mu AS (SELECT avg(rating) AS m FROM split_ratings WHERE split = 'train')
SELECT (SELECT m FROM mu) AS train_mean, count(*) AS n_test,
       sqrt(avg((rating - (SELECT m FROM mu)) * (rating - (SELECT m FROM mu)))) AS rmse
FROM split_ratings WHERE split = 'test'""")


def temporal_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's latest current rating held out as 'test' (members with two or more ratings)."""
    return latest_holdout(Inputs(spark, data_dir).current).select(*SPLIT_COLUMNS)


TEMPORAL_HOLDOUT_CTE = """
temporal_holdout AS (
  SELECT user_id, movie_id, rating, rated_at,
         CASE WHEN cnt >= 2 AND rn = 1 THEN 'test' ELSE 'train' END AS split
  FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) AS rn,
               count(*) OVER (PARTITION BY user_id) AS cnt FROM current_ratings))"""

TEMPORAL_HOLDOUT_SPLIT_SQL = with_ctes(CURRENT_RATINGS_CTE, TEMPORAL_HOLDOUT_CTE,
                                       body="SELECT * FROM temporal_holdout")


def hit_metrics(ranks: DataFrame, n_users, k: int) -> DataFrame:
    """One row (n_users, n_hits, hit_rate, mrr) from per-member ranks of the held-out movie."""
    hit = F.col("rank").isNotNull() & (F.col("rank") <= k)
    return ranks.agg(F.count_if(hit).alias("n_hits"),
                     F.sum(F.when(hit, 1.0 / F.col("rank")).otherwise(0.0)).alias("_rr")).select(
        n_users.alias("n_users"), "n_hits",
        F.when(n_users > 0, F.col("n_hits") / n_users).alias("hit_rate"),
        F.when(n_users > 0, F.coalesce("_rr", F.lit(0.0)) / n_users).alias("mrr"))


def popularity_hit_rate(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How often a most-popular-unseen top-k list holds each member's held-out latest movie.

    Exact without building any list: the held-out movie's place in the
    member's list is its global popularity rank minus the number of the
    member's training movies ranked above it.  That needs one join of each
    member's training rows with its single held-out row.
    """
    split = latest_holdout(Inputs(spark, data_dir).current)
    train = split.where(F.col("split") == TRAIN).select("user_id", "movie_id")
    test = split.where(F.col("split") == TEST).select("user_id", "movie_id")
    pop = train.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = global_row_number(pop, [F.col("n").desc(), F.col("movie_id").asc()], "prank").select("movie_id", "prank")
    held = test.join(ranked, "movie_id", "left").select("user_id", F.col("prank").alias("test_rank"))
    seen = train.join(ranked, "movie_id").select("user_id", "prank")
    above = (seen.join(held, "user_id").where(F.col("prank") < F.col("test_rank"))
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_above")))
    ranks = (held.join(above, "user_id", "left")
             .select("user_id", (F.col("test_rank") - F.coalesce("n_above", F.lit(0))).alias("rank")))
    return hit_metrics(ranks, test.select(F.count(F.lit(1))).scalar(), k)


POPULARITY_HIT_RATE_SQL = with_ctes(CURRENT_RATINGS_CTE, TEMPORAL_HOLDOUT_CTE, body="""
, train AS (SELECT user_id, movie_id FROM temporal_holdout WHERE split = 'train'),
tu AS (SELECT user_id, movie_id AS test_movie FROM temporal_holdout WHERE split = 'test'),
pop AS (SELECT movie_id, count(*) AS n FROM train GROUP BY movie_id),
cand AS (SELECT tu.user_id, tu.test_movie, p.movie_id,
                row_number() OVER (PARTITION BY tu.user_id ORDER BY p.n DESC, p.movie_id) AS r
         FROM tu CROSS JOIN pop p
         WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.user_id = tu.user_id AND t.movie_id = p.movie_id)),
hits AS (SELECT user_id, r FROM cand WHERE movie_id = test_movie AND r <= 10)
SELECT (SELECT count(*) FROM tu) AS n_users, count(*) AS n_hits,
       count(*) / (SELECT count(*) FROM tu) AS hit_rate,
       coalesce(sum(1.0 / r), 0) / (SELECT count(*) FROM tu) AS mrr
FROM hits""")
