"""Reproducible train / validation / test assignment of ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.hashing import md5_bucket

TRAIN, VALIDATION, TEST = "train", "validation", "test"


def hash_split(ratings: DataFrame, seed: int = 42, train_pct: int = 60, validation_pct: int = 20,
               user_col: str = "user_id", item_col: str = "movie_id") -> DataFrame:
    """Add ``bucket`` (0..99) and ``split`` from a seeded MD5 of member and movie.

    A row's split depends only on its ids and the seed: the same under any
    partitioning, row order or rerun, unlike ``randomSplit``.
    """
    bucket = md5_bucket(seed, user_col, item_col)
    split = (F.when(F.col("bucket") < train_pct, F.lit(TRAIN))
             .when(F.col("bucket") < train_pct + validation_pct, F.lit(VALIDATION))
             .otherwise(F.lit(TEST)))
    return ratings.withColumn("bucket", bucket).withColumn("split", split)


def latest_holdout(current: DataFrame) -> DataFrame:
    """Mark each member's latest rating (ties to the larger movie id) as 'test' when it has two or more.

    The latest rating per member is found by an aggregation (map-side
    combined, so a very active member is never one task's raw rows) and
    joined back on the (member, movie) pair, a key without hot values.
    """
    last = (current.groupBy("user_id")
            .agg(F.max(F.struct("rated_at", "movie_id")).alias("_last"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= 2)
            .select("user_id", F.col("_last.movie_id").alias("movie_id"), F.lit(True).alias("_test")))
    return (current.join(last, ["user_id", "movie_id"], "left")
            .withColumn("split", F.when(F.col("_test"), F.lit(TEST)).otherwise(F.lit(TRAIN)))
            .drop("_test"))


def cold_flags(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``user_known`` / ``movie_known``: whether the member / movie has a training row."""
    users = train.select("user_id").distinct().withColumn("user_known", F.lit(True))
    movies = train.select("movie_id").distinct().withColumn("movie_known", F.lit(True))
    return (rows.join(users, "user_id", "left").join(movies, "movie_id", "left")
            .withColumn("user_known", F.coalesce("user_known", F.lit(False)))
            .withColumn("movie_known", F.coalesce("movie_known", F.lit(False))))
