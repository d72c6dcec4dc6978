"""Personal lists refreshed from the rating stream by folding members in between fits.

Movie factors stay fixed.  Every member has its own state: the rating it gave
each movie last, and the running sums of its least-squares equations, to which a
new rating is added and in which a changed one is replaced.  A micro-batch reads
and writes the state of the members it brings ratings of, solves their factors,
and writes their new top-k lists under the batch id.  The served table is the
newest list of each member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions import ratings as R
from reelrank.operators import als
from reelrank.operators.cleaning import current_ratings
from reelrank.operators.factor_topk import top_k_dot
from reelrank.plans import models
from reelrank.plans.common_sql import CATALOGUE_CTE, CURRENT_RATINGS_CTE, with_ctes
from reelrank.plans.inputs import Inputs
from reelrank.plans.list_evaluation import PAST_RATINGS_CTE, instant
from reelrank.plans.member_lists import DIGITS, K, REG, fit, fixed_start_ctes, half_step_sql, personal_lists_cte, vectors
from reelrank.sources.tables import RATINGS_SCHEMA, table_location
from reelrank.streaming.common import Changelog, file_stream, run_to_end, stream_folder

LIST_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("position", T.IntegerType()),
                            T.StructField("movie_id", T.LongType()), T.StructField("score", T.DoubleType())])
_RATED = np.dtype([("movie", "<i8"), ("rated", "<i8"), ("ingested", "<i8"), ("rating", "<f8")])


def _folded_in(reg: float):
    """The state function of one member: new ratings in, its factors and all movies it has rated out."""

    def fold(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        rated, sums, n = {}, None, 0
        if state.exists:
            packed, packed_sums, n = state.get
            rated = {r[0]: r[1:] for r in np.frombuffer(packed, dtype=_RATED).tolist()}
            sums = np.frombuffer(packed_sums).copy() if packed_sums else None
        refresh = False
        for frame in frames:
            refresh |= bool(frame["fresh"].any())
            for movie, rated_at, ingested, rating, vec in zip(*(frame[c].tolist() for c in ("movie_id", "rated", "ingested", "rating", "vec"))):
                old = rated.get(movie)
                if old is not None and (rated_at, ingested, rating) <= old:
                    continue
                rated[movie] = (rated_at, ingested, rating)
                if vec is None:
                    continue
                y = np.asarray(vec, dtype=float)
                if sums is None:
                    sums = np.zeros(len(y) * (len(y) + 1))
                matrix, right = sums[:len(y) ** 2].reshape(len(y), -1), sums[len(y) ** 2:]
                if old is None:
                    matrix += np.outer(y, y)
                    n += 1
                right += (rating - (old[2] if old else 0.0)) * y
        packed = np.array([(movie, *values) for movie, values in rated.items()], dtype=_RATED).tobytes()
        state.update((packed, sums.tobytes() if sums is not None else b"", n))
        if refresh and n:
            rank = int(np.sqrt(len(sums)))
            x = np.linalg.solve(sums[:rank ** 2].reshape(rank, rank) + reg * n * np.eye(rank), sums[rank ** 2:])
            yield pd.DataFrame({"user_id": [key[0]], "vec": [x.tolist()], "seen": [list(rated)]})

    return fold


def start_recommendation_refresh(spark: SparkSession, source: str, folder: str, factors: DataFrame, offered: DataFrame, reg: float = REG,
                                 k: int = K, since: str | None = None, files_per_batch: int | None = None):
    """Start refreshing lists from the ratings that arrive at ``source``.

    ``factors`` are the fixed ones, (movie_id, vec); only movies of ``offered`` are
    listed.  Ratings ingested before ``since`` count as rated but refresh no list.
    """
    rows = file_stream(spark, source, RATINGS_SCHEMA, files_per_batch).where(R.is_valid())
    fresh = F.lit(True) if since is None else F.col("ingested_at") >= instant(since)
    rows = rows.select("user_id", "movie_id", "rating", F.unix_micros("rated_at").alias("rated"), F.unix_micros("ingested_at").alias("ingested"), fresh.alias("fresh"))
    members = rows.join(factors.select("movie_id", F.col("vec").cast("array<double>").alias("vec")), "movie_id", "left").groupBy("user_id").applyInPandasWithState(
        _folded_in(reg), "user_id bigint, vec array<double>, seen array<bigint>", "rated binary, sums binary, n bigint", "update", "NoTimeout")
    candidates = factors.join(offered.select("movie_id"), "movie_id", "left_semi").select(F.col("movie_id").alias("id"), "vec")
    lists = Changelog(spark, f"{folder}/lists", LIST_SCHEMA)

    def write_lists(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        seen = batch.select(F.col("user_id").alias("id"), F.explode("seen").alias("other"))
        best = top_k_dot(batch.select(F.col("user_id").alias("id"), "vec"), candidates, k, exclude=seen, digits=DIGITS)
        lists.write(best.select(F.col("qid").alias("user_id"), F.col("position").cast("int"), F.col("cid").alias("movie_id"), "score"), batch_id)
        batch.unpersist()

    return (members.writeStream.outputMode("update").foreachBatch(write_lists).option("checkpointLocation", f"{folder}/_checkpoints/refresh")
            .trigger(availableNow=True).start())


def served_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The newest list of every member."""
    lists = Changelog(spark, f"{folder}/lists", LIST_SCHEMA).read()
    newest = lists.groupBy("user_id").agg(F.max("batch_id").alias("batch_id"))
    return lists.join(newest, ["user_id", "batch_id"]).drop("batch_id")


def stream_recommendation_refresh(spark: SparkSession, data_dir: str, k: int = K, folder: str | None = None) -> DataFrame:
    """Lists from the stored model refitted on all current ratings, refreshed for every member with a rating."""
    folder = folder or stream_folder(spark, "recommendation_refresh", data_dir)
    _, model, id_map = models._full_model(spark, data_dir)
    run_to_end(start_recommendation_refresh(spark, table_location(data_dir, "ratings"), folder, als.item_factor_table(model, id_map),
                                            Inputs(spark, data_dir).catalogue, models.REG, k))
    return served_lists(spark, folder)


def lists_since_last_fit(spark: SparkSession, data_dir: str, since: str = "2026-01-01T00:00:00Z", k: int = K, folder: str | None = None) -> DataFrame:
    """The lists of all members who rated a movie since the last fit, which used the ratings ingested before ``since``."""
    folder = folder or stream_folder(spark, "lists_since_fit", data_dir)
    inp = Inputs(spark, data_dir)
    movies = fit(current_ratings(inp.ratings.where(F.col("ingested_at") < instant(since)))).movies
    run_to_end(start_recommendation_refresh(spark, table_location(data_dir, "ratings"), folder, vectors(movies, "movie_id").withColumnRenamed("id", "movie_id"),
                                            inp.catalogue, k=k, since=since))
    return served_lists(spark, folder)


LISTS_SINCE_LAST_FIT_SQL = with_ctes(
    CURRENT_RATINGS_CTE, CATALOGUE_CTE, PAST_RATINGS_CTE, fixed_start_ctes("past"), half_step_sql("folded", "user_id", "movie_id", "movies", "current_ratings"),
    personal_lists_cte("current_ratings", users="folded"), body="""
SELECT * FROM lists WHERE user_id IN (SELECT user_id FROM valid_ratings WHERE ingested_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00')""")
