"""Streaming maintenance of the rating tables: ingest, current ratings, movie statistics, trending."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.functions import ratings as R
from reelrank.functions.calendar import utc_hour
from reelrank.operators.cleaning import RATING_COLUMNS, latest_per_pair
from reelrank.operators.topk import top_k_per_group
from reelrank.plans.common_sql import CURRENT_RATINGS_CTE, with_ctes
from reelrank.plans.ingest import CLEAN_RATINGS_SQL
from reelrank.plans.popularity import MOVIE_RATING_STATS_SQL
from reelrank.sources.tables import RATINGS_SCHEMA, table_location
from reelrank.streaming.common import Changelog, MergedTable, file_stream, run_to_end, stream_folder

CURRENT_SCHEMA = T.StructType([f for f in RATINGS_SCHEMA.fields])
STATS_DELTA_SCHEMA = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("d_count", T.LongType()),
                                   T.StructField("d_sum", T.DoubleType())])


def start_rating_ingest(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None):
    """Start the ingest streams: distinct valid rows to ``<folder>/valid``, rejected rows to ``<folder>/quarantine``.

    Exact duplicates are dropped by streaming de-duplication over all five
    columns, whose state lives in the checkpoint, so a copy arriving much
    later is still recognised.  Both sinks are Spark's exactly-once file sink.
    """
    rows = file_stream(spark, source, RATINGS_SCHEMA, files_per_batch)
    reason = R.rejection_reason()
    valid = rows.where(reason.isNull()).dropDuplicates(RATING_COLUMNS)
    invalid = rows.withColumn("reason", reason).where(F.col("reason").isNotNull())
    q1 = (valid.writeStream.format("parquet").option("path", f"{folder}/valid")
          .option("checkpointLocation", f"{folder}/_checkpoints/valid").trigger(availableNow=True).start())
    q2 = (invalid.writeStream.format("parquet").option("path", f"{folder}/quarantine")
          .option("checkpointLocation", f"{folder}/_checkpoints/quarantine").trigger(availableNow=True).start())
    return q1, q2


def stream_rating_ingest(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run the ingest streams over the ratings table until caught up; return the valid-row table."""
    folder = folder or stream_folder(spark, "rating_ingest", data_dir)
    for q in start_rating_ingest(spark, table_location(data_dir, "ratings"), folder):
        run_to_end(q)
    return spark.read.schema(RATINGS_SCHEMA).parquet(f"{folder}/valid")


STREAM_RATING_INGEST_SQL = with_ctes(CURRENT_RATINGS_CTE, body="SELECT DISTINCT * FROM valid_ratings")


def current_table(spark: SparkSession, folder: str) -> MergedTable:
    """The streamed current ratings: the latest row for each member and movie."""
    return MergedTable(spark, f"{folder}/current_ratings", CURRENT_SCHEMA, latest_per_pair)


def _add_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy("movie_id").agg(F.sum("d_count").alias("d_count"), F.sum("d_sum").alias("d_sum"))


def stats_table(spark: SparkSession, folder: str) -> MergedTable:
    """The streamed count and sum of each movie's current ratings."""
    return MergedTable(spark, f"{folder}/movie_totals", STATS_DELTA_SCHEMA, _add_up)


def _upsert_batch(spark: SparkSession, folder: str, with_stats: bool):
    current, totals = current_table(spark, folder), stats_table(spark, folder)

    def handle(batch: DataFrame, batch_id: int) -> None:
        current.write(latest_per_pair(batch.where(R.is_valid())), batch_id)
        if with_stats:
            version = F.struct("rated_at", "ingested_at", "rating")
            new = current.read(since=batch_id, before=batch_id + 1).select("user_id", "movie_id", version.alias("new"))
            before = current.table(before=batch_id).select("user_id", "movie_id", version.alias("old"))
            changed = new.join(before, ["user_id", "movie_id"], "left").where(
                F.col("old").isNull() | (F.col("new") > F.col("old")))
            totals.write(changed.groupBy("movie_id").agg(
                F.count_if(F.col("old").isNull()).alias("d_count"),
                F.sum(F.col("new.rating") - F.coalesce(F.col("old.rating"), F.lit(0.0))).alias("d_sum")), batch_id)

    return handle


def start_current_ratings(spark: SparkSession, source: str, folder: str, with_stats: bool = False,
                          files_per_batch: int | None = None):
    """Start the upsert stream: each micro-batch's latest valid row per pair is merged into the keyed table.

    With ``with_stats``, each batch also brings the movie totals up to date, by
    what it changes in the table as it stood before the batch.
    """
    rows = file_stream(spark, source, RATINGS_SCHEMA, files_per_batch)
    name = "stats" if with_stats else "current"
    return (rows.writeStream.foreachBatch(_upsert_batch(spark, folder, with_stats))
            .option("checkpointLocation", f"{folder}/_checkpoints/{name}").trigger(availableNow=True).start())


def stream_current_ratings(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Maintain the current-ratings table from the rating stream; return the table after catching up."""
    folder = folder or stream_folder(spark, "current_ratings", data_dir)
    run_to_end(start_current_ratings(spark, table_location(data_dir, "ratings"), folder))
    return current_table(spark, folder).table()


STREAM_CURRENT_RATINGS_SQL = CLEAN_RATINGS_SQL


def stream_movie_stats(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-movie count and mean of current ratings kept up to date by the rating stream."""
    folder = folder or stream_folder(spark, "movie_stats", data_dir)
    run_to_end(start_current_ratings(spark, table_location(data_dir, "ratings"), folder, with_stats=True))
    return stats_table(spark, folder).table().where("d_count > 0").select(
        "movie_id", F.col("d_count").alias("n_ratings"), (F.col("d_sum") / F.col("d_count")).alias("avg_rating"))


STREAM_MOVIE_STATS_SQL = MOVIE_RATING_STATS_SQL

LATE_AFTER = "INTERVAL 6 HOURS"
WINDOW_CLOSES_AFTER_MICROS = 7 * 3_600_000_000  # window hour + 6 hours of allowed lateness

PAIR_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("movie_id", T.LongType()),
                            T.StructField("user_id", T.LongType())])
CLOCK_SCHEMA = T.StructType([T.StructField("clock", T.TimestampType())])
TRENDING_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("position", T.IntegerType()),
                                T.StructField("movie_id", T.LongType()), T.StructField("n_ratings", T.LongType())])


def _top_movies(pairs: DataFrame, k: int) -> DataFrame:
    counts = pairs.groupBy("window_start", "movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    return (top_k_per_group(counts, ["window_start"], [F.col("n_ratings").desc(), F.col("movie_id").asc()], k)
            .select("window_start", F.col("position").cast("int"), "movie_id", "n_ratings"))


def _time(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _trending_batch(spark: SparkSession, folder: str, k: int):
    pairs = Changelog(spark, f"{folder}/pairs", PAIR_SCHEMA)
    clock = Changelog(spark, f"{folder}/clock", CLOCK_SCHEMA)
    out = Changelog(spark, f"{folder}/windows", TRENDING_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        on_time = batch.where(R.is_valid() & (F.col("ingested_at") <= F.col("rated_at") + F.expr(LATE_AFTER)))
        pairs.write(on_time.select(utc_hour("rated_at").alias("window_start"), "movie_id", "user_id").distinct(),
                    batch_id)
        clock.write(batch.agg(F.max("ingested_at").alias("clock")), batch_id)
        newest = F.unix_micros(F.max("clock"))
        prev = clock.read(before=batch_id).agg(newest).first()[0]
        now = clock.read(before=batch_id + 1).agg(newest).first()[0]
        touched = pairs.read(since=batch_id, before=batch_id + 1).select("window_start").distinct().withColumn("_touched", F.lit(True))
        # Hours that close now or have new rows.  As plain values, the bounds let the scan skip files of other hours.
        first = touched.agg(F.unix_micros(F.min("window_start"))).first()[0]
        closed_before = None if prev is None else prev - WINDOW_CLOSES_AFTER_MICROS
        so_far = pairs.read(before=batch_id + 1).where(
            F.col("window_start") <= _time(None if now is None else now - WINDOW_CLOSES_AFTER_MICROS))
        if closed_before is not None:
            so_far = so_far.where(F.col("window_start") >= _time(closed_before if first is None else min(closed_before, first)))
        due = so_far.drop("batch_id").distinct().join(touched, "window_start", "left").where(
            F.lit(closed_before is None) | (F.col("window_start") > _time(closed_before)) | F.coalesce("_touched", F.lit(False)))
        out.write(_top_movies(due, k), batch_id)

    return handle


def start_trending(spark: SparkSession, source: str, folder: str, k: int = 10, files_per_batch: int | None = None):
    """Start the hourly trending stream.

    Each batch lands the distinct (hour, movie, member) triples of its valid,
    on-time rows and the batch's arrival clock (largest ``ingested_at``).  When
    the clock passes the end of an hour plus the six hours of allowed lateness,
    the batch writes the hour's top movies.  A file that comes out of order may
    still bring on-time rows of a closed hour; its batch writes that hour again,
    and readers take the newest version.
    """
    rows = file_stream(spark, source, RATINGS_SCHEMA, files_per_batch)
    return (rows.writeStream.foreachBatch(_trending_batch(spark, folder, k))
            .option("checkpointLocation", f"{folder}/_checkpoints/trending").trigger(availableNow=True).start())


def emitted_trending(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every closed hour."""
    versions = Changelog(spark, f"{folder}/windows", TRENDING_SCHEMA).read()
    newest = versions.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    return versions.join(newest, ["window_start", "batch_id"]).select(*TRENDING_SCHEMA.fieldNames())


def open_trending(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top movies of the hours the clock has not closed yet (for reports at the end of input)."""
    now = Changelog(spark, f"{folder}/clock", CLOCK_SCHEMA).read().agg(F.max("clock")).scalar()
    pairs = Changelog(spark, f"{folder}/pairs", PAIR_SCHEMA).read().drop("batch_id").distinct()
    closes = F.timestamp_micros(F.unix_micros("window_start") + F.lit(WINDOW_CLOSES_AFTER_MICROS))
    return _top_movies(pairs.where(now.isNull() | (closes > now)), k)


def stream_trending_movies(spark: SparkSession, data_dir: str, k: int = 10, folder: str | None = None) -> DataFrame:
    """Hourly top-k movies by distinct on-time raters: closed hours as emitted, plus the still-open hours."""
    folder = folder or stream_folder(spark, "trending", data_dir)
    run_to_end(start_trending(spark, table_location(data_dir, "ratings"), folder, k))
    return emitted_trending(spark, folder).unionByName(open_trending(spark, folder, k))


STREAM_TRENDING_MOVIES_SQL = with_ctes(CURRENT_RATINGS_CTE, body="""
, pairs AS (SELECT DISTINCT to_timestamp(floor(epoch(rated_at) / 3600) * 3600) AS window_start, movie_id, user_id
            FROM valid_ratings WHERE ingested_at <= rated_at + INTERVAL 6 HOUR),
counts AS (SELECT window_start, movie_id, count(*) AS n_ratings FROM pairs GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n_ratings DESC, movie_id) AS position FROM counts)
SELECT window_start, CAST(position AS INTEGER) AS position, movie_id, n_ratings FROM ranked WHERE position <= 10""")
