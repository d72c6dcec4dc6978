"""Viewing sessions from the stream of player pings, emitted once when a stated clock shows that they are over.

The clock moves in windows of arrival time.  At the end of a window, a session
is over when its last ping is older than the gap plus the time that a ping may be
late, and half an hour more than that can never bring it back.  Only pings of
sessions that are still open are carried to the next micro-batch, so its work
depends on what arrives and what is open, not on history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelrank.operators.sessions import sessionize
from reelrank.sources.tables import PLAYER_PINGS_SCHEMA, table_location
from reelrank.streaming.common import Changelog, MergedTable, file_stream, run_to_end, stream_folder

WINDOW_HOURS = 6
GAP_MINUTES = 30
#: Pings that arrive later than this after they were sent are ignored.
LATE_MINUTES = 60

SESSIONS_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()), T.StructField("user_id", T.LongType()), T.StructField("session_no", T.IntegerType()),
    T.StructField("session_start", T.TimestampType()), T.StructField("session_end", T.TimestampType()),
    T.StructField("n_pings", T.LongType()), T.StructField("n_movies", T.LongType())])
_OPEN = T.StructType([f for f in PLAYER_PINGS_SCHEMA if f.name != "received_at"])
_CLOCK = T.StructType([T.StructField("batch_start", T.TimestampType())])
_EMITTED = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("n_sessions", T.LongType())])


def _minutes(n: int) -> Column:
    return F.expr(f"INTERVAL {n} MINUTES")


def _window_start(at: str) -> Column:
    width = F.lit(WINDOW_HOURS * 3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(at) / width) * width)


def _totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy("user_id").agg(F.sum("n_sessions").alias("n_sessions"))


def sessions_table(spark: SparkSession, folder: str) -> Changelog:
    return Changelog(spark, f"{folder}/sessions", SESSIONS_SCHEMA)


def _emit_closed(spark: SparkSession, folder: str):
    sessions, open_pings = sessions_table(spark, folder), Changelog(spark, f"{folder}/open_pings", _OPEN)
    clock = Changelog(spark, f"{folder}/clock", _CLOCK)
    emitted = MergedTable(spark, f"{folder}/emitted", _EMITTED, _totals)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = {"since": batch_id - 1, "before": batch_id}
        windows: list[datetime] = sorted(r[0] for r in batch.select(_window_start("received_at")).distinct().collect())
        passed = [r[0] for r in clock.read(**before).select("batch_start").collect()]
        if windows and passed and windows[0] <= passed[0]:
            raise ValueError(f"pings of the window from {windows[0]} came in two parts; all files of a window must reach the stream together")
        clock.write(spark.createDataFrame([(w,) for w in windows[-1:] or passed], _CLOCK), batch_id)

        on_time = batch.where(F.col("received_at") <= F.col("pinged_at") + _minutes(LATE_MINUTES)).dropDuplicates(["ping_id"])
        pings = open_pings.read(**before).drop("batch_id").union(on_time.select(_OPEN.fieldNames()))
        numbered = sessionize(pings, GAP_MINUTES, ts="pinged_at", tie="ping_id").persist()
        found = numbered.groupBy("user_id", "session_no").agg(
            F.min("pinged_at").alias("session_start"), F.max("pinged_at").alias("session_end"),
            F.count("*").alias("n_pings"), F.count_distinct("movie_id").alias("n_movies"))
        over = F.col("session_end") + _minutes(GAP_MINUTES + LATE_MINUTES)
        starts = F.array(*[F.lit(w) for w in windows]).cast("array<timestamp>")
        first = F.array_min(F.filter(starts, lambda w: w + _minutes(60 * WINDOW_HOURS) > over))
        found = found.withColumn("batch_start", first)
        closed = found.where("batch_start IS NOT NULL")
        # Sessions close in the order of time, so numbers go on from those emitted before.
        earlier = emitted.table(before=batch_id)
        number = (F.coalesce("n_sessions", F.lit(0)) + F.col("session_no")).cast("int").alias("session_no")
        sessions.write(closed.join(earlier, "user_id", "left").select(
            "batch_start", "user_id", number, "session_start", "session_end", "n_pings", "n_movies"), batch_id)
        emitted.write(closed.groupBy("user_id").agg(F.count("*").alias("n_sessions")), batch_id)
        still_open = found.where("batch_start IS NULL").select("user_id", "session_no")
        open_pings.write(numbered.join(still_open, ["user_id", "session_no"], "left_semi"), batch_id)
        numbered.unpersist()

    return handle


def start_ping_sessions(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None):
    """Start emitting sessions into ``<folder>/sessions``; a micro-batch may hold several whole windows."""
    pings = file_stream(spark, source, PLAYER_PINGS_SCHEMA, files_per_batch)
    return (pings.writeStream.foreachBatch(_emit_closed(spark, folder)).option("checkpointLocation", f"{folder}/_checkpoints/sessions")
            .trigger(availableNow=True).start())


def watch_sessions_incremental(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """All sessions emitted so far, after catching up with the pings.

    ``batch_start`` is the start of the six-hour window at whose end a session was
    known to be over; sessions still open at the last window's end are not there.
    """
    folder = folder or stream_folder(spark, "ping_sessions", data_dir)
    run_to_end(start_ping_sessions(spark, table_location(data_dir, "player_pings"), folder))
    return sessions_table(spark, folder).read().drop("batch_id")


PINGS_CTE = "pings AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ping_id) AS copy FROM player_pings) WHERE copy = 1)"

WATCH_SESSIONS_INCREMENTAL_SQL = f"""
WITH {PINGS_CTE},
windows AS (SELECT DISTINCT to_timestamp(floor(epoch(received_at) / 21600) * 21600) AS batch_start FROM player_pings),
gaps AS (
  SELECT *, coalesce(pinged_at - lag(pinged_at) OVER mine > INTERVAL 30 MINUTE, true) AS begins FROM pings
  WHERE received_at <= pinged_at + INTERVAL 1 HOUR WINDOW mine AS (PARTITION BY user_id ORDER BY pinged_at, ping_id)),
numbered AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY user_id ORDER BY pinged_at, ping_id) AS session_no FROM gaps),
found AS (
  SELECT user_id, session_no, min(pinged_at) AS session_start, max(pinged_at) AS session_end, count(*) AS n_pings, count(DISTINCT movie_id) AS n_movies
  FROM numbered GROUP BY user_id, session_no)
SELECT (SELECT min(batch_start) FROM windows WHERE batch_start + INTERVAL 6 HOUR > session_end + INTERVAL 90 MINUTE) AS batch_start,
       user_id, CAST(session_no AS INTEGER) AS session_no, session_start, session_end, n_pings, n_movies
FROM found WHERE session_end + INTERVAL 90 MINUTE < (SELECT max(batch_start) + INTERVAL 6 HOUR FROM windows)"""
