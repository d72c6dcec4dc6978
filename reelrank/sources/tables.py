"""The service's raw tables, read with declared schemas.

Every table is read with its schema declared up front (never inferred), so a
projection reads only the columns it needs and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

MOVIE_CREDITS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("person_name", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("billing_order", T.IntegerType()),
])

USER_TAGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("tagged_at", T.TimestampType()),
])

WATCH_EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("position_sec", T.IntegerType()),
    T.StructField("device", T.StringType()),
])

MEMBERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("signup_at", T.TimestampType()),
    T.StructField("country", T.StringType()),
    T.StructField("birth_year", T.IntegerType()),
    T.StructField("plan", T.StringType()),
])

RAW_RATING_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

PLAYER_PINGS_SCHEMA = T.StructType([
    T.StructField("ping_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("pinged_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "movie_credits": MOVIE_CREDITS_SCHEMA,
    "user_tags": USER_TAGS_SCHEMA,
    "watch_events": WATCH_EVENTS_SCHEMA,
    "members": MEMBERS_SCHEMA,
    "raw_rating_lines": RAW_RATING_LINES_SCHEMA,
    "player_pings": PLAYER_PINGS_SCHEMA,
}


def table_location(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``data_dir`` (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the service tables with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_location(data_dir, name))


def file_version(spark: SparkSession, path: str) -> str:
    """A name for the present files under ``path``: it changes when one comes, goes or is written again.

    Only names, sizes and times are read, not the files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    found = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("sign")).first()
    return f"{found.n}-{(found.sign or 0) % (1 << 64):016x}"
