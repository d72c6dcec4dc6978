"""Landing files of new ratings: parse, quarantine, report, and merge into the current ratings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.ratings import valid_rating_value
from reelrank.plans.common_sql import CURRENT_RATINGS_CTE, with_ctes
from reelrank.plans.inputs import Inputs
from reelrank.sources.landing import parse_lines
from reelrank.storage import read_saved, save_table

PARSED_COLUMNS = ["file_name", "line_no", "user_id", "movie_id", "rating", "rated_at", "malformed"]


def ingest_rating_files(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Typed rows from landing CSV lines, each flagged ``malformed`` when it breaks the layout.

    Writes the parsed rows (``landing_ratings``), the malformed lines with
    their raw text (``landing_quarantine``) and per-file parsed / malformed
    counts (``landing_file_report``).
    """
    parsed = parse_lines(Inputs(spark, data_dir).raw_rating_lines)
    if not write:
        return parsed.select(*PARSED_COLUMNS)
    stored = save_table(parsed, "landing_parsed_all")
    save_table(stored.where(F.col("malformed")).select("file_name", "line_no", "raw_line"), "landing_quarantine")
    save_table(stored.groupBy("file_name").agg(F.count_if(~F.col("malformed")).alias("n_parsed"),
                                               F.count_if(F.col("malformed")).alias("n_malformed")),
               "landing_file_report")
    return save_table(stored.select(*PARSED_COLUMNS), "landing_ratings")


LANDING_PARSE_CTE = """
landing_clean AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\ufeff', ''), '\r$', '') AS l
  FROM raw_rating_lines),
landing_fields AS (
  SELECT file_name, line_no, string_split(l, ',') AS f FROM landing_clean WHERE line_no <> 1 AND l <> ''),
landing_unquoted AS (
  SELECT file_name, line_no, len(f) AS n,
         list_transform(f, lambda x: CASE WHEN length(trim(x)) >= 2 AND starts_with(trim(x), '"') AND ends_with(trim(x), '"')
                                          THEN substring(trim(x), 2, length(trim(x)) - 2) ELSE trim(x) END) AS g
  FROM landing_fields),
landing_typed AS (
  SELECT file_name, line_no, n,
         CASE WHEN regexp_matches(g[1], '^[+-]?[0-9]+$') THEN TRY_CAST(g[1] AS BIGINT) END AS user_id,
         CASE WHEN n >= 2 AND regexp_matches(g[2], '^[+-]?[0-9]+$') THEN TRY_CAST(g[2] AS BIGINT) END AS movie_id,
         CASE WHEN n >= 3 AND regexp_matches(g[3], '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN TRY_CAST(g[3] AS DOUBLE) END AS rating,
         CASE WHEN n >= 4 AND regexp_matches(g[4], '^[+-]?[0-9]+$') THEN TRY_CAST(g[4] AS BIGINT) END AS epoch
  FROM landing_unquoted),
landing_parsed AS (
  SELECT file_name, line_no, user_id, movie_id, rating,
         CASE WHEN epoch BETWEEN 1000000000 AND 9999999999 THEN to_timestamp(epoch) END AS rated_at,
         (n <> 4 OR user_id IS NULL OR movie_id IS NULL OR rating IS NULL
          OR epoch IS NULL OR epoch NOT BETWEEN 1000000000 AND 9999999999) AS malformed
  FROM landing_typed)"""

INGEST_RATING_FILES_SQL = with_ctes(LANDING_PARSE_CTE, body="SELECT * FROM landing_parsed")


def merge_ratings(current: DataFrame, landing: DataFrame) -> DataFrame:
    """Latest rating per (member, movie) among the current row and landing rows.

    Ties on time go to a landing row over the table row, and among landing
    rows to the greatest (file_name, line_no).  One hash aggregation over the
    union; the result does not depend on how often a landing line is merged.
    """
    table = current.select("user_id", "movie_id", "rating", "rated_at",
                           F.lit(0).alias("_landing"), F.lit(None).cast("string").alias("file_name"),
                           F.lit(None).cast("bigint").alias("line_no"))
    landed = landing.select("user_id", "movie_id", "rating", "rated_at", F.lit(1).alias("_landing"),
                            "file_name", "line_no")
    best = F.max(F.struct("rated_at", "_landing", "file_name", "line_no", "rating")).alias("b")
    return (table.unionByName(landed).groupBy("user_id", "movie_id").agg(best)
            .select("user_id", "movie_id", F.col("b.rating").alias("rating"), F.col("b.rated_at").alias("rated_at"),
                    F.when(F.col("b._landing") == 1, F.lit("landing")).otherwise(F.lit("table")).alias("source"),
                    F.col("b.file_name").alias("file_name"), F.col("b.line_no").alias("line_no")))


MERGED_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "source"]


def _of_folder(table: str, data_dir: str) -> str:
    return f"{table}/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def ledger_of(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The landing files of a data folder that were merged, with the time; None before the first merge."""
    return read_saved(spark, _of_folder("merged_files", data_dir))


def merge_rating_updates(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Upsert valid parsed landing ratings into the current ratings, latest per member and movie winning.

    Only files that the ledger does not name are parsed.  Their rows meet the
    current ratings and the landing rows that won earlier merges, and the result
    becomes the newest version of the merged table.  The ledger names each
    file once, also one without a valid line, and is written after the table: a
    run that stops in between merges the same files again, which changes nothing.
    Table and ledger belong to one data folder.
    """
    inp = Inputs(spark, data_dir)
    merged_name = _of_folder("merged_current_ratings", data_dir)
    before, ledger = read_saved(spark, merged_name), ledger_of(spark, data_dir)
    lines = inp.raw_rating_lines
    if ledger is not None:
        lines = lines.join(ledger.select("file_name"), "file_name", "left_anti")
    landing = parse_lines(lines).where(~F.col("malformed") & valid_rating_value("rating")).select(
        "user_id", "movie_id", "rating", "rated_at", "file_name", "line_no")
    if before is not None:
        landing = landing.unionByName(before.where(F.col("source") == "landing").select(landing.columns))
    merged = merge_ratings(inp.current, landing)
    if not write:
        return merged.select(MERGED_COLUMNS)
    merged = save_table(merged, merged_name)
    files = lines.select("file_name").distinct().withColumn("merged_at", F.current_timestamp())
    if ledger is None or not files.isEmpty():
        save_table(files if ledger is None else ledger.unionByName(files), _of_folder("merged_files", data_dir))
    return merged.select(MERGED_COLUMNS)


MERGE_RATING_UPDATES_SQL = with_ctes(CURRENT_RATINGS_CTE, LANDING_PARSE_CTE, body="""
, candidates AS (
  SELECT user_id, movie_id, rating, rated_at, 0 AS landing, NULL AS file_name, NULL AS line_no FROM current_ratings
  UNION ALL
  SELECT user_id, movie_id, rating, rated_at, 1, file_name, line_no FROM landing_parsed
  WHERE NOT malformed AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0 AND rating * 2 = floor(rating * 2))
SELECT user_id, movie_id, rating, rated_at, CASE WHEN landing = 1 THEN 'landing' ELSE 'table' END AS source
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                   ORDER BY rated_at DESC, landing DESC, file_name DESC, line_no DESC) AS rn
      FROM candidates) WHERE rn = 1""")
