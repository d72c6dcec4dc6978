"""Parsing landing CSV lines of new ratings, bound by position.

Each landing file starts with the header ``userId,movieId,rating,timestamp``;
data lines are ``user,movie,rating,epoch_seconds``.  Lines are parsed with
built-in string functions (no Python per row): a byte-order mark and a
trailing carriage return are dropped, fields are split on commas, trimmed
and unquoted, and each field is checked against its rule.  A field that is
missing or breaks its rule becomes NULL, and the line is flagged malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.text import strip

# Positional layout of a landing line.
LANDING_FIELDS = ["user_id", "movie_id", "rating", "epoch"]
MIN_EPOCH = 1_000_000_000
MAX_EPOCH = 9_999_999_999

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.regexp_replace(no_bom, r"\r\z", "")


def unquote(field: Column) -> Column:
    """Trim surrounding blanks, then remove one pair of enclosing double quotes."""
    t = strip(field)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(quoted, F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)


def _unquote_all(fields: Column) -> Column:
    """``unquote`` applied to every field, as two array passes so each text step is written once."""
    trimmed = F.transform(fields, lambda x: strip(x))
    return F.transform(trimmed, lambda t: F.when((F.length(t) >= 2) & t.startswith('"') & t.endswith('"'),
                                                 F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t))


def _integer(field: Column) -> Column:
    return F.when(field.rlike(_INTEGER), field.try_cast("bigint"))


def _decimal(field: Column) -> Column:
    return F.when(field.rlike(_DECIMAL), field.try_cast("double"))


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse data lines (header line 1 and empty lines excluded) into typed, flagged rows.

    Input columns ``file_name, line_no, line``; output ``file_name, line_no,
    raw_line, user_id, movie_id, rating, rated_at, malformed``.
    """
    cleaned = lines.select("file_name", "line_no", F.col(line_col).alias("raw_line"),
                           clean_line(F.col(line_col)).alias("_clean"))
    data = cleaned.where((F.col("line_no") != 1) & (F.col("_clean") != ""))
    fields = data.select("file_name", "line_no", "raw_line",
                         _unquote_all(F.split("_clean", ",", -1)).alias("_f"))
    fields = fields.select("file_name", "line_no", "raw_line", F.size("_f").alias("_n"),
                           *[F.try_element_at("_f", F.lit(i + 1)).alias(f"_{name}")
                             for i, name in enumerate(LANDING_FIELDS)])
    epoch = _integer(F.col("_epoch"))
    typed = fields.select(
        "file_name", "line_no", "raw_line", "_n",
        _integer(F.col("_user_id")).alias("user_id"), _integer(F.col("_movie_id")).alias("movie_id"),
        _decimal(F.col("_rating")).alias("rating"), epoch.alias("_epoch"))
    in_range = (F.col("_epoch") >= MIN_EPOCH) & (F.col("_epoch") <= MAX_EPOCH)
    rated_at = F.timestamp_seconds(F.when(in_range, F.col("_epoch")))
    malformed = ((F.col("_n") != len(LANDING_FIELDS)) | F.col("user_id").isNull() | F.col("movie_id").isNull()
                 | F.col("rating").isNull() | ~F.coalesce(in_range, F.lit(False)))
    return typed.select("file_name", "line_no", "raw_line", "user_id", "movie_id", "rating",
                        rated_at.alias("rated_at"), malformed.alias("malformed"))
