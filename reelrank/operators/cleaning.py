"""Validation and de-duplication of raw ratings and the catalogue export.

Both reductions are hash aggregations on their key (``max`` of a struct picks
the latest version), so Spark combines map-side before the shuffle and a
member or movie with very many rows never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions import ratings as R
from reelrank.functions import text

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]


def with_rejection_reason(ratings: DataFrame) -> DataFrame:
    return ratings.withColumn("reason", R.rejection_reason())


def quarantine(ratings: DataFrame) -> DataFrame:
    """Every row breaking a rule, with the first rule it breaks as ``reason``.

    Exact duplicate rows each appear: nothing is lost, nothing is merged.
    """
    return (ratings.select(*RATING_COLUMNS)
            .withColumn("reason", R.rejection_reason())
            .where(F.col("reason").isNotNull()))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.select(*RATING_COLUMNS).where(R.is_valid())


def latest_per_pair(valid: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): latest rated_at, then ingested_at, then higher rating.

    Exact duplicates collapse because they tie on every field.
    """
    best = F.max(F.struct("rated_at", "ingested_at", "rating")).alias("best")
    return (valid.groupBy("user_id", "movie_id").agg(best)
            .select("user_id", "movie_id", "best.rating", "best.rated_at", "best.ingested_at"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """The current rating of each member for each movie (valid rows only)."""
    return latest_per_pair(valid_ratings(ratings))


def catalogue(movies: DataFrame) -> DataFrame:
    """One current row per movie id from a catalogue export with revisions and copies.

    Keeps the row with the latest ``updated_at``; trims the title; extracts the
    release year from a final ``(YYYY)``; parses genres into a clean list.
    """
    latest = (movies.groupBy("movie_id")
              .agg(F.max(F.struct("updated_at", "title", "genres")).alias("row")))
    title = text.strip(F.col("row.title"))
    return latest.select(
        "movie_id",
        title.alias("title"),
        text.release_year(title).alias("release_year"),
        text.genre_list("row.genres").alias("genres"),
        F.col("row.updated_at").alias("updated_at"),
    ).where(F.col("movie_id").isNotNull())


def catalogue_genres(cat: DataFrame) -> DataFrame:
    """(movie_id, genre) pairs, one per genre in a movie's list."""
    return cat.select("movie_id", F.explode("genres").alias("genre"))
