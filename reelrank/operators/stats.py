"""Per-movie and global rating statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def movie_stats(current: DataFrame) -> DataFrame:
    """(movie_id, n_ratings, avg_rating) over current ratings; partial aggregation absorbs hot movies."""
    return (current.groupBy("movie_id")
            .agg(F.count("rating").alias("n_ratings"), F.avg("rating").alias("avg_rating")))


def mean_rating(df: DataFrame, col: str = "rating") -> Column:
    """The mean rating of ``df`` as a scalar subquery, evaluated once and used as a literal."""
    return df.select(F.avg(col)).scalar()


def weighted_score(n: Column, avg: Column, m: float, mu: Column) -> Column:
    """Average shrunk toward ``mu`` by count: ``(n * avg + m * mu) / (n + m)``."""
    return (n * avg + F.lit(float(m)) * mu) / (n + F.lit(float(m)))
