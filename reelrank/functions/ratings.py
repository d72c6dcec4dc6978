"""Validation rules for explicit ratings.

A rating row is valid when movie, time and rating are present, the rating is a
number (not NaN), lies in [0.5, 5.0] and sits on the half-star grid.  The
rules are checked in a fixed order so that every rejected row gets the first
rule it breaks as its reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0
RATING_STEP = 0.5

# Rejection reasons, in the order the rules are checked.
REJECTION_REASONS = ["null_movie", "null_time", "null_rating", "nan_rating", "out_of_range", "off_grid"]

HALF_STAR_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def on_grid(rating: Column) -> Column:
    doubled = rating / F.lit(RATING_STEP)
    return doubled == F.floor(doubled)


def rejection_reason(movie_id: str = "movie_id", rated_at: str = "rated_at",
                     rating: str = "rating") -> Column:
    """First broken rule as a string, or NULL for a valid row."""
    r = F.col(rating)
    return (F.when(F.col(movie_id).isNull(), F.lit("null_movie"))
            .when(F.col(rated_at).isNull(), F.lit("null_time"))
            .when(r.isNull(), F.lit("null_rating"))
            .when(F.isnan(r), F.lit("nan_rating"))
            .when((r < MIN_RATING) | (r > MAX_RATING), F.lit("out_of_range"))
            .when(~on_grid(r), F.lit("off_grid")))


def valid_rating_value(rating: str = "rating") -> Column:
    """True when the value alone passes the rating rules (present, number, range, grid)."""
    r = F.col(rating)
    return (r.isNotNull() & ~F.isnan(r) & (r >= MIN_RATING) & (r <= MAX_RATING)
            & on_grid(r))


def is_valid(movie_id: str = "movie_id", rated_at: str = "rated_at",
             rating: str = "rating") -> Column:
    return (F.col(movie_id).isNotNull() & F.col(rated_at).isNotNull()
            & valid_rating_value(rating))
