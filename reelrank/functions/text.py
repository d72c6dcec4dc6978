"""Text normalisation for titles, genres and free-text tags."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regex for white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_SPACE_RUN = r"(?U)\s+"


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normal form (Spark has no built-in for it); NULL stays NULL."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else None)


def strip(col: Column | str) -> Column:
    """Remove leading and trailing white space; inner text is kept as is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_key(col: Column | str) -> Column:
    """NFKC, lower case, trimmed, inner white-space runs collapsed to one space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(strip(F.lower(nfkc(c))), _SPACE_RUN, " ")


def release_year(title: Column | str) -> Column:
    """Four-digit year of a final ``(YYYY)`` ending the title, else NULL."""
    c = F.col(title) if isinstance(title, str) else title
    year = F.regexp_extract(c, r"\(([0-9]{4})\)$", 1)
    return F.when(year != "", year.cast("int"))


def genre_list(genres: Column | str) -> Column:
    """Split ``a|b|c`` into trimmed, lower-cased, de-duplicated genres in first-seen order."""
    c = F.col(genres) if isinstance(genres, str) else genres
    parts = F.transform(F.split(c, r"\|"), lambda x: F.lower(strip(x)))
    kept = F.array_distinct(F.filter(parts, lambda x: x != ""))
    return F.coalesce(kept, F.array().cast("array<string>"))
