"""Lazily built inputs shared by the jobs: raw tables and their cleaned forms."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import cleaning
from reelrank.session import output_root
from reelrank.sources.tables import file_version, read_table, table_location
from reelrank.storage import built_once

#: Raise this when a cleaning rule changes, so that tables cleaned by the old rules are not read again.
CLEANING_RULES = 1


class Inputs:
    """The tables of one data folder, raw and cleaned.

    Nothing is read until a property is used.  Current ratings, the catalogue
    and what :meth:`built_from` makes of them are computed once and stored; all
    jobs read the stored rows until the raw files change.  The other properties
    are lazy reads of raw tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def _folder(self, name: str, source: str, build: Callable[[str], None]) -> str:
        version = file_version(self.spark, table_location(self.data_dir, source))
        return built_once(self.spark, f"{output_root(self.spark)}/cleaned/{name}/{CLEANING_RULES}-{version}", build)

    def _cleaned(self, name: str, clean: Callable[[DataFrame], DataFrame]) -> DataFrame:
        rows = clean(self.table(name))
        return self.spark.read.schema(rows.schema).parquet(self._folder(name, name, rows.write.parquet))

    def built_from(self, source: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table ``name`` that ``build`` makes from raw table ``source``, built once for each version of its files."""
        return self.spark.read.parquet(self._folder(name, source, lambda folder: build().write.parquet(folder)))

    @cached_property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @cached_property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @cached_property
    def current(self) -> DataFrame:
        """Current ratings: valid rows, latest per member and movie."""
        return self._cleaned("ratings", cleaning.current_ratings)

    @cached_property
    def catalogue(self) -> DataFrame:
        return self._cleaned("movies", cleaning.catalogue)

    @cached_property
    def members(self) -> DataFrame:
        return self.table("members")

    @cached_property
    def credits(self) -> DataFrame:
        return self.table("movie_credits")

    @cached_property
    def user_tags(self) -> DataFrame:
        return self.table("user_tags")

    @cached_property
    def raw_events(self) -> DataFrame:
        return self.table("watch_events")

    def events(self, *columns: str) -> DataFrame:
        """``event_id`` and ``columns`` of every watch event once.

        Redeliveries are identical copies, so hashing removes them, and only the
        named columns are read.
        """
        return self.raw_events.select("event_id", *columns).distinct()

    @cached_property
    def raw_rating_lines(self) -> DataFrame:
        return self.table("raw_rating_lines")

    def current_of_catalogued(self) -> DataFrame:
        """Current ratings of movies present in the catalogue (left-semi join)."""
        return self.current.join(self.catalogue.select("movie_id"), "movie_id", "left_semi")


def rounded(col: str, digits: int = 9):
    """Score rounded for ordering, so float noise never decides a tie."""
    return F.round(F.col(col), digits)
