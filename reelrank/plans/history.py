"""What was current when: every rating with the time in which it stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.operators.cleaning import RATING_COLUMNS, valid_ratings
from reelrank.plans.common_sql import CURRENT_RATINGS_CTE, with_ctes
from reelrank.plans.inputs import Inputs
from reelrank.storage import save_table


def rating_versions(ratings: DataFrame) -> DataFrame:
    """The valid rows that were current from their arrival on, with ``replaced_at``, the arrival of the next one.

    A row that arrives late, with an older time than the rating then current, was
    never current.  ``replaced_at`` is null for ratings that still stand.
    """
    arrivals = Window.partitionBy("user_id", "movie_id").orderBy("ingested_at")
    order = F.struct("rated_at", "ingested_at", "rating")
    # With equal arrivals in one frame, this is the greatest row known at each arrival.
    known = valid_ratings(ratings).distinct().withColumn("latest", F.max(order).over(arrivals.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    return known.where(F.col("latest") == order).select(*RATING_COLUMNS, F.lead("ingested_at").over(arrivals).alias("replaced_at"))


def rating_history(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Every rating with the time in which it was current, stored as ``rating_history``."""
    versions = rating_versions(Inputs(spark, data_dir).ratings)
    return save_table(versions, "rating_history") if write else versions


def ratings_as_of(history: DataFrame, moment: str) -> DataFrame:
    """The current ratings as they were known just before ``moment`` (ISO text with its zone)."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("ingested_at") < at) & (F.col("replaced_at").isNull() | (F.col("replaced_at") >= at))).drop("replaced_at")


RATING_HISTORY_SQL = with_ctes(CURRENT_RATINGS_CTE, """
versions AS (
  SELECT DISTINCT v.* FROM valid_ratings v WHERE NOT EXISTS (
    SELECT 1 FROM valid_ratings w WHERE w.user_id = v.user_id AND w.movie_id = v.movie_id AND w.ingested_at <= v.ingested_at
    AND (w.rated_at > v.rated_at OR w.rated_at = v.rated_at AND (w.ingested_at > v.ingested_at OR w.ingested_at = v.ingested_at AND w.rating > v.rating))))""", body="""
SELECT v.*, (SELECT min(w.ingested_at) FROM versions w WHERE w.user_id = v.user_id AND w.movie_id = v.movie_id AND w.ingested_at > v.ingested_at) AS replaced_at
FROM versions v""")
