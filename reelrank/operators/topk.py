"""Top-k selections and distributed global numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import ensure_checkpoint_dir



def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, numbered 1..k.

    ``row_number() <= k`` is planned as a WindowGroupLimit, which trims each
    group to k rows before the shuffle as well as after it, so a hot group
    does not travel whole.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """Global top-k: a fused sort-and-limit, then numbering of the k rows."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_no",
                      start: int = 1) -> DataFrame:
    """Number all rows of ``df`` by ``order`` without a single-partition window.

    The rows are range-partitioned and sorted, each partition numbers its own
    rows, and a small table of per-partition counts (one row per partition,
    broadcast) turns local numbers into global ones.  The sorted, locally
    numbered rows are checkpointed first (to the shared checkpoint folder),
    so counting and numbering read the same stored partitions whatever
    adaptive execution or a lost executor would otherwise change.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + local + F.lit(start))
            .drop("_pid", "_mid", "_off"))
