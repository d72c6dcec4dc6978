"""Seeded, partitioning-independent hash buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(seed: int, *cols: str, buckets: int = 100) -> Column:
    """Bucket in ``[0, buckets)`` from the MD5 of ``"seed:c1:c2..."``.

    The first eight hex digits of the lower-case hex digest are read as an
    unsigned 32-bit integer.  The value depends only on the row's values, so
    it is the same under any partitioning or row order.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols])
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(buckets)).cast("int")


def hash_block(col: str | Column, blocks: int | Column) -> Column:
    """Block number in ``[0, blocks)`` from a 64-bit hash of a key."""
    c = F.col(col) if isinstance(col, str) else col
    nb = blocks if isinstance(blocks, Column) else F.lit(int(blocks))
    return F.pmod(F.xxhash64(c), nb).cast("int")
