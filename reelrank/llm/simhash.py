"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word
shingles.  Fingerprints that differ in few bits are found by meeting in the
middle: each one emits every variant within half the distance, and two that
are close share a variant.

Emitting the variants of all 64 bits costs 2,081 rows a fingerprint at
distance 4.  Two fingerprints at distance 4 also differ in at most 2 bits in
one of their halves, so the variants are made for each half, within half of
that distance: 66 rows.  What meets there is checked on all 64 bits.  Where
very many fingerprints meet in one variant of a half (large groups of near
copies), these fingerprints alone go through variants of all 64 bits: all that
share one of those are close to each other without a check, and at most 2,081
different fingerprints can do so, which links them to the smallest one without
listing pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.components import connected_components
from reelrank.llm.texts import stored, utf8

#: Fingerprints compared pair by pair in one variant of a half; more go through variants of all bits.
PAIRWISE_LIMIT = 64
_SHINGLE_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text: A-Z lower-cased, words parted by ASCII white space, repeated shingles counted.

    A text of fewer words is one shingle; a text without words gives zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        starts, ends = [0], [len(joined)]
    else:
        stops = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
        starts = [0, *stops[:-shingle_words].tolist()]
        ends = (stops[shingle_words - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(starts), _SHINGLE_BLOCK):
        hashes = np.array([digest(joined[s:e], 42) for s, e in
                           zip(starts[i:i + _SHINGLE_BLOCK], ends[i:i + _SHINGLE_BLOCK])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column | str, shingle_words: int) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t, shingle_words) for t in utf8(texts)], dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _flips(bits: range, radius: int) -> Column:
    """All masks that set up to ``radius`` of ``bits``, as an array of numbers."""
    masks = [_signed(sum(1 << b for b in chosen)) for r in range(radius + 1) for chosen in combinations(bits, r)]
    return F.array(*[F.lit(m).cast("bigint") for m in masks]) if len(masks) < 100 else F.from_json(
        F.lit(str(masks)), "array<bigint>")


def _variants(prints: DataFrame, bits: range, radius: int) -> DataFrame:
    held = _signed(sum(1 << b for b in bits))
    return prints.select("print", F.explode(_flips(bits, radius)).alias("flip")).select(
        "print", F.lit(bits.start).alias("part"), F.col("print").bitwiseAND(held).bitwiseXOR(F.col("flip")).alias("variant"))


def close_fingerprints(prints: DataFrame, max_bits: int = 4, pairwise_limit: int = PAIRWISE_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` between different values of ``print`` that join all within ``max_bits`` of each other.

    Every link is between fingerprints that differ in at most ``max_bits``
    bits, and any two such fingerprints are connected through links.
    """
    # Many tasks expand the fingerprints, however small their table is.  A hash of the fingerprint, because Spark drops a
    # repartition by the column that rows were just grouped by, and then merges small partitions.
    n_tasks = max(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * prints.sparkSession.sparkContext.defaultParallelism)
    prints = prints.select("print").where("print is not null").distinct().repartition(n_tasks, F.xxhash64("print"))
    near = max_bits // 2  # within one half
    variants = _variants(prints, range(0, 32), -(-near // 2)).union(_variants(prints, range(32, 64), -(-near // 2)))
    met = stored(variants.groupBy("part", "variant").agg(F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b")).where("n > 1"), "met")
    # Where two meet, they are the smallest and the largest; only fuller variants need their fingerprints again.
    twos = met.where(F.col("n") == 2).select("a", "b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    fuller = stored(met.where(F.col("n") > 2).select("part", "variant", "n"), "fuller")
    meeting = stored(variants.join(fuller, ["part", "variant"]), "meeting")

    few = meeting.where(F.col("n") <= pairwise_limit).groupBy("part", "variant").agg(
        F.sort_array(F.collect_list("print")).alias("prints"))
    pairs = few.select("prints", F.posexplode("prints").alias("i", "a")).select("a", F.explode(F.filter(
        F.slice("prints", F.col("i") + 2, F.size("prints")),
        lambda b: F.bit_count(F.col("a").bitwiseXOR(b)) <= max_bits)).alias("b"))

    crowded = meeting.where(F.col("n") > pairwise_limit).select("print").distinct()
    ball = _variants(crowded, range(0, 64), max_bits // 2)
    stars = ball.select(F.col("print").alias("a"), F.min("print").over(Window.partitionBy("variant")).alias("b"))
    if max_bits % 2:  # two variants may be one bit apart
        raise ValueError("max_bits must be even")
    return twos.union(pairs).union(stars.where("a <> b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` differing bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (signed 64-bit
    number) and ``component_id``, the smallest id in the group.  Null and empty
    texts have fingerprint zero and are linked like any other.  Rows without an
    id get the group of their text.  Other columns are not read.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words)
                              .alias("print")), "fingerprints")
    grouped = _components(rows.groupBy("print").agg(F.min("id").alias("first")), max_bits)
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("print", "component_id")
    return rows.join(named, "print").select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id")


def _components(prints: DataFrame, max_bits: int) -> DataFrame:
    """``prints``, one row for each ``print``, with the smallest fingerprint that it is linked to as ``component``."""
    labels = connected_components(close_fingerprints(prints, max_bits))
    return prints.join(labels, prints["print"] == labels["node"], "left").select(*prints.columns, F.coalesce("component", "print").alias("component"))


def keep_one_per_group(docs: DataFrame, shingle_words: int, max_bits: int = 4, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Keep one row of each group of near duplicates, with all its columns: that with the smallest id, which null follows.

    Groups are made of rows.  Different texts under one id are in groups of their
    own, and so are rows without an id; repeated rows leave one.
    """
    rows = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.monotonically_increasing_id().alias("key"),
                              F.col(id_col).alias("id"), fingerprint_column(F.col(text_col), shingle_words).alias("print")), "keyed-documents")
    best = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("best")
    prints = _components(rows.groupBy("print").agg(best), max_bits)
    chosen = prints.groupBy("component").agg(F.min("best").alias("best")).select("best.key")
    return rows.join(chosen, "key", "left_semi").select(*[F.col("row").getField(c).alias(c) for c in docs.columns])
