"""Removing lines that many documents share, with a state that can take documents back.

The state has two tables.  The exact reference counts say in how many documents
each line occurs; they are additive, so inserting and deleting documents adds
and subtracts.  Sharded cuckoo filters hold the lines whose count has reached
the threshold; a line enters its filter when it gets there and leaves it when
deletions take it below.

Documents are cleaned by looking their lines up in the filters, which have a
fixed greatest size and are sent to every task.  Only lines that a filter may
know go on to the reference counts, which decide.  A filter with no room left
answers "maybe" for every line of its shard, so a full filter costs time and
loses nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import stored, utf8

SHARDS = 64
#: Greatest number of four-slot buckets of one shard's filter: 512 kB, room for about 250,000 lines.
MAX_BUCKETS = 1 << 16
_SLOTS = 4
#: A filter is renewed when more than this share of its slots is taken.
GREATEST_LOAD = 0.9
_BLANKS = b" \t\n\v\f\r"


def _keys(text: bytes) -> list[bytes]:
    """A 16-byte hash of every line (blanks stripped, A-Z lower-cased); an empty one for a blank line."""
    return [xxhash.xxh3_128_digest(k) if (k := line.strip(_BLANKS).lower()) else b"" for line in text.split(b"\n")]


class CuckooFilter:
    """16-bit marks of 16-byte keys in buckets of four slots; a key's mark is in one of two buckets."""

    def __init__(self, buckets: int, table: bytes | None = None, full: bool = False) -> None:
        self.buckets, self.full = buckets, full
        self.table = np.frombuffer(table, dtype=np.uint16) if table else np.zeros(buckets * _SLOTS, dtype=np.uint16)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``keys``: pairs of 64-bit halves; the first half also chooses the shard by its low bits."""
        mark = (keys[:, 1] >> np.uint64(48)).astype(np.int64) | 1
        first = (keys[:, 1] & np.uint64(self.buckets - 1)).astype(np.int64)
        return mark, first, first ^ self._jump(mark)

    def _jump(self, mark):
        return (mark * 0x5BD1) & (self.buckets - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        if self.full:
            return np.ones(len(keys), dtype=bool)
        mark, first, second = self._places(keys)
        slots = self.table.reshape(-1, _SLOTS)
        return ((slots[first] == mark[:, None]) | (slots[second] == mark[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        table = self.table.tolist()
        for mark, first, second in zip(*(x.tolist() for x in self._places(keys))):
            bucket = first if 0 in table[first * _SLOTS:first * _SLOTS + _SLOTS] else second
            for turn in range(500):
                at = bucket * _SLOTS
                if 0 in table[at:at + _SLOTS]:
                    table[table.index(0, at)] = mark
                    break
                at += turn % _SLOTS
                table[at], mark = mark, table[at]
                bucket ^= self._jump(mark)
            else:
                self.full = True
                return
        self.table = np.array(table, dtype=np.uint16)

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        self.table = self.table.copy()
        for mark, first, second in zip(*self._places(keys)):
            for bucket in (first, second):
                slots = self.table[bucket * _SLOTS:bucket * _SLOTS + _SLOTS]
                if (held := np.flatnonzero(slots == mark)).size:
                    slots[held[0]] = 0
                    break


def _halves(keys: pa.Array | pd.Series | list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), dtype="<u8").reshape(-1, 2)


def line_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """In how many rows of ``docs`` each line occurs: ``line`` (16-byte hash) and ``n_docs``.  Blank lines are not counted."""

    @F.arrow_udf("array<binary>")
    def different(texts: pa.Array) -> pa.Array:
        return pa.array([[k for k in dict.fromkeys(_keys(t)) if k] for t in utf8(texts)], pa.list_(pa.binary()))

    return docs.select(F.explode(different(text_col)).alias("line")).groupBy("line").agg(F.count("*").alias("n_docs"))


def changed_counts(counts: DataFrame, inserted: DataFrame | None = None, deleted: DataFrame | None = None,
                   text_col: str = "text") -> DataFrame:
    """Reference counts after documents came and went; deleting what was inserted gives back the counts before it."""
    signed = [counts] + ([line_counts(inserted, text_col)] if inserted is not None else []) + (
        [line_counts(deleted, text_col).withColumn("n_docs", -F.col("n_docs"))] if deleted is not None else [])
    return reduce(DataFrame.union, signed).groupBy("line").agg(F.sum("n_docs").alias("n_docs")).where("n_docs <> 0")


_FILTERS = "shard int, buckets int, is_full boolean, marks binary"


def _shard(line: Column) -> Column:
    return F.pmod(F.conv(F.hex(F.substring(line, 1, 1)), 16, 10).cast("int"), F.lit(SHARDS))


def _common(counts: DataFrame, min_docs: int) -> DataFrame:
    return counts.where(F.col("n_docs") >= min_docs).select(_shard(F.col("line")).alias("shard"), "line")


def _rows(lines: DataFrame, change: Column | int, n: Column | int) -> DataFrame:
    """Lines in the form in which they reach the filter of their shard; ``n`` is the size of a filter to begin."""
    return lines.select("shard", "line", (change if isinstance(change, Column) else F.lit(change)).alias("change"),
                        (n if isinstance(n, Column) else F.lit(n)).cast("bigint").alias("n"), F.lit(None).cast("int").alias("buckets"),
                        F.lit(None).cast("boolean").alias("is_full"), F.lit(None).cast("binary").alias("marks"))


def build_filters(counts: DataFrame, min_docs: int) -> DataFrame:
    """One cuckoo filter for each shard that has lines found in ``min_docs`` documents or more."""
    common = _common(counts, min_docs)
    return _applied(_rows(common.join(F.broadcast(common.groupBy("shard").agg(F.count("*").alias("n"))), "shard"), 1, F.col("n")))


def changed_filters(filters: DataFrame, before: DataFrame, after: DataFrame, min_docs: int) -> DataFrame:
    """Filters brought from the reference counts ``before`` to the counts ``after``.

    Only lines that crossed the threshold are inserted or deleted.  A shard
    whose filter is full, or too small for its lines now, gets a new one from the
    counts, unless its lines would not fit the greatest size either.
    """
    common = _common(after, min_docs)
    state = common.groupBy("shard").agg(F.count("*").alias("n")).join(filters.select("shard", "buckets", "is_full"), "shard", "full").withColumn(
        "n", F.coalesce("n", F.lit(0)))
    slots = F.col("buckets") * _SLOTS
    # One row a shard.
    renewed = F.broadcast(state.where(F.col("buckets").isNull() | (
        (F.col("is_full") | (F.col("n") > GREATEST_LOAD * slots)) & (F.col("n") <= GREATEST_LOAD * _SLOTS * MAX_BUCKETS))).select("shard", "n"))
    crossed = _common(before, min_docs).withColumn("change", F.lit(-1)).union(common.withColumn("change", F.lit(1))).join(renewed, "shard", "left_anti")
    crossed = crossed.groupBy("shard", "line").agg(F.sum("change").cast("int").alias("change")).where("change <> 0")
    kept = filters.join(renewed, "shard", "left_anti").select(
        "shard", F.lit(None).cast("binary"), F.lit(0), F.lit(0).cast("bigint"), "buckets", "is_full", "marks")
    return _applied(_rows(common.join(renewed, "shard"), 1, F.col("n")).union(_rows(crossed, F.col("change"), 0)).union(kept))


def _applied(rows: DataFrame) -> DataFrame:
    """Bring each shard's lines into its filter.  They come in batches, so a task holds one filter and one batch."""
    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = None, None
        for batch in batches:
            part = batch.to_pandas()
            for number, own in part.groupby("shard", sort=False):
                if number != shard:
                    if held is not None:
                        yield _row(shard, held)
                    shard, held = number, None
                old = own[own["marks"].notna()]
                if held is None:
                    held = (CuckooFilter(int(old["buckets"].iloc[0]), old["marks"].iloc[0], bool(old["is_full"].iloc[0])) if len(old)
                            else CuckooFilter(min(MAX_BUCKETS, 1 << int(own["n"].max() / 3 + 1).bit_length())))
                for sign, act in ((-1, held.delete), (1, held.insert)):
                    if len(lines := own.loc[own["change"] == sign, "line"]) and not held.full:
                        act(_halves(lines))
        if held is not None:
            yield _row(shard, held)

    def _row(shard: int, held: CuckooFilter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"shard": [shard], "buckets": [held.buckets], "is_full": [held.full], "marks": [held.table.tobytes()]},
                                          pa.schema([("shard", pa.int32()), ("buckets", pa.int32()), ("is_full", pa.bool_()), ("marks", pa.binary())]))

    # The old filter of a shard comes first, then the lines that left, then those that came.
    return rows.repartition("shard").sortWithinPartitions("shard", F.col("marks").isNull(), "change", "line").mapInArrow(change, _FILTERS)


def without_common_lines(docs: DataFrame, counts: DataFrame, filters: DataFrame, min_docs: int, text_col: str = "text",
                         result: str = "cleaned") -> DataFrame:
    """Add struct column ``result``: ``text`` without the lines of ``min_docs`` documents or more, ``n_lines`` and ``n_dropped``.

    Lines are compared without blanks at their ends and with A-Z lower-cased;
    blank lines always stay.  The lines that stay are joined by newlines, or
    give an empty text when none is left.  A null text is one empty line.  All
    columns of ``docs`` stay, also repeated rows.
    """
    context = docs.sparkSession.sparkContext
    known = context.broadcast({r["shard"]: (r["buckets"], bytes(r["marks"]), r["is_full"]) for r in filters.collect()})

    @F.arrow_udf("array<binary>")
    def possible(texts: pa.Array) -> pa.Array:
        tables = {shard: CuckooFilter(*state) for shard, state in known.value.items()}
        each = [[k for k in dict.fromkeys(_keys(t)) if k] for t in utf8(texts)]
        keys = _halves([k for own in each for k in own])
        shards, maybe = (keys[:, 0] & np.uint64(SHARDS - 1)).astype(np.int64), np.zeros(len(keys), dtype=bool)
        for shard in np.unique(shards):
            if shard in tables:
                maybe[shards == shard] = tables[shard].contains(keys[shards == shard])
        answers = iter(maybe.tolist())
        return pa.array([[k for k in own if next(answers)] for own in each], pa.list_(pa.binary()))

    @F.arrow_udf("text string, n_lines bigint, n_dropped bigint")
    def cut(texts: pa.Array, common: pa.Array) -> pa.Array:
        kept, n_lines, n_dropped = [], [], []
        for text, drop in zip(utf8(texts), common.to_pylist()):
            lines = text.split(b"\n")
            if drop:
                gone = set(drop)
                left = [line for line, key in zip(lines, _keys(text)) if key not in gone]
            else:
                left = lines
            kept.append(b"\n".join(left))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(left))
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()),
                                           pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    # Equal texts lose equal lines, so rows meet their lines by a hash of the text: ids may be null or repeated.
    digest = F.unhex(F.md5(F.col(text_col)))
    maybe = stored(docs.select(digest.alias("of"), F.explode(possible(text_col)).alias("line")), "possible-lines")
    # Written first, so that the join below can split a text that very many rows hold.
    common = stored(maybe.join(counts.where(F.col("n_docs") >= min_docs).select("line"), "line").groupBy("of").agg(
        F.collect_set("line").alias("lines")), "common-lines")
    row, of = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), digest.alias("of")
    joined = docs.select(row, of).join(common, "of", "left")
    return joined.select("row", cut(F.col("row").getField(text_col), "lines").alias("cleaned")).select(
        "row.*", F.col("cleaned").alias(result))
