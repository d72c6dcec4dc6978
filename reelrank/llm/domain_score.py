"""Scoring documents by how much better a model of wanted text predicts them than a model of all text.

Two character n-gram models, one of the wanted documents and one of all
documents, share order, smoothing and vocabulary.  The score of a document is
the difference of its mean losses per character: below zero, it reads more like
the wanted text than like the corpus.

The counts are exact.  They are a table with one row for each different run of
characters, which grows with the corpus and is never held in one place.  To
score documents, blocks of them ask that table for the runs they contain, so a
task holds the counts of one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from reelrank.llm.texts import blocks, free_name, stored

#: Longest run of characters that is counted; each character is predicted from up to ORDER - 1 before it.
ORDER = 4
#: Weight, in occurrences, of the next shorter context's prediction.
SMOOTHING = 5.0
#: Bytes of text that ask for their counts together; a longer document is a block of its own.
BLOCK_BYTES = 1 << 23
#: Different runs that a task adds up before it hands them on.
HELD_RUNS = 1 << 21
_START = 10
#: Newlines between texts, so that no character is predicted from another text.
_GAP = ORDER - 1
_ARRAY_CHARS = 1 << 20
#: Bits of a character in ``before``, which holds each one's code point plus one.
_BITS = 21
_RUN = ["before", "last"]


def _runs(padded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs of ORDER characters in ``padded``: ``before`` and ``last`` of each, and which one ends at each character from the fourth on.

    Characters are numbered with 16 bits, so that a run is one 64-bit number.
    An array with more different characters is halved; both halves may then
    give the same run.
    """
    chars = np.flatnonzero(np.bincount(padded))
    if len(chars) > 1 << 16:
        half = len(padded) // 2
        left, right = _runs(padded[:half + _GAP]), _runs(padded[half:])
        return *(np.concatenate(x) for x in zip(left[:2], right[:2])), np.concatenate((left[2], right[2] + len(left[0])))
    numbers = np.zeros(int(chars[-1]) + 1, dtype="<u2")
    numbers[chars] = np.arange(len(chars))
    keys = np.ndarray(len(padded) - _GAP, dtype="<u8", buffer=numbers[padded], strides=(2,)).copy()
    found = pa.array(keys).dictionary_encode()
    a, b, c, last = chars[np.ascontiguousarray(found.dictionary.to_numpy()).view("<u2").reshape(-1, ORDER).T]
    return (a + 1 << 2 * _BITS) | (b + 1 << _BITS) | c + 1, last, found.indices.to_numpy()


def _padded(points: np.ndarray) -> np.ndarray:
    return np.concatenate((np.full(_GAP, _START, dtype=points.dtype), points))


def _shorter(before: np.ndarray, length: int) -> np.ndarray:
    """``before`` of the last ``length`` characters of each run."""
    return before & ((1 << _BITS * (length - 1)) - 1)


class _Tally:
    """Sums of columns for each different run of ORDER characters."""

    def __init__(self, names: list[str]) -> None:
        self.names, self.held, self.rows = names, [], 0

    def add(self, texts: pa.Array, name: str) -> None:
        for points, _ in blocks(texts, _GAP, _ARRAY_CHARS):
            before, last, at = _runs(_padded(points))
            n = np.bincount(at, minlength=len(last))
            self.held.append(pa.table([before, last, *[n if name == c else np.zeros_like(n) for c in self.names]], [*_RUN, *self.names]))
            self.rows += len(last)
            if self.rows > 2 * HELD_RUNS:
                self.held = [self._summed(self.held)]
                self.rows = len(self.held[0])

    def _summed(self, tables: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(tables).group_by(_RUN, use_threads=False).aggregate([(c, "sum") for c in self.names])
        return sums.select([*_RUN, *[f"{c}_sum" for c in self.names]]).rename_columns([*_RUN, *self.names])

    def take(self) -> pa.Table:
        """The sums of all runs of 1 to ORDER characters; the tally is empty afterwards."""
        whole = self._summed(self.held)
        self.held, self.rows = [], 0
        before = whole["before"].to_numpy()
        return self._summed([whole.set_column(0, "before", pa.array(_shorter(before, k))) for k in range(1, ORDER + 1)])


def learn(docs: DataFrame, wanted: Column, text_col: str = "text") -> DataFrame:
    """How often each run of 1 to ORDER characters occurs in the documents where ``wanted`` is true, and in all.

    A run is given by its ``last`` character and those ``before`` it; the counts
    are ``wanted`` and ``every``.  Each task adds up its own documents first.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = _Tally(["wanted", "other"])
        for batch in batches:
            flags = batch.column(1)
            tally.add(batch.column(0).filter(flags), "wanted")
            tally.add(batch.column(0).filter(pc.invert(flags)), "other")
            if tally.rows > HELD_RUNS:
                yield from tally.take().to_batches(1 << 16)
        if tally.held:
            yield from tally.take().to_batches(1 << 16)

    runs = docs.select(F.col(text_col), F.coalesce(wanted, F.lit(False))).mapInArrow(
        counted, "before bigint, last bigint, wanted bigint, other bigint")
    return stored(runs.groupBy(_RUN).agg(F.sum("wanted").alias("wanted"), F.sum(F.col("wanted") + F.col("other")).alias("every")), "run-counts")


class _Losses:
    """Loss in nats of the last character of each run of a block, under both models."""

    def __init__(self, runs: pa.Table, totals: np.ndarray, vocabulary: int) -> None:
        before, last = (runs[c].to_numpy() for c in _RUN)
        self.befores = np.unique(before)
        keys = self._keys(before, last)
        order = np.argsort(keys)
        self.keys = keys[order]
        counts = np.stack([runs[c].to_numpy() for c in ("wanted", "every")]).astype(np.float64)[:, order]
        whole = before[order] >> 2 * _BITS > 0
        before, last = before[order][whole], last[order][whole]
        context, context_last = before >> _BITS, (before & ((1 << _BITS) - 1)) - 1  # the run that ends one character earlier
        chance, seen_before = np.full((2, len(last)), 1.0 / max(1, vocabulary)), totals[:, None]
        for k in range(1, ORDER + 1):
            seen = counts[:, self._rows(_shorter(before, k), last)]
            chance = (np.minimum(seen, seen_before) + SMOOTHING * chance) / (seen_before + SMOOTHING)
            if k < ORDER:
                seen_before = counts[:, self._rows(_shorter(context, k), context_last)]
        self.found = np.zeros_like(counts)
        self.found[:, whole] = -np.log(chance)

    def _keys(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.befores, before) << _BITS | last

    def _rows(self, before: np.ndarray, last: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, self._keys(before, last))

    def of(self, points: np.ndarray) -> np.ndarray:
        before, last, at = _runs(_padded(points))
        return self.found[:, self._rows(before, last)][:, at]


_SCORE = StructType([StructField("n_chars", LongType()), *[StructField(c, DoubleType()) for c in ("wanted_loss", "corpus_loss", "score")]])


def score(docs: DataFrame, counts: DataFrame, text_col: str = "text", result: str = "scored") -> DataFrame:
    """All rows of ``docs`` with struct column ``result`` in place of the text and of a column of that name.

    It holds ``n_chars``, ``wanted_loss``, ``corpus_loss`` (mean nats per
    character) and their difference ``score``.  ``counts`` come from
    :func:`learn`.  Null and empty texts have no characters, and null losses and
    score.
    """
    first = counts.where("before = 0").agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("wanted", "every")], F.count("*")).first()
    totals, vocabulary = np.array(first[:2], dtype=np.float64), first[2]
    others = [c for c in docs.columns if c not in (text_col, result)]
    row = F.struct(*[F.col(f"`{c}`") for c in others], F.lit(0).alias(free_name(docs, "_"))).alias("row")
    texts = docs.select(row, F.col(text_col).alias("text"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, task = 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            ends = size + np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64) + _GAP)
            starts = np.concatenate(([size], ends))[:-1]
            size = int(ends[-1]) if len(ends) else size
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(task + starts // BLOCK_BYTES)], ["row", "text", "block"])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs() -> Iterator[pa.RecordBatch]:
            if tally.held:
                table = tally.take().select(_RUN)
                yield from table.append_column("block", pa.array(np.full(len(table), block))).to_batches(1 << 16)

        block, tally = None, _Tally(["n"])
        for batch in batches:
            numbers = batch.column(1).to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for start, stop in zip(edges, edges[1:]):
                if stop > start:
                    if numbers[start] != block:
                        yield from runs()
                        block = numbers[start]
                    tally.add(batch.column(0).slice(start, stop - start), "n")
        yield from runs()

    def scored(docs: pa.Table, runs: pa.Table) -> pa.Table:
        losses = _Losses(runs, totals, vocabulary)
        sizes, means = [], []
        for chunk in docs["text"].chunks:
            for points, offsets in blocks(chunk, _GAP, _ARRAY_CHARS):
                n = np.diff(offsets) - _GAP
                sums = np.concatenate((np.zeros((2, 1)), np.cumsum(losses.of(points), axis=1)), axis=1)
                with np.errstate(invalid="ignore", divide="ignore"):
                    means.append((sums[:, offsets[1:] - _GAP] - sums[:, offsets[:-1]]) / n)
                sizes.append(n)
        n, (wanted, corpus) = np.concatenate(sizes), np.concatenate(means, axis=1)
        found = pa.StructArray.from_arrays([pa.array(n), *[pa.array(x, mask=n == 0) for x in (wanted, corpus, wanted - corpus)]],
                                           _SCORE.names)
        return pa.table([docs["row"], found], ["row", "found"])

    # Written once, so that a block has the same texts when it asks and when it is scored.
    texts = stored(texts.mapInArrow(placed, StructType([*texts.schema, StructField("block", LongType())])), "text-blocks", compression="zstd")
    runs = texts.select("text", "block").mapInArrow(asked, "before bigint, last bigint, block bigint")
    answers = runs.join(counts.hint("merge"), _RUN, "left").select("block", *_RUN, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("wanted", "every")])
    found = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        scored, StructType([texts.schema["row"], StructField("found", _SCORE)]))
    return found.select(*[F.col("row").getField(c).alias(c) for c in others], F.col("found").alias(result))
