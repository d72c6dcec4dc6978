"""Finding benchmark passages in training documents.

Each task builds suffix arrays over the words of its documents, shard by
shard, and looks up every benchmark suffix by binary search.  Matches of a
whole window of words are extended to the longest verbatim passage.

The benchmark is cut into blocks of bounded size.  Tasks make an index of each,
and all documents are searched for one block after the other.

Only suffixes that can match are sorted: a suffix must begin a run of benchmark
words as long as a window.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import free_name, stored, utf8

WINDOW_WORDS = 10
#: Words of a shard, one suffix array; a longer document is a shard of its own.
SHARD_WORDS = 1 << 18
#: Bytes of benchmark text in a block, on average; its index takes about twenty times as much memory.
BLOCK_BYTES = 1 << 22

# Lower-cases A-Z and blanks every other ASCII character that is no letter or digit.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


class BenchmarkIndex:
    """The windows of benchmark items as sorted rows of word numbers, and where each stands in its items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        self.window, self.ids = window, [name for name, _ in items]
        self.numbers: dict[bytes, int] = {}
        self.texts = [[self.numbers.setdefault(w, len(self.numbers) + 1) for w in ws] for _, ws in items]
        # The items in a row, each followed by zeros, so that a short item's only window ends in them.
        sizes = np.array([len(ws) for ws in self.texts], dtype=np.int64)
        begins = np.cumsum(sizes + window) - sizes - window
        joined = np.zeros(int((sizes + window).sum()), dtype=">u4")
        for ws, at in zip(self.texts, begins):
            joined[at:at + len(ws)] = ws
        n = np.where(sizes > 0, np.maximum(1, sizes - window + 1), 0)
        item = np.repeat(np.arange(len(n)), n)
        start = np.arange(len(item)) - np.repeat(np.cumsum(n) - n, n)
        rows = joined[(begins[item] + start)[:, None] + np.arange(window)]
        keys = self._keys(rows)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), dtype=bool), keys[1:] != keys[:-1])))
        # Window w stands at the places bounds[w] to bounds[w + 1] of ``item`` and ``start``.
        self.item, self.start, self.bounds = item[order], start[order], np.append(new, len(keys))
        rows = rows[order[new]]
        self.lengths = np.count_nonzero(rows, axis=1)
        self.first = keys[new]
        rows[np.arange(len(rows)), self.lengths - 1] += 1
        self.after = self._keys(rows)

    def packed(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def unpacked(cls, state: bytes) -> BenchmarkIndex:
        index = cls.__new__(cls)
        vars(index).update(pickle.loads(state))
        return index

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        """Rows of numbers as byte strings that sort in the same order."""
        return np.ascontiguousarray(rows, dtype=">u4").view(f"S{4 * self.window}").ravel()

    def occurrences(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All places in ``numbers`` (0: a word of no item, or a gap) where a window stands: window and place."""
        if not len(self.first):
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        gaps = np.flatnonzero(np.concatenate((numbers, np.zeros(self.window, dtype=numbers.dtype))) == 0)
        run = gaps[np.searchsorted(gaps, np.arange(len(numbers)))] - np.arange(len(numbers))
        suffixes = np.flatnonzero(run >= self.lengths.min())
        padded = np.concatenate((numbers, np.zeros(self.window, dtype=numbers.dtype)))
        heads = padded[suffixes[:, None] + np.arange(self.window)]
        heads[np.arange(self.window) >= run[suffixes][:, None]] = 0
        keys = self._keys(heads)
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        low, high = np.searchsorted(keys, self.first), np.searchsorted(keys, self.after)
        n = high - low
        of = np.repeat(np.arange(len(n)), n)
        return of, suffixes[np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)]

    def passages(self, numbers: np.ndarray, found: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int]]:
        """Longest passages that windows found at (place, window) belong to: item, place in it, place in the text, words.

        ``found`` is in order of the places.  Of the passages of one item, those
        inside another one's words of the text are left out.
        """
        covered: dict[tuple[int, int], int] = {}  # by item and place in the text less place in the item
        longest: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        for place, window in found:
            size = int(self.lengths[window])
            at = slice(self.bounds[window], self.bounds[window + 1])
            for item, starts in groupby(zip(self.item[at].tolist(), self.start[at].tolist()), lambda p: p[0]):
                text, best = self.texts[item], (0, 0)
                for _, start in starts:
                    if place + size <= covered.get((item, place - start), 0):
                        continue
                    n = size
                    while start + n < len(text) and place + n < len(numbers) and text[start + n] == numbers[place + n]:
                        n += 1
                    covered[item, place - start] = place + n
                    best = max(best, (n, -start))
                # Places only grow, so a passage is inside an earlier one unless it ends later than all of them.
                if best[0] and (not longest[item] or place + best[0] > sum(longest[item][-1][1:])):
                    longest[item].append((-best[1], place, best[0]))
        for item, passages in longest.items():
            yield from ((item, *p) for p in passages)


def _shards(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in utf8(texts):
        held.append(words(text))
        size += len(held[-1])
        if size >= SHARD_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


_FOUND = ("n_words bigint, hits array<struct<start:bigint,stop:bigint>>, "
          "passages array<struct<item_id:string,item_start:bigint,doc_start:bigint,n_words:bigint>>")


def _matches(text: Column, index) -> Column:
    @F.arrow_udf(_FOUND)
    def looked_up(texts: pa.Array) -> pa.Array:
        known: BenchmarkIndex = index.value
        rows = []
        for shard in _shards(texts):
            sizes = np.array([len(ws) + 1 for ws in shard])
            starts = np.cumsum(sizes) - sizes
            numbers = np.zeros(int(sizes.sum()), dtype=np.int64)
            for ws, at in zip(shard, starts):
                numbers[at:at + len(ws)] = np.fromiter(map(known.numbers.get, ws, repeat(0)), dtype=np.int64, count=len(ws))
            window, place = known.occurrences(numbers)
            order = np.lexsort((window, place))
            window, place = window[order], place[order]
            owner = np.searchsorted(starts, place, side="right") - 1
            bounds = np.searchsorted(owner, np.arange(len(shard) + 1))
            for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
                row = {"n_words": len(shard[i]), "hits": [], "passages": []}
                if hi > lo:
                    at = place[lo:hi] - starts[i]
                    stops = np.maximum.accumulate(at + known.lengths[window[lo:hi]])
                    new = np.flatnonzero(np.concatenate(([True], at[1:] > stops[:-1])))
                    row["hits"] = [{"start": int(a), "stop": int(b)} for a, b in zip(at[new], stops[np.append(new[1:], len(at)) - 1])]
                    own = numbers[starts[i]:starts[i] + len(shard[i])]
                    row["passages"] = [{"item_id": known.ids[item], "item_start": a, "doc_start": b, "n_words": n}
                                       for item, a, b, n in known.passages(own, list(zip(at.tolist(), window[lo:hi].tolist())))]
                rows.append(row)
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        passage = pa.struct([("item_id", pa.string()), *[(n, pa.int64()) for n in ("item_start", "doc_start", "n_words")]])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("hits", pa.list_(span)), ("passages", pa.list_(passage))]))

    return looked_up(text)


def _stored_indexes(items: DataFrame, id_col: str, text_col: str, window: int, block_bytes: int) -> tuple[int, DataFrame]:
    """How many blocks the items make, and a written table with the index of each block that has items."""
    items = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        known = BenchmarkIndex([(r.id, words(r.text.encode())) for r in rows.itertuples()], window)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "index": [known.packed()]})

    spread = items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    return blocks, stored(spread.groupBy("block").applyInPandas(build, "block bigint, index binary"), "benchmark-blocks")


def _summary(parts: Column) -> Column:
    """What a text shares with all blocks, from what it shares with each."""
    # Hits of different blocks may overlap: count each word once, in the order of the starts.
    spans = F.array_sort(F.flatten(F.transform(parts, lambda p: p.hits)))
    zero = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("stop"))
    n_hit = F.aggregate(spans, zero, lambda a, s: F.struct(
        (a.n + F.greatest(F.lit(0), s.stop - F.greatest(a.stop, s.start))).alias("n"), F.greatest(a.stop, s.stop).alias("stop")))
    passages = F.flatten(F.transform(parts, lambda p: p.passages))
    return F.struct(parts[0].n_words.alias("n_words"), n_hit.n.alias("n_hit"), passages.alias("passages"),
                    F.array_sort(F.array_distinct(passages.item_id)).alias("item_ids"))


def with_shared_passages(docs: DataFrame, items: DataFrame, name: str, text_col: str = "text", item_id_col: str = "item_id",
                         item_text_col: str = "text", window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with a column ``name``: the struct of what each text shares with the benchmark ``items``.

    ``n_words``: its words (A-Z lower-cased; runs of letters, digits and
    characters beyond ASCII).  ``n_hit``: those inside a window of an item, which
    is ``window`` consecutive words of it, or all its words when it has fewer.
    ``passages``: the longest verbatim passages with item, place in the item,
    place in the text and length.  ``item_ids``: the items found, in order.
    An item without an id is named by an empty string, one without words is
    never found, and one given twice counts once.  A null text has no words.

    Only one block's index is on the driver and the executors at a time.  A
    benchmark of one block is looked up as part of the caller's query.  For a larger
    one the documents are written once, and what each block finds is written
    before the next is read.
    """
    context = docs.sparkSession.sparkContext
    blocks, indexes = _stored_indexes(items, item_id_col, item_text_col, window, block_bytes)

    def index(block: int):
        row = indexes.where(F.col("block") == block).first()
        return context.broadcast(BenchmarkIndex.unpacked(row["index"]) if row else BenchmarkIndex([], window))

    if blocks == 1:
        return docs.withColumn(name, _summary(F.array(_matches(F.col(text_col), index(0)))))
    key = free_name(docs, "_row")
    rows = stored(docs.withColumn(key, F.monotonically_increasing_id()), "benchmark-documents")
    found = []
    for block in range(blocks):
        known = index(block)
        found.append(stored(rows.select(key, _matches(F.col(text_col), known).alias("part")), "benchmark-hits"))
        known.destroy()
    parts = found[0]
    for more in found[1:]:
        parts = parts.union(more)
    merged = parts.groupBy(key).agg(_summary(F.collect_list("part")).alias(name))
    return rows.join(merged, key).select(*docs.columns, name)


def remove_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents that share no window with the benchmark ``items``, with all their columns."""
    found = free_name(docs, "_shared")
    return with_shared_passages(docs, items, found, text_col, **options).where(F.col(found).n_hit == 0).drop(found)
