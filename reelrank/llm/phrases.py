"""Phrases whose words occur together far more often than apart.

Counting goes by length.  A phrase can only be frequent when both phrases that
lack its first or its last word are, so a scan for longer phrases leaves out
whatever a fixed-size table of marks says cannot be frequent.  These scans count
hashes; a last one counts the words themselves of all that is marked, exactly.  A
crowded table lets more through and loses nothing.

The frequent phrases are then two streams of counts.  In prefix order, all
phrases that begin a phrase come before it, and in suffix order all that end it.
One pass over each finds the counts of every first and last part, and the most
frequent extension on either side, from what lies open at that point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from reelrank.llm.texts import gram_hashes, span_hashes, stored
from reelrank.operators.topk import top_k_per_group

#: Rows of text whose phrases are counted together inside a task.
BLOCK_ROWS = 1000
#: Bits of the hash by which phrases are counted before their words are.
COUNTED_BITS = 44
#: Bits that choose a place in the table that marks what may be frequent; the table has always 4 MB.
MARK_BITS = 25
UNKNOWN = "und"
_BREAK = "\n"


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words in a row as numbers, -1 where a piece of text ends, and the different words."""
    marked = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), r"[.,;:!?\n-\r]+", f" {_BREAK} ")
    marked = pc.binary_join_element_wise(marked, pa.scalar(_BREAK), " ")
    found = pc.split_pattern_regex(marked, r"[ \t]+").flatten().dictionary_encode()
    numbers, words = found.indices.to_numpy(), found.dictionary
    number_of = lambda text: pc.index(words, pa.scalar(text, words.type)).as_py()
    numbers = np.where(numbers == number_of(_BREAK), -1, numbers)
    return numbers[numbers != number_of("")] if number_of("") >= 0 else numbers, words


def _word_hashes(words: pa.Array) -> np.ndarray:
    words = pa.concat_arrays([words.cast(pa.large_string())])
    offsets = np.frombuffer(words.buffers()[1], dtype=np.int64)[:len(words) + 1]
    return span_hashes(np.frombuffer(words.buffers()[2] or b"", dtype=np.uint8), offsets[:-1], offsets[1:])


class _Block:
    """The words of some texts, and a hash of every run of them that lies inside a piece."""

    def __init__(self, texts: pa.Array) -> None:
        self.numbers, self.words = _words(texts)
        self.hashes = np.append(_word_hashes(self.words), np.uint64(0))[self.numbers]

    def runs(self, length: int, marks: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Where runs of ``length`` words begin whose beginning and end without one word are in ``marks``, and the hashes of all runs."""
        count = max(0, len(self.numbers) - length + 1)
        kept = np.ones(count, dtype=bool)
        for i in range(length):
            kept &= self.numbers[i:i + count] >= 0
        if marks is not None:
            known = _marked(marks, gram_hashes(self.hashes, length - 1))
            kept &= known[:count] & known[1:count + 1]
        return np.flatnonzero(kept), gram_hashes(self.hashes, length)

    def phrases(self, length: int, marks: np.ndarray) -> pa.Table:
        """The different runs of ``length`` words that are in ``marks``, with their number ``n``."""
        at, hashes = self.runs(length, None)
        at = at[_marked(marks, hashes[at])]
        run = self.numbers[at].astype(np.int64)
        for i in range(1, length):  # numbered by their different beginnings, so that they stay below 64 bits
            run = np.unique(run, return_inverse=True)[1] * len(self.words) + self.numbers[at + i]
        _, first, n = np.unique(run, return_index=True, return_counts=True)
        inside = self.numbers[at[first][:, None] + np.arange(length)].ravel()
        ends = pa.array(np.arange(0, len(inside) + 1, length, dtype=np.int32))
        return pa.table([pa.ListArray.from_arrays(ends, self.words.take(pa.array(inside))), pa.array(n)], ["words", "n"])


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(64 - MARK_BITS)
    return marks[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _likely(texts: DataFrame, length: int, marks: np.ndarray | None, min_count: int) -> np.ndarray:
    """Marks of all runs of ``length`` words that may be frequent.

    Runs are counted by their hash alone, over all languages; that can only be
    too many.  One bit stands for each frequent hash, so the table has the same
    size for any number of them.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                runs, hashes = _Block(batch["text"].slice(at, BLOCK_ROWS)).runs(length, marks)
                found, n = np.unique(hashes[runs] >> np.uint64(64 - COUNTED_BITS), return_counts=True)
                yield from pa.table([pa.array(found.view(np.int64)), pa.array(n)], ["run", "n"]).to_batches(1 << 16)

    counts = texts.select("text").mapInArrow(counted, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))
    place = F.shiftright("run", COUNTED_BITS - MARK_BITS)
    cells = counts.where(F.col("n") >= min_count).select(F.shiftright(place, 6).alias("cell"), (place % 64).cast("int").alias("bit"))
    cells = cells.groupBy("cell").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow()
    table = np.zeros(1 << MARK_BITS - 6, dtype="<i8")
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return table.view(np.uint8)


def frequent_phrases(docs: DataFrame, max_words: int, min_count: int, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Counts ``a`` of all phrases (``lang``, ``words``) of up to ``max_words`` words found ``min_count`` times, and the words ``n`` of each language.

    A phrase lies between two of the characters ``. , ; : ! ?`` or line ends.
    Null texts are empty; rows without a language belong to ``und``.  Repeated
    rows count each time.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    marks: list[np.ndarray] = []
    for length in range(1, max_words + 1):
        marks.append(_likely(docs, length, marks[-1] if marks else None, min_count))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                langs, texts = batch.slice(at, BLOCK_ROWS).columns
                for lang in pc.unique(langs):
                    block = _Block(texts.filter(pc.equal(langs, lang)))
                    all_words = pa.table([pa.array([[]], pa.list_(pa.string())), pa.array([int((block.numbers >= 0).sum())])], ["words", "n"])
                    found = pa.concat_tables([all_words, *[block.phrases(k, m) for k, m in enumerate(marks, 1)]])
                    yield from found.add_column(0, "lang", pa.array([lang.as_py()] * len(found), pa.string())).to_batches(1 << 16)

    counts = docs.mapInArrow(counted, "lang string, words array<string>, n bigint").groupBy("lang", "words").agg(F.sum("n").alias("a"))
    counts = stored(counts.where((F.col("a") >= min_count) | (F.size("words") == 0)), "phrases")
    return counts.where(F.size("words") > 0), counts.where(F.size("words") == 0).select("lang", F.col("a").alias("n"))


def _with_parts(phrases: DataFrame, key: str, parts: str, extended: str) -> DataFrame:
    """Add the counts of all proper beginnings of ``key`` (``parts``, shortest first) and of its most frequent extension.

    ``phrases`` have two words or more, and ``one`` is the count of the first.  All
    phrases with the same two first words meet in one task, in order.
    """
    schema = phrases.drop("one").schema.add(parts, ArrayType(LongType())).add(extended, LongType())
    columns = phrases.drop("one").columns
    rows = phrases.repartition("lang", F.slice(key, 1, 2)).sortWithinPartitions("lang", key)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows: list[dict] = []

        def closed(lang: str | None, words: list[str]) -> Iterator[dict]:
            while open_rows and (open_rows[-1]["lang"] != lang or words[:len(open_rows[-1][key])] != open_rows[-1][key]):
                yield open_rows.pop()

        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, schema=target)

        target, done = None, []
        for batch in batches:
            target = target or pa.schema([*[batch.schema.field(c) for c in columns], (parts, pa.list_(pa.int64())), (extended, pa.int64())])
            for row in batch.to_pylist():
                done += closed(row["lang"], row[key])
                if open_rows:
                    above = open_rows[-1]
                    above[extended] = max(above[extended], row["a"])
                    row[parts] = [*above[parts], above["a"]]
                else:
                    row[parts] = [row["one"]]
                row[extended] = 0
                open_rows.append(row)
            yield batch_of(done)
            done = []
        if open_rows:
            yield batch_of(open_rows)

    return rows.mapInArrow(merged, schema)


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, covered_percent: int = 100, top: int = 2000,
                 text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language whose parts occur together most beyond chance.

    A phrase found ``a`` times is cut in two parts found ``l`` and ``r`` times; its
    score is ``1000 * a * n / (l * r)``, rounded down, at the cut where that is
    lowest (the first such cut), with ``n`` the words of the language.  A phrase is
    left out when a longer one around it has ``covered_percent`` percent of its
    occurrences.  An empty table gives no rows; other columns are not read.
    """
    phrases, totals = frequent_phrases(docs, max_words, min_count, text_col, lang_col)
    ones = phrases.where(F.size("words") == 1).select("lang", F.col("words")[0].alias("word"), F.col("a").alias("one"))
    longer = phrases.where(F.size("words") > 1).withColumn("backward", F.reverse("words"))

    def with_one(rows: DataFrame, key: str) -> DataFrame:
        return rows.withColumn("word", F.col(key)[0]).join(ones, ["lang", "word"]).drop("word")

    longer = _with_parts(with_one(longer, "words"), "words", "firsts", "after")
    longer = _with_parts(with_one(longer, "backward"), "backward", "lasts", "before").join(totals, "lang")
    kept = longer.where(100 * F.greatest("after", "before") < covered_percent * F.col("a"))

    @F.arrow_udf("struct<l:bigint,r:bigint,score:bigint>")
    def weakest_cut(a: pa.Array, n: pa.Array, firsts: pa.Array, lasts: pa.Array) -> pa.Array:
        rows = []
        for a1, n1, left, right in zip(*(x.to_pylist() for x in (a, n, firsts, lasts))):
            score, _, l, r = min((1000 * a1 * n1 // (l * r), k, l, r) for k, (l, r) in enumerate(zip(left, reversed(right))))
            rows.append({"l": l, "r": r, "score": score})
        return pa.array(rows, pa.struct([("l", pa.int64()), ("r", pa.int64()), ("score", pa.int64())]))

    scored = kept.select("lang", F.array_join("words", " ").alias("phrase"), "a", "n", weakest_cut("a", "n", "firsts", "lasts").alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    return top_k_per_group(scored, ["lang"], order, top, "rank").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
