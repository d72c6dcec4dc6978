"""Quality rules: counted features of a text and a classifier trained on labelled documents.

The classifier is a logistic regression over hashed word and character
n-grams.  Its raw score becomes a probability by a second, one-dimensional
regression on labelled rows that the first did not see, and documents are
judged against a fixed threshold.  Features and scores are computed in Arrow
batches over whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import blocks, gram_hashes, mix, span_hashes, stored, word_spans

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Documents whose probability of good quality is below this are rejected.
THRESHOLD = 0.5
#: Labelled documents that the classifier learns from, chosen by the hash of their id.
TRAINING_ROWS = 6000
#: Hash buckets of each of the three feature groups: words, pairs of words, runs of three characters.
BUCKETS = 1024


def _repeats(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: is it found twice or more with the same owner, and is it a later one of them?"""
    keys = mix(values ^ mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    twice[order], later[order] = same[1:] | same[:-1], same[:-1]
    return twice, later


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds])


class _Block:
    """Words, lines and hashed n-grams of the texts of one block."""

    def __init__(self, points: np.ndarray, offsets: np.ndarray) -> None:
        self.points, self.offsets = points, offsets
        self.starts, self.ends = word_spans(points)
        self.words = span_hashes(points, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)
        self.texts = len(offsets) - 1

    def measures(self) -> list[np.ndarray]:
        """Per text: words, code points in words, symbols, repeated lines, words in repeated windows."""
        owner = np.repeat(np.arange(self.texts), np.diff(self.bounds))
        symbol = np.isin(np.arange(128), [ord(c) for c in SYMBOLS])[np.minimum(self.points, 127)]

        ends = np.flatnonzero(self.points == 10)
        starts = np.concatenate(([0], ends[:-1] + 1))
        full = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        starts, ends = starts[full], ends[full]
        of = np.searchsorted(self.offsets, starts, side="right") - 1
        repeated_lines = np.bincount(of[_repeats(span_hashes(self.points, starts, ends), of)[1]], minlength=self.texts)

        windows = gram_hashes(self.words, WINDOW_WORDS)
        whole = owner[:len(windows)] == owner[WINDOW_WORDS - 1:]
        at = np.flatnonzero(whole)
        at = at[_repeats(windows[whole], owner[:len(windows)][whole])[0]]
        cover = np.zeros(len(self.words) + 1, dtype=np.int64)
        np.add.at(cover, at, 1)
        np.add.at(cover, at + WINDOW_WORDS, -1)
        return [np.diff(self.bounds), _sums(self.ends - self.starts, self.bounds), _sums(symbol, self.offsets),
                repeated_lines, _sums(np.cumsum(cover)[:-1] > 0, self.bounds)]

    def features(self):
        """For each feature group: the bucket of every n-gram, and the first and last n-gram of each text."""
        lo, hi = self.bounds[:-1], self.bounds[1:]
        for group, (hashes, first, last) in enumerate((
                (self.words, lo, hi),
                (gram_hashes(self.words, 2), lo, np.maximum(lo, hi - 1)),
                (gram_hashes(self.points, 3), self.offsets[:-1], np.maximum(self.offsets[:-1], self.offsets[1:] - 2)))):
            yield (hashes % np.uint64(BUCKETS)).astype(np.int64) + group * BUCKETS, np.minimum(first, len(hashes)), np.minimum(last, len(hashes))


def _frequencies(text: Column | str) -> Column:
    @F.arrow_udf("array<double>")
    def counted(texts: pa.Array) -> pa.Array:
        rows = []
        for b in blocks(texts):
            block = _Block(*b)
            groups = list(block.features())
            for i in range(block.texts):
                row = np.zeros(3 * BUCKETS)
                for buckets, first, last in groups:
                    if last[i] > first[i]:
                        row += np.bincount(buckets[first[i]:last[i]], minlength=3 * BUCKETS) / (last[i] - first[i])
                rows.append(row)
        return pa.array(rows, pa.list_(pa.float64()))

    return counted(text)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the hashed n-grams, and slope and shift that turn a raw score into a probability."""

    weights: np.ndarray
    slope: float
    shift: float

    def probabilities(self, block: _Block) -> np.ndarray:
        raw = np.zeros(block.texts)
        for buckets, first, last in block.features():
            sums = np.concatenate(([0.0], np.cumsum(self.weights[buckets])))
            raw += (sums[last] - sums[first]) / np.maximum(last - first, 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.shift, -50, 50)))


def verdict_column(text: Column | str, model: QualityModel, threshold: float = THRESHOLD) -> Column:
    """Struct of what was counted in each text, the probability that it is good, and the verdict.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or more than
    ``MAX_REPEATED_PERCENT`` percent of them in windows of ``WINDOW_WORDS``
    words that the text holds twice or more.  ``kept``: neither that nor a
    probability below ``threshold``.  A null text is judged like an empty one,
    which has too few words.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = [(n, pa.int64()) for n in counts] + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("probability", pa.float64())]

    @F.arrow_udf(", ".join(f"{n} bigint" for n in counts) + ", base_failed boolean, kept boolean, probability double")
    def judged(texts: pa.Array) -> pa.Array:
        parts = []
        for b in blocks(texts):
            block = _Block(*b)
            measures = block.measures()
            failed = (measures[0] < MIN_WORDS) | (100 * measures[4] > MAX_REPEATED_PERCENT * measures[0])
            good = model.probabilities(block)
            parts.append(pa.StructArray.from_arrays(
                [pa.array(c, kind) for c, (_, kind) in zip([*measures, failed, ~failed & (good >= threshold), good], fields)],
                fields=[pa.field(*f) for f in fields]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(fields))

    return judged(text)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit and calibrate the classifier on up to ``max_rows`` labelled documents (label 1 good, 0 bad).

    A quarter of them calibrates the score.  With fewer than two labels among
    the rows nothing can be learned, and every text gets the share of good rows
    (or 1 without any row) as its probability.
    """
    labelled = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.min(label_col).cast("double").alias("label"))
    chosen = labelled.join(docs.select(id_col).distinct(), id_col).orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
    rows = stored(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(
        "label", (F.pmod(F.xxhash64(id_col, F.lit("calibrate")), F.lit(4)) == 0).alias("held"),
        _frequencies(text_col).alias("features")), "quality-features")
    seen = {(r["held"], r["label"]): r["count"] for r in rows.groupBy("held", "label").count().collect()}
    if len({label for _, label in seen}) < 2 or len({label for held, label in seen if not held}) < 2:
        good, n = sum(c for (_, label), c in seen.items() if label), sum(seen.values())
        share = min(max(good / n if n else 1.0, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(3 * BUCKETS), 0.0, float(np.log(share / (1 - share))))
    rows = rows.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(labelCol="label", maxIter=30, regParam=0.01).fit(rows.where("not held"))
    weights = model.coefficients.toArray()
    if len({label for held, label in seen if held}) < 2:
        return QualityModel(weights, 1.0, float(model.intercept))
    held = model.transform(rows.where("held")).select("label", array_to_vector(F.slice(
        vector_to_array("rawPrediction"), 2, 1)).alias("features"))
    scale = LogisticRegression(labelCol="label", maxIter=30, regParam=0.001).fit(held)
    slope = float(scale.coefficients[0])
    return QualityModel(weights, slope, slope * float(model.intercept) + float(scale.intercept))
