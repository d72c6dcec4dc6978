"""Toxicity of texts by a support vector machine with a string kernel.

Two words are alike by the letters they have in the same order, each run of
``LETTERS`` letters counting less the further it is spread.  So an insult keeps
most of its likeness when a character is put in or left out.  Signs inside a word
and blanks between single letters are taken out before.

The kernel is approximated from landmark words.  A linear machine on their
likenesses is a weighted sum over runs of letters, so a learned model is one table
of weights, whatever the number of landmarks.

Labels are given for whole texts.  A toxic text is represented by the word that
speaks most for it, and a text gets the value of its worst word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.texts import blocks, span_hashes, stored, word_spans

#: Letters of the compared runs, and how much less a run counts for each letter that it is spread over.
LETTERS = 3
DECAY = 0.6
#: Longer words are judged in overlapping parts of this many letters.
LONGEST = 24
#: Labelled documents that are learned from, of each label, chosen by the hash of their id.
TRAINING_DOCUMENTS = 4000
#: Landmark words of each label, and words of clean documents that the machine learns from at first and adds in each round.
LANDMARKS = 64
CLEAN_WORDS = 4000
#: Rounds in which clean words that the machine takes for toxic are added.
ROUNDS = 2
#: A worker remembers the value of one word in each of 2**SLOT_BITS slots.
SLOT_BITS = 21
_BLOCK_CHARS = 1 << 20


def _units(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: letters, starts and ends of their words, and the first word of each text (and one past the last)."""
    for points, offsets in blocks(pc.utf8_lower(texts), block_chars=_BLOCK_CHARS):
        blank = (points == 32) | (points >= 9) & (points <= 13)
        letter = (points >= 97) & (points <= 122) | (points >= 0xC0) & ((points < 0x2000) | (points > 0x206F))
        last = np.zeros(len(points), dtype=bool)
        last[offsets[1:] - 1] = True
        kept = letter | blank
        ends_text, points, offsets = last[kept], points[kept], np.concatenate(([0], np.cumsum(kept)))[offsets]

        starts, ends = word_spans(points)
        single = ends - starts == 1
        spelled = np.flatnonzero(single[:-1] & single[1:] & (starts[1:] - ends[:-1] == 1) & ~ends_text[ends[:-1]])
        kept = np.ones(len(points), dtype=bool)
        kept[ends[spelled]] = False
        points, offsets = points[kept], np.concatenate(([0], np.cumsum(kept)))[offsets]

        starts, ends = word_spans(points)
        for i in np.flatnonzero(ends - starts > LONGEST):
            parts = np.arange(starts[i] + LONGEST // 2, ends[i] - LONGEST // 2, LONGEST // 2)
            starts, ends = np.concatenate((starts, parts)), np.concatenate((ends, np.minimum(parts + LONGEST, ends[i])))
        ends = np.minimum(ends, starts + LONGEST)
        order = np.argsort(starts, kind="stable")
        yield points, starts[order], ends[order], np.searchsorted(starts[order], offsets)


@lru_cache(maxsize=LONGEST)
def _runs(length: int) -> tuple[np.ndarray, np.ndarray]:
    places = np.array(list(combinations(range(length), LETTERS)), dtype=np.int64).reshape(-1, LETTERS)
    return places, DECAY ** (places[:, -1] - places[:, 0] + 1.0)


def _run_weights(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of words of one length: which they are, then the different runs of letters in them: first run of each word, run, weight.

    The squares of a word's weights add up to 1.  Words that are too short have no runs.
    """
    lengths = ends - starts
    for length in np.unique(lengths[lengths >= LETTERS]).tolist():
        places, weights = _runs(length)
        group = np.flatnonzero(lengths == length)
        step = max(1, (1 << 21) // len(places))
        for which in (group[i:i + step] for i in range(0, len(group), step)):
            letters = points[starts[which][:, None] + np.arange(length)].astype(np.int64)
            runs = np.zeros((len(which), len(places)), dtype=np.int64)
            for i in range(LETTERS):
                runs = runs << 21 | letters[:, places[:, i]]
            order = np.argsort(runs, axis=1)
            runs, spread = np.take_along_axis(runs, order, axis=1), weights[order]
            new = np.ones(runs.shape, dtype=bool)
            new[:, 1:] = runs[:, 1:] != runs[:, :-1]
            at = np.flatnonzero(new)
            sums, first = np.add.reduceat(spread.ravel(), at), np.searchsorted(at, np.arange(len(which)) * len(places))
            norms = np.sqrt(np.add.reduceat(sums * sums, first))
            yield which, first, runs.ravel()[at], sums / np.repeat(norms, np.diff(np.append(first, len(at))))


def _listed(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ((points, offsets),) = blocks(words, block_chars=1 << 40)
    return points, offsets[:-1], offsets[1:] - 1


class Landmarks:
    """Words to which others are compared."""

    def __init__(self, words: list[str]) -> None:
        found = [(which, np.diff(np.append(first, len(runs))), runs, weights) for which, first, runs, weights in _run_weights(*_listed(pa.array(words)))]
        owner = np.concatenate([np.repeat(which, n) for which, n, _, _ in found])
        self.runs, at = np.unique(np.concatenate([runs for _, _, runs, _ in found]), return_inverse=True)
        self.table = np.zeros((len(self.runs) + 1, len(words)))
        self.table[at, owner] = np.concatenate([weights for *_, weights in found])
        values, vectors = np.linalg.eigh(self.table.T @ self.table)
        good = values > 1e-6
        self.whitened = self.table @ (vectors[:, good] / np.sqrt(values[good]))

    def _rows(self, runs: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
        return np.where(self.runs[at] == runs, at, len(self.runs))

    def features(self, words: pa.Array) -> np.ndarray:
        """Vectors whose products approximate the words' likenesses."""
        result = np.zeros((len(words), self.whitened.shape[1]))
        for which, first, runs, weights in _run_weights(*_listed(words)):
            for i in range(0, len(which), 256):
                stop = first[i + 256] if i + 256 < len(first) else len(runs)
                part = slice(first[i], stop)
                result[which[i:i + 256]] = np.add.reduceat(weights[part, None] * self.whitened[self._rows(runs[part])], first[i:i + 256] - first[i])
        return result


@dataclass
class ToxicityModel:
    """Weights of runs of letters, and slope and shift that turn the value of a text's worst word into a probability."""

    runs: np.ndarray
    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    shift: float = 0.0
    _known: tuple = field(default=(), repr=False, compare=False)

    def word_values(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        values = np.zeros(len(starts))
        if not len(self.runs):
            return values + self.intercept
        for which, first, runs, weights in _run_weights(points, starts, ends):
            at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
            values[which] = np.add.reduceat(np.where(self.runs[at] == runs, self.weights[at], 0.0) * weights, first)
        return values + self.intercept

    def _remembered(self, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if not self._known:
            self._known = np.zeros(1 << SLOT_BITS, dtype=np.uint64), np.zeros(1 << SLOT_BITS)
        hashes, known = self._known
        own = span_hashes(points, starts, ends)
        slots = (own >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        values = known[slots]
        missed = np.flatnonzero(hashes[slots] != own)
        new, first, which = np.unique(own[missed], return_index=True, return_inverse=True)
        first = missed[first]
        found = self.word_values(points, starts[first], ends[first])
        values[missed] = found[which]
        free = hashes[slots[first]] == 0
        hashes[slots[first[free]]], known[slots[first[free]]] = new[free], found[free]
        return values

    def worst(self, texts: pa.Array) -> Iterator[float]:
        """The value of each text's worst word; that of a word unlike all landmarks for a text without words."""
        for points, starts, ends, bounds in _units(texts):
            values = self._remembered(points, starts, ends)
            for first, last in zip(bounds.tolist(), bounds[1:].tolist()):
                yield max(self.intercept, float(values[first:last].max())) if last > first else self.intercept


def _worst_column(text: Column | str, model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def worst(texts: pa.Array) -> pa.Array:
        return pa.array(model.worst(texts), pa.float64())

    return worst(text)


def toxicity_column(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that each text is toxic; null and empty texts are judged like one without any suspect word."""
    value = F.greatest(F.lit(-50.0), F.least(F.lit(50.0), model.slope * _worst_column(text, model) + model.shift))
    return 1 / (1 + F.exp(-value))


def _words_column(text: Column | str) -> Column:
    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        rows = []
        for points, starts, ends, bounds in _units(texts):
            spans = [points[s:e].tobytes().decode("utf-32-le", "replace") for s, e in zip(starts, ends)]
            rows += [list(dict.fromkeys(spans[a:b])) for a, b in zip(bounds, bounds[1:])]
        return pa.array(rows, pa.list_(pa.string()))

    return words(text)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from up to ``max_documents`` labelled documents of each label (1 toxic, 0 clean).

    A quarter of them turns values into probabilities.  Where documents of one
    label are missing, every text gets the share of toxic ones (0 without any).
    """
    spark = docs.sparkSession
    labelled = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("label"))
    labelled = labelled.join(docs.select(id_col).distinct(), id_col)
    by_hash = [F.xxhash64(id_col), F.col(id_col)]
    chosen = labelled.where("label = 1").orderBy(*by_hash).limit(max_documents).union(labelled.where("label = 0").orderBy(*by_hash).limit(max_documents))
    rows = stored(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(
        F.col(id_col).alias("id"), "label", (F.pmod(F.xxhash64(id_col, F.lit("calibrate")), F.lit(4)) == 0).alias("held"), F.col(text_col).alias("text")), "toxicity-texts")
    seen = {(r["held"], r["label"]): r["count"] for r in rows.groupBy("held", "label").count().collect()}
    n_toxic, n_clean = seen.get((False, 1), 0), seen.get((False, 0), 0)
    if not n_toxic or not n_clean:
        n = sum(seen.values())
        share = min(max(sum(c for (_, label), c in seen.items() if label) / n if n else 0.0, 1e-9), 1 - 1e-9)
        return ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), 0.0, 0.0, float(np.log(share / (1 - share))))

    words = stored(rows.where("not held").select("id", "label", F.explode(_words_column("text")).alias("word")).where(F.length("word") >= LETTERS), "toxicity-words")
    counts = words.groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean"))
    evidence = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    counts = stored(counts.withColumn("evidence", evidence), "toxicity-counts")
    witnesses = words.where("label = 1").join(counts, "word").groupBy("id").agg(F.max_by("word", F.struct("evidence", "word")).alias("word"))
    toxic = witnesses.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").collect()
    clean = [r["word"] for r in counts.where("clean > 0").orderBy(F.desc("clean"), "word").limit(CLEAN_WORDS).collect()]
    toxic_words = [r["word"] for r in toxic]
    landmarks = Landmarks(toxic_words[:LANDMARKS] + clean[:LANDMARKS])
    clean = sorted(set(clean) - set(toxic_words))

    for again in range(ROUNDS + 1):
        known = spark.createDataFrame([(1.0, w) for w in toxic_words] + [(0.0, w) for w in clean], "label double, word string").coalesce(1)

        @F.arrow_udf("array<double>")
        def features(words: pa.Array) -> pa.Array:
            return pa.array(list(landmarks.features(words)), pa.list_(pa.float64()))

        machine = LinearSVC(labelCol="label", maxIter=30, regParam=1e-4).fit(known.select("label", array_to_vector(features("word")).alias("features")))
        model = ToxicityModel(landmarks.runs, landmarks.whitened[:-1] @ machine.coefficients.toArray(), float(machine.intercept))
        if again < ROUNDS:
            mistaken = counts.where("clean > 0").select("word", _worst_column("word", model).alias("value")).where("value > -1")
            mistaken = mistaken.orderBy(F.desc("value"), "word").limit(CLEAN_WORDS).collect()
            clean = sorted(set(clean) | {r["word"] for r in mistaken} - set(toxic_words))

    held = rows.where("held") if len({label for h, label in seen if h}) == 2 else rows
    values = held.select(F.col("label").cast("double").alias("label"), array_to_vector(F.array(_worst_column("text", model))).alias("features"))
    scale = LogisticRegression(labelCol="label", maxIter=30, regParam=0.001).fit(values)
    model.slope, model.shift = float(scale.coefficients[0]), float(scale.intercept)
    return model
