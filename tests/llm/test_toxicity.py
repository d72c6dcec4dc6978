"""Toxicity on held-out texts and altered spellings.  All words and labels are made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm.toxicity import DECAY, Landmarks, toxicity_column, train

INSULTS = ["grobnik", "snarfle", "plomdax"]


def _texts(n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("aeioutnrsldh") for _ in range(rng.randrange(2, 9)))
    common = [word() for _ in range(80)]
    rows = []
    for i in range(n):
        words = [rng.choice(common) if rng.random() < 0.8 else word() for _ in range(rng.randrange(5, 60))]
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS).capitalize() + rng.choice([".", "", "!"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = _texts(400, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, "no id", "x"), (7, None, "x")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(3, None), (None, 1)], "doc_id long, toxic int")
    return train(docs, labels)


def _scores(spark, model, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", toxicity_column("text", model).alias("score"))
    return [r.score for r in rows.orderBy("i").collect()]


def test_unseen_texts(spark, model):
    rows = _texts(400, 2)
    right = [(s >= 0.3) == bool(y) for s, (*_, y) in zip(_scores(spark, model, [t for _, t, _ in rows]), rows)]
    assert np.mean(right) > 0.97


def test_altered_spellings_and_odd_texts(spark, model):
    clean = "the old house stands near the road "
    altered = ["grob.nik", "gro-b-nik", "g r o b n i k", "sna*rfle", "grobxnik", "plomdaxx"]
    odd = [None, "", " \n ", "1234 !!", "a", clean * 3000, "😀".encode("utf-16", "surrogatepass").decode("utf-16")]
    scores = _scores(spark, model, [clean + w for w in altered] + odd + ["n" * 50_000, "x" * 40 + "grobnik" + "y" * 40])
    assert min(scores[:len(altered)]) >= 0.3, scores
    assert all(0 <= s < 0.3 for s in scores[len(altered):len(altered) + len(odd)])


def test_likeness_equals_the_sum_over_all_letter_runs():
    def runs(word):
        found = {}
        for places in combinations(range(len(word)), 3):
            key = "".join(word[i] for i in places)
            found[key] = found.get(key, 0) + DECAY ** (places[-1] - places[0] + 1)
        return found

    def plain(a, b):
        a, b = runs(a), runs(b)
        dot = lambda x, y: sum(v * y.get(k, 0) for k, v in x.items())
        return dot(a, b) / np.sqrt(dot(a, a) * dot(b, b))

    words = ["banana", "bandana", "grobnik", "anna", "été", "nnnnnn"]
    vectors = Landmarks(words).features(pa.array(words))
    np.testing.assert_allclose(vectors @ vectors.T, [[plain(a, b) for b in words] for a in words], atol=1e-6)


def test_without_two_labels_every_text_gets_the_share(spark):
    docs = spark.createDataFrame([(1, "some words here"), (2, "")], "doc_id long, text string")
    nothing = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert max(_scores(spark, nothing, ["any text", None])) < 0.01
    assert docs.limit(0).select(toxicity_column("text", nothing)).count() == 0
