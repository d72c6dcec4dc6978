"""Language profiles: accuracy on documents left out of the training, and odd texts."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelrank.llm import language


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.xxhash64("doc_id") % 3 == 0
    profiles = language.learn_profiles(docs.where(~held), max_documents=100)
    assert set(profiles) == {r.lang for r in docs.select("lang").distinct().collect()}
    assert all(len(p) <= language.PROFILE_SIZE for p in profiles.values())
    found = docs.where(held & (F.length("text") > 40)).select("lang", language.language_column("text", profiles).alias("text"))
    assert found.agg(F.avg((F.col("lang") == F.col("text.lang")).cast("int"))).first()[0] > 0.97


def test_odd_texts(spark):
    # Made-up one-line documents.
    docs = spark.createDataFrame([(1, "the cat sat on the mat", "en"), (2, "der Hund und die Katze", "de"), (3, None, "de"),
                                  (4, "ignored", None), (None, "ignored", "en")], "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs)
    assert sorted(profiles) == ["de", "en"]
    texts = [(0, None), (1, ""), (2, "123 -- !"), (3, "THE MAT"), (4, "Katze und Hund " * 20_000), (5, "漢字"), (6, "the cat sat on the mat")]
    got = {r.i: (r.lang, r.score) for r in spark.createDataFrame(texts, "i int, t string").coalesce(1).select(
        "i", language.language_column("t", profiles).alias("x")).select("i", "x.*").collect()}
    assert [got[i] for i in (0, 1, 2)] == [("und", 0.0)] * 3
    assert (got[3][0], got[4][0], got[5][1], got[6]) == ("en", "de", 0.0, ("en", 1.0))
    alone = spark.createDataFrame([("THE MAT",)], "t string").select(language.language_column("t", profiles).alias("x")).first()
    assert tuple(alone.x) == got[3]
    none = spark.createDataFrame(texts, "i int, t string").select(language.language_column("t", {}).alias("x"))
    assert {tuple(r.x) for r in none.collect()} == {("und", 0.0)}


def plain_ranks(texts, size):
    """The most frequent n-grams of some texts, counted one by one; equal counts by length, then by character."""
    counts = Counter()
    for text in texts:
        if words := re.findall("[a-zé]+", text.lower()):
            s = f" {' '.join(words)} "
            counts.update(c for c in s if c != " ")
            counts.update(s[i:i + 2] for i in range(len(s) - 1))
            counts.update(s[i:i + 3] for i in range(len(s) - 2) if s[i + 1] != " ")
    return sorted(counts, key=lambda g: (-counts[g], [0] * (3 - len(g)) + list(map(ord, g))))[:size]


def test_distances_match_plain_counting(spark):
    rng = random.Random(3)
    letters = {"aa": "abcdeé", "bb": "cdefgh", "cc": "aceghi"}
    text = lambda lang: "".join(rng.choice(letters[lang] * 3 + " .1\nAC") for _ in range(rng.randint(1, 80)))
    rows = [(i, text(lang), lang) for i, lang in enumerate(sorted(letters) * 30)]
    rows += rows[:9]  # repeated rows count again
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    size = 40
    profiles = language.learn_profiles(docs, size=size)
    ranks = {lang: {g: i for i, g in enumerate(plain_ranks([t for _, t, own in rows if own == lang], size))} for lang in letters}
    for r in docs.select("text", language.language_column("text", profiles, size).alias("x")).collect():
        own = plain_ranks([r.text], size)
        apart = {lang: sum(abs(known[g] - i) if g in known else size for i, g in enumerate(own)) for lang, known in ranks.items()}
        if own:
            best = min(sorted(apart), key=apart.get)
            assert (r.x.lang, r.x.score) == (best, pytest.approx(1 - apart[best] / (size * len(own))))
        else:
            assert tuple(r.x) == ("und", 0.0)
    assert language.learn_profiles(docs.limit(0)) == {}
