"""Cross-entropy difference: against plain counting, and by which documents it prefers."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import domain_score

ORDER, GAP = domain_score.ORDER, domain_score.ORDER - 1


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    plain, wanted = ["stone", "river", "under", "lamp"], ["sonata", "fugue", "violin", "tempo é"]
    found = [(0, None, True), (1, "", None), (2, "x", None), (3, "漢字 🙂", False)]
    for i in range(10, 90):
        music = i % 4 == 0
        found.append((i, " ".join(rng.choice(wanted if music and rng.random() < .8 else plain) for _ in range(rng.randint(5, 60))), music and i < 60))
    return found


def test_losses_match_plain_counting_and_order_does_not_matter(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, wanted boolean")
    results = []
    for shaped in (docs.coalesce(1), docs.repartition(5, "text")):
        counts = domain_score.learn(shaped, F.col("wanted"))
        results.append({r.doc_id: tuple(r.scored) for r in domain_score.score(shaped, counts).collect()})
    assert results[0].keys() == results[1].keys()
    for i, one in results[0].items():
        assert one == pytest.approx(results[1][i], abs=1e-7) if one[0] else results[1][i] == one == (0, None, None, None)

    def counts(texts):
        c = Counter()
        for t in texts:
            padded = "\n" * GAP + t + "\n" * GAP
            for i in range(GAP, len(padded)):
                c.update((padded[i - k:i + 1],) for k in range(ORDER))
        return c

    every = counts([t or "" for _, t, _ in rows])
    wanted = counts([t or "" for _, t, w in rows if w])
    vocabulary = sum(len(g) == 1 for (g,) in every)
    for i, text, _ in rows[::7]:
        for place, c in ((1, wanted), (2, every)):
            total = sum(n for (g,), n in c.items() if len(g) == 1)
            loss, padded = 0.0, "\n" * GAP + (text or "")
            for j in range(GAP, len(padded)):
                p = 1 / vocabulary
                for k in range(ORDER):
                    before = c[(padded[j - k:j],)] if k else total
                    before = max(before, c[(padded[j - k:j + 1],)])
                    p = (c[(padded[j - k:j + 1],)] + 5 * p) / (before + 5)
                loss -= math.log(p)
            if text:
                assert results[0][i][place] == pytest.approx(loss / len(text), rel=1e-9)


def test_unseen_documents_of_the_wanted_kind_score_lower(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, wanted boolean")
    counts = domain_score.learn(docs, F.col("wanted"))
    got = {r.doc_id: r.scored.score for r in domain_score.score(docs.where("doc_id >= 60"), counts).collect()}
    assert max(s for i, s in got.items() if i % 4 == 0) < min(s for i, s in got.items() if i % 4)


def test_empty_corpus(spark):
    docs = spark.createDataFrame([], "text string, wanted boolean")
    counts = domain_score.learn(docs, F.col("wanted"))
    one = domain_score.score(spark.createDataFrame([("abc",)], "text string"), counts).first()
    assert one.scored.score == 0.0 and one.scored.n_chars == 3
    assert domain_score.score(docs, counts).count() == 0


def test_more_characters_than_16_bits_number(spark):
    # Made up for the test: every character from U+10000 on once, then a few again.
    text = "".join(map(chr, range(0x10000, 0x10000 + 70_000))) + "abcabc"
    before, last, at = domain_score._runs(np.frombuffer(text.encode("utf-32-le"), dtype="<u4"))
    spelled = lambda i: [(int(before[i]) >> s & 0x1FFFFF) - 1 for s in (42, 21, 0)] + [int(last[i])]
    assert len(at) == len(text) - 3
    assert all(spelled(at[i]) == [ord(c) for c in text[i:i + 4]] for i in (0, 34_999, 35_000, 35_002, 35_003, 35_004, len(at) - 1))
