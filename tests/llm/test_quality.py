"""Counted features against a plain version, and the classifier's accuracy on rows it did not see."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from reelrank.llm import quality

ODD = [None, "", " \n\t ", "one", "a b c d e f g h i j", "x\ny\nx\n \n \nx ", "é€ 漢字\xa0x #*$%&|<>\x1c", "a b c d e " * 9,
       "same words here again now\n" * 3 + "tail", "\n\n", "w " * 40_000, "🙂 b c d e f 🙂 b c d e f 🙂 b"]


def plain(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows: dict[tuple[str, ...], list[int]] = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    seen, duplicates = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            duplicates += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(covered)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    vocabulary = ["ab", "river", "stone", "under", "light", "é", "walking", "house", "tree", "open"]
    rows = [(i, t, None) for i, t in enumerate(ODD)]
    for i in range(100, 500):
        words = [rng.choice(vocabulary) + rng.choice(["", "s", "ly"]) for _ in range(rng.randint(15, 90))]
        good = i % 4 != 0
        rows.append((i, " ".join(words) if good else " ".join(w.upper() + "!!" for w in words), int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int").repartition(3).cache()


def test_measures_and_verdicts(spark, corpus):
    labels = corpus.select("doc_id", F.col("label").alias("quality"))
    model = quality.train(corpus.where("doc_id % 2 = 0 or doc_id % 4 = 1"), labels)
    rows = corpus.select("*", quality.verdict_column("text", model).alias("n_words")).collect()
    for r in rows:
        v = r["n_words"]
        assert tuple(v)[:5] == plain(r["text"]), (r["text"] or "")[:40]
        assert v["base_failed"] == (v["n_words"] < 10 or 100 * v["n_repeat_words"] > 20 * v["n_words"])
        assert not (v["kept"] and v["base_failed"]) and 0 <= v["probability"] <= 1
    unseen = [r for r in rows if r["label"] is not None and r["doc_id"] % 4 == 3]
    assert all(r["n_words"]["probability"] >= 0.5 for r in unseen)
    bad = [r for r in rows if r["label"] == 0]
    assert sum(r["n_words"]["probability"] < 0.5 for r in bad) >= 0.95 * len(bad)


def test_without_usable_labels_the_base_rules_decide(spark, corpus):
    empty = spark.createDataFrame([], "doc_id long, quality int")
    one_kind = spark.createDataFrame([(100, 1), (101, 1), (None, 0), (102, None)], "doc_id long, quality int")
    for labels in (empty, one_kind):
        model = quality.train(corpus, labels)
        rows = corpus.select(quality.verdict_column("text", model).alias("v")).select("v.*").collect()
        assert all(r["kept"] != r["base_failed"] for r in rows)
    assert spark.createDataFrame([], "text string").select(quality.verdict_column("text", model)).count() == 0
