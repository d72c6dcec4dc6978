"""Common lines against a plain count, and the state after inserts and deletions."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm import line_dedup

BLANKS = " \t\n\v\f\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain(texts, min_docs):
    keys = [[lower(line.strip(BLANKS)) for line in (t or "").split("\n")] for t in texts]
    n = Counter(k for own in keys for k in set(own) if k)
    return [("\n".join(line for line, k in zip((t or "").split("\n"), own) if n[k] < min_docs), len(own), sum(n[k] >= min_docs for k in own))
            for t, own in zip(texts, keys)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    lines = [f"Line number {i} É" for i in range(40)] + ["", "  ", "\t", "\xa0", "menu"]
    found = [None, "", "\n", "one", " MENU\r\nmenu ", "menu"]
    for _ in range(120):
        found.append("\n".join(rng.choice(lines).upper() if rng.random() < .3 else rng.choice(lines) + rng.choice(["", " ", str(rng.random())])
                               for _ in range(rng.randint(1, 8))))
    return found + found[10:20]


@pytest.mark.parametrize("full", [False, True])
def test_cleaned_texts_match_plain_counting(spark, texts, monkeypatch, full):
    if full:
        monkeypatch.setattr(line_dedup, "MAX_BUCKETS", 1)
        monkeypatch.setattr(line_dedup, "SHARDS", 2)
    docs = spark.createDataFrame([(i if i % 9 else None, t, "a", i) for i, t in enumerate(texts)], "doc_id long, text string, line string, row int").repartition(4)
    counts = line_dedup.line_counts(docs)
    filters = line_dedup.build_filters(counts, 10)
    if full:
        assert all(r.is_full for r in filters.collect())
    got = line_dedup.without_common_lines(docs, counts, filters, 10)
    assert got.columns == [*docs.columns, "cleaned"]
    assert [tuple(r.cleaned) for r in sorted(got.collect(), key=lambda r: r.row)] == plain(texts, 10)


def test_deleting_what_was_inserted_restores_the_state(spark, texts):
    def state(counts, filters):
        held = {r.shard: line_dedup.CuckooFilter(r.buckets, bytes(r.marks), r.is_full) for r in filters.collect()}
        return {bytes(r.line): r.n_docs for r in counts.collect()}, held

    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    first, second = docs.limit(70), docs.exceptAll(docs.limit(70))
    before = line_dedup.line_counts(first).cache()
    filters = line_dedup.build_filters(before, 5).cache()
    after = line_dedup.changed_counts(before, inserted=second).cache()
    grown = line_dedup.changed_filters(filters, before, after, 5).cache()
    counts, held = state(after, grown)
    assert counts == {bytes(r.line): r.n_docs for r in line_dedup.line_counts(docs).collect()}
    for line, n in counts.items():
        key = np.frombuffer(line, dtype="<u8").reshape(1, 2)
        shard = held.get(int(key[0, 0]) % line_dedup.SHARDS)
        assert n < 5 or shard.contains(key)[0]
    back = line_dedup.changed_counts(after, deleted=second).cache()
    shrunk = line_dedup.changed_filters(grown, after, back, 5)
    old, new = state(before, filters), state(back, shrunk)
    assert old[0] == new[0]
    assert sum(int((f.table > 0).sum()) for f in new[1].values()) == sum(n >= 5 for n in old[0].values())


def test_filters_that_were_outgrown_are_built_anew(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARDS", 2)
    counts = lambda n: spark.range(n).select(F.unhex(F.md5(F.col("id").cast("string"))).alias("line"), F.lit(3).cast("long").alias("n_docs"))
    state = lambda filters: {r.shard: (r.buckets, r.is_full) for r in filters.collect()}
    small = line_dedup.build_filters(counts(20), 2).cache()
    grown = line_dedup.changed_filters(small, counts(20), counts(5000), 2).cache()
    assert not any(full for _, full in state(grown).values())
    assert state(grown) == state(line_dedup.build_filters(counts(5000), 2))
    monkeypatch.setattr(line_dedup, "MAX_BUCKETS", 64)
    full = line_dedup.changed_filters(small, counts(20), counts(5000), 2).cache()
    assert all(is_full for _, is_full in state(full).values())
    assert not any(is_full for _, is_full in state(line_dedup.changed_filters(full, counts(5000), counts(20), 2)).values())
    assert state(line_dedup.changed_filters(full, counts(5000), counts(0), 2)) == {}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    counts = line_dedup.line_counts(docs)
    assert line_dedup.without_common_lines(docs, counts, line_dedup.build_filters(counts, 10), 10).count() == 0
