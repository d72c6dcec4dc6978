"""Benchmark passages against a brute-force search for every window."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from reelrank.llm import decontaminate


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, items, window=10):
    doc, hit, found = plain_words(text), set(), set()
    for name, item in items:
        ws = plain_words(item)
        for i in range(max(1, len(ws) - window + 1) if ws else 0):
            w = ws[i:i + window]
            for p in range(len(doc) - len(w) + 1):
                if doc[p:p + len(w)] == w:
                    hit.update(range(p, p + len(w)))
                    found.add("" if name is None else str(name))
    return len(doc), len(hit), sorted(found)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(2)
    vocabulary = ["Ab", "cd", "é", "x1", "stone", "river", "of", "the"]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(rng.randint(10, 40))) for i in range(12)]
    items += [(20, None), (21, "--"), (22, "rare pair"), (None, "nameless item here"), (2, items[2][1]), (23, "a " * 30), (24, items[3][1] + " " + items[4][1])]
    docs = [(0, None), (1, ""), (2, "the RARE, pair! rare pair"), (3, "nameless item\nhere"), (4, "a " * 300), (5, "a " * 9), (6, items[1][1])]
    for i in range(10, 60):
        parts = [say(rng.randint(0, 60))]
        if i % 2:
            source = rng.choice(items[:12])[1].split()
            start = rng.randint(0, len(source) - 10)
            parts += [", ".join(source[start:start + rng.randint(8, 40)]).upper(), say(20)]
        docs.append((i, " ".join(parts)))
    return docs, items


@pytest.mark.parametrize("block_bytes,shard_words", [(1 << 22, 1 << 20), (300, 100)])
def test_hits_and_items_match_brute_force(spark, tables, monkeypatch, block_bytes, shard_words):
    monkeypatch.setattr(decontaminate, "SHARD_WORDS", shard_words)
    docs, items = tables
    bench = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame([(i, t, "z") for i, t in docs], "doc_id long, text string, item_ids string")
    found = decontaminate.with_shared_passages(frame, bench, "c", block_bytes=block_bytes)
    assert found.columns == [*frame.columns, "c"]
    got = found.collect()
    assert len(got) == len(docs)
    texts = dict(docs)
    for r in got:
        assert (r.c.n_words, r.c.n_hit, r.c.item_ids) == plain(texts[r.doc_id], items), r.doc_id
        doc = plain_words(texts[r.doc_id])
        for p in r.c.passages:
            versions = [plain_words(t) for n, t in items if ("" if n is None else str(n)) == p.item_id]
            assert doc[p.doc_start:p.doc_start + p.n_words] in [v[p.item_start:p.item_start + p.n_words] for v in versions]
    whole = next(r.c for r in got if r.doc_id == 6)
    assert any(p.item_id == "1" and p.doc_start == p.item_start == 0 and p.n_words == whole.n_words for p in whole.passages)
    kept = decontaminate.remove_contaminated(frame, bench, block_bytes=block_bytes)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, t in docs if not plain(t, items)[1])


def test_longest_passage_begins_inside_a_shorter_one():
    w = [b"w%d" % i for i in range(1, 14)]
    index = decontaminate.BenchmarkIndex([("a", w[:11] + [b"x"] + w[1:])], 10)
    numbers = np.array([index.numbers[x] for x in w])
    window, place = index.occurrences(numbers)
    assert list(index.passages(numbers, sorted(zip(place.tolist(), window.tolist())))) == [(0, 0, 0, 11), (0, 12, 1, 12)]


def test_empty_tables(spark, tables):
    bench = spark.createDataFrame([], "item_id long, text string")
    frame = spark.createDataFrame(tables[0], "doc_id long, text string")
    assert decontaminate.remove_contaminated(frame, bench).count() == len(tables[0])
    assert decontaminate.remove_contaminated(frame.limit(0), spark.createDataFrame(tables[1], "item_id long, text string")).count() == 0
