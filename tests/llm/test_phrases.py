"""Collocations against counting in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelrank.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, n string"


def _plain(rows, max_words, min_count, percent, top):
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, max_words + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        listed = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= percent * a and inside(p, q) for q, b in found.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            listed.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(listed)[:top], 1):
            result.add((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return result


@pytest.mark.parametrize("percent,top", [(100, 2000), (60, 7)])
def test_equals_plain_counting(spark, percent, top):
    rng = random.Random(3)
    vocabulary = ["a", "b", "New", "york", "été", "É", "x y", "of", "the", "end"]
    rows = [(i, "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "!?"]) for _ in range(rng.randrange(60))),
             rng.choice(["en", "en", "fr", None, "und"]), "clash") for i in range(150)]
    rows += [(1000, None, "en", ""), (1001, "", None, ""), (1002, " . ,", "fr", ""), (1003, "one two three four five six " * 9, "de", "")] + [rows[0]] * 8
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), min_count=6, covered_percent=percent, top=top)
    assert {tuple(r) for r in got.collect()} == _plain(rows, 5, 6, percent, top)


def test_empty_table(spark):
    got = collocations(spark.createDataFrame([], SCHEMA))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and got.count() == 0
