"""Operators checked on small hand-built rows against hand computation or brute force."""

from __future__ import annotations

import math
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.functions import text
from reelrank.functions.hashing import md5_bucket
from reelrank.operators import cleaning, stats
from reelrank.operators.bounded_topk import bounded_top_k_dot
from reelrank.operators.splits import hash_split, latest_holdout
from reelrank.operators.topk import global_row_number, top_k
from reelrank.sources.landing import parse_lines

# Hand-computed fixture: a NULL rating, a tie on count (20 and 30), an
# uncatalogued item (99) and an unrated item (50).
TINY_RATINGS = [(1, 10, 5.0), (1, 20, 3.0), (1, 30, 4.0), (2, 10, 4.0), (2, 20, 2.0), (3, 10, 3.0),
                (3, 30, 5.0), (3, 99, 1.0), (4, 10, 4.0), (4, 20, None), (4, 40, 5.0)]
TINY_ITEMS = [(10, "Amber", "a|b"), (20, "Birch", "b"), (30, "Cedar", "a|c"), (40, "Dune", "c"), (50, "Elm", "a|b")]


@pytest.fixture(scope="module")
def tiny(spark):
    ratings = spark.createDataFrame(TINY_RATINGS, "user_id bigint, movie_id bigint, rating double")
    items = spark.createDataFrame(TINY_ITEMS, "movie_id bigint, title string, genres string")
    return ratings, items


def test_item_stats_skip_null_ratings(tiny):
    ratings, _ = tiny
    got = {r.movie_id: (r.n_ratings, r.avg_rating) for r in stats.movie_stats(ratings).collect()}
    assert got == {10: (4, 4.0), 20: (2, 2.5), 30: (2, 4.5), 40: (1, 5.0), 99: (1, 1.0)}


def test_popularity_order_and_support(tiny):
    ratings, items = tiny
    named = stats.movie_stats(ratings).join(items, "movie_id")
    assert sorted(r.movie_id for r in named.collect()) == [10, 20, 30, 40]
    most = top_k(named.where(F.col("n_ratings") >= 2), [F.col("n_ratings").desc(), F.col("movie_id")], 20)
    assert [r.movie_id for r in most.orderBy("position").collect()] == [10, 20, 30]
    most3 = top_k(named.where(F.col("n_ratings") >= 3), [F.col("n_ratings").desc(), F.col("movie_id")], 20)
    assert [r.movie_id for r in most3.collect()] == [10]
    best = top_k(named.where(F.col("n_ratings") >= 2),
                 [F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id")], 20)
    assert [r.movie_id for r in best.orderBy("position").collect()] == [30, 10, 20]


def test_global_mean_and_weighted_rating(tiny):
    ratings, _ = tiny
    mu = stats.mean_rating(ratings)
    assert ratings.select(mu.alias("m")).first().m == pytest.approx(3.6)
    w = stats.movie_stats(ratings).select(
        "movie_id", stats.weighted_score(F.col("n_ratings"), F.col("avg_rating"), 2, mu).alias("s"))
    got = {r.movie_id: r.s for r in w.collect()}
    expected = {10: 3.866667, 20: 3.05, 30: 4.05, 40: 4.066667, 99: 2.733333}
    assert got == pytest.approx(expected, abs=1e-6)


def test_current_ratings_keep_latest_and_collapse_copies(spark):
    rows = [
        (1, 5, 3.0, "2020-01-01 00:00:00", "2020-01-01 00:00:01"),
        (1, 5, 3.0, "2020-01-01 00:00:00", "2020-01-01 00:00:01"),
        (1, 5, 4.0, "2020-02-01 00:00:00", "2020-02-01 00:00:01"),
        (1, 5, 4.5, "2020-02-01 00:00:00", "2020-02-01 00:00:01"),
        (1, 6, float("nan"), "2020-02-01 00:00:00", "2020-02-01 00:00:01"),
        (1, 7, 4.25, "2020-02-01 00:00:00", "2020-02-01 00:00:01"),
        (1, None, 4.0, "2020-02-01 00:00:00", "2020-02-01 00:00:01"),
        (2, 5, 5.5, "2020-02-01 00:00:00", "2020-02-01 00:00:01"),
        (2, 5, 2.0, None, "2020-02-01 00:00:01"),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, rated_at string, ingested_at string")
    df = df.select("user_id", "movie_id", "rating", F.col("rated_at").cast("timestamp"),
                   F.col("ingested_at").cast("timestamp"))
    current = {(r.user_id, r.movie_id): r.rating for r in cleaning.current_ratings(df).collect()}
    assert current == {(1, 5): 4.5}
    reasons = sorted(r.reason for r in cleaning.quarantine(df).collect())
    assert reasons == ["nan_rating", "null_movie", "null_time", "off_grid", "out_of_range"]


def test_catalogue_reduction(spark):
    rows = [(1, " Alpha, The (1999) ", "Drama | drama|COMEDY||", "2020-01-01"),
            (1, "alpha, the (1999)", "drama", "2019-01-01"),
            (2, "Beta (1990-1995)", None, "2020-01-01"),
            (3, "Gamma", "", "2020-01-01")]
    df = spark.createDataFrame(rows, "movie_id bigint, title string, genres string, updated_at string").withColumn(
        "updated_at", F.col("updated_at").cast("timestamp"))
    got = {r.movie_id: (r.title, r.release_year, r.genres) for r in cleaning.catalogue(df).collect()}
    assert got == {1: ("Alpha, The (1999)", 1999, ["drama", "comedy"]), 2: ("Beta (1990-1995)", None, []),
                   3: ("Gamma", None, [])}


def test_hash_split_is_independent_of_partitioning(spark):
    df = spark.range(0, 2000).select((F.col("id") % 97).alias("user_id"), F.col("id").alias("movie_id"))
    a = {(r.user_id, r.movie_id): r.split for r in hash_split(df).collect()}
    b = {(r.user_id, r.movie_id): r.split for r in hash_split(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    counts = {s: list(a.values()).count(s) for s in ("train", "validation", "test")}
    assert 0.5 < counts["train"] / 2000 < 0.7
    # MD5 of "42:1:2" starts with the digits checked here by hand.
    import hashlib
    want = int(hashlib.md5(b"42:1:2").hexdigest()[:8], 16) % 100
    got = spark.createDataFrame([(1, 2)], "user_id bigint, movie_id bigint").select(
        md5_bucket(42, "user_id", "movie_id").alias("b")).first().b
    assert got == want


def test_latest_holdout_marks_one_test_row_per_member(spark):
    rows = [(1, 10, "2020-01-01"), (1, 11, "2020-01-02"), (1, 12, "2020-01-02"), (2, 10, "2020-01-01")]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rated_at string").withColumn(
        "rated_at", F.col("rated_at").cast("timestamp"))
    got = {(r.user_id, r.movie_id): r.split for r in latest_holdout(df).collect()}
    assert got == {(1, 10): "train", (1, 11): "train", (1, 12): "test", (2, 10): "train"}


def test_global_row_number_is_exact(spark):
    df = spark.range(0, 50_000, 1, 6).select(((F.col("id") * 7919) % 50_000).alias("x")).distinct()
    got = {r.x: r.n for r in global_row_number(df, [F.col("x").desc()], "n").collect()}
    assert got == {x: 50_000 - x for x in range(50_000)}


def _brute_pairs(entries, min_common):
    by = {}
    for e, c, v in entries:
        by.setdefault(e, {})[c] = v
    out = {}
    ents = sorted(by)
    for i, a in enumerate(ents):
        for b in ents[i + 1:]:
            common = set(by[a]) & set(by[b])
            if len(common) >= min_common:
                out[(a, b)] = (len(common), sum(by[a][c] * by[b][c] for c in common),
                               sum(by[a][c] ** 2 for c in common), sum(by[b][c] ** 2 for c in common))
    return out


@pytest.mark.parametrize("query_block,batch", [(7, 10), (4096, 10_000)])
def test_search_with_a_bound_equals_scoring_everything(spark, query_block, batch):
    rng = np.random.default_rng(3)
    q = np.abs(rng.normal(size=(40, 3)))
    c = np.abs(rng.normal(size=(900, 3))) * rng.exponential(size=(900, 1))
    c[5:9] = c[np.linalg.norm(c, axis=1).argmax()]  # ties among the longest vectors, settled by the smaller id
    q[0] = 0  # every candidate ties
    excl = {(i, j) for i in range(40) for j in range(900) if (i * 7 + j) % 5 == 0} | {(1, j) for j in range(898)}
    big = 2**58  # ids beyond 2^53 must survive the trip through Arrow exactly
    frame = lambda m: spark.createDataFrame([(big + i, v.tolist()) for i, v in enumerate(m)] + [(big + 5000, None)], "id bigint, vec array<double>")
    seen = spark.createDataFrame([(big + i, big + j) for i, j in sorted(excl)] + [(None, big), (big, None)], "id bigint, other bigint")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch)
    try:
        rows = bounded_top_k_dot(frame(q), frame(c), 4, seen, query_block=query_block).collect()
    finally:
        spark.conf.set(setting, before)
    got, scored = {}, {}
    for r in sorted(rows, key=lambda r: r.position):
        got.setdefault(r.qid - big, []).append(r.cid - big)
        scored[r.qid - big] = r.n_scored
    for i in range(40):
        scores = [(-round(float(q[i] @ c[j]), 9), j) for j in range(900) if (i, j) not in excl]
        assert got[i] == [j for _, j in sorted(scores)[:4]], i
    assert scored[0] == scored[1] == 900
    assert sum(scored.values()) < 40 * 900 / 2


def test_search_with_a_bound_on_empty_tables(spark):
    empty = spark.createDataFrame([], "id bigint, vec array<double>")
    one = spark.createDataFrame([(1, [1.0])], "id bigint, vec array<double>")
    for queries, candidates in ((empty, one), (one, empty), (empty, empty)):
        assert bounded_top_k_dot(queries, candidates, 3).collect() == []


def test_landing_lines_are_parsed_by_position(spark):
    # Made-up landing lines covering each dirty form.
    lines = ["﻿userId,movieId,rating,timestamp\r", "1,10,4.5,1700000000\r", ' 2 , "20" ,3.0,1700000001',
             "3;30;3.0;1700000002", "4,40", "5,50,4.0,1700000003,web", "6,m6,4.0,1700000004",
             "7,70,,1700000005", "", "8,80,2.5,1700000000000", "9,90,1e3,1700000006"]
    df = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.user_id, r.movie_id, r.rating, r.malformed) for r in parse_lines(df).collect()}
    assert got == {2: (1, 10, 4.5, False), 3: (2, 20, 3.0, False), 4: (None, None, None, True),
                   5: (4, 40, None, True), 6: (5, 50, 4.0, True), 7: (6, None, 4.0, True),
                   8: (7, 70, None, True), 10: (8, 80, 2.5, True), 11: (9, 90, None, True)}


def test_text_keys_use_nfkc(spark):
    # Made-up tags in several spellings of the same words.
    raw = ["Dark  Comedy", " dark comedy ", "ＤＡＲＫ comedy", "café", "café", None]
    df = spark.createDataFrame([(s,) for s in raw], "t string")
    got = [r.k for r in df.select(text.normalize_key("t").alias("k")).collect()]
    want = [None if s is None else " ".join(unicodedata.normalize("NFKC", s).lower().split()) for s in raw]
    assert got == want
    assert len(set(got[:3])) == 1 and got[3] == got[4]


def test_failed_load_check_fails_the_run_after_writing_the_report(spark, sf0001):
    from reelrank.plans.ingest import load_quality_report
    from reelrank.storage import read_saved
    with pytest.raises(RuntimeError, match="title_once"):
        load_quality_report(spark, sf0001, title="A title no movie has (1900)")
    written = {r.check_name: r.passed for r in read_saved(spark, "load_quality_report").collect()}
    assert written["title_once"] is False and written["ratings_reconciled"] is True


def _nfkc_key(s):
    return " ".join(unicodedata.normalize("NFKC", s).lower().split()) if s is not None else None
