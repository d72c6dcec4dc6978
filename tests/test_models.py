"""Model jobs: laws that hold whatever the random start (MLlib ALS and k-means have no SQL twin)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from reelrank.plans import behaviour
from reelrank.plans.inputs import Inputs


def _check_lists(rows, seen, k):
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    for user, recs in by_user.items():
        recs.sort(key=lambda r: r.position)
        assert [r.position for r in recs] == list(range(1, len(recs) + 1))
        assert len(recs) <= k
        movies = [r.movie_id for r in recs]
        assert len(set(movies)) == len(movies)
        assert not set(movies) & seen.get(user, set())
        scores = [r.score for r in recs]
        assert all(a >= b for a, b in zip(scores, scores[1:]))
    return by_user


def test_implicit_lists_skip_observed_movies(spark, sf0001):
    recs = behaviour.implicit_als_recommendations(spark, sf0001).collect()
    pairs = {}
    for r in behaviour.implicit_interaction_strength(spark, sf0001).collect():
        pairs.setdefault(r.user_id, set()).add(r.movie_id)
    _check_lists(recs, pairs, 10)
    assert {r.user_id for r in recs} <= set(pairs)


def test_approximate_sketches_stay_within_bounds(spark, data_root):
    import os
    d = os.path.join(data_root, "sf0.01")
    inp = Inputs(spark, d)
    exact = {r.movie_id: r.n for r in inp.raw_events.where((F.col("event_type") == "play") & F.col("movie_id").isNotNull())
             .groupBy("movie_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.movie_id: r.est_viewers for r in behaviour.approx_distinct_viewers(spark, d).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] + 2 and est[m] >= 1 for m in exact)
    rated = inp.current.join(inp.catalogue.select("movie_id", F.explode("genres").alias("genre")), "movie_id")
    values = {}
    for r in rated.select("genre", "rating").collect():
        values.setdefault(r.genre, []).append(r.rating)
    for r in behaviour.approx_rating_quantiles(spark, d).collect():
        v = sorted(values[r.genre])
        n = len(v)
        assert r.n_ratings == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = int(np.ceil(q * n))
            lo, hi = v.index(got) + 1, n - v[::-1].index(got)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_streamed_list_refresh_obeys_list_laws(spark, sf0001):
    from reelrank.streaming.recommendations import stream_recommendation_refresh
    inp = Inputs(spark, sf0001)
    seen = {}
    for r in inp.current.select("user_id", "movie_id").collect():
        seen.setdefault(r.user_id, set()).add(r.movie_id)
    rows = stream_recommendation_refresh(spark, sf0001).collect()
    by_user = _check_lists(rows, seen, 10)
    assert set(by_user) == set(seen)
