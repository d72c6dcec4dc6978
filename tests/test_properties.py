"""Property tests: results do not depend on row order or partitioning, and keep their laws."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelrank.operators.cleaning import current_ratings
from reelrank.operators.splits import hash_split, latest_holdout

HALF_STARS = [0.5 * i for i in range(1, 11)]
rows_strategy = st.lists(
    st.tuples(st.integers(1, 6), st.integers(1, 8), st.sampled_from(HALF_STARS + [7.0, float("nan")]),
              st.integers(0, 5), st.integers(0, 3)),
    min_size=1, max_size=40)

BASE = datetime(2020, 1, 1)


def _frame(spark, rows, partitions):
    data = [(u, m, r, BASE + timedelta(days=d), BASE + timedelta(days=d, hours=h)) for u, m, r, d, h in rows]
    df = spark.createDataFrame(data, "user_id bigint, movie_id bigint, rating double, rated_at timestamp, "
                                     "ingested_at timestamp")
    return df.repartition(partitions)


@settings(max_examples=6, deadline=None)
@given(rows=rows_strategy, parts=st.integers(1, 4))
def test_current_ratings_ignore_order_and_copies(spark, rows, parts):
    a = sorted(tuple(r) for r in current_ratings(_frame(spark, rows, parts)).collect())
    b = sorted(tuple(r) for r in current_ratings(_frame(spark, list(reversed(rows)) * 2, parts + 1)).collect())
    assert a == b
    assert len({(r[0], r[1]) for r in a}) == len(a)


@settings(max_examples=6, deadline=None)
@given(rows=rows_strategy, parts=st.integers(1, 4))
def test_splits_are_complete_disjoint_and_stable(spark, rows, parts):
    current = current_ratings(_frame(spark, rows, parts))
    split = {(r.user_id, r.movie_id): r.split for r in hash_split(current).collect()}
    again = {(r.user_id, r.movie_id): r.split for r in hash_split(current.repartition(parts + 2)).collect()}
    assert split == again
    assert set(split.values()) <= {"train", "validation", "test"}
    assert len(split) == current.count()
    holdout = latest_holdout(current).collect()
    tests = [r.user_id for r in holdout if r.split == "test"]
    assert len(tests) == len(set(tests))
    counts = {}
    for r in holdout:
        counts[r.user_id] = counts.get(r.user_id, 0) + 1
    assert set(tests) == {u for u, n in counts.items() if n >= 2}
