"""Rating history, next movies, varied lists, and streams that stop and go on between micro-batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from duckdb_specs import assert_same
from reelrank.operators.cleaning import current_ratings
from reelrank.plans import history, next_movie
from reelrank.plans.inputs import Inputs
from reelrank.streaming import pings, recommendations

CASES = [
    (history.rating_history, history.RATING_HISTORY_SQL),
    (next_movie.recommend_next_movie, next_movie.RECOMMEND_NEXT_MOVIE_SQL),
    (pings.watch_sessions_incremental, pings.WATCH_SESSIONS_INCREMENTAL_SQL),
    (recommendations.lists_since_last_fit, recommendations.LISTS_SINCE_LAST_FIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_specification(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_history_gives_the_ratings_of_any_past_moment(spark, sf0001):
    ratings, moment = Inputs(spark, sf0001).ratings, "2025-11-05T12:00:00Z"
    past = history.ratings_as_of(history.rating_versions(ratings), moment)
    expected = current_ratings(ratings.where(F.col("ingested_at") < F.lit(moment).cast("timestamp")))
    assert past.exceptAll(expected.select(past.columns)).count() == 0 and past.count() == expected.count() > 0
