"""Stored tables and model runs: retrains, several inputs, lost rows, landing files merged twice, CSV exports."""

from __future__ import annotations

import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from duckdb_specs import assert_same
from reelrank.plans import activity, ingest, landing
from reelrank.plans.inputs import Inputs
from reelrank.session import is_machine_local, output_root
from reelrank.storage import read_saved, save_table


@pytest.fixture
def changing(spark, sf0001, tmp_path):
    """A data folder whose ratings a test may replace."""
    for name in ("movies", "members", "raw_rating_lines"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    spark.read.parquet(os.path.join(sf0001, "ratings.parquet")).write.parquet(str(tmp_path / "ratings.parquet"))
    return str(tmp_path)


def test_analyses_read_ratings_cleaned_once_until_the_files_change(spark, sf0001, changing):
    stats = activity.user_activity_stats(spark, changing)
    read = stats.inputFiles()
    assert read and not [f for f in read if "/ratings.parquet" in f]
    assert activity.user_activity_stats(spark, changing).inputFiles() == read
    gone = stats.agg(F.min("user_id")).first()[0]
    ratings = spark.read.parquet(os.path.join(sf0001, "ratings.parquet")).where(F.col("user_id") != gone)
    ratings.write.mode("overwrite").parquet(f"{changing}/ratings.parquet")
    assert {r.user_id for r in stats.collect()} - {r.user_id for r in activity.user_activity_stats(spark, changing).collect()} == {gone}


def test_later_versions_leave_earlier_ones_readable(spark):
    first = save_table(spark.range(3), "versions")
    second = save_table(spark.range(5), "versions")
    assert (first.count(), second.count(), read_saved(spark, "versions").count()) == (3, 5, 5)
    assert read_saved(spark, "never_written") is None


def test_a_lost_rating_fails_the_load_check(spark, sf0001):
    current = Inputs(spark, sf0001).current
    lost = current.join(current.limit(1), ["user_id", "movie_id"], "left_anti")
    passed = lambda **options: {r.check_name: r.passed for r in ingest.quality_report(spark, sf0001, **options).collect()}
    assert passed(current=current)["ratings_reconciled"] and not passed(current=lost)["ratings_reconciled"]
    n = Inputs(spark, sf0001).ratings.count()
    assert passed(expected_ratings=n)["ratings_total"] and not passed(expected_ratings=n + 1)["ratings_total"]


def test_landing_files_are_merged_once(spark, sf0001, changing):
    lines = spark.read.parquet(os.path.join(sf0001, "raw_rating_lines.parquet"))
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    os.unlink(f"{changing}/raw_rating_lines.parquet")
    for known in (names[:1], names, names):
        lines.where(F.col("file_name").isin(known)).write.mode("overwrite").parquet(f"{changing}/raw_rating_lines.parquet")
        merged = sorted(map(tuple, landing.merge_rating_updates(spark, changing).collect()))
        of_folder = landing.ledger_of(spark, changing)
        assert sorted(r.file_name for r in of_folder.collect()) == known
    assert_same(spark.createDataFrame(merged, "user_id long, movie_id long, rating double, rated_at timestamp, source string"),
                sf0001, landing.MERGE_RATING_UPDATES_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_retention_matches_its_specification(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(activity.member_retention_cohorts(spark, data_dir), data_dir, activity.MEMBER_RETENTION_COHORTS_SQL)


def test_a_cluster_needs_a_shared_output_folder():
    default = f"file:{os.getcwd()}/spark-warehouse"
    assert is_machine_local("yarn", default) and not is_machine_local("local[4]", default)
    assert not is_machine_local("yarn", "hdfs://store/warehouse")


@pytest.mark.parametrize("master", ["local[4]", "yarn"])
def test_tables_go_to_the_checkpoint_folder_when_no_warehouse_is_set(master):
    settings = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"}
    context = SimpleNamespace(master=master, getConf=lambda: settings, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=settings, sparkContext=context)
    if master == "yarn":
        with pytest.raises(ValueError, match="all executors share"):
            output_root(session)
    context.getCheckpointDir = lambda: "hdfs://store/checkpoints/id-of-the-session"
    assert output_root(session) == "hdfs://store/checkpoints/reelrank"
    settings["spark.checkpoint.dir"] = "hdfs://store/other/"
    assert output_root(session) == "hdfs://store/other/reelrank"
    settings["spark.sql.warehouse.dir"] = "hdfs://store/warehouse"
    assert output_root(session) == "hdfs://store/warehouse/reelrank"
