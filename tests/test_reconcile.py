"""Differences between landed and historical results, the extended history, and measures of trust. Rows are made up for the tests."""

from __future__ import annotations

import os
import shutil

import pytest

from gridcast.operators.drift import value_drift
from gridcast.operators.reconcile import differences
from gridcast.plans import reconcile_jobs, training_jobs

SIDE = "series string, season int, round int, driverRef string, points double, position int"


def test_entrants_of_one_side_and_changed_entrants_are_listed(spark):
    history = [("a", 2020, 1, "x", 5.0, 1), ("a", 2020, 1, "y", None, None), ("a", 2020, 1, "z", 3.0, 2), ("a", 2020, 1, None, 1.0, 4)]
    landed = [("a", 2020, 1, "x", 5.0005, 1), ("a", 2020, 1, "y", 0.0, None), ("a", 2020, 1, None, 1.0, 5), ("a", 2020, 1, "new", 0.0, None)]
    found = differences(spark.createDataFrame(history, SIDE), spark.createDataFrame(landed, SIDE)).collect()
    assert {tuple(r)[3:] for r in found} == {
        ("z", "history_only", 1, 0, 3.0, None, 2, None),
        (None, "differs", 1, 1, 1.0, 1.0, 4, 5),
        ("new", "landed_only", 0, 1, None, 0.0, None, None),
    }


def test_drift_of_equal_apart_and_empty_sides(spark):
    a = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0)], "same double, apart double")
    b = spark.createDataFrame([(1.0, 7.0), (2.0, 8.0)] * 3, "same double, apart double")
    found = {r["feature"]: tuple(r)[1:] for r in value_drift(a, b, ["same", "apart"]).collect()}
    assert found == {"same": (2, 6, 1.5, 1.5, 0.0), "apart": (2, 6, 1.5, 7.5, 1.0)}
    empty = value_drift(a, b.limit(0), ["same"]).first()
    assert tuple(empty) == ("same", 2, 0, 1.5, None, None)


@pytest.fixture(scope="module")
def extended(spark, sf_dir, tmp_path_factory) -> tuple[str, str]:
    """A history that lacks one race in ten, and the same history extended by landed results."""
    cut, out = (str(tmp_path_factory.mktemp(name)) for name in ("cut", "extended"))
    for name in [*reconcile_jobs.HISTORY_TABLES, "api_payloads"]:
        shutil.copy(os.path.join(sf_dir, f"{name}.parquet"), cut)
    results = spark.read.parquet(os.path.join(sf_dir, "race_results.parquet"))
    results.where("raceId % 10 <> 0").write.parquet(os.path.join(cut, "race_results.parquet"))
    reconcile_jobs.write_extended_history(spark, cut, out)
    shutil.copy(os.path.join(sf_dir, "api_payloads.parquet"), out)
    return cut, out


def test_training_reads_the_extended_history_and_extending_again_adds_nothing(spark, extended):
    cut, out = extended
    per_source = {r["source"]: r["count"] for r in reconcile_jobs.extend_training_history(spark, cut).groupBy("source").count().collect()}
    assert per_source["landed"] > 0
    assert reconcile_jobs.extend_training_history(spark, out).where("source = 'landed'").isEmpty()
    gained = training_jobs.training_features(spark, out).count() - training_jobs.training_features(spark, cut).count()
    assert gained == per_source["landed"]


def test_landed_results_of_unknown_races_are_listed(spark, extended, tmp_path):
    cut, _ = extended
    folder = shutil.copytree(cut, tmp_path / "fewer", ignore=shutil.ignore_patterns("races.parquet"))
    races = spark.read.parquet(os.path.join(cut, "races.parquet"))
    races.where("raceId % 10 <> 0").write.parquet(str(folder / "races.parquet"))
    left_out = reconcile_jobs.unplaced_landed_results(spark, str(folder))
    assert left_out.where("raceId is null").count() > 0
