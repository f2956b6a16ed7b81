"""Properties: exact and partition-independent splits and folds, probabilities and ranks per race."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from gridcast.operators.ordinal import global_row_number
from gridcast.plans import scoring_jobs


def _rows(spark, n=5003, winners=251):
    return spark.createDataFrame([(i, 1 if i % (n // winners) == 0 else 0) for i in range(n)], "resultId long, target int")


def test_global_row_number_equals_sorted_order(spark):
    df = spark.createDataFrame([(k, f"v{(i * 7919) % 1000:04d}") for i, k in enumerate(["a", "b", "c"] * 400)], "kind string, value string").distinct()
    got = global_row_number(df, ["value"], group_by=["kind"], out_col="rn", partitions=5).collect()
    for kind in ("a", "b", "c"):
        mine = sorted((r["rn"], r["value"]) for r in got if r["kind"] == kind)
        assert [v for _, v in mine] == sorted(v for _, v in mine)
        assert [n for n, _ in mine] == list(range(1, len(mine) + 1))


def test_probabilities_sum_to_one_and_ranks_have_no_gaps(spark, sf_dir):
    fin = scoring_jobs.finalise_predictions(spark, sf_dir)
    per = fin.groupBy("series", "year", "round").agg(
        F.sum("win_probability").alias("p"), F.count("*").alias("n"), F.max("predicted_rank").alias("top"), F.min("predicted_rank").alias("low")
    ).collect()
    for r in per:
        assert abs(r["p"] - 1.0) < 1e-9
        assert r["top"] == r["n"] and r["low"] == 1


def test_binned_auc_close_to_exact(spark, sf_dir):
    exact = {r["model_source"]: r["roc_auc"] for r in scoring_jobs.win_roc_auc(spark, sf_dir).collect()}
    binned = {r["model_source"]: r["roc_auc"] for r in scoring_jobs.win_roc_auc_binned(spark, sf_dir).collect()}
    assert exact.keys() == binned.keys()
    for k in exact:
        assert abs(exact[k] - binned[k]) <= 0.01
