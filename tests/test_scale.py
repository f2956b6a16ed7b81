"""Results over many rows, partitions and extra columns, where range bounds are sampled and not exact."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast.functions.expressions import is_finite_number_text, lenient_number
from gridcast.operators import history
from gridcast.operators.encoding import extend_vocabulary
from gridcast.operators.ordinal import global_row_number, running_totals
from gridcast.plans import history_jobs, reconcile_jobs, training_jobs
from gridcast.sources.tables import read_table


def _wide(spark, n: int):
    return spark.range(n, numPartitions=8).withColumns(
        {"score": F.rand(3), "payload": F.concat(F.lit("row "), F.sha2(F.col("id").cast("string"), 256)), "one": F.lit(1)}
    )


def test_row_numbers_have_no_gaps(spark):
    numbered = global_row_number(_wide(spark, 150_000), ["score", "id"], partitions=8).select("id", "score", "row_number").toPandas()
    in_order = numbered.sort_values(["score", "id"])
    assert (in_order.row_number.to_numpy() == np.arange(1, 150_001)).all()


def test_running_totals_count_every_row(spark):
    sums = running_totals(_wide(spark, 120_000), ["score", "id"], ["one"], partitions=8).select("score", "id", "cum_one").toPandas()
    assert (sums.sort_values(["score", "id"]).cum_one.to_numpy() == np.arange(1, 120_001)).all()


def test_resorted_vocabulary_has_distinct_codes(spark):
    refs = spark.range(110_000).select(F.lit("driver").alias("kind"), F.sha2(F.col("id").cast("string"), 256).alias("value"))
    old = refs.limit(10).withColumn("code", F.monotonically_increasing_id().cast("int"))
    found = extend_vocabulary(old, refs, unseen="resort").select("value", "code").toPandas().sort_values("value")
    assert (found.code.to_numpy() == np.arange(110_000)).all()


def test_numbers_between_any_white_space(spark):
    rows = spark.createDataFrame([("\t5\r\n",), ("1e999",), (" 7 ",), ("x",), (None,)], "t string")
    found = rows.select(lenient_number("t"), is_finite_number_text("t")).collect()
    assert [tuple(r) for r in found] == [(5.0, True), (0.0, False), (7.0, True), (0.0, False), (0.0, False)]


@pytest.mark.parametrize(
    "job",
    [
        history_jobs.star_join,
        history_jobs.standings_after_each_round,
        history_jobs.team_standings_after_each_round,
        history_jobs.driver_prev_avg_finish,
        history_jobs.team_round_totals,
        reconcile_jobs.reconcile_results,
    ],
)
def test_partitions_follow_the_number_of_results(spark, sf_dir, monkeypatch, job):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 500)
    plan = job(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    found = re.findall(r"RepartitionByExpression \[driverId#\d+L?\], (\d+)", plan)
    assert found and int(found[0]) * 500 >= read_table(spark, sf_dir, "race_results").count() > 4_000


def test_folds_are_dealt_from_stored_labels(spark, sf_dir):
    plan = training_jobs.assign_folds(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan
