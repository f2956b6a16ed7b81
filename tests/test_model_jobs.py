"""The model jobs on landed tables, with small settings: routing, reports, predictions and tuning."""

from __future__ import annotations

import os
import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridcast.plans import model_jobs as J


def _features(models, key="raceName"):
    rows = models.training.rows.select(F.col("resultId").alias("row_key"), "raceName", "circuitRef", "features")
    unknown = rows.limit(5).withColumns({"row_key": -F.col("row_key") - 1, key: F.lit(None).cast("string")})
    return rows.unionByName(unknown)


def test_replaced_rounds_enter_a_race_once(spark):
    rows = [("s", 2025, 3, asked, driver) for asked in (98, 99) for driver in ("a", "b", "b")] + [("s", 2025, 2, 2, "a")]
    inputs = spark.createDataFrame(rows, "series string, season int, round int, requested_round int, driverRef string")
    got = sorted((r["round"], r["driverRef"]) for r in J.each_race_once(inputs).collect())
    assert got == [(2, "a"), (3, "a"), (3, "b"), (3, "b")]
