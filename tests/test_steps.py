"""Stored outputs: idempotent upsert, calendar check, rejected files, saved training state."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from gridcast.operators import upsert as U
from gridcast.operators.scaling import ScalerStats
from gridcast.plans import training_jobs
from gridcast.sources import payloads as P
from gridcast.sources.tables import read_table

from .conftest import rows_of_spark


def test_upsert_is_idempotent_and_order_free(spark, odd_dir):
    incoming = P.flatten_results(read_table(spark, odd_dir, "api_payloads"), with_fetched_at=True)
    root_a = os.path.join(tempfile.mkdtemp(prefix="run-upsert-"), "results")
    once = U.merge_into(spark, root_a, incoming)
    twice = U.merge_into(spark, root_a, incoming)
    assert sorted(rows_of_spark(once), key=str) == sorted(rows_of_spark(twice), key=str)
    # Merge in two halves, later fetches first.
    root_b = os.path.join(tempfile.mkdtemp(prefix="run-upsert-"), "results")
    cut = incoming.agg(F.percentile_approx("fetched_at", 0.5)).collect()[0][0]
    U.merge_into(spark, root_b, incoming.filter(F.col("fetched_at") > cut))
    halves = U.merge_into(spark, root_b, incoming.filter(F.col("fetched_at") <= cut))
    assert sorted(rows_of_spark(halves), key=str) == sorted(rows_of_spark(once), key=str)
    keys = ["series", "season", "round", "driverRef", "constructorRef"]
    assert once.count() == once.select(*[F.coalesce(F.col(k).cast("string"), F.lit("<null>")) for k in keys]).distinct().count()


def test_upsert_rewrites_only_touched_seasons(spark, odd_dir):
    incoming = P.flatten_results(read_table(spark, odd_dir, "api_payloads"), with_fetched_at=True)
    root = os.path.join(tempfile.mkdtemp(prefix="run-upsert-"), "results")
    before = rows_of_spark(U.merge_into(spark, root, incoming))
    one = incoming.select("series", "season").orderBy("series", "season").head()
    later = incoming.filter((F.col("series") == one.series) & (F.col("season") == one.season)).withColumns(
        {"points": F.col("points") + 1, "payload_id": F.col("payload_id") + 1_000_000, "fetched_at": F.lit("2100-01-01").cast("timestamp_ntz")}
    )
    after = U.merge_into(spark, root, later)
    assert len([d for d in os.listdir(os.path.join(root, "version=1")) if d.startswith("season_key=")]) == 1
    same = {r for r in before if r[:2] != (one.series, one.season)}
    assert same == {r for r in rows_of_spark(after) if r[:2] != (one.series, one.season)}
    assert after.count() == len(before)
    assert after.filter("payload_id >= 1000000").count() == len(before) - len(same)
    nothing = U.merge_into(spark, root, later.limit(0))
    assert sorted(rows_of_spark(nothing), key=str) == sorted(rows_of_spark(after), key=str)


def test_calendar_check_names_missing_seasons(spark, sf_dir):
    cal = P.flatten_calendar(read_table(spark, sf_dir, "api_payloads"))
    asked = spark.createDataFrame([("nope", 2025)], "series string, season int")
    with pytest.raises(ValueError, match="nope 2025"):
        P.require_calendar(cal, asked)
    P.require_calendar(cal, cal.select("series", "season").limit(3))


def test_training_state_is_saved_for_serving(spark, sf_dir):
    fitted = training_jobs.fit_training(spark, sf_dir)
    paths = training_jobs.write_training(fitted, tempfile.mkdtemp(prefix="run-train-"))
    stats = ScalerStats.from_frame(spark.read.parquet(paths["scaler"]))
    assert stats == fitted.scaler and len(stats.features) == 12
    vocab = spark.read.parquet(paths["vocabulary"])
    assert vocab.count() == fitted.vocab.count()
    assert spark.read.parquet(paths["training"]).count() == fitted.rows.count()
