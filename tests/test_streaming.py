"""The payload stream survives a stop and a restart and ends equal to the batch ingest."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from gridcast.plans import stream_jobs
from gridcast.sources import payloads as P
from gridcast.sources.tables import API_PAYLOADS, read_table
from gridcast.streaming import payload_stream as PS

from .conftest import rows_of_spark


def test_stop_and_restart_gives_the_batch_result(spark, odd_dir):
    payloads = read_table(spark, odd_dir, "api_payloads")
    run = tempfile.mkdtemp(prefix="run-stream-")
    source = os.path.join(run, "landing")
    # Land the payloads as four files in an order unrelated to fetch time; copies land in different files.
    chunks = payloads.withColumn("_c", F.pmod(F.xxhash64("payload_id", "request_url", F.rand(5)), F.lit(4)))
    for c in range(4):
        chunks.filter(F.col("_c") == c).drop("_c").coalesce(1).write.parquet(os.path.join(source, f"part{c}"))
    landing = os.path.join(run, "landing_flat")
    os.makedirs(landing)
    files = []
    for c in range(4):
        d = os.path.join(source, f"part{c}")
        for name in sorted(os.listdir(d)):
            if name.endswith(".parquet"):
                files.append((c, os.path.join(d, name)))
    out, progress = os.path.join(run, "tables"), os.path.join(run, "progress")
    # First run sees two files, then stops; the restart sees all four.
    for c, path in files[:2]:
        os.link(path, os.path.join(landing, f"f{c}.parquet"))
    PS.run_ingest(spark, landing, out, progress, max_files_per_trigger=1)
    for c, path in files[2:]:
        os.link(path, os.path.join(landing, f"f{c}.parquet"))
    PS.run_ingest(spark, landing, out, progress, max_files_per_trigger=1)
    got = sorted(rows_of_spark(PS.read_ingested(spark, out)), key=str)
    expected = sorted(rows_of_spark(P.ingest_results(payloads)), key=str)
    assert got == expected
    stand = {(r["series"], r["season"], r["driverRef"]): (r["points"], r["wins"], r["entries"]) for r in PS.read_standings(spark, out).collect()}
    batch = PS.standings_of(P.ingest_results(payloads)).collect()
    assert len(stand) == len(batch)
    for r in batch:
        assert stand[(r["series"], r["season"], r["driverRef"])] == (r["points"], r["wins"], r["entries"])
    quarantined = {r["payload_id"] for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert quarantined == {r["payload_id"] for r in P.quarantine(payloads).collect()}


def _page(payload_id: int, day: int, points: list[str], season: int = 2025, url: str = "u") -> tuple:
    """A made-up results page of one race, fetched on a day of March 2025."""
    results = [{"position": "1", "grid": "1", "points": p, "Driver": {"driverId": "d"}} for p in points]
    races = [{"season": str(season), "round": "1", "raceName": "r", "Results": results}] if points else []
    body = json.dumps({"MRData": {"offset": "0", "RaceTable": {"Races": races}}})
    return payload_id, "results", "s", season, None, url, datetime(2025, 3, day), body


def test_later_empty_fetch_clears_the_standings(spark):
    run = tempfile.mkdtemp(prefix="run-stream-")
    landing, out, progress = (os.path.join(run, x) for x in ("landing", "tables", "progress"))
    for page, left in ((_page(1, 1, ["25"]), 1), (_page(2, 2, []), 0)):
        spark.createDataFrame([page], API_PAYLOADS).write.mode("append").parquet(landing)
        PS.run_ingest(spark, landing, out, progress)
        assert PS.read_standings(spark, out).count() == left


def test_files_of_a_batch_do_not_grow_with_its_seasons(spark):
    run = tempfile.mkdtemp(prefix="run-stream-")
    landing, out, progress = (os.path.join(run, x) for x in ("landing", "tables", "progress"))
    seasons = range(1800, 2000)
    pages = [_page(k, 1, ["25", "18"], season, f"u{season}") for k, season in enumerate(seasons)]
    spark.createDataFrame(pages, API_PAYLOADS).write.parquet(landing)
    PS.run_ingest(spark, landing, out, progress)
    files = [name for _, _, names in os.walk(os.path.join(out, "pages")) for name in names if name.endswith(".parquet")]
    assert 0 < len(files) <= PS.SEASON_GROUPS < len(seasons)
    assert {(r["season"], r["points"]) for r in PS.read_standings(spark, out).collect()} == {(season, 43.0) for season in seasons}


def test_table_may_be_a_folder_of_part_files(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="run-table-")
    payloads = read_table(spark, sf_dir, "api_payloads")
    payloads.repartition(3).write.parquet(os.path.join(folder, "api_payloads.parquet"))
    assert stream_jobs.stream_payload_ingest(spark, folder).count() == P.ingest_results(payloads).count() > 0
