"""Writing and reading back the race-input and prediction files, and the checks on bad files."""

from __future__ import annotations

import os
import tempfile

import pytest

from gridcast.operators.entries import INPUT_COLUMNS
from gridcast.plans import scoring_jobs
from gridcast.sources.files import read_entry_list, read_predictions


def test_race_inputs_round_trip(spark, sf_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="run-files-"), "inputs")
    written = scoring_jobs.normalise_race_inputs(spark, sf_dir, output_path=out)
    back = read_entry_list(spark, out)
    assert back.columns[: len(INPUT_COLUMNS)] == INPUT_COLUMNS
    assert back.count() == written.count()
    w = sorted((r["driverRef"], r["round"], float(r["grid"])) for r in written.collect())
    b = sorted((r["driverRef"], r["round"], float(r["grid"])) for r in back.collect())
    assert w == b


def test_bad_files_are_rejected(spark):
    d = tempfile.mkdtemp(prefix="run-files-")
    with pytest.raises(FileNotFoundError):
        read_entry_list(spark, os.path.join(d, "absent.csv"))
    empty = os.path.join(d, "empty.csv")
    open(empty, "w").close()
    with pytest.raises(ValueError, match="empty"):
        read_entry_list(spark, empty)
    partial = os.path.join(d, "partial.csv")
    with open(partial, "w") as fh:
        fh.write("driverRef,grid\nalder,1\n")
    with pytest.raises(ValueError, match="lacks required columns"):
        read_entry_list(spark, partial)
    with pytest.raises(ValueError, match="lacks required columns"):
        read_predictions(spark, partial)


def test_history_csv_reads_null_marker_and_binds_by_name(spark):
    from gridcast.sources.tables import read_table

    d = tempfile.mkdtemp(prefix="run-files-")
    with open(os.path.join(d, "drivers.csv"), "w") as fh:
        # Columns out of the declared order, with the history source's \\N marker.
        fh.write("url,driverRef,driverId,number,code,forename,surname,dob,nationality\n")
        fh.write('http://x,alder,1,\\N,ALD,Ann,"Alder, Jr",1990-01-02,Nowhere\n')
        fh.write("http://y,\\N,2,7,\\N,Bo,Birch,\\N,Somewhere\n")
    rows = {r["driverId"]: r for r in read_table(spark, d, "drivers", fmt="csv").collect()}
    assert rows[1]["driverRef"] == "alder" and rows[1]["number"] is None and rows[1]["surname"] == "Alder, Jr"
    assert rows[2]["driverRef"] is None and rows[2]["dob"] is None and rows[2]["number"] == "7"


def test_write_history_keeps_one_row_per_result_and_drops_urls(spark, odd_dir):
    from gridcast.plans.history_jobs import write_history

    out = tempfile.mkdtemp(prefix="run-files-")
    paths = write_history(spark, odd_dir, out)
    results = spark.read.parquet(paths["results"])
    assert results.count() == results.select("resultId").distinct().count()
    for name in ("races", "drivers", "constructors", "circuits"):
        assert "url" not in spark.read.parquet(paths[name]).columns
