"""Readers for entry-list and prediction CSV files, with the checks scoring and reporting need.

A file is read with every field as text (CSV binds by position, so columns
are then selected by header name) and rejected with a clear error when it
is missing, empty, or lacks a required column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.session import path_exists

# Columns an entry list must have to be scored.
SCORING_COLUMNS = [
    "driverRef",
    "constructorRef",
    "circuitRef",
    "grid",
    "prev_points",
    "prev_wins",
    "driver_prev_podiums",
    "driver_prev_avg_finish",
    "constructor_prev_points",
    "constructor_prev_wins",
    "year",
    "round",
    "raceName",
]

# Columns a predictions file must have to be reported.
REPORT_COLUMNS = [
    "season",
    "round",
    "raceName",
    "driverRef",
    "predicted_position",
    "predicted_rank",
    "predicted_top5",
    "win_probability",
]


def _size(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def read_checked_csv(spark: SparkSession, path: str, required: list[str], what: str) -> DataFrame:
    """Read a CSV file or folder with a header; raise when it is missing, empty or lacks columns."""
    if not path_exists(spark, path):
        raise FileNotFoundError(f"{what} '{path}' not found")
    if _size(spark, path) == 0:
        raise ValueError(f"{what} '{path}' is empty")
    df = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path)
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise ValueError(f"{what} '{path}' lacks required columns: {missing}")
    return df


def read_entry_list(spark: SparkSession, path: str, input_file: str | None = None) -> DataFrame:
    """An entry-list CSV as landed lines: ``input_file`` and a 1-based ``line_no`` are added.

    Line numbers follow the file order within each part file, which Spark
    keeps for a plain scan; numeric features stay text until normalised.
    """
    df = read_checked_csv(spark, path, SCORING_COLUMNS, "entry list")
    name = F.lit(input_file) if input_file else F.input_file_name()
    with_no = df.withColumn("input_file", name).withColumn("_mid", F.monotonically_increasing_id())
    from pyspark.sql import Window

    w = Window.partitionBy("input_file").orderBy("_mid")
    lines = with_no.withColumn("line_no", F.row_number().over(w).cast("int")).drop("_mid")
    for c, t in (("season", "int"), ("year", "int"), ("round", "int"), ("driverId", "bigint"), ("constructorId", "bigint"), ("circuitId", "bigint")):
        lines = lines.withColumn(c, F.col(c).try_cast(t) if c in lines.columns else F.lit(None).cast(t))
    return lines


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """A predictions CSV with the report's columns typed; raises when report columns are missing."""
    df = read_checked_csv(spark, path, REPORT_COLUMNS, "predictions file")
    typed = {
        "season": "int",
        "year": "int",
        "round": "int",
        "predicted_position": "double",
        "predicted_rank": "int",
        "predicted_top5": "boolean",
        "win_probability": "double",
        "raw_win_probability": "double",
    }
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in typed.items() if c in df.columns})
