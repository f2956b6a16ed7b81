"""Declared schemas of the landed tables and readers that apply them.

Columns are selected by name and cast to the declared type, so extra columns
in a file (such as ``url``) are pruned at the scan and a reordered file still
binds correctly. Parquet is the default format; CSV files exported from the
history source are read with every field as text first (CSV binds by
position, not by header) and then cast by name.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"  # the history source writes this text for "no value"

RACE_RESULTS = T.StructType(
    [
        T.StructField("resultId", T.LongType()),
        T.StructField("raceId", T.LongType()),
        T.StructField("driverId", T.LongType()),
        T.StructField("constructorId", T.LongType()),
        T.StructField("number", T.IntegerType()),
        T.StructField("grid", T.IntegerType()),
        T.StructField("position", T.StringType()),
        T.StructField("positionText", T.StringType()),
        T.StructField("positionOrder", T.IntegerType()),
        T.StructField("points", T.DoubleType()),
        T.StructField("laps", T.IntegerType()),
        T.StructField("time", T.StringType()),
        T.StructField("milliseconds", T.StringType()),
        T.StructField("fastestLap", T.StringType()),
        T.StructField("rank", T.StringType()),
        T.StructField("fastestLapTime", T.StringType()),
        T.StructField("fastestLapSpeed", T.StringType()),
        T.StructField("statusId", T.IntegerType()),
    ]
)

RACES = T.StructType(
    [
        T.StructField("raceId", T.LongType()),
        T.StructField("series", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("circuitId", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("time", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

DRIVERS = T.StructType(
    [
        T.StructField("driverId", T.LongType()),
        T.StructField("driverRef", T.StringType()),
        T.StructField("number", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("forename", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("dob", T.DateType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

CONSTRUCTORS = T.StructType(
    [
        T.StructField("constructorId", T.LongType()),
        T.StructField("constructorRef", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("nationality", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

CIRCUITS = T.StructType(
    [
        T.StructField("circuitId", T.LongType()),
        T.StructField("circuitRef", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lng", T.DoubleType()),
        T.StructField("alt", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
)

API_PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

FEATURE_TEXT_COLUMNS = [
    "grid",
    "prev_points",
    "prev_wins",
    "driver_prev_podiums",
    "driver_prev_avg_finish",
    "constructor_prev_points",
    "constructor_prev_wins",
]

RACE_INPUTS = T.StructType(
    [
        T.StructField("input_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("raceName", T.StringType()),
        T.StructField("driverRef", T.StringType()),
        T.StructField("constructorRef", T.StringType()),
        T.StructField("circuitRef", T.StringType()),
        T.StructField("driverId", T.LongType()),
        T.StructField("constructorId", T.LongType()),
        T.StructField("circuitId", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FEATURE_TEXT_COLUMNS]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("scored_at", T.TimestampNTZType()),
        T.StructField("series", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("round", T.IntegerType()),
        T.StructField("raceName", T.StringType()),
        T.StructField("driverRef", T.StringType()),
        T.StructField("driverId", T.LongType()),
        T.StructField("constructorRef", T.StringType()),
        T.StructField("constructorId", T.LongType()),
        T.StructField("circuitRef", T.StringType()),
        T.StructField("circuitId", T.LongType()),
        T.StructField("entry_order", T.IntegerType()),
        T.StructField("grid", T.DoubleType()),
        T.StructField("predicted_position", T.DoubleType()),
        T.StructField("raw_win_probability", T.DoubleType()),
        T.StructField("model_source", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "race_results": RACE_RESULTS,
    "races": RACES,
    "drivers": DRIVERS,
    "constructors": CONSTRUCTORS,
    "circuits": CIRCUITS,
    "api_payloads": API_PAYLOADS,
    "race_inputs": RACE_INPUTS,
    "model_scores": MODEL_SCORES,
}

HISTORY_TABLES = ("race_results", "races", "drivers", "constructors", "circuits")


def conform(df: DataFrame, schema: T.StructType, columns: list[str] | None = None) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type."""
    wanted = columns or [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in wanted])


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: list[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read one landed table from ``data_dir`` with its declared schema.

    ``columns`` restricts the read to the named columns, so the scan's
    ``ReadSchema`` holds only what the job uses.
    """
    schema = SCHEMAS[name]
    if fmt == "parquet":
        raw = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    elif fmt == "csv":
        # CSV columns bind by position, so the file is read as header-named text
        # and the declared columns are then picked by name; absent ones are NULL.
        raw = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .csv(os.path.join(data_dir, f"{name}.csv"))
        )
        present = set(raw.columns)
        raw = raw.select(
            *[
                (_null_marker_to_null(F.col(f.name)) if f.name in present else F.lit(None).cast("string")).alias(f.name)
                for f in schema.fields
            ]
        )
        return conform_lenient(raw, schema, columns)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(raw, schema, columns)


def _null_marker_to_null(c: Column) -> Column:
    return F.when(c == F.lit(NULL_MARKER), F.lit(None)).otherwise(c)


def conform_lenient(df: DataFrame, schema: T.StructType, columns: list[str] | None = None) -> DataFrame:
    """Like :func:`conform` but text that does not parse becomes NULL instead of failing."""
    wanted = columns or [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    out = []
    for c in wanted:
        t = types[c]
        if isinstance(t, T.StringType):
            out.append(F.col(c).alias(c))
        else:
            out.append(F.expr(f"try_cast(`{c}` AS {t.simpleString()})").alias(c))
    return df.select(*out)
