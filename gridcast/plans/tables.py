"""Loading the landed tables of a data folder for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators.history import star_join
from gridcast.sources.tables import read_table


def history_frames(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five history tables, reduced at the scan to the columns the jobs use."""
    return {
        "race_results": read_table(
            spark, data_dir, "race_results", ["resultId", "raceId", "driverId", "constructorId", "grid", "positionOrder", "points"]
        ),
        "races": read_table(spark, data_dir, "races", ["raceId", "series", "year", "round", "circuitId", "name"]),
        "drivers": read_table(spark, data_dir, "drivers", ["driverId", "driverRef"]),
        "constructors": read_table(spark, data_dir, "constructors", ["constructorId", "constructorRef"]),
        "circuits": read_table(spark, data_dir, "circuits", ["circuitId", "circuitRef"]),
    }


def joined_history(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    """Results star-joined to their dimensions, orphans dropped.

    With ``dedupe=False`` copies of a result are left for the form windows,
    which drop them inside their own partitioning.
    """
    t = history_frames(spark, data_dir)
    return star_join(t["race_results"], t["races"], t["drivers"], t["constructors"], t["circuits"], dedupe=dedupe)


def payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_payloads")


def dimension_refs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "drivers", ["driverId", "driverRef"]),
        read_table(spark, data_dir, "constructors", ["constructorId", "constructorRef"]),
        read_table(spark, data_dir, "circuits", ["circuitId", "circuitRef"]),
    )
