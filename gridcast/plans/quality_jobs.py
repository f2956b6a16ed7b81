"""Counts of the raw-data defects the jobs tolerate, and the payload quarantine."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.sources.payloads import parse_payloads, quarantine
from gridcast.sources.tables import read_table

# One row per check with the number of affected rows.
HISTORY_QUALITY_SQL = """
SELECT 'copied_results' AS "check", (count(*) - count(DISTINCT resultId))::BIGINT AS n FROM race_results
UNION ALL
SELECT 'orphan_results', count(DISTINCT resultId) FROM race_results r WHERE NOT EXISTS (SELECT 1 FROM races ra WHERE ra.raceId = r.raceId)
UNION ALL
SELECT 'unknown_driver', count(DISTINCT resultId) FROM race_results r WHERE NOT EXISTS (SELECT 1 FROM drivers d WHERE d.driverId = r.driverId)
UNION ALL
SELECT 'unknown_constructor', count(DISTINCT resultId) FROM race_results r WHERE NOT EXISTS (SELECT 1 FROM constructors c WHERE c.constructorId = r.constructorId)
UNION ALL
SELECT 'null_points', count(DISTINCT resultId) FROM race_results WHERE points IS NULL
UNION ALL
SELECT 'null_grid', count(DISTINCT resultId) FROM race_results WHERE grid IS NULL
UNION ALL
SELECT 'races_without_circuit', count(*) FROM races ra WHERE ra.circuitId IS NULL OR NOT EXISTS (SELECT 1 FROM circuits c WHERE c.circuitId = ra.circuitId)
UNION ALL
SELECT 'repeated_driver_refs', count(*) FROM drivers d WHERE d.driverRef IS NOT NULL AND d.driverRef IN (SELECT driverRef FROM drivers WHERE driverRef IS NOT NULL GROUP BY driverRef HAVING count(*) > 1)
UNION ALL
SELECT 'invalid_payloads', count(DISTINCT payload_id) FROM api_payloads WHERE NOT json_valid(body)
"""


def _one(check: str, n) -> DataFrame:
    return n.select(F.lit(check).alias("check"), F.col("n").cast("long").alias("n"))


def history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per check with the number of affected rows.

    Every count is a distributed aggregate; the union holds nine one-row results.
    """
    rr = read_table(spark, data_dir, "race_results", ["resultId", "raceId", "driverId", "constructorId", "points", "grid"])
    races = read_table(spark, data_dir, "races", ["raceId", "circuitId"])
    drivers = read_table(spark, data_dir, "drivers", ["driverId", "driverRef"])
    constructors = read_table(spark, data_dir, "constructors", ["constructorId"])
    circuits = read_table(spark, data_dir, "circuits", ["circuitId"])
    payloads = read_table(spark, data_dir, "api_payloads", ["payload_id", "kind", "series", "season", "round", "request_url", "fetched_at", "body"])

    def distinct_ids(df: DataFrame) -> DataFrame:
        return df.agg(F.count_distinct("resultId").alias("n"))

    parts = [
        _one("copied_results", rr.agg((F.count(F.lit(1)) - F.count_distinct("resultId")).alias("n"))),
        _one("orphan_results", distinct_ids(rr.join(races, "raceId", "left_anti"))),
        _one("unknown_driver", distinct_ids(rr.join(drivers, "driverId", "left_anti"))),
        _one("unknown_constructor", distinct_ids(rr.join(constructors, "constructorId", "left_anti"))),
        _one("null_points", distinct_ids(rr.filter(F.col("points").isNull()))),
        _one("null_grid", distinct_ids(rr.filter(F.col("grid").isNull()))),
        _one("races_without_circuit", races.join(circuits, "circuitId", "left_anti").agg(F.count(F.lit(1)).alias("n"))),
        _one(
            "repeated_driver_refs",
            drivers.filter(F.col("driverRef").isNotNull())
            .groupBy("driverRef")
            .agg(F.count(F.lit(1)).alias("c"))
            .filter(F.col("c") > 1)
            .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n")),
        ),
        _one(
            "invalid_payloads",
            parse_payloads(payloads).filter(~F.col("valid")).agg(F.count_distinct("payload_id").alias("n")),
        ),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def write_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the ids of payloads whose body is not valid JSON."""
    path = os.path.join(out_dir, "quarantine")
    quarantine(read_table(spark, data_dir, "api_payloads")).write.mode("overwrite").parquet(path)
    return path
