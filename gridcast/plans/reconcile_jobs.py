"""Jobs that hold landed results against the history and bring the history up to date."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import reconcile as R
from gridcast.operators.history import parts_for, without_copies
from gridcast.operators.ordinal import global_row_number
from gridcast.operators.upsert import merge_results
from gridcast.plans.payload_jobs import PAYLOAD_CTE, ingested_results
from gridcast.plans.tables import history_frames, payloads
from gridcast.sources.payloads import flatten_results
from gridcast.sources.tables import read_table

RECONCILE_RESULTS_SQL = "WITH " + PAYLOAD_CTE + """,
h AS (
  SELECT ra.series, ra.year AS season, ra."round", d.driverRef, count(*) AS entries, sum(coalesce(r.points, 0)) AS points,
         min(r.positionOrder) AS position
  FROM (SELECT DISTINCT resultId, raceId, driverId, points, positionOrder FROM race_results) r
  JOIN races ra USING (raceId) LEFT JOIN drivers d USING (driverId)
  WHERE (ra.series, ra.year) IN (SELECT (series, season) FROM ingested)
  GROUP BY ALL
),
l AS (
  SELECT series, season, "round", driverRef, count(*) AS entries, sum(points) AS points, min(nullif(position, 0)) AS position
  FROM ingested GROUP BY ALL
)
SELECT coalesce(h.series, l.series) AS series, coalesce(h.season, l.season) AS season, coalesce(h."round", l."round") AS "round",
       coalesce(h.driverRef, l.driverRef) AS driverRef,
       CASE WHEN l.entries IS NULL THEN 'history_only' WHEN h.entries IS NULL THEN 'landed_only' ELSE 'differs' END AS status,
       coalesce(h.entries, 0) AS history_entries, coalesce(l.entries, 0) AS landed_entries,
       h.points AS history_points, l.points AS landed_points, h.position AS history_position, l.position AS landed_position
FROM h FULL JOIN l ON h.series = l.series AND h.season = l.season AND h."round" = l."round" AND h.driverRef IS NOT DISTINCT FROM l.driverRef
WHERE h.entries IS NULL OR l.entries IS NULL OR h.entries <> l.entries OR abs(h.points - l.points) > 0.001
   OR h.position IS DISTINCT FROM l.position
"""

EXTEND_TRAINING_HISTORY_SQL = "WITH " + PAYLOAD_CTE + """,
h AS (
  SELECT r.resultId, r.raceId, ra.series, ra.year, ra."round", r.driverId, r.constructorId, r.grid, r.positionOrder, r.points
  FROM (SELECT DISTINCT resultId, raceId, driverId, constructorId, grid, positionOrder, points FROM race_results) r JOIN races ra USING (raceId)
),
up AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY series, season, "round", driverRef, constructorRef
                                 ORDER BY fetched_at DESC, payload_id DESC, page_offset, entry_order) AS rn
    FROM res_all
  ) WHERE rn = 1 AND position > 0
),
ids AS (
  SELECT up.*, (SELECT max(raceId) FROM races ra WHERE ra.series = up.series AND ra.year = up.season AND ra."round" = up."round") AS raceId,
         (SELECT max(driverId) FROM drivers d WHERE d.driverRef = up.driverRef) AS driverId,
         (SELECT max(constructorId) FROM constructors c WHERE c.constructorRef = up.constructorRef) AS constructorId
  FROM up
  WHERE NOT EXISTS (SELECT 1 FROM h JOIN drivers d USING (driverId)
                    WHERE h.series = up.series AND h.year = up.season AND h."round" = up."round" AND d.driverRef = up.driverRef)
)
SELECT 'history' AS source, * FROM h
UNION ALL
SELECT 'landed', NULL, raceId, series, season, "round", driverId, constructorId, grid, position, points FROM ids
WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL
"""

HISTORY_TABLES = ["races", "drivers", "constructors", "circuits"]


def reconcile_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where landed and historical results of a season disagree about who raced, their points or their position.

    Only seasons with landed results are compared.
    """
    t = history_frames(spark, data_dir)
    landed = ingested_results(spark, data_dir).withColumn("position", F.nullif("position", F.lit(0)))
    seasons = landed.select("series", "season").distinct()
    races = t["races"].select("raceId", "series", F.col("year").alias("season"), "round").join(seasons, ["series", "season"], "left_semi")
    results = t["race_results"].join(races, "raceId").repartition(parts_for(t["race_results"]), "driverId")
    results = without_copies(results.join(t["drivers"], "driverId", "left"))
    return R.differences(results.withColumnRenamed("positionOrder", "position"), landed)


def _history_and_missing(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = history_frames(spark, data_dir)
    races = t["races"].select("raceId", "series", "year", "round")
    history = t["race_results"].dropDuplicates(["resultId"]).join(races, "raceId")
    landed = merge_results(None, flatten_results(payloads(spark, data_dir), with_fetched_at=True))
    return history, R.missing_results(landed, history, races, t["drivers"], t["constructors"])


def _all_known() -> Column:
    return F.col("raceId").isNotNull() & F.col("driverId").isNotNull() & F.col("constructorId").isNotNull()


def extend_training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every historical result as stored, and the landed results that the history lacks."""
    history, missing = _history_and_missing(spark, data_dir)
    columns = ["raceId", "series", "year", "round", "driverId", "constructorId", "grid", "positionOrder", "points"]
    added = missing.where(_all_known()).withColumnRenamed("position", "positionOrder")
    return history.select(F.lit("history").alias("source"), "resultId", *columns).unionByName(
        added.select(F.lit("landed").alias("source"), F.lit(None).cast("bigint").alias("resultId"), *columns)
    )


def unplaced_landed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed results that can't join the history, because it doesn't know their race, driver or team (the null ids)."""
    _, missing = _history_and_missing(spark, data_dir)
    return missing.where(~_all_known())


def write_extended_history(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """Write the history tables with the missing landed results to ``out_dir``, a folder that the training jobs can read.

    Added results are numbered from the highest known resultId on. ``out_dir`` must not
    hold these tables yet.
    """
    stored = read_table(spark, data_dir, "race_results")
    highest = stored.agg(F.coalesce(F.max("resultId"), F.lit(0))).first()[0]
    added = extend_training_history(spark, data_dir).where("source = 'landed'").drop("source", "resultId", "series", "year", "round")
    numbered = global_row_number(added, ["raceId", "positionOrder", "driverId", "constructorId", "grid", "points"], out_col="resultId")
    numbered = numbered.withColumn("resultId", F.col("resultId") + highest)
    stored.unionByName(numbered, allowMissingColumns=True).write.parquet(os.path.join(out_dir, "race_results.parquet"))
    for name in HISTORY_TABLES:
        read_table(spark, data_dir, name).write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    return out_dir
