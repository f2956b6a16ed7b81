"""Jobs over the race history: typed loading, the star join and season form.

Each job takes ``(spark, data_dir)``, reads the folder's tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their own names; the tests compare both.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import history as H
from gridcast.plans.tables import joined_history
from gridcast.sources.tables import read_table

# Results once per resultId, joined to the four dimensions; orphans drop.
HISTORY_CTE = """
h AS (
  SELECT r.resultId, r.raceId, r.driverId, r.constructorId, ra.circuitId, ra.series, ra.year, ra."round",
         ra.name AS raceName, d.driverRef, c.constructorRef, ci.circuitRef, r.grid, r.positionOrder, r.points
  FROM (SELECT DISTINCT resultId, raceId, driverId, constructorId, grid, positionOrder, points FROM race_results) r
  JOIN races ra ON ra.raceId = r.raceId
  JOIN drivers d ON d.driverId = r.driverId
  JOIN constructors c ON c.constructorId = r.constructorId
  JOIN circuits ci ON ci.circuitId = ra.circuitId
)"""

# Season form per result: driver windows over earlier rows, team windows over earlier rounds.
FORM_CTE = HISTORY_CTE + """,
f AS (
  SELECT h.*,
    coalesce(sum(coalesce(points, 0)) OVER d, 0)::DOUBLE AS prev_points,
    coalesce(sum(CASE WHEN positionOrder = 1 THEN 1 ELSE 0 END) OVER d, 0)::DOUBLE AS prev_wins,
    coalesce(sum(CASE WHEN positionOrder <= 3 THEN 1 ELSE 0 END) OVER d, 0)::DOUBLE AS driver_prev_podiums,
    coalesce(avg(positionOrder) OVER d, coalesce(grid, 0))::DOUBLE AS raw_avg,
    coalesce(sum(coalesce(points, 0)) OVER t, 0)::DOUBLE AS constructor_prev_points,
    coalesce(sum(CASE WHEN positionOrder = 1 THEN 1 ELSE 0 END) OVER t, 0)::DOUBLE AS constructor_prev_wins
  FROM h
  WINDOW d AS (PARTITION BY driverId, series, year ORDER BY "round", resultId ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         t AS (PARTITION BY constructorId, series, year ORDER BY "round" RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
form AS (
  SELECT f.*, CASE WHEN raw_avg > 0 THEN raw_avg ELSE greatest(coalesce(grid, 0), 1)::DOUBLE END AS driver_prev_avg_finish
  FROM f
)"""

LOAD_HISTORY_SQL = """
SELECT r.resultId, r.raceId, r.driverId, r.constructorId, ra.series, ra.year, ra."round", r.grid,
       CASE WHEN regexp_full_match(trim(r.position), '[+-]?[0-9]+') THEN TRY_CAST(trim(r.position) AS INTEGER) END AS position,
       r.positionOrder, r.points, r.statusId
FROM (SELECT DISTINCT resultId, raceId, driverId, constructorId, grid, position, positionOrder, points, statusId FROM race_results) r
LEFT JOIN races ra ON ra.raceId = r.raceId
"""

STAR_JOIN_SQL = "WITH " + HISTORY_CTE + """
SELECT resultId, raceId, driverId, constructorId, circuitId, series, year, "round", raceName,
       driverRef, constructorRef, circuitRef, grid, positionOrder, points FROM h
"""

OUTCOME_LABELS_SQL = "WITH " + HISTORY_CTE + """
SELECT resultId, positionOrder::DOUBLE AS finish_position,
       CASE WHEN positionOrder = 1 THEN 1 ELSE 0 END AS target,
       CASE WHEN positionOrder <= 3 THEN 1 ELSE 0 END AS podium
FROM h
"""

FILL_UNKNOWN_SQL = "WITH " + HISTORY_CTE + """
SELECT resultId, coalesce(driverRef, 'unknown') AS driverRef, coalesce(constructorRef, 'unknown') AS constructorRef,
       coalesce(circuitRef, 'unknown') AS circuitRef
FROM h
"""

TEAM_ROUND_TOTALS_SQL = "WITH " + HISTORY_CTE + """
SELECT constructorId, series, year, "round", sum(coalesce(points, 0))::DOUBLE AS points,
       count(*) FILTER (WHERE positionOrder = 1)::BIGINT AS wins
FROM h GROUP BY ALL
"""

ATTACH_TEAM_FORM_SQL = "WITH " + FORM_CTE + """
SELECT resultId, constructor_prev_points, constructor_prev_wins FROM form
"""

DRIVER_PREV_POINTS_SQL = "WITH " + FORM_CTE + "\nSELECT resultId, prev_points FROM form"
DRIVER_PREV_WINS_SQL = "WITH " + FORM_CTE + "\nSELECT resultId, prev_wins FROM form"
DRIVER_PREV_PODIUMS_SQL = "WITH " + FORM_CTE + "\nSELECT resultId, driver_prev_podiums FROM form"
DRIVER_PREV_AVG_FINISH_SQL = "WITH " + FORM_CTE + "\nSELECT resultId, driver_prev_avg_finish FROM form"
CONSTRUCTOR_PREV_POINTS_SQL = "WITH " + FORM_CTE + "\nSELECT resultId, constructor_prev_points FROM form"
CONSTRUCTOR_PREV_WINS_SQL = "WITH " + FORM_CTE + "\nSELECT resultId, constructor_prev_wins FROM form"

SEASON_FORM_SQL = "WITH " + FORM_CTE + """
SELECT resultId, driverId, constructorId, series, year, "round", prev_points, prev_wins, driver_prev_podiums,
       driver_prev_avg_finish, constructor_prev_points, constructor_prev_wins
FROM form
"""

STANDINGS_AFTER_EACH_ROUND_SQL = "WITH " + HISTORY_CTE + """,
pr AS (
  SELECT series, year, "round", driverId, sum(coalesce(points, 0)) AS p,
         count(*) FILTER (WHERE positionOrder = 1) AS w, count(*) AS s
  FROM h GROUP BY ALL
)
SELECT series, year, "round", driverId,
       sum(p) OVER x ::DOUBLE AS points_to_date, sum(w) OVER x ::BIGINT AS wins_to_date,
       sum(s) OVER x ::BIGINT AS starts_to_date
FROM pr
WINDOW x AS (PARTITION BY driverId, series, year ORDER BY "round" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TEAM_STANDINGS_AFTER_EACH_ROUND_SQL = "WITH " + HISTORY_CTE + """,
pr AS (
  SELECT series, year, "round", constructorId, sum(coalesce(points, 0)) AS p,
         count(*) FILTER (WHERE positionOrder = 1) AS w, count(*) AS s
  FROM h GROUP BY ALL
)
SELECT series, year, "round", constructorId,
       sum(p) OVER x ::DOUBLE AS points_to_date, sum(w) OVER x ::BIGINT AS wins_to_date,
       sum(s) OVER x ::BIGINT AS starts_to_date
FROM pr
WINDOW x AS (PARTITION BY constructorId, series, year ORDER BY "round" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATEST_SEASON_SQL = "SELECT max(year)::INTEGER AS latest_season FROM races"



def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed results, one row per resultId, with season keys (NULL for unknown races)."""
    results = read_table(
        spark,
        data_dir,
        "race_results",
        ["resultId", "raceId", "driverId", "constructorId", "grid", "position", "positionOrder", "points", "statusId"],
    )
    races = read_table(spark, data_dir, "races", ["raceId", "series", "year", "round"])
    return H.typed_history(results, races)


def write_history(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Read the five history tables with declared schemas and write them typed, without url columns.

    Results are written once per resultId with their season keys,
    partitioned by series so later jobs prune whole series at the scan.
    """
    paths = {}
    typed = load_history(spark, data_dir)
    out = os.path.join(out_dir, "results")
    typed.write.mode("overwrite").partitionBy("series").parquet(out)
    paths["results"] = out
    for name in ("races", "drivers", "constructors", "circuits"):
        df = read_table(spark, data_dir, name, fmt=fmt)
        df = df.drop("url")
        p = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(p)
        paths[name] = p
    return paths


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return joined_history(spark, data_dir)


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.outcome_labels(joined_history(spark, data_dir)).select("resultId", "finish_position", "target", "podium")


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.fill_unknown(joined_history(spark, data_dir)).select("resultId", "driverRef", "constructorRef", "circuitRef")


def team_round_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.team_round_totals(joined_history(spark, data_dir))


def season_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """What form each driver and team carried into each race."""
    f = H.season_form(joined_history(spark, data_dir, dedupe=False))
    return f.select("resultId", "driverId", "constructorId", "series", "year", "round", *H.FORM_COLUMNS)


def write_season_form(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    path = os.path.join(out_dir, "season_form")
    season_form(spark, data_dir).write.mode("overwrite").partitionBy("series").parquet(path)
    return path


def attach_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.team_form(joined_history(spark, data_dir)).select("resultId", "constructor_prev_points", "constructor_prev_wins")


def _driver_feature(spark: SparkSession, data_dir: str, col: str) -> DataFrame:
    return H.driver_form(joined_history(spark, data_dir, dedupe=False)).select("resultId", col)


def driver_prev_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _driver_feature(spark, data_dir, "prev_points")


def driver_prev_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return _driver_feature(spark, data_dir, "prev_wins")


def driver_prev_podiums(spark: SparkSession, data_dir: str) -> DataFrame:
    return _driver_feature(spark, data_dir, "driver_prev_podiums")


def driver_prev_avg_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    return _driver_feature(spark, data_dir, "driver_prev_avg_finish")


def constructor_prev_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.team_form(joined_history(spark, data_dir)).select("resultId", "constructor_prev_points")


def constructor_prev_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.team_form(joined_history(spark, data_dir)).select("resultId", "constructor_prev_wins")


def standings_after_each_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.standings_after_each_round(joined_history(spark, data_dir))


def team_standings_after_each_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's championship points, wins and cars started up to and including every round it raced."""
    return H.team_standings_after_each_round(joined_history(spark, data_dir))


def latest_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default season: the largest year in the race calendar, raced or not."""
    races = read_table(spark, data_dir, "races", ["year"])
    return races.agg(F.max("year").cast("int").alias("latest_season"))
