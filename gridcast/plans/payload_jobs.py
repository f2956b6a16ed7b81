"""Jobs over landed result-service payloads.

Payload jobs read ``api_payloads`` and flatten them with
:mod:`gridcast.sources.payloads`. Jobs that work per target round accept a
``targets`` DataFrame; when none is given, the targets are derived from the
landed calendars (every scheduled race), so the work grows with the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import entries as E
from gridcast.plans.tables import payloads
from gridcast.sources import payloads as P

# Parsed payload rows; invalid JSON left out. Leaves are text and parsed leniently.
PAYLOAD_CTE = """
pl AS (
  SELECT DISTINCT payload_id, kind, series, season AS req_season, "round" AS req_round, request_url, fetched_at, body
  FROM api_payloads WHERE json_valid(body)
),
pj AS (
  SELECT pl.* EXCLUDE (body),
         from_json(body, '{"MRData":{"offset":"VARCHAR","RaceTable":{"Races":[{"season":"VARCHAR","round":"VARCHAR","raceName":"VARCHAR","date":"VARCHAR","Circuit":{"circuitId":"VARCHAR"},"Results":[{"position":"VARCHAR","grid":"VARCHAR","points":"VARCHAR","Driver":{"driverId":"VARCHAR"},"Constructor":{"constructorId":"VARCHAR"}}],"QualifyingResults":[{"position":"VARCHAR","Driver":{"driverId":"VARCHAR"},"Constructor":{"constructorId":"VARCHAR"}}]}]}}}') AS j
  FROM pl
),
latest AS (
  SELECT * FROM (
    SELECT payload_id, row_number() OVER (PARTITION BY request_url ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM (SELECT DISTINCT payload_id, request_url, fetched_at FROM pl)
  ) WHERE rn = 1
),
races_x AS (
  SELECT pj.payload_id, pj.series, pj.kind, pj.fetched_at, coalesce(TRY_CAST(j.MRData."offset" AS INTEGER), 0) AS page_offset,
         unnest(j.MRData.RaceTable.Races) AS race
  FROM pj
),
res_all AS (
  SELECT payload_id, series, fetched_at,
         coalesce(TRY_CAST(race.season AS INTEGER), 0) AS season, coalesce(TRY_CAST(race."round" AS INTEGER), 0) AS "round",
         race.raceName AS raceName, race.Circuit.circuitId AS circuitRef,
         e.Driver.driverId AS driverRef, e.Constructor.constructorId AS constructorRef,
         CASE WHEN regexp_full_match(trim(e.grid), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.grid) AS INTEGER) ELSE 0 END AS grid,
         CASE WHEN regexp_full_match(trim(e.position), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.position) AS INTEGER) ELSE 0 END AS position,
         CASE WHEN regexp_full_match(trim(e.points), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(e.points) AS DOUBLE) ELSE 0 END AS points,
         page_offset, idx::INTEGER AS entry_order
  FROM races_x, LATERAL (SELECT unnest(race.Results) AS e, generate_subscripts(race.Results, 1) AS idx)
  WHERE kind = 'results'
),
ingested AS (SELECT * FROM res_all WHERE payload_id IN (SELECT payload_id FROM latest))"""

RESULT_COLS_SQL = """payload_id, series, season, "round", raceName, circuitRef, driverRef, constructorRef, grid, position, points, page_offset, entry_order"""

FLATTEN_RESULTS_SQL = "WITH " + PAYLOAD_CTE + "\nSELECT " + RESULT_COLS_SQL + " FROM res_all"

INGEST_PAYLOADS_SQL = "WITH " + PAYLOAD_CTE + "\nSELECT " + RESULT_COLS_SQL + " FROM ingested"

FLATTEN_QUALIFYING_SQL = "WITH " + PAYLOAD_CTE + """,
q AS (SELECT payload_id, series, req_season, req_round, j.MRData.RaceTable.Races[1] AS race FROM pj
      WHERE kind = 'qualifying' AND payload_id IN (SELECT payload_id FROM latest))
SELECT payload_id, series, req_season AS season, req_round AS "round", coalesce(race.raceName, '') AS raceName,
       race.Circuit.circuitId AS circuitRef, e.Driver.driverId AS driverRef, e.Constructor.constructorId AS constructorRef,
       CASE WHEN regexp_full_match(trim(e.position), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.position) AS INTEGER) ELSE 0 END AS grid,
       idx::INTEGER AS entry_order
FROM q, LATERAL (SELECT unnest(race.QualifyingResults) AS e, generate_subscripts(race.QualifyingResults, 1) AS idx)
WHERE race IS NOT NULL
"""

CALENDAR_CTE = PAYLOAD_CTE + """,
calendar AS (
  SELECT series, coalesce(TRY_CAST(race.season AS INTEGER), 0) AS season, coalesce(TRY_CAST(race."round" AS INTEGER), 0) AS "round",
         race.raceName AS raceName, race.Circuit.circuitId AS circuitRef,
         TRY_CAST(TRY_STRPTIME(trim(race.date), '%Y-%m-%d') AS TIMESTAMP) AS date
  FROM races_x WHERE kind = 'calendar' AND payload_id IN (SELECT payload_id FROM latest)
)"""

FLATTEN_CALENDAR_SQL = "WITH " + CALENDAR_CTE + "\nSELECT series, season, \"round\", raceName, circuitRef, date FROM calendar"


# Default targets: every scheduled race of every landed calendar.
TARGETS_CTE = CALENDAR_CTE + """,
targets AS (SELECT DISTINCT series, season, "round" FROM calendar)"""

HISTORY_BEFORE_ROUND_SQL = "WITH " + TARGETS_CTE + """
SELECT t.series AS target_series, t.season AS target_season, t."round" AS target_round, i.payload_id, i."round",
       i.entry_order, i.driverRef, i.constructorRef, i.position, i.points
FROM targets t JOIN ingested i ON i.series = t.series AND i.season = t.season AND i."round" < t."round"
"""

DRIVER_STANDINGS_SQL = "WITH " + TARGETS_CTE + """
SELECT t.series, t.season, t."round", i.driverRef, sum(i.points)::DOUBLE AS points,
       count(*) FILTER (WHERE i.position = 1)::BIGINT AS wins,
       count(*) FILTER (WHERE i.position BETWEEN 0 AND 3)::BIGINT AS podiums,
       avg(i.position)::DOUBLE AS avg_finish
FROM targets t JOIN ingested i ON i.series = t.series AND i.season = t.season AND i."round" < t."round"
WHERE i.driverRef IS NOT NULL
GROUP BY ALL
"""

TEAM_STANDINGS_SQL = "WITH " + TARGETS_CTE + """
SELECT t.series, t.season, t."round", i.constructorRef, sum(i.points)::DOUBLE AS points,
       count(*) FILTER (WHERE i.position = 1)::BIGINT AS wins
FROM targets t JOIN ingested i ON i.series = t.series AND i.season = t.season AND i."round" < t."round"
WHERE i.constructorRef IS NOT NULL
GROUP BY ALL
"""

ROUND_ENTRIES_SQL = "WITH " + TARGETS_CTE + """
SELECT series, season, "round", raceName, circuitRef, driverRef, constructorRef, grid FROM (
  SELECT i.*, row_number() OVER (PARTITION BY i.series, i.season, i."round", i.driverRef, i.constructorRef
                                 ORDER BY i.page_offset, i.entry_order, i.payload_id) AS rn
  FROM ingested i SEMI JOIN targets t ON i.series = t.series AND i.season = t.season AND i."round" = t."round"
) WHERE rn = 1
"""

LATEST_LINEUP_SQL = "WITH " + TARGETS_CTE + """,
src AS (
  SELECT t.series, t.season, t."round", max(i."round") AS source_round
  FROM targets t JOIN ingested i ON i.series = t.series AND i.season = t.season AND i."round" < t."round"
  GROUP BY ALL
)
SELECT DISTINCT s.series, s.season, s."round", s.source_round, i.driverRef, i.constructorRef
FROM src s JOIN ingested i ON i.series = s.series AND i.season = s.season AND i."round" = s.source_round
"""


def calendar_targets(calendar: DataFrame) -> DataFrame:
    """Every scheduled race as a target, with its name and circuit."""
    return calendar.select(*E.TARGET_KEYS, "raceName", "circuitRef").dropDuplicates(E.TARGET_KEYS)


def default_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_targets(P.flatten_calendar(payloads(spark, data_dir)))


def ingested_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.ingest_results(payloads(spark, data_dir))


def ingest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid fetch of every results request, one row per result entry."""
    return P.ingest_results(payloads(spark, data_dir))


def write_ingested(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the quarantine of invalid bodies and the flattened results, qualifying and calendar tables."""
    p = payloads(spark, data_dir)
    out = {
        "quarantine": os.path.join(out_dir, "quarantine"),
        "results": os.path.join(out_dir, "results"),
        "qualifying": os.path.join(out_dir, "qualifying"),
        "calendar": os.path.join(out_dir, "calendar"),
    }
    P.quarantine(p).write.mode("overwrite").parquet(out["quarantine"])
    P.ingest_results(p).write.mode("overwrite").partitionBy("series").parquet(out["results"])
    P.flatten_qualifying(p).write.mode("overwrite").parquet(out["qualifying"])
    P.flatten_calendar(p).write.mode("overwrite").parquet(out["calendar"])
    return out


def flatten_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flatten_results(payloads(spark, data_dir))


def flatten_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flatten_qualifying(payloads(spark, data_dir))


def flatten_calendar(spark: SparkSession, data_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Scheduled races of every landed calendar, ordered by round within each series and season.

    With ``requests`` (series, season) only those seasons are returned, and one
    without races is an error.
    """
    calendar = P.flatten_calendar(payloads(spark, data_dir))
    if requests is not None:
        P.require_calendar(calendar, requests)
        calendar = calendar.join(requests.select("series", "season").distinct(), ["series", "season"], "left_semi")
    return calendar.orderBy("series", "season", "round")


def history_before_round(spark: SparkSession, data_dir: str, targets: DataFrame | None = None) -> DataFrame:
    t = targets if targets is not None else default_targets(spark, data_dir)
    return E.history_before_round(ingested_results(spark, data_dir), t)


def driver_standings(spark: SparkSession, data_dir: str, targets: DataFrame | None = None) -> DataFrame:
    t = targets if targets is not None else default_targets(spark, data_dir)
    return E.driver_standings(ingested_results(spark, data_dir), t)


def team_standings(spark: SparkSession, data_dir: str, targets: DataFrame | None = None) -> DataFrame:
    t = targets if targets is not None else default_targets(spark, data_dir)
    return E.team_standings(ingested_results(spark, data_dir), t)


def round_entries(spark: SparkSession, data_dir: str, targets: DataFrame | None = None) -> DataFrame:
    t = targets if targets is not None else default_targets(spark, data_dir)
    return E.round_entries(ingested_results(spark, data_dir), t).drop("entry_order")


def latest_lineup(spark: SparkSession, data_dir: str, targets: DataFrame | None = None) -> DataFrame:
    t = targets if targets is not None else default_targets(spark, data_dir)
    return E.latest_lineup(ingested_results(spark, data_dir), t)
