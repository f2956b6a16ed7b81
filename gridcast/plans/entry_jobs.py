"""Entry lists with standings for target rounds, with the fallbacks between sources.

For each target the entrants come from the first source that has any:
the round's results, then its qualifying list, then (for the next race of a
season) the last raced line-up carried forward. Standings, ids and floors
are attached the same way for every source, so the columns always agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import entries as E
from gridcast.plans.payload_jobs import CALENDAR_CTE, calendar_targets, ingested_results
from gridcast.plans.tables import dimension_refs, payloads
from gridcast.sources import payloads as P
from gridcast.sources.tables import read_table
from gridcast.session import cut_lineage
from gridcast.sources.writers import write_race_inputs

# Targets: every scheduled race of a season that has landed results.
ROUND_TARGETS_CTE = CALENDAR_CTE + """,
targets AS (
  SELECT DISTINCT series, season, "round" FROM calendar c
  WHERE EXISTS (SELECT 1 FROM ingested i WHERE i.series = c.series AND i.season = c.season)
),
qual AS (
  SELECT payload_id, series, req_season AS season, req_round AS "round", coalesce(race.raceName, '') AS raceName,
         race.Circuit.circuitId AS circuitRef, e.Driver.driverId AS driverRef, e.Constructor.constructorId AS constructorRef,
         CASE WHEN regexp_full_match(trim(e.position), '[+-]?[0-9]+') THEN TRY_CAST(trim(e.position) AS INTEGER) ELSE 0 END AS grid
  FROM (SELECT payload_id, series, req_season, req_round, j.MRData.RaceTable.Races[1] AS race FROM pj
        WHERE kind = 'qualifying' AND payload_id IN (SELECT payload_id FROM latest)) q,
       LATERAL (SELECT unnest(race.QualifyingResults) AS e)
  WHERE race IS NOT NULL
),
from_results AS (
  SELECT series, season, "round", raceName, circuitRef, driverRef, constructorRef, grid FROM (
    SELECT i.*, row_number() OVER (PARTITION BY i.series, i.season, i."round", i.driverRef, i.constructorRef
                                   ORDER BY i.page_offset, i.entry_order, i.payload_id) AS rn
    FROM ingested i SEMI JOIN targets t ON i.series = t.series AND i.season = t.season AND i."round" = t."round"
  ) WHERE rn = 1
),
entrants AS (
  SELECT *, 'results' AS entry_source FROM from_results
  UNION ALL
  SELECT q.series, q.season, q."round", q.raceName, q.circuitRef, q.driverRef, q.constructorRef, q.grid, 'qualifying'
  FROM qual q SEMI JOIN targets t ON q.series = t.series AND q.season = t.season AND q."round" = t."round"
  WHERE NOT EXISTS (SELECT 1 FROM from_results r WHERE r.series = q.series AND r.season = q.season AND r."round" = q."round")
),
ds AS (
  SELECT t.series, t.season, t."round", i.driverRef, sum(i.points) AS p, count(*) FILTER (WHERE i.position = 1) AS w,
         count(*) FILTER (WHERE i.position BETWEEN 0 AND 3) AS pod, avg(i.position) AS a
  FROM (SELECT DISTINCT series, season, "round" FROM entrants) t
  JOIN ingested i ON i.series = t.series AND i.season = t.season AND i."round" < t."round"
  WHERE i.driverRef IS NOT NULL GROUP BY ALL
),
cs AS (
  SELECT t.series, t.season, t."round", i.constructorRef, sum(i.points) AS p, count(*) FILTER (WHERE i.position = 1) AS w
  FROM (SELECT DISTINCT series, season, "round" FROM entrants) t
  JOIN ingested i ON i.series = t.series AND i.season = t.season AND i."round" < t."round"
  WHERE i.constructorRef IS NOT NULL GROUP BY ALL
),
stood AS (
  SELECT e.*, coalesce(e.grid, 0)::DOUBLE AS g, coalesce(ds.p, 0)::DOUBLE AS prev_points, coalesce(ds.w, 0)::DOUBLE AS prev_wins,
         coalesce(ds.pod, 0)::DOUBLE AS driver_prev_podiums, coalesce(ds.a, coalesce(e.grid, 0))::DOUBLE AS raw_avg,
         coalesce(cs.p, 0)::DOUBLE AS constructor_prev_points, coalesce(cs.w, 0)::DOUBLE AS constructor_prev_wins
  FROM entrants e
  LEFT JOIN ds ON ds.series = e.series AND ds.season = e.season AND ds."round" = e."round" AND ds.driverRef = e.driverRef
  LEFT JOIN cs ON cs.series = e.series AND cs.season = e.season AND cs."round" = e."round" AND cs.constructorRef = e.constructorRef
),
dref AS (SELECT driverRef, max(driverId) AS driverId FROM drivers WHERE driverRef IS NOT NULL GROUP BY 1),
cref AS (SELECT constructorRef, max(constructorId) AS constructorId FROM constructors WHERE constructorRef IS NOT NULL GROUP BY 1),
ciref AS (SELECT circuitRef, max(circuitId) AS circuitId FROM circuits WHERE circuitRef IS NOT NULL GROUP BY 1),
inputs AS (
  SELECT s.series, s.season, s.season AS year, s."round", s.raceName, s.driverRef, s.constructorRef, s.circuitRef,
         dref.driverId, cref.constructorId, ciref.circuitId, s.g AS grid, s.prev_points, s.prev_wins, s.driver_prev_podiums,
         CASE WHEN s.raw_avg > 0 THEN s.raw_avg ELSE greatest(s.g, 1) END AS driver_prev_avg_finish,
         s.constructor_prev_points, s.constructor_prev_wins, s.entry_source
  FROM stood s
  LEFT JOIN dref ON dref.driverRef = s.driverRef
  LEFT JOIN cref ON cref.constructorRef = s.constructorRef
  LEFT JOIN ciref ON ciref.circuitRef = s.circuitRef
)"""

ROUND_INPUTS_SQL = "WITH " + ROUND_TARGETS_CTE + "\nSELECT * FROM inputs"

ENTRIES_WITH_FALLBACK_SQL = "WITH " + ROUND_TARGETS_CTE + """
SELECT series, season, "round", raceName, circuitRef, driverRef, constructorRef, grid, entry_source FROM entrants
"""

ATTACH_STANDINGS_SQL = "WITH " + ROUND_TARGETS_CTE + """
SELECT series, season, "round", driverRef, constructorRef, grid, prev_points, prev_wins, driver_prev_podiums,
       driver_prev_avg_finish, constructor_prev_points, constructor_prev_wins
FROM inputs WHERE entry_source = 'results'
"""

NEXT_RACE_SQL = "WITH " + CALENDAR_CTE + """,
as_of_time AS (
  SELECT max(c.date) AS t FROM calendar c
  WHERE EXISTS (SELECT 1 FROM ingested i WHERE i.series = c.series AND i.season = c.season AND i."round" = c."round")
),
ranked AS (
  SELECT c.*, row_number() OVER (PARTITION BY series, season ORDER BY date, "round") AS up,
         row_number() OVER (PARTITION BY series, season ORDER BY "round" DESC) AS last
  FROM calendar c, as_of_time WHERE c.date > as_of_time.t
)
SELECT series, season, "round", raceName, circuitRef, date FROM ranked WHERE up = 1
UNION ALL
SELECT series, season, "round", raceName, circuitRef, date FROM (
  SELECT c.*, row_number() OVER (PARTITION BY series, season ORDER BY "round" DESC) AS rn FROM calendar c
) x WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM calendar c2, as_of_time WHERE c2.series = x.series AND c2.season = x.season AND c2.date > as_of_time.t
)
"""

ATTACH_IDS_SQL = """
WITH ri AS (SELECT DISTINCT input_file, line_no, driverRef, constructorRef, circuitRef FROM race_inputs),
dref AS (SELECT driverRef, max(driverId) AS driverId FROM drivers WHERE driverRef IS NOT NULL GROUP BY 1),
cref AS (SELECT constructorRef, max(constructorId) AS constructorId FROM constructors WHERE constructorRef IS NOT NULL GROUP BY 1),
ciref AS (SELECT circuitRef, max(circuitId) AS circuitId FROM circuits WHERE circuitRef IS NOT NULL GROUP BY 1)
SELECT ri.input_file, ri.line_no, dref.driverId, cref.constructorId, ciref.circuitId
FROM ri LEFT JOIN dref USING (driverRef) LEFT JOIN cref USING (constructorRef) LEFT JOIN ciref USING (circuitRef)
"""


def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(P.flatten_calendar(payloads(spark, data_dir)))


def _qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(P.flatten_qualifying(payloads(spark, data_dir)))


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingested results, parsed once and materialised: every entry-list job reads them several times."""
    return cut_lineage(ingested_results(spark, data_dir))


def targets_with_results(calendar: DataFrame, results: DataFrame) -> DataFrame:
    """Scheduled races of seasons that have landed results."""
    seasons = results.select(*E.SEASON).distinct()
    return calendar_targets(calendar).join(seasons, E.SEASON, "left_semi")


def default_as_of(calendar: DataFrame, results: DataFrame) -> Column:
    """The date of the latest scheduled race that has landed results, as a literal.

    Landing times are not a clock (late pages land months after the race),
    so "now" for the data is the last race it holds results for.
    """
    raced = results.select(*E.TARGET_KEYS).distinct()
    row = calendar.join(raced, E.TARGET_KEYS, "left_semi").agg(F.max("date").cast("string").alias("t")).collect()[0]
    # Built from text: a Python datetime literal would be read in the machine's time zone.
    return F.lit(row["t"]).cast("timestamp_ntz")


def _round_sources(results: DataFrame, qualifying: DataFrame, targets: DataFrame) -> list[tuple[str, DataFrame]]:
    return [
        ("results", E.round_entries(results, targets)),
        ("qualifying", E.qualifying_entries(qualifying, targets)),
    ]


def round_inputs_of(
    results: DataFrame,
    qualifying: DataFrame,
    targets: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    circuits: DataFrame,
    check: bool = True,
) -> DataFrame:
    """Entry list with standings for each target; raises for a target whose season has no results."""
    if check:
        seasons = results.select(*E.SEASON).distinct()
        E.raise_unresolved(E.distinct_targets(targets).join(seasons, E.SEASON, "left_anti"), "no results for the season of")
    chosen = E.entries_with_fallback(_round_sources(results, qualifying, targets))
    return E.finish_inputs(chosen, results, drivers, constructors, circuits)


def round_inputs(spark: SparkSession, data_dir: str, targets: DataFrame | None = None) -> DataFrame:
    """Entry lists of the target rounds with season-to-date standings and ids."""
    results = _results(spark, data_dir)
    t = targets if targets is not None else targets_with_results(_calendar(spark, data_dir), results)
    d, c, ci = dimension_refs(spark, data_dir)
    return round_inputs_of(results, _qualifying(spark, data_dir), t, d, c, ci).drop("entry_order")


def entries_with_fallback(spark: SparkSession, data_dir: str, targets: DataFrame | None = None) -> DataFrame:
    results = _results(spark, data_dir)
    t = targets if targets is not None else targets_with_results(_calendar(spark, data_dir), results)
    chosen = E.entries_with_fallback(_round_sources(results, _qualifying(spark, data_dir), t))
    return chosen.select(*E.TARGET_KEYS, "raceName", "circuitRef", "driverRef", "constructorRef", "grid", "entry_source")


def attach_standings(spark: SparkSession, data_dir: str, targets: DataFrame | None = None) -> DataFrame:
    """Round entrants from results with season-to-date standings and newcomer defaults."""
    results = _results(spark, data_dir)
    t = targets if targets is not None else targets_with_results(_calendar(spark, data_dir), results)
    stood = E.attach_standings(E.round_entries(results, t), results)
    return stood.select(
        *E.TARGET_KEYS,
        "driverRef",
        "constructorRef",
        "grid",
        "prev_points",
        "prev_wins",
        "driver_prev_podiums",
        "driver_prev_avg_finish",
        "constructor_prev_points",
        "constructor_prev_wins",
    )


def attach_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical ids for the refs of every landed entry-list line (stored ids ignored)."""
    lines = read_table(spark, data_dir, "race_inputs", ["input_file", "line_no", "driverRef", "constructorRef", "circuitRef"])
    lines = lines.dropDuplicates(["input_file", "line_no"])
    d, c, ci = dimension_refs(spark, data_dir)
    return E.attach_ids(lines, d, c, ci).select("input_file", "line_no", "driverId", "constructorId", "circuitId")


def next_race(spark: SparkSession, data_dir: str, as_of: Column | None = None) -> DataFrame:
    """Per series and season, the first race after ``as_of``, else the season's last race."""
    cal = _calendar(spark, data_dir)
    t = as_of if as_of is not None else default_as_of(cal, _results(spark, data_dir))
    return E.next_race(cal, t)


def approximate_candidates_of(
    results: DataFrame, targets: DataFrame, drivers: DataFrame, constructors: DataFrame, circuits: DataFrame, check: bool = True
) -> DataFrame:
    """The last raced line-up carried to each target, grid 0, with standings and ids."""
    if check:
        earlier = results.select(*E.SEASON, F.col("round").alias("_r")).distinct()
        has = E.distinct_targets(targets).join(earlier, E.SEASON).filter(F.col("_r") < F.col("round")).select(*E.TARGET_KEYS)
        E.raise_unresolved(E.distinct_targets(targets).join(has, E.TARGET_KEYS, "left_anti"), "no earlier results to carry forward for")
    carried = E.carried_entries(results, targets).withColumn("entry_source", F.lit("carried"))
    return E.finish_inputs(carried, results, drivers, constructors, circuits)


def approximate_candidates(spark: SparkSession, data_dir: str, targets: DataFrame | None = None) -> DataFrame:
    """Carried line-ups for the given targets; by default every scheduled race after a raced round."""
    results = _results(spark, data_dir)
    if targets is None:
        earlier = results.select(*E.SEASON, F.col("round").alias("_r")).distinct()
        cal = calendar_targets(_calendar(spark, data_dir))
        targets = cal.join(earlier, E.SEASON).filter(F.col("_r") < F.col("round")).drop("_r").dropDuplicates(E.TARGET_KEYS)
    d, c, ci = dimension_refs(spark, data_dir)
    return approximate_candidates_of(results, targets, d, c, ci).drop("entry_order")


def _all_sources(results: DataFrame, qualifying: DataFrame, targets: DataFrame) -> list[tuple[str, DataFrame]]:
    return _round_sources(results, qualifying, targets) + [("carried", E.carried_entries(results, targets))]


def next_race_candidates_of(
    calendar: DataFrame,
    results: DataFrame,
    qualifying: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    circuits: DataFrame,
    as_of: Column,
    season: int | None = None,
) -> DataFrame:
    """Entry list of each series' next race: results, else qualifying, else the carried line-up."""
    if season is None:
        latest = calendar.groupBy("series").agg(F.max("season").alias("season"))
        cal = calendar.join(latest, ["series", "season"], "left_semi")
    else:
        cal = calendar.filter(F.col("season") == season)
    targets = E.next_race(cal, as_of)
    chosen = E.entries_with_fallback(_all_sources(results, qualifying, targets))
    E.raise_unresolved(E.distinct_targets(targets).join(chosen.select(*E.TARGET_KEYS), E.TARGET_KEYS, "left_anti"), "no entrants for the next race")
    return E.finish_inputs(chosen, results, drivers, constructors, circuits)


def next_race_candidates(spark: SparkSession, data_dir: str, as_of: Column | None = None, season: int | None = None) -> DataFrame:
    cal = _calendar(spark, data_dir)
    results = _results(spark, data_dir)
    t = as_of if as_of is not None else default_as_of(cal, results)
    d, c, ci = dimension_refs(spark, data_dir)
    return next_race_candidates_of(cal, results, _qualifying(spark, data_dir), d, c, ci, t, season).drop("entry_order")


def requested_round_inputs_of(
    calendar: DataFrame,
    results: DataFrame,
    qualifying: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    circuits: DataFrame,
    targets: DataFrame,
    as_of: Column,
) -> DataFrame:
    """Inputs for requested rounds; a round without entrants is replaced by its season's next race.

    ``requested_round`` is the round asked for; ``round`` the one delivered.
    Targets that resolve nowhere raise one error naming all of them.
    """
    t = E.distinct_targets(targets)
    # The entrant sets are small next to the results; they are materialised so
    # that the check for unresolved targets does not recompute them.
    direct = cut_lineage(E.entries_with_fallback(_round_sources(results, qualifying, t)).withColumn("requested_round", F.col("round")))
    unresolved = t.join(direct.select(*E.TARGET_KEYS).distinct(), E.TARGET_KEYS, "left_anti")
    season_cal = calendar.join(unresolved.select(*E.SEASON).distinct(), E.SEASON, "left_semi")
    nxt = cut_lineage(E.next_race(season_cal, as_of))
    replaced_targets = unresolved.select(*E.SEASON, F.col("round").alias("requested_round")).join(nxt, E.SEASON)
    replaced = E.entries_with_fallback(_all_sources(results, qualifying, nxt))
    replaced = cut_lineage(replaced.join(replaced_targets.select(*E.TARGET_KEYS, "requested_round"), E.TARGET_KEYS))
    resolved = replaced.select(*E.SEASON, F.col("requested_round").alias("round")).distinct()
    E.raise_unresolved(unresolved.join(resolved, E.TARGET_KEYS, "left_anti"), "no entrants for requested rounds")
    chosen = direct.unionByName(replaced)
    return E.finish_inputs(chosen, results, drivers, constructors, circuits, extra=("requested_round",))


def requested_round_inputs(
    spark: SparkSession,
    data_dir: str,
    targets: DataFrame | None = None,
    as_of: Column | None = None,
    output_path: str | None = None,
) -> DataFrame:
    """Inputs of the requested rounds (by default every scheduled race of each series' latest season)."""
    cal = _calendar(spark, data_dir)
    results = _results(spark, data_dir)
    if targets is None:
        latest = cal.groupBy("series").agg(F.max("season").alias("season"))
        targets = calendar_targets(cal.join(latest, ["series", "season"], "left_semi"))
    t = as_of if as_of is not None else default_as_of(cal, results)
    d, c, ci = dimension_refs(spark, data_dir)
    out = requested_round_inputs_of(cal, results, _qualifying(spark, data_dir), d, c, ci, targets, t).drop("entry_order")
    if output_path:
        write_race_inputs(out, output_path)
    return out
