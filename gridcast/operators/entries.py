"""Entry lists for target rounds with season-to-date standings.

A *target* is a ``(series, season, round)`` row; every operator here takes a
DataFrame of targets, so one job serves any number of races at once.

Standings before a target round are an as-of lookup: per (season, ref) the
results are reduced to one row per round with running totals, and each
(target, ref) row picks the totals of the latest round strictly before the
target. The lookup is a union of both row kinds sorted in one window per
(series, season, ref) -- a partition holds one entrant's season -- so the
cost is linear in the results instead of one copy of the season per target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.expressions import floor_avg_finish

TARGET_KEYS = ["series", "season", "round"]
SEASON = ["series", "season"]

INPUT_COLUMNS = [
    "season",
    "year",
    "round",
    "raceName",
    "driverRef",
    "constructorRef",
    "circuitRef",
    "driverId",
    "constructorId",
    "circuitId",
    "grid",
    "prev_points",
    "prev_wins",
    "driver_prev_podiums",
    "driver_prev_avg_finish",
    "constructor_prev_points",
    "constructor_prev_wins",
]

ROUND_INPUT_COLUMNS = ["series"] + INPUT_COLUMNS + ["entry_source"]


def distinct_targets(targets: DataFrame) -> DataFrame:
    return targets.select(*TARGET_KEYS).distinct()


def history_before_round(results: DataFrame, targets: DataFrame) -> DataFrame:
    """One row per target and result row of its season in a strictly earlier round."""
    t = distinct_targets(targets).select(
        F.col("series").alias("target_series"),
        F.col("season").alias("target_season"),
        F.col("round").alias("target_round"),
    )
    r = results.select("series", "season", "payload_id", "round", "entry_order", "driverRef", "constructorRef", "position", "points")
    joined = r.join(
        t,
        (r.series == t.target_series) & (r.season == t.target_season) & (r["round"] < t.target_round),
    )
    return joined.select(
        "target_series",
        "target_season",
        "target_round",
        "payload_id",
        "round",
        "entry_order",
        "driverRef",
        "constructorRef",
        "position",
        "points",
    )


def _asof_totals(per_round: DataFrame, targets: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Totals of ``value_cols`` over rounds strictly before each target, per (target, key).

    ``per_round`` has one row per (series, season, round, key). Output rows
    exist for each target and each key with at least one earlier round.
    """
    w_run = Window.partitionBy(*SEASON, key).orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    cum = per_round.select(
        *SEASON,
        key,
        "round",
        F.lit(1).alias("_tag"),
        *[F.sum(c).over(w_run).alias(c) for c in value_cols],
    )
    first = per_round.groupBy(*SEASON, key).agg(F.min("round").alias("_first"))
    t = distinct_targets(targets)
    skeleton = (
        t.join(first, SEASON)
        .filter(F.col("_first") < F.col("round"))
        .select(*SEASON, key, "round", F.lit(0).alias("_tag"), *[F.lit(None).cast("double").alias(c) for c in value_cols])
    )
    both = cum.select(*SEASON, key, "round", "_tag", *[F.col(c).cast("double") for c in value_cols]).unionByName(skeleton)
    w = Window.partitionBy(*SEASON, key).orderBy("round", "_tag").rowsBetween(Window.unboundedPreceding, 0)
    filled = both.select(
        *SEASON, key, "round", "_tag", *[F.last(c, ignorenulls=True).over(w).alias(c) for c in value_cols]
    )
    return filled.filter(F.col("_tag") == 0).drop("_tag")


def driver_standings(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target and driverRef over earlier rounds: points, wins, podiums, mean position.

    A missing position was read as 0; it counts as a podium and lowers the mean.
    """
    per_round = (
        results.filter(F.col("driverRef").isNotNull())
        .groupBy(*SEASON, "round", "driverRef")
        .agg(
            F.sum("points").alias("points"),
            F.count_if(F.col("position") == 1).alias("wins"),
            F.count_if(F.col("position").between(0, 3)).alias("podiums"),
            F.sum("position").alias("pos_sum"),
            F.count(F.lit(1)).alias("pos_n"),
        )
    )
    tot = _asof_totals(per_round, targets, "driverRef", ["points", "wins", "podiums", "pos_sum", "pos_n"])
    return tot.select(
        *TARGET_KEYS,
        "driverRef",
        F.col("points").cast("double").alias("points"),
        F.col("wins").cast("long").alias("wins"),
        F.col("podiums").cast("long").alias("podiums"),
        (F.col("pos_sum") / F.col("pos_n")).alias("avg_finish"),
    )


def team_standings(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target and constructorRef over earlier rounds: points and wins."""
    per_round = (
        results.filter(F.col("constructorRef").isNotNull())
        .groupBy(*SEASON, "round", "constructorRef")
        .agg(F.sum("points").alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
    )
    tot = _asof_totals(per_round, targets, "constructorRef", ["points", "wins"])
    return tot.select(
        *TARGET_KEYS,
        "constructorRef",
        F.col("points").cast("double").alias("points"),
        F.col("wins").cast("long").alias("wins"),
    )


def round_entries(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Entrants of each target from its results: first row per (driverRef, constructorRef).

    Order is (page_offset, entry_order, payload_id); NULL refs compare equal,
    as window partitions group NULLs together.
    """
    t = distinct_targets(targets)
    rows = results.join(t, TARGET_KEYS, "left_semi")
    w = Window.partitionBy(*TARGET_KEYS, "driverRef", "constructorRef").orderBy("page_offset", "entry_order", "payload_id")
    first = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return first.select(
        *TARGET_KEYS,
        "raceName",
        "circuitRef",
        "driverRef",
        "constructorRef",
        "grid",
        (F.col("page_offset") + F.col("entry_order")).alias("entry_order"),
    )


def entries_with_fallback(sources: list[tuple[str, DataFrame]]) -> DataFrame:
    """Per target, the entrants of the first source in ``sources`` that has any.

    Each source is (entry_source label, rows with TARGET_KEYS, raceName,
    circuitRef, driverRef, constructorRef, grid, entry_order). The choice is a
    window minimum over the target's rows, so no join back is needed.
    """
    cols = [*TARGET_KEYS, "raceName", "circuitRef", "driverRef", "constructorRef", "grid", "entry_order"]
    tagged = [
        df.select(*cols).withColumns({"entry_source": F.lit(label), "_prio": F.lit(i)})
        for i, (label, df) in enumerate(sources)
    ]
    union = reduce(lambda a, b: a.unionByName(b), tagged)
    best = F.min("_prio").over(Window.partitionBy(*TARGET_KEYS))
    return union.withColumn("_best", best).filter(F.col("_prio") == F.col("_best")).drop("_prio", "_best")


def qualifying_entries(qualifying: DataFrame, targets: DataFrame) -> DataFrame:
    """All qualifying rows of each target, repeats kept, latest fetch only."""
    t = distinct_targets(targets)
    return qualifying.join(t, TARGET_KEYS, "left_semi").select(
        *TARGET_KEYS, "raceName", "circuitRef", "driverRef", "constructorRef", "grid", "entry_order"
    )


def attach_standings(entries: DataFrame, results: DataFrame) -> DataFrame:
    """Attach season-to-date standings before each entrant's target round, with defaults.

    Missing values give 0, except the mean finish, which gives grid; then a
    mean finish at most 0 becomes max(grid, 1). A NULL ref gets defaults.
    """
    targets = entries.select(*TARGET_KEYS)
    ds = driver_standings(results, targets)
    ts = team_standings(results, targets)
    e = entries.withColumn("_grid", F.coalesce(F.col("grid").cast("double"), F.lit(0.0)))
    j = e.join(
        ds.select(
            *TARGET_KEYS,
            "driverRef",
            F.col("points").alias("_dp"),
            F.col("wins").alias("_dw"),
            F.col("podiums").alias("_dpod"),
            F.col("avg_finish").alias("_davg"),
        ),
        [*TARGET_KEYS, "driverRef"],
        "left",
    ).join(
        ts.select(*TARGET_KEYS, "constructorRef", F.col("points").alias("_tp"), F.col("wins").alias("_tw")),
        [*TARGET_KEYS, "constructorRef"],
        "left",
    )
    zero = F.lit(0.0)
    return j.withColumns(
        {
            "grid": F.col("_grid"),
            "prev_points": F.coalesce(F.col("_dp"), zero),
            "prev_wins": F.coalesce(F.col("_dw").cast("double"), zero),
            "driver_prev_podiums": F.coalesce(F.col("_dpod").cast("double"), zero),
            "driver_prev_avg_finish": floor_avg_finish(F.coalesce(F.col("_davg"), F.col("_grid")), F.col("_grid")),
            "constructor_prev_points": F.coalesce(F.col("_tp"), zero),
            "constructor_prev_wins": F.coalesce(F.col("_tw").cast("double"), zero),
        }
    ).drop("_grid", "_dp", "_dw", "_dpod", "_davg", "_tp", "_tw")


def ref_to_id(dim: DataFrame, ref: str, id_col: str) -> DataFrame:
    """One row per non-null ref with the highest id among rows sharing it."""
    return dim.filter(F.col(ref).isNotNull()).groupBy(ref).agg(F.max(id_col).alias(id_col))


def attach_ids(
    entries: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    circuits: DataFrame,
) -> DataFrame:
    """Map refs to historical ids by exact equality; unknown or NULL refs give NULL."""
    e = entries.drop("driverId", "constructorId", "circuitId")
    return (
        e.join(ref_to_id(drivers, "driverRef", "driverId"), "driverRef", "left")
        .join(ref_to_id(constructors, "constructorRef", "constructorId"), "constructorRef", "left")
        .join(ref_to_id(circuits, "circuitRef", "circuitId"), "circuitRef", "left")
    )


def latest_lineup(results: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct (driverRef, constructorRef) pairs of the last raced round before each target."""
    t = distinct_targets(targets)
    rounds = results.select(*SEASON, F.col("round").alias("source_round")).distinct()
    src = (
        t.join(rounds, SEASON)
        .filter(F.col("source_round") < F.col("round"))
        .groupBy(*TARGET_KEYS)
        .agg(F.max("source_round").alias("source_round"))
    )
    r = results.select(*SEASON, F.col("round").alias("source_round"), "driverRef", "constructorRef")
    return src.join(r, [*SEASON, "source_round"]).select(*TARGET_KEYS, "source_round", "driverRef", "constructorRef").distinct()


def carried_entries(results: DataFrame, targets: DataFrame) -> DataFrame:
    """The last raced line-up carried to each target with grid 0 and the target's name and circuit."""
    lineup = latest_lineup(results, targets)
    names = targets.select(*TARGET_KEYS, "raceName", "circuitRef").dropDuplicates(TARGET_KEYS)
    return lineup.join(names, TARGET_KEYS).select(
        *TARGET_KEYS,
        "raceName",
        "circuitRef",
        "driverRef",
        "constructorRef",
        F.lit(0).alias("grid"),
        F.lit(None).cast("int").alias("entry_order"),
    )


def finish_inputs(
    entries: DataFrame,
    results: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    circuits: DataFrame,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Standings and ids for chosen entrants, in the fixed race-input column order."""
    with_stats = attach_standings(entries, results)
    with_ids = attach_ids(with_stats, drivers, constructors, circuits)
    return with_ids.withColumn("year", F.col("season")).select(*ROUND_INPUT_COLUMNS, "entry_order", *extra)


def next_race(calendar: DataFrame, as_of: Column) -> DataFrame:
    """Per (series, season): the earliest race dated strictly after ``as_of`` (ties: lowest round);
    if none qualifies, the race with the highest round. NULL dates never qualify."""
    upcoming = F.when(F.col("date") > as_of, F.struct("date", "round", "raceName", "circuitRef"))
    agg = calendar.groupBy(*SEASON).agg(
        F.min(upcoming).alias("_next"),
        F.max(F.struct("round", "date", "raceName", "circuitRef")).alias("_last"),
    )
    pick = F.when(F.col("_next").isNotNull(), F.struct("_next.round", "_next.raceName", "_next.circuitRef", "_next.date")).otherwise(
        F.struct("_last.round", "_last.raceName", "_last.circuitRef", "_last.date")
    )
    return agg.select(*SEASON, pick.alias("p")).select(
        *SEASON,
        F.col("p.round").alias("round"),
        F.col("p.raceName").alias("raceName"),
        F.col("p.circuitRef").alias("circuitRef"),
        F.col("p.date").alias("date"),
    )


def raise_unresolved(unresolved: DataFrame, what: str) -> None:
    """Raise one error naming all unresolved targets."""
    rows = unresolved.select(*TARGET_KEYS).distinct().orderBy(*TARGET_KEYS).collect()
    if rows:
        names = ", ".join(f"{r['series']} {r['season']} round {r['round']}" for r in rows)
        raise ValueError(f"{what}: {names}")
