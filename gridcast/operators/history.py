"""Race history: typed loading, the star join and season-to-date form.

A season is ``(series, year)``; time inside a season is the round number.
Every result row gets the form its driver and team carried into that race,
computed with windows that exclude the row's own race:

* driver form uses the driver's earlier *rows* of the season in
  ``(round, resultId)`` order, so a driver listed twice in one race sees the
  first listing from the second;
* team form uses a RANGE frame over strictly earlier *rounds*, so teammates
  in the same race never see each other's result.

Both windows are partitioned by (entity, series, year): a partition is one
driver's or one team's season, which stays small however large the history
grows, and the works team's many cars are spread over its many seasons.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.expressions import floor_avg_finish, ref_or_unknown

SEASON_KEYS = ["series", "year"]

#: Results that one task joins, sorts and sums at a time, on average.
ROWS_PER_TASK = 400_000

FORM_COLUMNS = [
    "prev_points",
    "prev_wins",
    "driver_prev_podiums",
    "driver_prev_avg_finish",
    "constructor_prev_points",
    "constructor_prev_wins",
]


def typed_history(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per distinct resultId with its season keys; rows of unknown races are kept.

    ``position`` text becomes an integer, NULL when it is the no-value marker
    or not a whole number.
    """
    pos_text = F.trim(F.col("position"))
    r = results.dropDuplicates(["resultId"]).select(
        "resultId",
        "raceId",
        "driverId",
        "constructorId",
        "grid",
        F.when(pos_text.rlike(r"^[+-]?[0-9]+$"), pos_text.try_cast("int")).alias("position"),
        "positionOrder",
        "points",
        "statusId",
    )
    ra = races.select("raceId", "series", "year", "round")
    return r.join(ra, "raceId", "left").select(
        "resultId",
        "raceId",
        "driverId",
        "constructorId",
        "series",
        "year",
        "round",
        "grid",
        "position",
        "positionOrder",
        "points",
        "statusId",
    )


def parts_for(results: DataFrame) -> int:
    """Partitions to deal joined ``results`` into, so that the memory of a task does not grow with the history."""
    return max(results.sparkSession.sparkContext.defaultParallelism, math.ceil(results.count() / ROWS_PER_TASK))


def without_copies(joined: DataFrame) -> DataFrame:
    """Each resultId once. Copies of a result share its driver, so rows dealt by driver are not shuffled again."""
    copies = Window.partitionBy("driverId", "resultId").orderBy("raceId")
    return joined.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def star_join(
    results: DataFrame,
    races: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    circuits: DataFrame,
    dedupe: bool = True,
) -> DataFrame:
    """Inner-join results to races, drivers, teams and circuits; orphans drop out.

    Copies of a result (same resultId) are identical, so each resultId is
    kept once. ``raceName`` is the race's name as stored; refs are as stored.
    Join strategies are left to Catalyst and adaptive execution, which
    broadcast a dimension only when its measured size is under the
    broadcast threshold and split the skewed works-team partition otherwise.

    The joined rows are dealt by driver into partitions whose number follows the
    number of results, so the memory of a task does not grow with the history.
    Copies of a result share its driver and are dropped there.
    """
    r = results.select("resultId", "raceId", "driverId", "constructorId", "grid", "positionOrder", "points")
    ra = races.select("raceId", "series", "year", "round", "circuitId", F.col("name").alias("raceName"))
    d = drivers.select("driverId", "driverRef")
    c = constructors.select("constructorId", "constructorRef")
    ci = circuits.select("circuitId", "circuitRef")
    # Drivers come last: the driver windows can then use the partitions of that join.
    joined = r.join(ra, "raceId").join(ci, "circuitId").join(c, "constructorId").repartition(parts_for(results), "driverId").join(d, "driverId")
    if dedupe:
        joined = without_copies(joined)
    return joined.select(
        "resultId",
        "raceId",
        "driverId",
        "constructorId",
        "circuitId",
        "series",
        "year",
        "round",
        "raceName",
        "driverRef",
        "constructorRef",
        "circuitRef",
        "grid",
        "positionOrder",
        "points",
    )


def outcome_labels(history: DataFrame) -> DataFrame:
    """finish_position = positionOrder as double; target = win; podium = top three."""
    po = F.col("positionOrder")
    return history.withColumns(
        {
            "finish_position": po.cast("double"),
            "target": F.when(po == 1, 1).otherwise(0),
            "podium": F.when(po <= 3, 1).otherwise(0),
        }
    )


def fill_unknown(history: DataFrame, refs: tuple[str, ...] = ("driverRef", "constructorRef", "circuitRef")) -> DataFrame:
    return history.withColumns({r: ref_or_unknown(r) for r in refs})


def _driver_window() -> Window:
    return (
        Window.partitionBy("driverId", *SEASON_KEYS)
        .orderBy("round", "resultId")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _team_window() -> Window:
    return (
        Window.partitionBy("constructorId", *SEASON_KEYS)
        .orderBy("round")
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def _win(c: str = "positionOrder") -> Column:
    return F.when(F.col(c) == 1, 1).otherwise(0)


def driver_form(history: DataFrame) -> DataFrame:
    """Add prev_points, prev_wins, driver_prev_podiums and driver_prev_avg_finish.

    All four share one window, hence one exchange and one sort. The average
    finish falls back to the row's grid (NULL grid counts 0) and is floored
    at max(grid, 1) when not positive.
    """
    w = _driver_window()
    grid0 = F.coalesce(F.col("grid"), F.lit(0)).cast("double")
    avg_prev = F.coalesce(F.avg("positionOrder").over(w), grid0)
    # Copies of a result share its driver and round, so they follow each other in
    # the window's own order: one shuffle and one sort serve their removal and the form.
    ordered = Window.partitionBy("driverId", *SEASON_KEYS).orderBy("round", "resultId")
    first = F.row_number().over(ordered) == 1
    copy = ~first & F.lag("resultId").over(ordered).eqNullSafe(F.col("resultId"))
    history = history.withColumn("_copy", copy).where(~F.col("_copy")).drop("_copy")
    return history.withColumns(
        {
            "prev_points": F.coalesce(F.sum(F.coalesce(F.col("points"), F.lit(0.0))).over(w), F.lit(0.0)),
            "prev_wins": F.coalesce(F.sum(_win()).over(w), F.lit(0)).cast("double"),
            "driver_prev_podiums": F.coalesce(
                F.sum(F.when(F.col("positionOrder") <= 3, 1).otherwise(0)).over(w), F.lit(0)
            ).cast("double"),
            "driver_prev_avg_finish": floor_avg_finish(avg_prev, grid0),
        }
    )


def team_form(history: DataFrame) -> DataFrame:
    """Add constructor_prev_points and constructor_prev_wins over strictly earlier rounds."""
    w = _team_window()
    return history.withColumns(
        {
            "constructor_prev_points": F.coalesce(
                F.sum(F.coalesce(F.col("points"), F.lit(0.0))).over(w), F.lit(0.0)
            ),
            "constructor_prev_wins": F.coalesce(F.sum(_win()).over(w), F.lit(0)).cast("double"),
        }
    )


def season_form(history: DataFrame) -> DataFrame:
    """All six season-to-date form features for every history row."""
    return team_form(driver_form(history))


def team_round_totals(history: DataFrame) -> DataFrame:
    """Points (NULL as 0) and wins per (team, series, year, round); partial aggregation map-side."""
    return history.groupBy("constructorId", *SEASON_KEYS, "round").agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("points"),
        F.sum(_win()).cast("long").alias("wins"),
    )


def standings_after_each_round(history: DataFrame) -> DataFrame:
    """Each driver's points, wins and starts up to and including every round they raced.

    Rows are first reduced to one per (series, year, round, driver), then a
    running sum runs over the driver's season.
    """
    per_round = history.groupBy(*SEASON_KEYS, "round", "driverId").agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("p"),
        F.sum(_win()).cast("long").alias("w"),
        F.count(F.lit(1)).alias("s"),
    )
    w = Window.partitionBy("driverId", *SEASON_KEYS).orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    return per_round.select(
        *SEASON_KEYS,
        "round",
        "driverId",
        F.sum("p").over(w).alias("points_to_date"),
        F.sum("w").over(w).alias("wins_to_date"),
        F.sum("s").over(w).alias("starts_to_date"),
    )


def team_standings_after_each_round(history: DataFrame) -> DataFrame:
    """Each team's points, wins and cars started up to and including every round it raced.

    Built on :func:`team_round_totals`, so the running sum runs over one row
    per team and round.
    """
    per_round = history.groupBy("constructorId", *SEASON_KEYS, "round").agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).alias("p"),
        F.sum(_win()).cast("long").alias("w"),
        F.count(F.lit(1)).alias("s"),
    )
    w = Window.partitionBy("constructorId", *SEASON_KEYS).orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    return per_round.select(
        *SEASON_KEYS,
        "round",
        "constructorId",
        F.sum("p").over(w).alias("points_to_date"),
        F.sum("w").over(w).alias("wins_to_date"),
        F.sum("s").over(w).alias("starts_to_date"),
    )
