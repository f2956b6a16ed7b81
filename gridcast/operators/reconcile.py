"""Landed results against historical results: differences, and what the history lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENTRANT_KEYS = ["series", "season", "round", "driverRef"]
#: Points that differ by no more than this are equal.
POINTS_TOLERANCE = 0.001


def differences(history: DataFrame, landed: DataFrame) -> DataFrame:
    """Entrants of a race whose entries, points or position differ between the two sides, or that one side lacks.

    Both sides have ENTRANT_KEYS, ``points`` and ``position`` (null: missing). Rows of
    both are summed in one aggregate, where null refs form one group.
    """
    columns = [*ENTRANT_KEYS, "points", "position"]
    both = history.select(*columns, F.lit(True).alias("past")).unionByName(landed.select(*columns, F.lit(False).alias("past")))

    def of_side(side: str, mine: Column) -> list[Column]:
        return [
            F.count_if(mine).alias(f"{side}_entries"),
            F.sum(F.when(mine, F.coalesce("points", F.lit(0.0)))).alias(f"{side}_points"),
            F.min(F.when(mine, F.col("position"))).alias(f"{side}_position"),
        ]

    past = F.col("past")
    groups = both.groupBy(*ENTRANT_KEYS).agg(*of_side("history", past), *of_side("landed", ~past))
    unequal = (
        (F.col("history_entries") != F.col("landed_entries"))
        | (F.abs(F.col("history_points") - F.col("landed_points")) > POINTS_TOLERANCE)
        | ~F.col("history_position").eqNullSafe(F.col("landed_position"))
    )
    status = F.when(F.col("landed_entries") == 0, "history_only").when(F.col("history_entries") == 0, "landed_only").when(unequal, "differs")
    pairs = [f"{side}_{c}" for c in ("entries", "points", "position") for side in ("history", "landed")]
    return groups.withColumn("status", status).where("status is not null").select(*ENTRANT_KEYS, "status", *pairs)


def missing_results(landed: DataFrame, history: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Landed results with a position whose race the history has without that driver, with the ids of race, driver and team.

    An id is null where the history tables don't know the race, driver or team; of
    several ids the highest counts. Refs compare exactly, and rows with a null ref
    are left out.
    """
    race = ["series", "year", "round"]
    known = history.join(drivers, "driverId").select(*race, "driverRef")
    new = landed.withColumnRenamed("season", "year").where("position > 0 and driverRef is not null and constructorRef is not null")
    new = new.join(known, [*race, "driverRef"], "left_anti")
    return (
        new.join(races.groupBy(*race).agg(F.max("raceId").alias("raceId")), race, "left")
        .join(drivers.groupBy("driverRef").agg(F.max("driverId").alias("driverId")), "driverRef", "left")
        .join(constructors.groupBy("constructorRef").agg(F.max("constructorId").alias("constructorId")), "constructorRef", "left")
    )
