"""Scoring runs: latest run per race, normalised win probabilities, ranks and top-N.

A race is ``(series, year, round)``. Every per-race step is a window
partitioned by the race, whose size is one entry list; nothing is grouped by
race name alone, so equal names in different seasons never mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.expressions import nan_to_zero
from gridcast.operators.ordinal import global_row_number

RACE_KEYS = ["series", "year", "round"]


def latest_runs(scores: DataFrame, race_keys: list[str] | None = None) -> DataFrame:
    """Rows of the latest run of each race (ties: highest run_id), each (run_id, entry_order) once.

    The copy removal keys include the race keys, so it reuses the window's
    partitioning instead of shuffling again.
    """
    keys = race_keys or RACE_KEYS
    w = Window.partitionBy(*keys)
    marked = scores.withColumn("_best", F.max(F.struct("scored_at", "run_id")).over(w))
    kept = marked.filter(F.struct("scored_at", "run_id") == F.col("_best")).drop("_best")
    return kept.dropDuplicates([*keys, "run_id", "entry_order"])


def normalize_win_probability(scores: DataFrame, race_keys: list[str] | None = None) -> DataFrame:
    """raw / race total, or 1/n when the total is not positive; NaN and NULL raw count as 0."""
    keys = race_keys or RACE_KEYS
    w = Window.partitionBy(*keys)
    raw = nan_to_zero("raw_win_probability")
    s = scores.withColumn("raw_win_probability", raw)
    total = F.sum("raw_win_probability").over(w)
    n = F.count(F.lit(1)).over(w)
    return s.withColumn(
        "win_probability",
        F.when(total > 0, F.col("raw_win_probability") / total).otherwise(F.lit(1.0) / n),
    )


def rank_predictions(scores: DataFrame, race_keys: list[str] | None = None, top: int = 5) -> DataFrame:
    """predicted_rank 1..n per race by ascending predicted_position (NaN last), then entry_order, driverRef."""
    keys = race_keys or RACE_KEYS
    w = Window.partitionBy(*keys).orderBy(
        F.col("predicted_position").asc_nulls_last(), F.col("entry_order").asc_nulls_last(), F.col("driverRef").asc_nulls_last()
    )
    ranked = scores.withColumn("predicted_rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("predicted_top5", F.col("predicted_rank") <= top)


def finalise(scores: DataFrame, race_keys: list[str] | None = None) -> DataFrame:
    """Latest run per race, season filled from year, normalised and ranked."""
    keys = race_keys or RACE_KEYS
    latest = latest_runs(scores, keys).withColumn("season", F.coalesce(F.col("season"), F.col("year")))
    return rank_predictions(normalize_win_probability(latest, keys), keys)


def top_n_per_race(ranked: DataFrame, n: int = 5) -> DataFrame:
    """Rows ranked at most ``n`` in their race; planned as a window group limit."""
    return ranked.filter(F.col("predicted_rank") <= n)


def report_order(finalised: DataFrame) -> DataFrame:
    """Number all rows 1..n by raceName (nulls last), rank, position, then race keys."""
    return global_row_number(
        finalised,
        [
            F.col("raceName").asc_nulls_last(),
            F.col("predicted_rank"),
            F.col("predicted_position"),
            F.col("series"),
            F.col("year"),
            F.col("round"),
            F.col("entry_order"),
        ],
        out_col="ordinal",
    )


def summary_counts(rows: DataFrame) -> DataFrame:
    """Races, distinct non-null race names and drivers, and entrant rows of a report."""
    return rows.agg(
        F.count_distinct(*RACE_KEYS).alias("races"),
        F.count_distinct("raceName").alias("race_names"),
        F.count_distinct("driverRef").alias("drivers"),
        F.count(F.lit(1)).alias("entrants"),
    )


def scan_scores(scores: DataFrame) -> DataFrame:
    """Per run: distinct rows, extra copies, and rows that cannot be reported as they are."""
    per_row = scores.groupBy("run_id", "entry_order").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first("season", ignorenulls=False).alias("season"),
        F.first("raceName", ignorenulls=False).alias("raceName"),
        F.first("raw_win_probability", ignorenulls=False).alias("p"),
    )
    p = F.col("p")
    bad = F.isnan(p) | (p < 0) | (p > 1)
    out = per_row.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
        F.count_if(F.col("season").isNull()).alias("null_season"),
        F.count_if(F.col("raceName").isNull()).alias("null_race_name"),
        F.count_if(F.coalesce(bad, F.lit(False))).alias("bad_probability"),
    )
    return out.withColumn("reportable", F.col("null_race_name") == 0)
