"""Agreement of serving features (from landed payloads) with training features (from the history).

For every race that has landed results and a matching history race (same
series, season and round), entrants are matched on (driverRef,
constructorRef). Serving features are the round's entry list with
standings; training features are the history's season form. Two known
differences remain by design: serving counts a driver's earlier *rounds*
while training counts earlier *rows* (a driver listed twice in one race),
and a missing payload position counts as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators import entries as E
from gridcast.plans.entry_jobs import _qualifying, _results, round_inputs_of
from gridcast.plans.tables import dimension_refs, joined_history
from gridcast.plans.training_jobs import training_rows_from_history

COMPARED = [
    "grid",
    "prev_points",
    "prev_wins",
    "driver_prev_podiums",
    "driver_prev_avg_finish",
    "constructor_prev_points",
    "constructor_prev_wins",
]
MATCH_KEYS = ["series", "season", "round", "driverRef", "constructorRef"]


def feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per matched entrant with both feature sets (suffixes _serving and _training)."""
    results = _results(spark, data_dir)
    targets = results.select(*E.TARGET_KEYS).distinct()
    d, c, ci = dimension_refs(spark, data_dir)
    serving = round_inputs_of(results, _qualifying(spark, data_dir), targets, d, c, ci, check=False)
    serving = serving.filter(F.col("entry_source") == "results")
    rows, _ = training_rows_from_history(joined_history(spark, data_dir))
    first = Window.partitionBy("series", "year", "round", "driverRef", "constructorRef").orderBy("resultId")
    training = (
        rows.withColumn("_rn", F.row_number().over(first))
        .filter("_rn = 1")
        .withColumnRenamed("year", "season")
        .select(*MATCH_KEYS, *[F.col(f).alias(f + "_training") for f in COMPARED])
    )
    s = serving.select(*MATCH_KEYS, *[F.col(f).alias(f + "_serving") for f in COMPARED])
    return s.join(training, MATCH_KEYS)


def feature_parity(spark: SparkSession, data_dir: str, tolerance: float = 1e-9) -> DataFrame:
    """Per feature: matched entrants, entrants with equal values, and the largest difference."""
    pairs = feature_pairs(spark, data_dir)
    lines = []
    for f in COMPARED:
        diff = F.abs(F.col(f + "_serving") - F.col(f + "_training"))
        lines.append(
            F.struct(
                F.lit(f).alias("feature"),
                F.count("*").alias("entrants"),
                F.count_if(diff <= tolerance).alias("equal"),
                F.max(diff).alias("max_abs_diff"),
            )
        )
    out = pairs.agg(F.array(*lines).alias("lines")).select(F.inline("lines"))
    return out.withColumn("share_equal", F.when(F.col("entrants") > 0, F.col("equal") / F.col("entrants")))
