"""Training rows, vocabularies, scaling, splits, folds and class weights.

``training_frame`` is the one definition of a training row; every job below
derives from it, so the features used to fit, to evaluate and to serve are
built by the same plan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import history as H
from gridcast.operators.encoding import encode_refs, label_encode as fit_vocabulary
from gridcast.operators.sampling import assign_folds as add_folds
from gridcast.operators.sampling import balanced_weights as add_weights
from gridcast.operators.sampling import stratified_split as add_split
from gridcast.operators.scaling import DEFAULT_FEATURES, ScalerStats, feature_array, fit_scaler, standard_scale as apply_scaler
from gridcast.plans.history_jobs import FORM_CTE
from gridcast.plans.tables import joined_history

TRAINING_COLUMNS = [
    "resultId",
    "raceId",
    "series",
    "year",
    "round",
    "raceName",
    "driverRef",
    "constructorRef",
    "circuitRef",
    "driver_code",
    "constructor_code",
    "circuit_code",
    "grid",
    *H.FORM_COLUMNS,
    "finish_position",
    "target",
]

MIN_GROUP_ROWS = 30  # a race name needs this many rows for its own models

# Training rows: season form, refs with 'unknown' for NULL, codes in binary order.
TRAINING_CTE = FORM_CTE + """,
tr AS (
  SELECT form.*, coalesce(driverRef, 'unknown') AS dref, coalesce(constructorRef, 'unknown') AS cref,
         coalesce(circuitRef, 'unknown') AS ciref FROM form
),
tf AS (
  SELECT resultId, raceId, series, year, "round", raceName, dref AS driverRef, cref AS constructorRef, ciref AS circuitRef,
         (dense_rank() OVER (ORDER BY dref) - 1)::INTEGER AS driver_code,
         (dense_rank() OVER (ORDER BY cref) - 1)::INTEGER AS constructor_code,
         (dense_rank() OVER (ORDER BY ciref) - 1)::INTEGER AS circuit_code,
         coalesce(grid, 0)::DOUBLE AS grid, prev_points, prev_wins, driver_prev_podiums, driver_prev_avg_finish,
         constructor_prev_points, constructor_prev_wins, positionOrder::DOUBLE AS finish_position,
         CASE WHEN positionOrder = 1 THEN 1 ELSE 0 END AS target
  FROM tr
)"""

TRAINING_FEATURES_SQL = "WITH " + TRAINING_CTE + "\nSELECT * FROM tf"

LABEL_ENCODE_SQL = "WITH " + TRAINING_CTE + """
SELECT DISTINCT 'driver' AS kind, driverRef AS value, driver_code AS code FROM tf
UNION ALL SELECT DISTINCT 'constructor', constructorRef, constructor_code FROM tf
UNION ALL SELECT DISTINCT 'circuit', circuitRef, circuit_code FROM tf
"""

ASSEMBLE_FEATURES_SQL = "WITH " + TRAINING_CTE + """
SELECT resultId,
       [driver_code::DOUBLE, constructor_code::DOUBLE, grid, circuit_code::DOUBLE, prev_points, prev_wins,
        driver_prev_podiums, driver_prev_avg_finish, constructor_prev_points, constructor_prev_wins,
        year::DOUBLE, "round"::DOUBLE] AS features,
       target, finish_position
FROM tf
"""

STANDARD_SCALE_SQL = "WITH " + TRAINING_CTE + """,
v AS (
  SELECT resultId, [driver_code::DOUBLE, constructor_code::DOUBLE, grid, circuit_code::DOUBLE, prev_points, prev_wins,
        driver_prev_podiums, driver_prev_avg_finish, constructor_prev_points, constructor_prev_wins,
        year::DOUBLE, "round"::DOUBLE] AS x FROM tf
),
u AS (SELECT resultId, i, x[i] AS xi FROM v, range(1, 13) r(i)),
s AS (SELECT i, avg(xi) AS m, CASE WHEN stddev_pop(xi) = 0 THEN 1 ELSE stddev_pop(xi) END AS sd FROM u GROUP BY i)
SELECT resultId, list((xi - m) / sd ORDER BY u.i) AS features FROM u JOIN s USING (i) GROUP BY resultId
"""

BALANCED_WEIGHTS_SQL = "WITH " + TRAINING_CTE + """,
c AS (SELECT target, count(*) AS nc FROM tf GROUP BY target)
SELECT resultId, target, ((SELECT count(*) FROM tf) / ((SELECT count(*) FROM c) * nc))::DOUBLE AS weight
FROM tf JOIN c USING (target)
"""

GROUP_ELIGIBILITY_SQL = "WITH " + TRAINING_CTE + """
SELECT raceName, count(*)::BIGINT AS rows, sum(target)::BIGINT AS winners,
       count(*) >= 30 AS position_model,
       count(*) >= 30 AND sum(target) > 0 AND sum(target) < count(*) AS win_model
FROM tf WHERE raceName IS NOT NULL GROUP BY raceName
"""


def training_rows_from_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows and the fitted vocabulary from star-joined history.

    The vocabulary only needs the refs, so it is fitted on the joined
    history before the form windows are added.
    """
    vocab = fit_vocabulary(history)
    filled = H.fill_unknown(H.outcome_labels(H.season_form(history)))
    coded = encode_refs(filled, vocab)
    rows = coded.withColumn("grid", F.coalesce(F.col("grid"), F.lit(0)).cast("double")).select(*TRAINING_COLUMNS)
    return rows, vocab


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training row per history result with the twelve features and both labels."""
    rows, _ = training_rows_from_history(joined_history(spark, data_dir, dedupe=False))
    return rows


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary (kind, value, code) of the training refs."""
    _, vocab = training_rows_from_history(joined_history(spark, data_dir))
    return vocab


def assemble_features(spark: SparkSession, data_dir: str, features: list[str] | None = None) -> DataFrame:
    """Ordered, unscaled feature vector and both labels per training row."""
    rows = training_features(spark, data_dir)
    return rows.select("resultId", feature_array(list(features or DEFAULT_FEATURES)).alias("features"), "target", "finish_position")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.session import cut_lineage

    rows = cut_lineage(training_features(spark, data_dir))
    stats = fit_scaler(rows)
    return apply_scaler(rows, stats).select("resultId", "features")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.session import cut_lineage

    # The split reads its rows several times; labels are small, their history is not.
    labels = cut_lineage(training_features(spark, data_dir).select("resultId", "target"))
    return add_split(labels).select("resultId", "is_test")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_weights(training_features(spark, data_dir).select("resultId", "target")).select("resultId", "target", "weight")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    from gridcast.session import cut_lineage

    # The split and both folds read their rows several times; labels are small, their history is not.
    labels = cut_lineage(training_features(spark, data_dir).select("resultId", "target"))
    train = cut_lineage(add_split(labels).filter(~F.col("is_test")))
    return add_folds(train).select("resultId", "win_fold", "position_fold")


def group_eligibility_of(rows: DataFrame, min_rows: int = MIN_GROUP_ROWS, key: str = "raceName") -> DataFrame:
    """Per race name (or other ``key``): rows, winners, and whether it gets its own position and win models."""
    g = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("target").cast("long").alias("winners")
    )
    return g.withColumns(
        {
            "position_model": F.col("rows") >= min_rows,
            "win_model": (F.col("rows") >= min_rows) & (F.col("winners") > 0) & (F.col("winners") < F.col("rows")),
        }
    )


def group_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_eligibility_of(training_features(spark, data_dir))


@dataclass
class FittedTraining:
    """Training rows with scaled features, split and weights, plus the fitted transforms."""

    rows: DataFrame
    vocab: DataFrame
    scaler: ScalerStats


def fit_training(spark: SparkSession, data_dir: str, history: DataFrame | None = None) -> FittedTraining:
    """Build, scale, split and weight the training rows, cut from their lineage for reuse.

    The rows feed several model fits and metrics, so they are checkpointed
    once to reliable storage instead of being recomputed from the raw tables.
    """
    from gridcast.session import cut_lineage

    hist = history if history is not None else joined_history(spark, data_dir, dedupe=False)
    rows, vocab = training_rows_from_history(hist)
    vocab = cut_lineage(vocab)
    coded = cut_lineage(rows)
    stats = fit_scaler(coded)
    split = apply_scaler(add_split(coded), stats)
    # One row per class.
    sizes = {r["target"]: r["count"] for r in split.filter(~F.col("is_test")).groupBy("target").count().collect()}
    weight = F.lit(None).cast("double")
    for label, size in sizes.items():
        weight = F.when(F.col("target") == label, sum(sizes.values()) / (len(sizes) * size)).otherwise(weight)
    return FittedTraining(split.withColumn("weight", F.when(~F.col("is_test"), weight)), vocab, stats)


def write_training(fitted: FittedTraining, out_dir: str) -> dict[str, str]:
    """Write the training table, the vocabularies and the scaler statistics for serving."""
    spark = fitted.rows.sparkSession
    paths = {
        "training": os.path.join(out_dir, "training"),
        "vocabulary": os.path.join(out_dir, "vocabulary"),
        "scaler": os.path.join(out_dir, "scaler"),
    }
    fitted.rows.write.mode("overwrite").partitionBy("series").parquet(paths["training"])
    fitted.vocab.write.mode("overwrite").parquet(paths["vocabulary"])
    fitted.scaler.to_frame(spark).write.mode("overwrite").parquet(paths["scaler"])
    return paths
