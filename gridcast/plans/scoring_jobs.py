"""Jobs over landed entry lists and stored scoring runs: cleaning, ranking, reports, metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators import inputs as I
from gridcast.operators import metrics as M
from gridcast.operators import scores as S
from gridcast.sources.tables import read_table
from gridcast.sources.writers import write_predictions, write_race_inputs

# Latest run per race, copies once.
LATEST_CTE = """
ms AS (SELECT DISTINCT * FROM model_scores),
lr AS (
  SELECT * FROM ms WHERE (scored_at, run_id) = (
    SELECT max((m2.scored_at, m2.run_id)) FROM ms m2 WHERE m2.series = ms.series AND m2.year = ms.year AND m2."round" = ms."round")
),
nz AS (SELECT lr.* REPLACE (CASE WHEN raw_win_probability IS NULL OR lower(raw_win_probability::VARCHAR) LIKE '%nan%' THEN 0 ELSE raw_win_probability END AS raw_win_probability) FROM lr),
fin AS (
  SELECT nz.*, coalesce(season, year) AS season_f,
         CASE WHEN sum(raw_win_probability) OVER r > 0 THEN raw_win_probability / sum(raw_win_probability) OVER r
              ELSE 1.0 / count(*) OVER r END AS win_probability,
         row_number() OVER (PARTITION BY series, year, "round" ORDER BY predicted_position ASC NULLS LAST, entry_order, driverRef)::INTEGER AS predicted_rank
  FROM nz WINDOW r AS (PARTITION BY series, year, "round")
)"""

# Scored rows joined to their race and that race's result for the driver.
SCORED_CTE = LATEST_CTE + """,
rr AS (
  SELECT raceId, driverId, arg_min(positionOrder, resultId) AS positionOrder FROM race_results GROUP BY raceId, driverId
),
scored AS (
  SELECT nz.*, rr.positionOrder, CASE WHEN rr.positionOrder = 1 THEN 1 ELSE 0 END AS target
  FROM nz JOIN races ra ON ra.series = nz.series AND ra.year = nz.year AND ra."round" = nz."round"
  JOIN rr ON rr.raceId = ra.raceId AND rr.driverId = nz.driverId
)"""

LATEST_SCORES_PER_RACE_SQL = "WITH " + LATEST_CTE + """
SELECT run_id, series, year, "round", entry_order, scored_at, driverRef, driverId, constructorId, predicted_position,
       raw_win_probability, model_source FROM lr
"""

NORMALIZE_WIN_PROBABILITY_SQL = "WITH " + LATEST_CTE + """
SELECT run_id, entry_order, raw_win_probability, win_probability FROM fin
"""

RANK_PREDICTIONS_SQL = "WITH " + LATEST_CTE + """
SELECT run_id, entry_order, predicted_position, predicted_rank, predicted_rank <= 5 AS predicted_top5 FROM fin
"""

TOP_N_PER_RACE_SQL = "WITH " + LATEST_CTE + """
SELECT series, season_f AS season, "round", raceName, predicted_rank, driverRef, predicted_position FROM fin WHERE predicted_rank <= 5
"""

FINALISE_PREDICTIONS_SQL = "WITH " + LATEST_CTE + """
SELECT series, season_f AS season, year, "round", raceName, driverRef, driverId, constructorRef, predicted_position,
       raw_win_probability, win_probability, predicted_rank, predicted_rank <= 5 AS predicted_top5, entry_order
FROM fin
"""

ORDERED_PREDICTIONS_SQL = "WITH " + LATEST_CTE + """
SELECT row_number() OVER (ORDER BY raceName ASC NULLS LAST, predicted_rank, predicted_position, series, year, "round", entry_order)::BIGINT AS ordinal,
       series, year, "round", raceName, predicted_rank, driverRef, predicted_position
FROM fin
"""

PREDICTION_REPORT_SQL = "WITH " + LATEST_CTE + """
SELECT series, season_f AS season, "round", raceName, predicted_rank, driverRef, constructorRef, predicted_position, win_probability
FROM fin WHERE predicted_rank <= 5
"""

SUMMARY_COUNTS_SQL = "WITH " + LATEST_CTE + """
SELECT count(DISTINCT (series, year, "round"))::BIGINT AS races, count(DISTINCT raceName)::BIGINT AS race_names,
       count(DISTINCT driverRef)::BIGINT AS drivers, count(*)::BIGINT AS entrants FROM fin
"""

SCAN_PREDICTIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_scores),
c AS (SELECT run_id, count(*) AS total FROM model_scores GROUP BY run_id)
SELECT d.run_id, count(*)::BIGINT AS rows, (max(c.total) - count(*))::BIGINT AS repeated_rows,
       count(*) FILTER (WHERE season IS NULL)::BIGINT AS null_season,
       count(*) FILTER (WHERE raceName IS NULL)::BIGINT AS null_race_name,
       count(*) FILTER (WHERE lower(raw_win_probability::VARCHAR) LIKE '%nan%' OR raw_win_probability < 0 OR raw_win_probability > 1)::BIGINT AS bad_probability,
       count(*) FILTER (WHERE raceName IS NULL) = 0 AS reportable
FROM d JOIN c USING (run_id) GROUP BY d.run_id
"""

WIN_ACCURACY_SQL = "WITH " + SCORED_CTE + """
SELECT model_source, count(*)::BIGINT AS rows,
       avg(CASE WHEN (raw_win_probability >= 0.5) = (target = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored GROUP BY model_source
"""

WIN_ROC_AUC_SQL = "WITH " + SCORED_CTE + """,
pairs AS (
  SELECT p.model_source, sum(CASE WHEN p.raw_win_probability > n.raw_win_probability THEN 1.0
                                  WHEN p.raw_win_probability = n.raw_win_probability THEN 0.5 ELSE 0 END) AS credit
  FROM scored p JOIN scored n ON p.model_source = n.model_source AND p.target = 1 AND n.target = 0
  GROUP BY p.model_source
),
cnt AS (SELECT model_source, count(*) FILTER (WHERE target = 1) AS positives, count(*) FILTER (WHERE target = 0) AS negatives
        FROM scored GROUP BY model_source)
SELECT cnt.model_source, positives::BIGINT AS positives, negatives::BIGINT AS negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN credit / (positives * negatives) END AS roc_auc
FROM cnt LEFT JOIN pairs USING (model_source)
"""

CLASSIFICATION_REPORT_SQL = "WITH " + SCORED_CTE + """,
c AS (SELECT count(*) FILTER (WHERE raw_win_probability >= 0.5 AND target = 1) AS tp1,
             count(*) FILTER (WHERE raw_win_probability >= 0.5 AND target = 0) AS fp1,
             count(*) FILTER (WHERE raw_win_probability < 0.5 AND target = 1) AS fn1,
             count(*) FILTER (WHERE raw_win_probability < 0.5 AND target = 0) AS tp0 FROM scored),
k AS (
  SELECT '0' AS label, CASE WHEN tp0 + fn1 > 0 THEN tp0 / (tp0 + fn1) ELSE 0 END AS precision,
         CASE WHEN tp0 + fp1 > 0 THEN tp0 / (tp0 + fp1) ELSE 0 END AS recall, tp0 + fp1 AS support FROM c
  UNION ALL
  SELECT '1', CASE WHEN tp1 + fp1 > 0 THEN tp1 / (tp1 + fp1) ELSE 0 END,
         CASE WHEN tp1 + fn1 > 0 THEN tp1 / (tp1 + fn1) ELSE 0 END, tp1 + fn1 FROM c
),
kf AS (SELECT label, precision::DOUBLE AS precision, recall::DOUBLE AS recall,
              (CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END)::DOUBLE AS f_score,
              support::BIGINT AS support FROM k)
SELECT * FROM kf
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f_score), sum(support)::BIGINT FROM kf
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f_score * support) / sum(support), sum(support)::BIGINT FROM kf
"""

POSITION_MAE_SQL = "WITH " + SCORED_CTE + """
SELECT model_source, count(*)::BIGINT AS rows, avg(abs(predicted_position - positionOrder)) AS mae FROM scored GROUP BY model_source
"""

BACKTEST_METRICS_SQL = "WITH " + SCORED_CTE + """,
pairs AS (
  SELECT p.series, sum(CASE WHEN p.raw_win_probability > n.raw_win_probability THEN 1.0
                            WHEN p.raw_win_probability = n.raw_win_probability THEN 0.5 ELSE 0 END) AS credit
  FROM scored p JOIN scored n ON p.series = n.series AND p.target = 1 AND n.target = 0 GROUP BY p.series
),
m AS (SELECT series, count(*) AS rows, avg(CASE WHEN (raw_win_probability >= 0.5) = (target = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
             count(*) FILTER (WHERE target = 1) AS pos, count(*) FILTER (WHERE target = 0) AS neg,
             avg(abs(predicted_position - positionOrder)) AS mae FROM scored GROUP BY series)
SELECT m.series, m.rows::BIGINT AS rows, m.accuracy, CASE WHEN pos > 0 AND neg > 0 THEN credit / (pos * neg) END AS roc_auc, m.mae
FROM m LEFT JOIN pairs USING (series)
"""

SCAN_RACE_INPUTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM race_inputs),
c AS (SELECT input_file, count(*) AS total FROM race_inputs GROUP BY input_file),
f AS (
  SELECT d.*, (year IS NULL OR "round" IS NULL OR raceName IS NULL OR driverRef IS NULL OR constructorRef IS NULL OR circuitRef IS NULL) AS miss,
  NOT (coalesce(regexp_full_match(trim(grid), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)
   AND coalesce(regexp_full_match(trim(prev_points), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)
   AND coalesce(regexp_full_match(trim(prev_wins), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)
   AND coalesce(regexp_full_match(trim(driver_prev_podiums), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)
   AND coalesce(regexp_full_match(trim(driver_prev_avg_finish), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)
   AND coalesce(regexp_full_match(trim(constructor_prev_points), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)
   AND coalesce(regexp_full_match(trim(constructor_prev_wins), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)) AS bad
  FROM d
)
SELECT f.input_file, count(*)::BIGINT AS lines, (max(c.total) - count(*))::BIGINT AS repeated_lines,
       count(*) FILTER (WHERE miss)::BIGINT AS missing_required, count(*) FILTER (WHERE bad)::BIGINT AS bad_numbers,
       count(*) FILTER (WHERE miss) = 0 AS accepted
FROM f JOIN c USING (input_file) GROUP BY f.input_file
"""

# Lenient number: trimmed decimal text, else 0.
_NUM = "coalesce(CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({c}) AS DOUBLE) END, 0.0)"

NUMBERS_CTE = """
ri AS (SELECT DISTINCT * FROM race_inputs),
num AS (
  SELECT ri.*, """ + ", ".join(
    _NUM.format(c=c) + f" AS n_{c}"
    for c in ["grid", "prev_points", "prev_wins", "driver_prev_podiums", "driver_prev_avg_finish", "constructor_prev_points", "constructor_prev_wins"]
) + """ FROM ri
)"""

COERCE_NUMERIC_SQL = "WITH " + NUMBERS_CTE + """
SELECT input_file, line_no, n_grid AS grid, n_prev_points AS prev_points, n_prev_wins AS prev_wins,
       n_driver_prev_podiums AS driver_prev_podiums, n_driver_prev_avg_finish AS driver_prev_avg_finish,
       n_constructor_prev_points AS constructor_prev_points, n_constructor_prev_wins AS constructor_prev_wins FROM num
"""

FLOOR_AVG_FINISH_SQL = "WITH " + NUMBERS_CTE + """
SELECT input_file, line_no, n_grid AS grid,
       CASE WHEN n_driver_prev_avg_finish > 0 THEN n_driver_prev_avg_finish ELSE greatest(n_grid, 1.0) END AS driver_prev_avg_finish
FROM num
"""

NORMALISE_RACE_INPUTS_SQL = "WITH " + NUMBERS_CTE + """
SELECT input_file, line_no, coalesce(season, year) AS season, year, "round", raceName,
       coalesce(driverRef, 'unknown') AS driverRef, coalesce(constructorRef, 'unknown') AS constructorRef,
       coalesce(circuitRef, 'unknown') AS circuitRef, driverId, constructorId, circuitId,
       n_grid AS grid, n_prev_points AS prev_points, n_prev_wins AS prev_wins, n_driver_prev_podiums AS driver_prev_podiums,
       CASE WHEN n_driver_prev_avg_finish > 0 THEN n_driver_prev_avg_finish ELSE greatest(n_grid, 1.0) END AS driver_prev_avg_finish,
       n_constructor_prev_points AS constructor_prev_points, n_constructor_prev_wins AS constructor_prev_wins
FROM num
"""


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def race_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "race_inputs")


def latest_scores_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each race's most recent scoring run, stored values unchanged."""
    return S.latest_runs(model_scores(spark, data_dir)).select(
        "run_id",
        "series",
        "year",
        "round",
        "entry_order",
        "scored_at",
        "driverRef",
        "driverId",
        "constructorId",
        "predicted_position",
        "raw_win_probability",
        "model_source",
    )


def _finalised(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.finalise(model_scores(spark, data_dir))


def normalize_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = S.latest_runs(model_scores(spark, data_dir))
    return S.normalize_win_probability(latest).select("run_id", "entry_order", "raw_win_probability", "win_probability")


def rank_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = S.latest_runs(model_scores(spark, data_dir))
    return S.rank_predictions(latest).select("run_id", "entry_order", "predicted_position", "predicted_rank", "predicted_top5")


def top_n_per_race(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    top = S.top_n_per_race(_finalised(spark, data_dir), n)
    return top.select("series", "season", "round", "raceName", "predicted_rank", "driverRef", "predicted_position")


FINALISED_COLUMNS = [
    "series",
    "season",
    "year",
    "round",
    "raceName",
    "driverRef",
    "driverId",
    "constructorRef",
    "predicted_position",
    "raw_win_probability",
    "win_probability",
    "predicted_rank",
    "predicted_top5",
    "entry_order",
]


def finalise_predictions(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Normalised, ranked latest scores of every race; optionally written in report order."""
    fin = _finalised(spark, data_dir)
    if output_path:
        write_predictions(fin, output_path)
    return fin.select(*FINALISED_COLUMNS)


def ordered_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalised predictions numbered in report order; ordinals 1-5 are the preview."""
    ordered = S.report_order(_finalised(spark, data_dir))
    cols = ["ordinal", "series", "year", "round", "raceName", "predicted_rank", "driverRef", "predicted_position"]
    return ordered.select(*cols).orderBy("ordinal")


def prediction_report(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Top ``n`` predicted finishers of every scored race with normalised win probabilities."""
    top = S.top_n_per_race(_finalised(spark, data_dir), n)
    return top.select(
        "series", "season", "round", "raceName", "predicted_rank", "driverRef", "constructorRef", "predicted_position", "win_probability"
    )


def prediction_report_with_counts(spark: SparkSession, data_dir: str, n: int = 5) -> tuple[DataFrame, DataFrame]:
    """The report and its summary counts (races, race names, drivers, entrants)."""
    fin = _finalised(spark, data_dir)
    return S.top_n_per_race(fin, n), S.summary_counts(fin)


def summary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.summary_counts(_finalised(spark, data_dir))


def scan_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.scan_scores(model_scores(spark, data_dir)).select(
        "run_id", "rows", "repeated_rows", "null_season", "null_race_name", "bad_probability", "reportable"
    )


def with_results(spark: SparkSession, data_dir: str, latest: DataFrame) -> DataFrame:
    """Score rows with the actual result of the driver in that race; rows without one drop.

    Results are first reduced to the scored races (a semi-join on raceId)
    and then to one row per (race, driver), the lowest resultId.
    """
    races = read_table(spark, data_dir, "races", ["raceId", "series", "year", "round"])
    scored_races = latest.select(*S.RACE_KEYS).distinct().join(races, S.RACE_KEYS)
    results = read_table(spark, data_dir, "race_results", ["resultId", "raceId", "driverId", "positionOrder", "grid"])
    results = results.join(scored_races.select("raceId"), "raceId", "left_semi")
    per_driver = results.groupBy("raceId", "driverId").agg(
        F.min_by("positionOrder", "resultId").alias("positionOrder"),
        F.min_by("grid", "resultId").alias("result_grid"),
        F.min("resultId").alias("result_id"),
    )
    return latest.join(scored_races, S.RACE_KEYS).join(per_driver, ["raceId", "driverId"])


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-run score rows with their actual result and whether it was a win."""
    latest = S.latest_runs(model_scores(spark, data_dir)).withColumn(
        "raw_win_probability", F.coalesce(F.nanvl(F.col("raw_win_probability"), F.lit(0.0)), F.lit(0.0))
    )
    joined = with_results(spark, data_dir, latest)
    return joined.withColumn("target", F.when(F.col("positionOrder") == 1, 1).otherwise(0))


def win_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.accuracy(scored_rows(spark, data_dir), "raw_win_probability", "target", ["model_source"])


def win_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc(scored_rows(spark, data_dir), "raw_win_probability", "target", ["model_source"])


def win_roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_auc_binned(scored_rows(spark, data_dir), "raw_win_probability", "target", ["model_source"])


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(scored_rows(spark, data_dir), "raw_win_probability", "target")


def position_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.mean_absolute_error(scored_rows(spark, data_dir), "predicted_position", "positionOrder", ["model_source"])


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows, accuracy, ROC-AUC and position error of earlier scoring runs on run races."""
    rows = scored_rows(spark, data_dir)
    return M.scoring_summary(rows, "raw_win_probability", "target", "predicted_position", "positionOrder", ["series"])


def scan_race_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.scan(race_inputs(spark, data_dir)).select("input_file", "lines", "repeated_lines", "missing_required", "bad_numbers", "accepted")


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = I.coerce_features(I.distinct_lines(race_inputs(spark, data_dir)))
    return lines.select(*I.LINE_KEYS, *I.FEATURE_TEXT_COLUMNS)


def floor_avg_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = I.floor_features(I.coerce_features(I.distinct_lines(race_inputs(spark, data_dir))))
    return lines.select(*I.LINE_KEYS, "grid", "driver_prev_avg_finish")


def normalise_race_inputs(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Typed race inputs; optionally written with the 17 input columns in fixed order."""
    out = I.normalise(race_inputs(spark, data_dir))
    if output_path:
        write_race_inputs(out, output_path)
    return out
