"""Jobs that ask whether predictions can be trusted: calibration, a plain baseline, and drift of the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators import scores as S
from gridcast.operators.drift import value_drift
from gridcast.operators.history import season_form
from gridcast.operators.inputs import FEATURE_TEXT_COLUMNS, normalise
from gridcast.operators.metrics import calibration
from gridcast.plans.scoring_jobs import LATEST_CTE, NUMBERS_CTE, model_scores, race_inputs, with_results
from gridcast.plans.tables import joined_history
from gridcast.plans.training_jobs import TRAINING_CTE

# The result of a driver in a race: that of the lowest resultId.
_RESULT_CTE = """,
rr AS (
  SELECT raceId, driverId, min(resultId) AS resultId, arg_min(positionOrder, resultId) AS positionOrder,
         arg_min(struct_pack(g := grid), resultId).g AS result_grid
  FROM race_results GROUP BY raceId, driverId
),
scored AS (
  SELECT fin.*, rr.positionOrder, rr.resultId, rr.result_grid
  FROM fin JOIN races ra ON ra.series = fin.series AND ra.year = fin.year AND ra."round" = fin."round"
  JOIN rr ON rr.raceId = ra.raceId AND rr.driverId = fin.driverId
)"""

WIN_CALIBRATION_SQL = "WITH " + LATEST_CTE + _RESULT_CTE + """
SELECT (SELECT count(*) FROM range(1, 10) t(k) WHERE win_probability >= k / 10)::INTEGER AS tenth, count(*) AS entrants,
       avg(win_probability) AS mean_probability, avg(CASE WHEN positionOrder = 1 THEN 1.0 ELSE 0.0 END) AS win_share
FROM scored GROUP BY tenth
"""

GRID_BASELINE_SQL = "WITH " + LATEST_CTE + _RESULT_CTE + """,
ranked AS (
  SELECT series, year, "round", positionOrder,
         row_number() OVER (PARTITION BY series, year, "round" ORDER BY predicted_position ASC NULLS LAST, entry_order) AS model_rank,
         row_number() OVER (PARTITION BY series, year, "round" ORDER BY nullif(result_grid, 0) ASC NULLS LAST, resultId, entry_order) AS grid_rank
  FROM scored
)
SELECT series, count(DISTINCT (year, "round")) AS races,
       count(*) FILTER (WHERE model_rank = 1 AND positionOrder = 1) / count(DISTINCT (year, "round")) AS model_winner_share,
       count(*) FILTER (WHERE grid_rank = 1 AND positionOrder = 1) / count(DISTINCT (year, "round")) AS grid_winner_share,
       avg(abs(model_rank - positionOrder)) AS model_rank_error, avg(abs(grid_rank - positionOrder)) AS grid_rank_error
FROM ranked GROUP BY series
"""

INPUT_DRIFT_SQL = "WITH " + TRAINING_CTE + "," + NUMBERS_CTE + """,
v AS (
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, {c} AS x, 1 AS a, 0 AS b FROM tf UNION ALL SELECT '{c}', {n}, 0, 1 FROM num"
    for c, n in [
        (c, "CASE WHEN n_driver_prev_avg_finish > 0 THEN n_driver_prev_avg_finish ELSE greatest(n_grid, 1.0) END" if c == "driver_prev_avg_finish" else f"n_{c}")
        for c in FEATURE_TEXT_COLUMNS
    ]
) + """
),
s AS (
  SELECT *, sum(a) OVER w / sum(a) OVER (PARTITION BY feature) AS below_a, sum(b) OVER w / sum(b) OVER (PARTITION BY feature) AS below_b
  FROM v WINDOW w AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, sum(a)::BIGINT AS training_rows, sum(b)::BIGINT AS input_rows, avg(x) FILTER (WHERE a = 1) AS training_mean,
       avg(x) FILTER (WHERE b = 1) AS input_mean, max(abs(below_a - below_b)) AS distance
FROM s GROUP BY feature
"""


def win_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean win probability and share of actual winners among the scored entrants, per tenth of probability."""
    scored = with_results(spark, data_dir, S.normalize_win_probability(S.latest_runs(model_scores(spark, data_dir))))
    return calibration(scored, "win_probability", F.col("positionOrder") == 1).withColumnsRenamed({"rows": "entrants", "share": "win_share"})


def grid_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: how well the predicted order and the starting order foretell winners and places.

    Cars without a grid place, or that start from the pit lane (0), come last in the starting order.
    """
    scored = with_results(spark, data_dir, S.latest_runs(model_scores(spark, data_dir)))
    race = Window.partitionBy(*S.RACE_KEYS)
    ranks = {
        "model": F.row_number().over(race.orderBy(F.col("predicted_position").asc_nulls_last(), "entry_order")),
        "grid": F.row_number().over(race.orderBy(F.nullif("result_grid", F.lit(0)).asc_nulls_last(), "result_id", "entry_order")),
    }
    ranked = scored.select(*S.RACE_KEYS, "positionOrder", *[rank.alias(name) for name, rank in ranks.items()])
    # Every race has one row of rank 1.
    races = F.count_if(F.col("model") == 1)
    shares = [(F.count_if((F.col(n) == 1) & (F.col("positionOrder") == 1)) / races).alias(f"{n}_winner_share") for n in ranks]
    errors = [F.avg(F.abs(F.col(n) - F.col("positionOrder"))).alias(f"{n}_rank_error") for n in ranks]
    return ranked.groupBy("series").agg(races.alias("races"), *shares, *errors)


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature by feature, how far landed entry lists lie from the training rows; a distance of 0 means equal shares."""
    form = season_form(joined_history(spark, data_dir, dedupe=False)).withColumn("grid", F.coalesce("grid", F.lit(0)))
    drift = value_drift(form, normalise(race_inputs(spark, data_dir)), list(FEATURE_TEXT_COLUMNS))
    names = {"a_rows": "training_rows", "b_rows": "input_rows", "a_mean": "training_mean", "b_mean": "input_mean"}
    return drift.withColumnsRenamed(names)
