"""Training, evaluation, routed scoring and end-to-end prediction jobs.

``train_all`` fits every model once from checkpointed training rows; the
query functions below expose its parts. Library defaults:
boosted trees with rate 0.05, up to 400 rounds and early stopping;
per-race-name logistic models; 300-tree per-race-name forests; race names
qualify with at least 30 rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators import metrics as M
from gridcast.operators import models as MD
from gridcast.operators import scores as S
from gridcast.operators.boosting import BoostedModel, Fit, prepare_boosted, score_boosted
from gridcast.operators.inputs import accepted_lines
from gridcast.operators.sampling import assign_folds
from gridcast.operators.scaling import DEFAULT_FEATURES
from gridcast.operators.tuning import SearchResult
from gridcast.operators.tuning import random_search as search_settings
from gridcast.plans.serving_jobs import serving_features
from gridcast.plans.scoring_jobs import race_inputs
from gridcast.plans.training_jobs import FittedTraining, fit_training, group_eligibility_of
from gridcast.session import cut_lineage, ensure_checkpoint_dir, side_by_side
from gridcast.sources.writers import write_predictions


@dataclass(frozen=True)
class TrainingSettings:
    win: MD.BoostingSettings = MD.WIN_BOOSTING
    position: MD.BoostingSettings = MD.POSITION_BOOSTING
    forest: MD.ForestSettings = MD.ForestSettings()
    min_group_rows: int = 30
    model_key: str = "raceName"


@dataclass
class TrainedModels:
    training: FittedTraining
    win_booster: BoostedModel
    position_booster: BoostedModel
    race_win: DataFrame
    race_trees: DataFrame
    eligibility: DataFrame
    settings: TrainingSettings = field(default_factory=TrainingSettings)


def _train_rows(t: FittedTraining) -> DataFrame:
    return t.rows.filter(~F.col("is_test"))


def _test_rows(t: FittedTraining) -> DataFrame:
    return t.rows.filter(F.col("is_test"))


def _prepared_boosters(t: FittedTraining, settings: dict[str, MD.BoostingSettings]) -> list[Callable[[], list[BoostedModel]]]:
    """Per task ('win' or 'position') a function that grows its global model from rows that are binned here."""
    return [
        prepare_boosted(_train_rows(t), task, [Fit(s)], DEFAULT_FEATURES, weight="weight" if task == "win" else None) for task, s in settings.items()
    ]


def fit_race_win_models(rows: DataFrame, eligibility: DataFrame, key: str = "raceName") -> DataFrame:
    """One logistic win model per race name with a win model, on all of its rows."""
    ok = eligibility.filter("win_model").select(key)
    data = rows.join(ok, key, "left_semi").select(key, "features", "target")
    return MD.fit_group_logistic(MD.group_class_weights(data, key), group=key)


def fit_race_position_models(rows: DataFrame, eligibility: DataFrame, settings: MD.ForestSettings, key: str = "raceName") -> DataFrame:
    ok = eligibility.filter("position_model").select(key)
    data = rows.join(ok, key, "left_semi")
    return MD.fit_group_forests(data, group=key, key="resultId", settings=settings)


def train_all(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings(), boosters: dict[str, BoostedModel] | None = None
) -> TrainedModels:
    """Fit all models; ``boosters`` are global models to use as they are, such as tuned ones of the same history."""
    boosters = boosters or {}
    t = fit_training(spark, data_dir)
    # Read by every model per race name and again for scoring: one small row per race name.
    elig = cut_lineage(group_eligibility_of(t.rows, settings.min_group_rows, settings.model_key))

    def race_models() -> tuple[DataFrame, DataFrame]:
        win = cut_lineage(fit_race_win_models(t.rows, elig, settings.model_key))
        return win, cut_lineage(fit_race_position_models(t.rows, elig, settings.forest, settings.model_key))

    # A global model is one long task; the models per race name fill the other cores meanwhile.
    # Rows are binned before, as short jobs would wait behind the many tasks of the forests.
    missing = {task: s for task, s in (("win", settings.win), ("position", settings.position)) if not boosters.get(task)}
    *grown, (race_win, trees) = side_by_side(spark, *_prepared_boosters(t, missing), race_models)
    boosters = boosters | {task: models[0] for task, models in zip(missing, grown, strict=True)}
    return TrainedModels(t, boosters["win"], boosters["position"], race_win, trees, elig, settings)


def global_win_model(spark: SparkSession, data_dir: str, settings: MD.BoostingSettings = MD.WIN_BOOSTING) -> DataFrame:
    """Boosted win classifier fitted on the weighted train split; test rows with win_probability."""
    t = fit_training(spark, data_dir)
    model = MD.fit_win_booster(_train_rows(t), settings)
    return MD.score_win_booster(model, _test_rows(t)).select("resultId", "win_probability")


def global_position_model(spark: SparkSession, data_dir: str, settings: MD.BoostingSettings = MD.POSITION_BOOSTING) -> DataFrame:
    """Boosted position regressor fitted on the train split; test rows with predicted_position."""
    t = fit_training(spark, data_dir)
    model = MD.fit_position_booster(_train_rows(t), settings)
    return MD.score_position_booster(model, _test_rows(t)).select("resultId", "predicted_position")


def race_win_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and coefficients of each eligible race name's logistic win model."""
    t = fit_training(spark, data_dir)
    return fit_race_win_models(t.rows, group_eligibility_of(t.rows))


def race_position_models(spark: SparkSession, data_dir: str, settings: MD.ForestSettings = MD.ForestSettings()) -> DataFrame:
    """Per eligible race name: the forest's trees as node arrays (one row per tree)."""
    t = fit_training(spark, data_dir)
    return fit_race_position_models(t.rows, group_eligibility_of(t.rows), settings)


def evaluation(models: TrainedModels) -> DataFrame:
    """Accuracy and ROC-AUC of the win booster on train and test, test position error, class report."""
    t = models.training
    scored = MD.score_position_booster(models.position_booster, MD.score_win_booster(models.win_booster, t.rows))
    scored = cut_lineage(scored.select("is_test", "target", "finish_position", "win_probability", "predicted_position"))
    test = scored.filter("is_test")
    split = F.when(F.col("is_test"), "test").otherwise("train").alias("split")
    by_split = M.scoring_summary(scored, "win_probability", "target", "predicted_position", "finish_position", ["is_test"])
    report = M.classification_report(test, "win_probability", "target")
    measures = [
        F.struct(F.concat_ws(" ", F.lit(m), "label").alias("metric"), F.col(m).cast("double").alias("value"))
        for m in ("precision", "recall", "f_score", "support")
    ]
    own_win = models.race_win.agg(F.count("*").cast("double").alias("value"))
    own_position = models.race_trees.agg(F.count_distinct(models.settings.model_key).cast("double").alias("value"))
    win = F.lit("global_win").alias("model")
    parts = [
        by_split.select(win, split, F.stack(F.lit(2), F.lit("accuracy"), "accuracy", F.lit("roc_auc"), "roc_auc").alias("metric", "value")),
        report.select(win, F.lit("test").alias("split"), F.inline(F.array(*measures))),
        by_split.filter("is_test").select(F.lit("global_position").alias("model"), split, F.lit("mae").alias("metric"), F.col("mae").alias("value")),
        own_win.select(F.lit("race_win").alias("model"), F.lit("all").alias("split"), F.lit("models").alias("metric"), "value"),
        own_position.select(F.lit("race_position").alias("model"), F.lit("all").alias("split"), F.lit("models").alias("metric"), "value"),
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def train_models(spark: SparkSession, data_dir: str, settings: TrainingSettings = TrainingSettings()) -> DataFrame:
    """Split, fit all models and report hold-out metrics as (model, split, metric, value) rows."""
    return evaluation(train_all(spark, data_dir, settings))


def routed_scores(models: TrainedModels, features: DataFrame, key: str = "row_key") -> DataFrame:
    """Raw win probability and position per row from its race-name model, else the global one.

    ``features`` has ``key``, ``raceName`` and the scaled ``features``. A NULL
    race name uses the global models.
    """
    mk = models.settings.model_key
    el = models.eligibility.select(F.col(mk).alias("_name"), "win_model", "position_model")
    f = features.join(el, features[mk] == el["_name"], "left").drop("_name")
    f = f.withColumns(
        {
            "win_source": F.when(F.coalesce(F.col("win_model"), F.lit(False)), "race").otherwise("global"),
            "position_source": F.when(F.coalesce(F.col("position_model"), F.lit(False)), "race").otherwise("global"),
        }
    ).drop("win_model", "position_model")
    f = MD.score_win_booster(models.win_booster, f, "_gw")
    f = MD.score_position_booster(models.position_booster, f, "_gp")
    f = MD.score_group_logistic(f, models.race_win, mk, "_rw")
    own_forest = f.filter(F.col("position_source") == "race")
    out = f.join(MD.score_group_forests(own_forest, models.race_trees, mk, key, "_rp"), key, "left")
    return out.withColumns(
        {
            "raw_win_probability": F.when(F.col("win_source") == "race", F.col("_rw")).otherwise(F.col("_gw")),
            "predicted_position": F.when(F.col("position_source") == "race", F.col("_rp")).otherwise(F.col("_gp")),
        }
    ).drop("_gw", "_gp", "_rw", "_rp")


def _line_features(models: TrainedModels, lines: DataFrame) -> DataFrame:
    t = models.training
    feats = serving_features(lines, t.vocab, t.scaler)
    return feats.withColumn("row_key", F.to_json(F.struct("input_file", "line_no")))


def routed_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed entry-list line scored with its race-name models or the global ones."""
    models = train_all(spark, data_dir)
    scored = routed_scores(models, _line_features(models, race_inputs(spark, data_dir)))
    return scored.select("input_file", "line_no", "raceName", "win_source", "position_source", "raw_win_probability", "predicted_position")


def predictions_from_scores(scored: DataFrame, race_keys: list[str]) -> DataFrame:
    """Normalise win probabilities and rank positions within each race."""
    norm = S.normalize_win_probability(scored, race_keys)
    ranked = S.rank_predictions(norm.withColumn("entry_order", F.col("_order")), race_keys)
    return ranked


def predict_lines(models: TrainedModels, lines: DataFrame) -> DataFrame:
    """Predictions for entry-list lines; a race is one entry-list file."""
    scored = routed_scores(models, _line_features(models, lines))
    scored = scored.withColumn("_order", F.col("line_no"))
    return predictions_from_scores(scored, ["input_file"])


def predict_races(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Score every landed entry list; normalised win probabilities, positions and ranks per file.

    Files in which a line lacks a required value are rejected whole, as the scan of entry lists reports them.
    """
    models = train_all(spark, data_dir)
    preds = predict_lines(models, accepted_lines(race_inputs(spark, data_dir)))
    if output_path:
        write_predictions(preds, output_path)
    cols = ["input_file", "line_no", "season", "year", "round", "raceName", "driverRef", "driverId", "constructorRef", "constructorId",
            "circuitRef", "circuitId", "grid", "prev_points", "prev_wins", "driver_prev_podiums", "driver_prev_avg_finish",
            "constructor_prev_points", "constructor_prev_wins", "predicted_position", "predicted_rank", "predicted_top5",
            "win_probability", "raw_win_probability", "win_source", "position_source"]
    return preds.select(*cols)


def each_race_once(inputs: DataFrame) -> DataFrame:
    """Entry lists without the repeats that arise when several requested rounds are replaced by the same race."""
    first = F.min("requested_round").over(Window.partitionBy("series", "season", "round"))
    return inputs.withColumn("_first", first).where(F.col("requested_round") == F.col("_first")).drop("_first")


def full_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, targets: DataFrame | None = None, as_of: Column | None = None
) -> DataFrame:
    """Load history, train all models, build inputs for the races wanted and predict them.

    ``targets`` (series, season, round) names the races as of a time; without it each series' next race is taken.
    """
    from gridcast.plans import entry_jobs as EJ
    from gridcast.sources.writers import write_race_inputs

    models = train_all(spark, data_dir)
    inputs = EJ.next_race_candidates(spark, data_dir) if targets is None else each_race_once(EJ.requested_round_inputs(spark, data_dir, targets, as_of))
    lines = inputs.withColumns(
        {
            "input_file": F.concat_ws("/", "series", F.col("season").cast("string"), F.col("round").cast("string")),
            "line_no": F.row_number()
            .over(Window.partitionBy("series", "season", "round").orderBy("driverRef", "constructorRef", "grid"))
            .cast("int"),
        }
    )
    for c in ("grid", "prev_points", "prev_wins", "driver_prev_podiums", "driver_prev_avg_finish", "constructor_prev_points", "constructor_prev_wins"):
        lines = lines.withColumn(c, F.col(c).cast("string"))
    preds = predict_lines(models, lines)
    if output_dir:
        write_race_inputs(inputs, os.path.join(output_dir, "race_inputs"))
        write_predictions(preds, os.path.join(output_dir, "predictions"))
    return preds.select("input_file", "season", "year", "round", "raceName", "driverRef", "constructorRef", "grid",
                        "predicted_position", "predicted_rank", "predicted_top5", "win_probability", "raw_win_probability",
                        "win_source", "position_source")


def _search_both(t: FittedTraining, n_iter: int, folds: int) -> tuple[SearchResult, SearchResult]:
    train = cut_lineage(assign_folds(_train_rows(t)))
    return tuple(
        side_by_side(
            train.sparkSession,
            partial(search_settings, train, "win", "win_fold", n_iter=n_iter, folds=folds),
            partial(search_settings, train, "position", "position_fold", n_iter=n_iter, folds=folds, weight=None),
        )
    )


def random_search(spark: SparkSession, data_dir: str, n_iter: int = 20, folds: int = 3) -> DataFrame:
    """Tune both global models: sampled settings, k-fold scores, the best refitted; one row per candidate."""
    win, position = _search_both(fit_training(spark, data_dir), n_iter, folds)
    return win.table.unionByName(position.table)


def tuned_settings(spark: SparkSession, data_dir: str, n_iter: int = 20, folds: int = 3) -> TrainingSettings:
    """Settings for :func:`train_all` with the winners of a random search in both global models."""
    win, position = _search_both(fit_training(spark, data_dir), n_iter, folds)
    return TrainingSettings(win=win.best_settings, position=position.best_settings)


def _test_scores(test: DataFrame, win: list[BoostedModel], position: list[BoostedModel]) -> list[tuple[float | None, float]]:
    """ROC-AUC and mean absolute error over all test rows, for each pair of a win and a position model."""
    names = [f"{task}_{k}" for task in ("win", "position") for k in range(len(win))]
    scored = cut_lineage(score_boosted([*win, *position], test, names, DEFAULT_FEATURES).select("target", "finish_position", *names))
    pairs = F.array(*(F.struct(F.lit(k).alias("pair"), F.col(f"win_{k}").alias("p"), F.col(f"position_{k}").alias("at")) for k in range(len(win))))
    found = M.scoring_summary(scored.select("target", "finish_position", F.inline(pairs)), "p", "target", "at", "finish_position", ["pair"])
    by_pair = {r["pair"]: (r["roc_auc"], r["mae"]) for r in found.collect()}
    return [by_pair.get(k, (None, None)) for k in range(len(win))]


def tuned_training(spark: SparkSession, data_dir: str, store: str | None = None, n_iter: int = 20, folds: int = 3) -> DataFrame:
    """Tune both global models and compare them, on the test rows, with the default settings: (model, settings, test_score).

    ``store`` is a new folder, by default one beside the checkpoints. It gets the
    tuned models, which :func:`load_boosters` reads for :func:`train_all` to score
    entry lists with, and ``search``: every setting tried with its score over the folds, the chosen ones marked.
    """
    t = fit_training(spark, data_dir)
    growing = _prepared_boosters(t, {"win": MD.WIN_BOOSTING, "position": MD.POSITION_BOOSTING})
    *default, (win, position) = side_by_side(spark, *growing, partial(_search_both, t, n_iter, folds))
    store = store or f"{ensure_checkpoint_dir(spark)}/tuned-{uuid.uuid4().hex}"
    save_boosters(spark, f"{store}/models", win.best_model, position.best_model)
    win.table.unionByName(position.table).coalesce(1).write.parquet(f"{store}/search")
    scores = _test_scores(_test_rows(t), [*default[0], win.best_model], [*default[1], position.best_model])
    rows = [(task, label, scores[k][place]) for place, task in enumerate(("win", "position")) for k, label in enumerate(("default", "tuned"))]
    return spark.createDataFrame(rows, "model string, settings string, test_score double")


def save_boosters(spark: SparkSession, path: str, *models: BoostedModel) -> None:
    """Write global models with their settings and feature lists, one row each; an existing ``path`` is an error."""
    spark.createDataFrame([(m.task, m.to_json()) for m in models], "task string, model string").coalesce(1).write.parquet(path)


def load_boosters(spark: SparkSession, path: str) -> dict[str, BoostedModel]:
    """The stored global models by task ('win', 'position')."""
    return {r["task"]: BoostedModel.from_json(r["model"]) for r in spark.read.parquet(path).collect()}


#: All features, and lists that each lack one group of them.
FEATURE_GROUPS = {
    "no_refs": ["driver_code", "constructor_code", "circuit_code"],
    "no_grid": ["grid"],
    "no_driver_form": ["prev_points", "prev_wins", "driver_prev_podiums", "driver_prev_avg_finish"],
    "no_team_form": ["constructor_prev_points", "constructor_prev_wins"],
    "no_season": ["year", "round"],
}
FEATURE_LISTS = {"all": DEFAULT_FEATURES} | {name: [f for f in DEFAULT_FEATURES if f not in left_out] for name, left_out in FEATURE_GROUPS.items()}


def compare_feature_lists(spark: SparkSession, data_dir: str, lists: dict[str, list[str]] = FEATURE_LISTS) -> DataFrame:
    """Both global models trained on each feature list alone, with their scores on the same test rows.

    All lists are trained side by side; each model keeps its list and picks those features when it scores.
    """
    t = fit_training(spark, data_dir)
    train = _train_rows(t)

    def fits(settings: MD.BoostingSettings) -> list[Fit]:
        return [Fit(settings, features=tuple(own)) for own in lists.values()]

    win, position = side_by_side(
        spark,
        prepare_boosted(train, "win", fits(MD.WIN_BOOSTING), DEFAULT_FEATURES, weight="weight"),
        prepare_boosted(train, "position", fits(MD.POSITION_BOOSTING), DEFAULT_FEATURES),
    )
    rows = [(name, len(own), *scores) for (name, own), scores in zip(lists.items(), _test_scores(_test_rows(t), win, position), strict=True)]
    return spark.createDataFrame(rows, "feature_list string, features int, win_roc_auc double, position_mae double")


def walk_forward_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every result of every season after the first, scored by models fitted on all earlier seasons.

    Win probabilities are normalised and positions ranked within each race.
    """
    from gridcast.operators.backtest import fit_walk_forward, score_walk_forward

    t = fit_training(spark, data_dir)
    win, pos = fit_walk_forward(t.rows)
    scored = score_walk_forward(t.rows, win, pos).withColumn("entry_order", F.col("resultId"))
    ranked = S.rank_predictions(S.normalize_win_probability(scored, S.RACE_KEYS), S.RACE_KEYS)
    return ranked.select("fold", "resultId", "series", "year", "round", "raceName", "driverRef", "raw_win_probability",
                         "win_probability", "predicted_position", "predicted_rank", "target", "finish_position")


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics per season of the walk-forward back-test: rows, accuracy, ROC-AUC, MAE, top-1 hits."""
    scores = walk_forward_scores(spark, data_dir)
    scores = cut_lineage(scores)
    acc = M.accuracy(scores, "raw_win_probability", "target", ["fold"])
    auc = M.roc_auc(scores, "raw_win_probability", "target", ["fold"]).select("fold", "roc_auc")
    mae = M.mean_absolute_error(scores, "predicted_position", "finish_position", ["fold"]).select("fold", "mae")
    top = scores.filter(F.col("predicted_rank") == 1).groupBy("fold").agg(F.avg(F.col("target").cast("double")).alias("winner_picked"))
    return acc.join(auc, "fold").join(mae, "fold").join(top, "fold", "left").orderBy("fold")


def predict_files(spark: SparkSession, data_dir: str, inputs_path: str, output_path: str | None = None) -> DataFrame:
    """Train on the history of ``data_dir`` and score the entry-list CSV files under ``inputs_path``.

    Each file is one race; missing, empty or incomplete files are rejected
    before any model is fitted.
    """
    from gridcast.sources.files import read_entry_list

    lines = read_entry_list(spark, inputs_path)
    models = train_all(spark, data_dir)
    preds = predict_lines(models, lines)
    if output_path:
        write_predictions(preds, output_path)
    return preds
