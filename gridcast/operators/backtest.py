"""Walk-forward back-test: for each season, models fitted on all earlier seasons score it.

Folds are years. A row of year y belongs to the training set of every fold
after y, but rows are never copied per fold: inside ``mapInPandas`` each
Arrow batch adds its rows' statistics to every later fold, and only the
per-fold sums are shuffled.

* Win: class-balanced logistic regression (weighted log-loss plus half the
  squared coefficient norm) by Newton's method, all folds at once.
* Position: ridge regression (penalty 1 on coefficients, free intercept)
  solved from per-year sums of x x' and x y, accumulated over years: exact
  and linear in the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.models import N_FEATURES, _DIM, _TRIU, _newton_update

_STATS = _DIM + len(_TRIU[0])


def _win_partials(coef: dict[int, list[float]], weights: dict[tuple[int, int], float]):
    folds = sorted(coef)

    def fn(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.column_stack([np.ones(len(pdf)), np.stack(pdf["features"].to_numpy())])
            y = pdf["target"].to_numpy(dtype=float)
            yr = pdf["year"].to_numpy()
            for f in folds:
                m = yr < f
                if not m.any():
                    continue
                xm, ym = x[m], y[m]
                w = np.where(ym == 1, weights.get((f, 1), 0.0), weights.get((f, 0), 0.0))
                p = 1.0 / (1.0 + np.exp(-(xm @ np.asarray(coef[f]))))
                grad = xm.T @ (w * (p - ym))
                hess = (xm * (w * p * (1 - p))[:, None]).T @ xm
                yield pd.DataFrame({"group": [str(f)], "stats": [np.concatenate([grad, hess[_TRIU]]).tolist()]})

    return fn


def _position_partials(batches):
    for pdf in batches:
        if pdf.empty:
            continue
        for yr, sub in pdf.groupby("year", sort=False):
            x = np.column_stack([np.ones(len(sub)), np.stack(sub["features"].to_numpy())])
            y = sub["finish_position"].to_numpy(dtype=float)
            yield pd.DataFrame({"year": [int(yr)], "stats": [np.concatenate([x.T @ y, (x.T @ x)[_TRIU]]).tolist()]})


def fit_walk_forward(rows: DataFrame, max_iter: int = 50, tol: float = 1e-8) -> tuple[DataFrame, DataFrame]:
    """Per fold year: (fold, win coefficients) and (fold, position coefficients), intercept first.

    ``rows`` has ``year``, ``features`` (array of 12), ``target`` and
    ``finish_position``.
    """
    from gridcast.session import cut_lineage, ship_package

    spark = rows.sparkSession
    ship_package(spark)
    data = cut_lineage(rows.select("year", "features", F.col("target").cast("double").alias("target"), "finish_position"))
    per_year = {(r["year"], int(r["target"])): r["n"] for r in data.groupBy("year", "target").agg(F.count("*").alias("n")).collect()}
    years = sorted({y for y, _ in per_year})
    folds = years[1:]
    weights = {}
    for f in folds:
        n1 = sum(n for (y, t), n in per_year.items() if y < f and t == 1)
        n0 = sum(n for (y, t), n in per_year.items() if y < f and t == 0)
        k = (n1 > 0) + (n0 > 0)
        for t, nc in ((1, n1), (0, n0)):
            if nc:
                weights[(f, t)] = (n1 + n0) / (k * nc)
    coef = {f: [0.0] * _DIM for f in folds}
    schema = "group string, beta array<double>, delta double"
    for _ in range(max_iter):
        partial = data.mapInPandas(_win_partials(coef, weights), "group string, stats array<double>")
        betas = spark.createDataFrame([(str(f), b) for f, b in coef.items()], "group string, beta array<double>")
        # One row of 13 numbers per fold year.
        new = partial.join(F.broadcast(betas), "group").groupBy("group").applyInPandas(_newton_update, schema).collect()
        worst = max((r["delta"] for r in new), default=0.0)
        coef = {int(r["group"]): list(r["beta"]) for r in new}
        if worst < tol:
            break
    else:
        raise RuntimeError(f"the season models still change by {worst:g} after {max_iter} steps")
    # Ridge for positions: per-year sums, accumulated over earlier years.
    sums = {r["year"]: np.asarray(r["stats"]) for r in data.mapInPandas(_position_partials, "year int, stats array<double>")
            .groupBy("year").applyInPandas(_sum_stats, "year int, stats array<double>").collect()}
    pos = {}
    acc = np.zeros(_STATS)
    reg = np.ones(_DIM)
    reg[0] = 0.0
    for y in years:
        if y in folds:
            xty = acc[:_DIM]
            xtx = np.zeros((_DIM, _DIM))
            xtx[_TRIU] = acc[_DIM:]
            xtx = xtx + np.triu(xtx, 1).T + np.diag(reg)
            pos[y] = np.linalg.lstsq(xtx, xty, rcond=None)[0].tolist()
        acc = acc + sums[y]
    win_df = spark.createDataFrame([(f, coef[f]) for f in folds if f in coef], "fold int, win_beta array<double>")
    pos_df = spark.createDataFrame([(f, pos[f]) for f in folds], "fold int, position_beta array<double>")
    return win_df, pos_df


def _sum_stats(pdf: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"year": [int(pdf["year"].iloc[0])], "stats": [np.sum(np.stack(pdf["stats"].to_numpy()), axis=0).tolist()]})


def _dot(beta: str) -> F.Column:
    z = F.col(beta)[0]
    for i in range(N_FEATURES):
        z = z + F.col(beta)[i + 1] * F.col("features")[i]
    return z


def score_walk_forward(rows: DataFrame, win: DataFrame, pos: DataFrame) -> DataFrame:
    """Rows of each fold year scored with that fold's models (the fold tables have one row per year)."""
    j = rows.join(F.broadcast(win), rows["year"] == win["fold"]).drop("fold").join(F.broadcast(pos), rows["year"] == pos["fold"])
    return j.withColumns(
        {
            "raw_win_probability": F.lit(1.0) / (F.lit(1.0) + F.exp(-_dot("win_beta"))),
            "predicted_position": _dot("position_beta"),
        }
    ).drop("win_beta", "position_beta")
