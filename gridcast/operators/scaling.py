"""Standard scaling of the feature columns with fitted, reusable statistics.

The statistics are one mean and one population deviation per feature: a
fixed-size table however many rows were fitted. They are computed by one
aggregation, brought to the driver as numbers (12 pairs) and applied as
literals, so scoring never re-reads the training data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FEATURES = [
    "driver_code",
    "constructor_code",
    "grid",
    "circuit_code",
    "prev_points",
    "prev_wins",
    "driver_prev_podiums",
    "driver_prev_avg_finish",
    "constructor_prev_points",
    "constructor_prev_wins",
    "year",
    "round",
]


@dataclass(frozen=True)
class ScalerStats:
    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i, f, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]
        return spark.createDataFrame(rows, "position int, feature string, mean double, scale double")

    @staticmethod
    def from_frame(df: DataFrame) -> "ScalerStats":
        rows = sorted(df.collect(), key=lambda r: r["position"])
        return ScalerStats(
            tuple(r["feature"] for r in rows), tuple(r["mean"] for r in rows), tuple(r["scale"] for r in rows)
        )


def fit_scaler(rows: DataFrame, features: list[str] | None = None) -> ScalerStats:
    """Means and population deviations; a zero deviation becomes 1."""
    feats = list(features or DEFAULT_FEATURES)
    aggs = []
    for i, f in enumerate(feats):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    r = rows.agg(*aggs).collect()[0]
    means = tuple(float(r[f"m{i}"]) if r[f"m{i}"] is not None else 0.0 for i in range(len(feats)))
    scales = tuple(
        float(r[f"s{i}"]) if r[f"s{i}"] not in (None, 0.0) else 1.0 for i in range(len(feats))
    )
    return ScalerStats(tuple(feats), means, scales)


def feature_array(features: list[str]) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def scaled_array(stats: ScalerStats) -> Column:
    return F.array(
        *[
            ((F.col(f).cast("double") - F.lit(m)) / F.lit(s))
            for f, m, s in zip(stats.features, stats.means, stats.scales)
        ]
    )


def standard_scale(rows: DataFrame, stats: ScalerStats, out_col: str = "features") -> DataFrame:
    return rows.withColumn(out_col, scaled_array(stats))
