"""How far the values of numeric columns lie apart between two sets of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.ordinal import running_totals


def _values(rows: DataFrame, columns: list[str], side: str, other: str) -> DataFrame:
    named = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    counted = rows.select(F.inline(named)).groupBy("feature", "value").agg(F.count("*").alias(side))
    return counted.withColumn(other, F.lit(0).cast("bigint"))


def value_drift(a: DataFrame, b: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: rows and mean of both sides, and the largest gap between their shares of values up to any value.

    Rows are counted per distinct value first, so the running counts work on distinct
    values only. A side without rows has a null mean, and the distance to it is null.
    """
    both = _values(a, columns, "a", "b").unionByName(_values(b, columns, "b", "a"))
    per_value = both.groupBy("feature", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    running = running_totals(per_value, ["value"], ["a", "b"], group_by=["feature"])
    totals = per_value.groupBy("feature").agg(
        F.sum("a").alias("a_rows"),
        F.sum("b").alias("b_rows"),
        F.try_divide(F.sum(F.col("value") * F.col("a")), F.sum("a")).alias("a_mean"),
        F.try_divide(F.sum(F.col("value") * F.col("b")), F.sum("b")).alias("b_mean"),
    )
    gap = F.abs(F.try_divide("cum_a", "a_rows") - F.try_divide("cum_b", "b_rows"))
    # One row per column on either side of these joins.
    gaps = running.join(F.broadcast(totals), "feature").groupBy("feature").agg(F.max(gap).alias("distance"))
    names = a.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    found = names.join(totals, "feature", "left").join(gaps, "feature", "left")
    return found.select("feature", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("a_rows", "b_rows")], "a_mean", "b_mean", "distance")
