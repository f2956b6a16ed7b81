"""Row numbers over a global order without funnelling all rows into one task.

``Window.orderBy`` without ``partitionBy`` moves every row to a single
partition. Here rows are range-partitioned on the order keys instead; each
range partition numbers its own rows, and a small table of per-partition
counts (at most one row per partition and group) supplies the offsets. The
result equals ``row_number()`` over the full order, computed in parallel.

Range bounds come from a sample, so the partitioned rows are stored before they
are read for ranks and again for counts: planned twice, they could be cut at
different places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import cut_lineage

_PID = "__range_pid"
_LOCAL = "__local_rank"
_OFFSET = "__offset"


def _ranged(df: DataFrame, partitions: int, order: list[Column]) -> DataFrame:
    return cut_lineage(df.repartitionByRange(partitions, *order).withColumn(_PID, F.spark_partition_id()))


def global_row_number(
    df: DataFrame,
    order_by: list[Column | str],
    group_by: list[str] | None = None,
    out_col: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in ``order_by`` order within ``group_by``.

    ``group_by`` must have few distinct values (such as a ref kind); for many
    small groups a partitioned window is the right tool. ``order_by`` must be a
    total order for the numbering to be deterministic.
    """
    group_by = list(group_by or [])
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _ranged(df, n, [*[F.col(g) for g in group_by], *order_cols])
    local = ranged.withColumn(
        _LOCAL, F.row_number().over(Window.partitionBy(_PID, *group_by).orderBy(*order_cols))
    )
    counts = ranged.groupBy(_PID, *group_by).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.withColumn(
        _OFFSET,
        F.coalesce(
            F.sum("__n").over(
                Window.partitionBy(*[F.col(g) for g in group_by] or [F.lit(0)])
                .orderBy(_PID)
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("__n")
    # offsets has at most (partitions x groups) rows, a size fixed by configuration.
    joined = local.join(F.broadcast(offsets), on=[_PID, *group_by], how="inner")
    return joined.withColumn(out_col, (F.col(_OFFSET) + F.col(_LOCAL)).cast("long")).drop(_PID, _LOCAL, _OFFSET)


def running_totals(
    df: DataFrame,
    order_by: list[Column | str],
    value_cols: list[str],
    group_by: list[str] | None = None,
    prefix: str = "cum_",
    partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums ``prefix + c`` of ``value_cols`` in ``order_by`` order within ``group_by``.

    Same scheme as :func:`global_row_number`: range partitions sum locally,
    and a table of per-partition totals (one row per partition and group)
    supplies what earlier partitions contributed.
    """
    group_by = list(group_by or [])
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _ranged(df, n, [*[F.col(g) for g in group_by], *order_cols])
    w_local = Window.partitionBy(_PID, *group_by).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumns({f"__l_{c}": F.sum(c).over(w_local) for c in value_cols})
    totals = ranged.groupBy(_PID, *group_by).agg(*[F.sum(c).alias(f"__t_{c}") for c in value_cols])
    w_off = Window.partitionBy(*[F.col(g) for g in group_by] or [F.lit(0)]).orderBy(_PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        _PID, *group_by, *[F.coalesce(F.sum(f"__t_{c}").over(w_off), F.lit(0)).alias(f"__o_{c}") for c in value_cols]
    )
    # offsets has at most (partitions x groups) rows, a size fixed by configuration.
    joined = local.join(F.broadcast(offsets), on=[_PID, *group_by], how="inner")
    out = joined.withColumns({f"{prefix}{c}": F.col(f"__o_{c}") + F.col(f"__l_{c}") for c in value_cols})
    return out.drop(_PID, *[f"__l_{c}" for c in value_cols], *[f"__o_{c}" for c in value_cols])
