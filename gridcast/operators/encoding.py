"""Vocabularies for the driver, team and circuit refs.

A vocabulary is a small table ``(kind, value, code)``: codes 0..k-1 number
the distinct refs of each kind in ascending binary string order. Codes are
assigned with :func:`gridcast.operators.ordinal.global_row_number`, so even
a vocabulary with many millions of refs is numbered in parallel.

Serving never renumbers known refs: refs first seen in entry lists are
appended after the kind's largest code (``unseen="append"``). Renumbering
the whole kind, which shifts trained codes, is available as
``unseen="resort"``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.expressions import ref_or_unknown
from gridcast.operators.ordinal import global_row_number

REF_KINDS = {"driver": "driverRef", "constructor": "constructorRef", "circuit": "circuitRef"}
CODE_COLUMNS = {"driver": "driver_code", "constructor": "constructor_code", "circuit": "circuit_code"}


def kind_values(df: DataFrame) -> DataFrame:
    """Distinct (kind, value) pairs of the three ref columns, NULL refs as 'unknown'."""
    parts = [
        df.select(F.lit(kind).alias("kind"), ref_or_unknown(col).alias("value")) for kind, col in REF_KINDS.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def label_encode(rows: DataFrame) -> DataFrame:
    """Vocabulary (kind, value, code) of the refs in ``rows``.

    The distinct refs are materialised once in the checkpoint folder: the
    numbering reads them three times (range bounds, counts, ranks), and the
    set is small next to the rows it came from.
    """
    from gridcast.session import cut_lineage

    values = cut_lineage(kind_values(rows))
    numbered = global_row_number(values, ["value"], group_by=["kind"], out_col="_rn")
    # Materialised once: every encoding joins it three times (one per kind), and
    # its measured size lets the planner broadcast it when it is small.
    return cut_lineage(numbered.select("kind", "value", (F.col("_rn") - 1).cast("int").alias("code")))


def unseen_labels(vocab: DataFrame, rows: DataFrame) -> DataFrame:
    """(kind, value) refs of ``rows`` absent from the vocabulary of their kind."""
    return kind_values(rows).join(vocab.select("kind", "value"), ["kind", "value"], "left_anti")


def extend_vocabulary(vocab: DataFrame, new_refs: DataFrame, unseen: str = "append") -> DataFrame:
    """Vocabulary extended with ``new_refs`` (kind, value); ``is_new`` marks added refs.

    append: known codes unchanged; new refs get codes after the kind's largest
    code, in ascending binary order. resort: the kind is renumbered 0..k-1.
    """
    known = vocab.select("kind", "value", "code", F.lit(False).alias("is_new"))
    fresh = new_refs.select("kind", "value").distinct().join(vocab.select("kind", "value"), ["kind", "value"], "left_anti")
    if unseen == "append":
        top = vocab.groupBy("kind").agg(F.max("code").alias("_top"))
        numbered = global_row_number(fresh, ["value"], group_by=["kind"], out_col="_rn")
        added = numbered.join(top, "kind", "left").select(
            "kind",
            "value",
            (F.coalesce(F.col("_top"), F.lit(-1)) + F.col("_rn")).cast("int").alias("code"),
            F.lit(True).alias("is_new"),
        )
        return _materialise(known.unionByName(added))
    if unseen == "resort":
        both = known.select("kind", "value", "is_new").unionByName(fresh.withColumn("is_new", F.lit(True)))
        numbered = global_row_number(both, ["value"], group_by=["kind"], out_col="_rn")
        return _materialise(numbered.select("kind", "value", (F.col("_rn") - 1).cast("int").alias("code"), "is_new"))
    raise ValueError(f"unseen must be 'append' or 'resort', not {unseen!r}")


def _materialise(df: DataFrame) -> DataFrame:
    from gridcast.session import cut_lineage

    return cut_lineage(df)


def encode_refs(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add driver_code, constructor_code and circuit_code by joining each kind's vocabulary.

    The ref columns are first given 'unknown' for NULL. A ref missing from the
    vocabulary gets a NULL code.
    """
    out = rows.withColumns({col: ref_or_unknown(col) for col in REF_KINDS.values()})
    for kind, col in REF_KINDS.items():
        v = vocab.filter(F.col("kind") == kind).select(F.col("value").alias(col), F.col("code").alias(CODE_COLUMNS[kind]))
        out = out.join(v, col, "left")
    return out
