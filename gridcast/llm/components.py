"""Connected components of a link table, as joins and aggregates on Spark."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import ensure_checkpoint_dir


def _stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it again, so that its size is that of its files.

    A checkpointed frame keeps the size estimated for its plan. Every join multiplies
    those estimates, so in a loop of joins they soon have millions of digits.
    """
    folder = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of ``links`` (columns a, b); root is the smallest node it can reach.

    Each pass takes every node to the first of its neighbours in a random order, and on
    to that one's own first neighbour. Links then join the places reached, and those
    within one place are done, so few are left after a pass or two, also of long chains.
    At the end, the places of all passes are followed from the last pass back to the first.
    """
    ways = F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("other")),
    )
    links, passes = _stored(links.select("a", "b")), []
    while not passes or not links.isEmpty():
        own, other = (F.struct(F.xxhash64(x, F.lit(len(passes))), F.col(x).alias("name")) for x in ("node", "other"))
        near = links.select(F.inline(ways)).groupBy("node").agg(F.least(own, F.min(other)).getField("name").alias("near"))
        onward = near.select(F.col("node").alias("near"), F.col("near").alias("place"))
        places = _stored(near.join(onward, "near").select("node", "place"))
        passes.append(places)
        moved = links
        for end in ("a", "b"):
            moved = moved.withColumnRenamed(end, "node").join(places, "node").drop("node").withColumnRenamed("place", end)
        links = _stored(moved.where("a <> b").select("a", "b"))
    found = passes.pop()
    while passes:
        further = found.select(F.col("node").alias("place"), F.col("place").alias("last"))
        found = passes.pop().join(further, "place", "left").select("node", F.coalesce("last", "place").alias("place"))
    found = _stored(found)
    least = found.groupBy("place").agg(F.min("node").alias("root"))
    return _stored(found.join(least, "place").select("node", "root"))
