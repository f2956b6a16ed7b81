"""Mixing sources to target weights, in equal blocks of words handed out by the Sainte-Lague method.

The words of a source are cut into shards and the shards into blocks of nearly
equal size. The size of a block follows that of its source, so a small source
is cut as finely as a large one, however large the corpus is. Seats go to the
highest quotients target / (2 * seats + 1): the words of the mix to the sources,
and within a source its blocks to the shards. Each shard then takes a seeded
choice of its blocks. All steps are joins, windows and aggregates; rows are
never gathered by source alone, so one large source is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
#: A source is repeated this many times at most.
MAX_REPEATS = 3
#: Blocks into which an average shard of a source is cut; none is smaller than a word.
BLOCKS = 1 << 12


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Add each source's target to (source_key, source_size).

    Sources take the weights in turn, in the order of their keys. All sizes
    together are shared by weight; a target stops at three times its source's
    size, and what it leaves goes to the others by weight. The level at which
    the others settle is the highest one reached when sources are filled in the
    order of size per weight.
    """
    place = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    by_need = Window.orderBy(F.col("source_size") / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - MAX_REPEATS * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    return (
        sources.withColumn("weight", weight)
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("level", F.max("level").over(everything))
        .select("source_key", "source_size", F.least(F.col("level") * F.col("weight"), MAX_REPEATS * F.col("source_size").cast("double")).alias("target"))
    )


def highest_quotients(claims: DataFrame, seats: Column, claim: str, within: list[str], order: list[str]) -> DataFrame:
    """Add ``won``: the seats of each row of ``claims`` when ``seats`` are given out by the Sainte-Lague method.

    ``within`` names the columns whose rows share one set of seats, ``order``
    those that settle ties. Rounding the claims at slightly too high and too low
    a price bounds every row's seats; only the seats between the bounds are
    compared by their quotients.
    """
    group = Window.partitionBy(*within)
    rows, total = F.count("*").over(group), F.sum(claim).over(group)
    spread = rows / 2 + 1
    bounded = (
        claims.withColumn("_seats", seats)
        .withColumn("_least", F.when(total > 0, F.floor(F.greatest(F.lit(0.0), F.col(claim) * (F.col("_seats") - spread) / total + 0.5))).otherwise(0))
        .withColumn("_most", F.when(total > 0, F.floor(F.col(claim) * (F.col("_seats") + spread) / total + 0.5)).otherwise(0))
        .withColumn("_open", F.col("_seats") - F.sum("_least").over(group))
    )
    quotients = bounded.select(
        *within, *order, "_open", claim, F.explode(F.sequence(F.col("_least") + 1, F.greatest(F.col("_most"), F.col("_least") + 1))).alias("_seat")
    ).withColumn("_quotient", F.col(claim) / (2 * F.col("_seat") - 1))
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(F.col("_quotient").desc(), *order))
    extra = quotients.withColumn("_rank", rank).where("_rank <= _open and _quotient > 0").groupBy(*within, *order).agg(F.count("*").alias("_extra"))
    keys = list(dict.fromkeys([*within, *order]))
    return (
        bounded.join(extra, keys, "left")
        .withColumn("won", F.col("_least") + F.coalesce("_extra", F.lit(0)))
        .drop("_seats", "_least", "_most", "_open", "_extra")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    seed: int = 17,
    blocks: int = BLOCKS,
    shard_rows: int = 100_000,
    id_col: str = "doc_id",
) -> DataFrame:
    """How many words of each document the mix takes: (id, text_hash, source, size, source_size, target, taken).

    ``size`` counts runs of characters other than ASCII white space; a null
    text has none. ``taken`` counts repeats and is at most three times the
    size; documents at the edge of a chosen block are taken in part. Sources
    are ordered by code point with null as a source of its own, last. The
    result has one row per input row and depends on the rows and the seed
    alone; equal rows are interchangeable. Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")
    text_hash = F.xxhash64(F.lit(seed), "text")
    shards = max(256, -(-docs.count() // shard_rows))
    sized = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            text_hash.alias("text_hash"),
            "source",
            F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source_key"),
            words.alias("size"),
            F.xxhash64(F.lit(seed), F.col(id_col), text_hash).alias("draw"),
        ).withColumn("shard", F.pmod("draw", F.lit(shards)))
    )
    cells = cut_lineage(sized.groupBy("source_key", "shard").agg(F.sum("size").alias("cell_size")))
    targets = source_targets(cells.groupBy("source_key").agg(F.sum("cell_size").alias("source_size")), weights)
    everything = F.sum("source_size").over(Window.partitionBy())
    quotas = highest_quotients(targets, everything, "target", [], ["source_key"]).withColumnRenamed("won", "quota")
    block_size = F.greatest(F.lit(1.0), F.col("source_size") / (shards * blocks))
    count = F.greatest(F.lit(1), F.round(F.col("cell_size") / block_size)).cast("bigint")
    source_blocks = F.sum("count").over(Window.partitionBy("source_key"))
    seats = F.round(source_blocks * (F.col("quota") / F.greatest("source_size", F.lit(1)))).cast("bigint")
    shares = highest_quotients(cells.join(quotas, "source_key").withColumn("count", count), seats, "count", ["source_key"], ["shard"])
    # How often all blocks of a shard are taken, and the run of blocks, from a seeded start, taken once more.
    won = F.least("won", MAX_REPEATS * F.col("count"))
    start = F.pmod(F.xxhash64(F.lit(seed), "source_key", "shard"), F.col("count"))
    shares = (
        shares.withColumn("rounds", F.floor(won / F.col("count")))
        .withColumn("run", won % F.col("count"))
        .withColumn("start", start)
        .select("source_key", "shard", "cell_size", "count", "rounds", "run", "start", "source_size", "target")
    )
    up_to = F.sum("size").over(
        Window.partitionBy("source_key", "shard").orderBy("draw", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def words_before(block: Column) -> Column:
        return F.floor(block * F.col("cell_size") / F.col("count"))

    def overlap(first: Column, last: Column) -> Column:
        """Words of the document between two blocks' starts."""
        low = F.greatest(F.col("up_to") - F.col("size"), words_before(first))
        return F.greatest(F.lit(0), F.least(F.col("up_to"), words_before(last)) - low)

    end = F.col("start") + F.col("run")
    once_more = overlap(F.col("start"), F.least(end, F.col("count"))) + overlap(F.lit(0), F.greatest(F.lit(0), end - F.col("count")))
    return (
        sized.withColumn("up_to", up_to)
        .join(shares, ["source_key", "shard"])
        .select(
            "id", "text_hash", "source", "size", "source_size", "target", (F.col("rounds") * F.col("size") + once_more).cast("bigint").alias("taken")
        )
    )
