"""Sharding by fixed virtual slots.

Records are hashed into thousands of slots that never change. A small,
versioned table maps slots to shards. Balancing shards, or adding some, edits
that table and moves whole slots, while every other record stays where it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.session import path_exists

SLOTS = 8192
MAP_COLUMNS = "version bigint, slot int, bytes bigint, shard int"


def with_slot(records: DataFrame, id_col: str = "doc_id", text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 16) and ``virtual_slot``, in place of columns named so.

    A null text counts as empty; null ids and texts have slots like any others.
    """
    return records.withColumn("size", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint") + 16).withColumn(
        "virtual_slot", F.pmod(F.xxhash64(id_col, F.crc32(F.col(text_col).cast("binary"))), F.lit(slots)).cast("int")
    )


def slot_loads(records: DataFrame) -> DataFrame:
    """Bytes and rows of every virtual slot in use."""
    return records.groupBy(F.col("virtual_slot").alias("slot")).agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def _empty_slots(used: DataFrame, known: DataFrame | None, version: int, shards: int, slots: int, old_shards: int = 0) -> DataFrame:
    """Slots without records, dealt to the shards in turn, so that records to come find a shard.

    A slot stays where a ``known`` map has it, unless that shard is gone or the slot's turn is at a new one.
    """
    every = used.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot"))
    empty = every.join(F.broadcast(used.select("slot")), "slot", "left_anti")
    shard = (F.row_number().over(Window.orderBy("slot")) % shards).cast("int")
    if known is not None:
        empty = empty.join(F.broadcast(known.select("slot", F.col("shard").alias("old"))), "slot", "left")
        shard = F.when((shard < old_shards) & F.col("old").isNotNull(), F.col("old")).otherwise(shard)
    return empty.select(F.lit(version).cast("bigint").alias("version"), "slot", F.lit(0).cast("bigint").alias("bytes"), shard.alias("shard"))


def first_map(loads: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Version 1 of the slot map: (version, slot, bytes, shard), one row for each of all ``slots``.

    The largest slot left always goes to the lightest shard; slots not in use are
    dealt in turn. The number of slots is fixed, so one row can hold the table while slots are placed.
    """
    ordered = loads.agg(F.array_sort(F.collect_list(F.struct((-F.col("bytes")).alias("order"), "slot"))).alias("todo"))
    placed = F.expr(f"""aggregate(
        todo,
        named_struct('loads', array_repeat(0L, {shards}), 'shards', cast(array() as array<int>)),
        (a, s) -> named_struct(
            'loads', transform(a.loads, (x, i) -> if(i = array_position(a.loads, array_min(a.loads)) - 1, x - s.order, x)),
            'shards', array_append(a.shards, int(array_position(a.loads, array_min(a.loads)) - 1))),
        a -> a.shards)""")
    pairs = ordered.select(F.explode(F.arrays_zip("todo", placed.alias("to"))).alias("p"))
    used = pairs.select(
        F.lit(1).cast("bigint").alias("version"), F.col("p.todo.slot").alias("slot"), (-F.col("p.todo.order")).alias("bytes"), F.col("p.to").alias("shard")
    )
    return used.unionByName(_empty_slots(loads, None, 1, shards, slots))


def rebalance(slot_map: DataFrame, loads: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """The next version of a slot map for new loads or another number of shards, moving few slots.

    Every shard keeps its largest slots as long as they fit into an equal
    share. The rest and slots of shards that are gone go one by one to the lightest
    shard. Slots not in use stay too, but for those whose turn is at a new shard.
    """
    known = slot_map.select("slot", F.when(F.col("shard") < shards, F.col("shard")).alias("shard"))
    current = loads.select("slot", "bytes").join(known, "slot", "left")
    share = F.sum("bytes").over(Window.partitionBy()) / shards
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.col("bytes").desc(), "slot"))
    marked = current.withColumn("keeps", F.col("shard").isNotNull() & (filled <= share))
    ordered = marked.agg(
        F.array_sort(F.collect_list(F.struct((~F.col("keeps")).alias("moves"), (-F.col("bytes")).alias("order"), "slot", "shard"))).alias("todo")
    )
    lightest = "int(array_position(a.loads, array_min(a.loads)) - 1)"
    placed = F.expr(f"""aggregate(
        todo,
        named_struct('loads', array_repeat(0L, {shards}), 'shards', cast(array() as array<int>)),
        (a, s) -> named_struct(
            'loads', transform(a.loads, (x, i) -> if(i = if(s.moves, {lightest}, s.shard), x - s.order, x)),
            'shards', array_append(a.shards, if(s.moves, {lightest}, s.shard))),
        a -> a.shards)""")
    version, old_shards = slot_map.agg(F.max("version"), F.max("shard") + 1).head()
    version = version or 0
    pairs = ordered.select(F.explode(F.arrays_zip("todo", placed.alias("to"))).alias("p"))
    used = pairs.select(
        F.lit(version + 1).cast("bigint").alias("version"),
        F.col("p.todo.slot").alias("slot"),
        (-F.col("p.todo.order")).alias("bytes"),
        F.col("p.to").alias("shard"),
    )
    return used.unionByName(_empty_slots(loads, known, version + 1, shards, slots, old_shards or 0))


def save_map(slot_map: DataFrame, path: str) -> None:
    """Add a version to the stored maps; earlier versions stay readable."""
    slot_map.write.mode("append").parquet(path)


def load_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """A stored version of the map, by default the latest; empty if nothing is stored."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], MAP_COLUMNS)
    stored = spark.read.schema(MAP_COLUMNS).parquet(path)
    wanted = stored.agg(F.max("version")).head()[0] if version is None else version
    return stored.where(F.col("version") == wanted)


def assign_shards(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's shard by its virtual slot, in place of any column of that name.

    The map is broadcast: it has one row per slot, whatever the data. It must be made for the records' number
    of slots; a slot that it lacks gives a null shard.
    """
    places = slot_map.select(F.col("slot").alias("virtual_slot"), "shard")
    return records.drop("shard").join(F.broadcast(places), "virtual_slot", "left")


def number_in_shard(records: DataFrame, slot_map: DataFrame, loads: DataFrame, order: list[str]) -> DataFrame:
    """Add ``slot``, the record's place in its shard, counting from 0 without gaps.

    Records are counted within their virtual slot and moved on by the rows of
    the slots before it, so no task sorts a whole shard.
    """
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))
    first = loads.join(F.broadcast(slot_map.select("slot", "shard")), "slot").select(
        F.col("slot").alias("virtual_slot"), F.coalesce(before, F.lit(0)).alias("first_place")
    )
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    return (
        records.withColumn("_within", within)
        .join(F.broadcast(first), "virtual_slot")
        .withColumn("slot", (F.col("first_place") + F.col("_within")).cast("bigint"))
        .drop("_within", "first_place")
    )
