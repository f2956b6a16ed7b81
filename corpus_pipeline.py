"""From raw documents to a sharded training corpus, one written table per stage.

``run`` applies the stages in order. Every stage takes the table that the one
before it wrote, so a stage that fails can be repeated alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import language_spans, phrase_index, shingle_join, slot_sharding, source_mixing
from gridcast.session import ensure_checkpoint_dir, table_path

SHARDS = 40


def _digest(text: Column) -> Column:
    return F.coalesce(F.sha2(text, 256), F.lit(""))


def _row_key() -> Column:
    """Names a document by its id and text, also where the id is null or repeated."""
    return F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), _digest(F.col("text")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: texts that are null, empty or without a letter.

    Without labelled documents no language can be told, and all texts with a letter stay.
    """
    model = language_spans.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(language_spans.LETTER))
    rest = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("rest"), "text")
    labelled = language_spans.label_spans(rest, model, id_col="rest", with_text=True)
    return labelled.where(F.size("spans") > 0).select("id.*", "text").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of copies and near copies."""
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", _row_key().alias("key"))
    named = docs.select(name.alias("name"), "text")
    groups = shingle_join.near_duplicate_components(named, id_col="name")
    first = groups.where(F.col("id") == F.col("component_id")).select(F.col("id.key").alias("_key")).distinct()
    return docs.withColumn("_key", _row_key()).join(first, "_key").dropDuplicates(["_key"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = phrase_index.contamination(docs.select(_row_key().alias("key"), "text"), items, id_col="key")
    bad = found.where("contaminated").select(F.col("id").alias("_key")).distinct()
    return docs.withColumn("_key", _row_key()).join(bad, "_key", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document of which the mix takes 1.4 times its words appears once or, for
    two fifths of such documents, twice.
    """
    keyed = docs.withColumn("_key", _row_key())
    mixed = source_mixing.mix_sources(keyed.select("_key", "text", "source"), id_col="_key")
    chance = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + chance)
    chosen = mixed.groupBy("id").agg(F.max(copies).alias("_copies")).where("_copies > 0")
    return (
        keyed.join(chosen.withColumnRenamed("id", "_key"), "_key")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_copies"))))
        .select(*docs.columns)
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add size, virtual slot and shard, with nearly equal bytes in each of 40 shards."""
    records = slot_sharding.with_slot(docs)
    slot_map = slot_sharding.first_map(slot_sharding.slot_loads(records), SHARDS)
    return slot_sharding.assign_shards(records, slot_map)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet to the shared checkpoint folder."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
