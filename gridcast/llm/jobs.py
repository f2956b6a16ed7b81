"""Jobs over a folder of corpus tables: ``documents``, ``benchmark``, ``labels``, ``embeddings``.

Each job reads whole tables, applies one operator and adds the counts and
digests by which its result can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (
    language_spans,
    merkle_manifest,
    minhash_groups,
    personal_data,
    phrase_index,
    ranked_search,
    shingle_join,
    slot_sharding,
    source_mixing,
    token_lengths,
    toxicity,
    vantage_trees,
)
from gridcast.session import cut_lineage, table_path

BASE_KINDS = ("email", "ip", "card", "phone")
SHARDS = 40


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(doc_id: Column, folds: int) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, how many of their words, and from which items."""
    found = phrase_index.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans as kind:start:end."""
    found = personal_data.personal_data(_table(spark, data_dir, "documents"))

    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    counts = [F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(listed(of_kind(*BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with sources weighing 5, 2, 1 in turn takes of each document."""
    mixed = source_mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones; the others measure accuracy."""
    docs = _table(spark, data_dir, "documents")
    model = language_spans.learn_languages(docs.where(_fold(F.col("doc_id"), 4) != 2))
    held_out = F.coalesce(_fold(F.col("id"), 4) == 2, F.lit(False))
    found = language_spans.label_spans(docs, model)
    return found.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more between their five-word shingles."""
    found = shingle_join.near_duplicate_components(_table(spark, data_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents by encoded length, with the totals that remain at every context limit.

    The vocabulary is taken from the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_lengths.length_histogram(token_lengths.token_counts(_table(spark, data_dir, "documents"), ranks))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the others measure accuracy."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(docs, _table(spark, data_dir, "labels").where(_fold(F.col("doc_id"), 5) != 0))
    held_out = F.coalesce(_fold(F.col("id"), 5) == 0, F.lit(False))
    return toxicity.score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product with every twentieth vector, among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return vantage_trees.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document among 40 shards of nearly equal bytes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    records = cut_lineage(
        slot_sharding.with_slot(docs).select("doc_id", "size", F.crc32(F.col("text").cast("binary")).alias("text_crc32"), "virtual_slot")
    )
    loads = cut_lineage(slot_sharding.slot_loads(records))
    slot_map = cut_lineage(slot_sharding.first_map(loads, SHARDS))
    placed = slot_sharding.number_in_shard(
        slot_sharding.assign_shards(records, slot_map), slot_map, loads, ["doc_id", "text_crc32", "size"]
    )
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def duplicate_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 or more between their pairs of words, and the one to keep of each."""
    return minhash_groups.duplicate_groups(_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether its proof still holds after a trial change.

    The trial adds 1 to ``n_chars`` of about every seventh document after the
    manifest was built, so exactly those proofs must fail (nulls stay as they are).
    """
    docs = _table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = F.when(chosen & F.col("n_chars").isNotNull(), F.col("n_chars") + 1)
    records = docs.select(
        "doc_id",
        "lang",
        merkle_manifest.record_digest(*fields).alias("digest"),
        F.when(changed.isNotNull(), merkle_manifest.record_digest(*fields[:3], changed, "text")).alias("changed"),
    )
    found = merkle_manifest.build_manifest(records, "doc_id", "lang")
    hexed = {c: merkle_manifest.as_hex(F.col(c)).alias(c) for c in ("subroot", "root")}
    siblings = F.transform("proof", lambda s: merkle_manifest.as_hex(F.concat(s["before"], s["after"])))
    now = merkle_manifest.folded(F.coalesce("record.changed", "digest"), F.col("proof"))
    return found.select(
        "record.doc_id",
        merkle_manifest.as_hex(F.col("digest")).alias("leaf"),
        *hexed.values(),
        F.sha2(F.concat_ws("", siblings), 256).alias("proof_sha256"),
        merkle_manifest.as_hex(now).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def best_documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by rare shared words."""
    found = ranked_search.best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
