"""Exact token counts for every context limit, from one histogram of encoded lengths."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.words import text_slices
from gridcast.session import ship_package

#: The split pattern that belongs to the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer runs of white space overflow the pattern matcher, which looks ahead from each of their ends.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("lengths", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def count_tokens(encoding: tiktoken.Encoding, text: str | None) -> int:
    """Tokens of a text. A very long run of white space is encoded as the one piece that the pattern makes of it.

    Its last character belongs to the text that follows, if any does.
    """
    total, start = 0, 0
    for run in LONG_SPACE.finditer(text or ""):
        end = run.end() - (run.end() < len(text))
        total += len(encoding.encode_ordinary(text[start : run.start()])) + len(encoding._encode_single_piece(text[run.start() : end]))
        start = end
    return total + len(encoding.encode_ordinary(text[start:])) if text else 0


def token_counts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of each whole text: (id, tokens). A null or empty text has none; control strings count as plain text.

    ``ranks_path`` is a vocabulary file of token ranks that the driver can read;
    its few megabytes are sent to the tasks.
    """
    ship_package(docs.sparkSession)
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in text_slices(batches, "text"):
            counts = [count_tokens(encoding, t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64())], ["id", "tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"id {rows.schema['id'].dataType.simpleString()}, tokens bigint")


def length_histogram(counts: DataFrame) -> DataFrame:
    """Aggregate token counts by length and add suffix sums: one row per length that occurs.

    For a context limit of ``tokens``: ``documents`` have exactly this length,
    ``longer`` are cut, ``share_within`` of all documents fit whole,
    ``total_within`` tokens are in those and ``truncated_total`` tokens remain
    in all when the longer ones are cut. Between two rows only
    ``truncated_total`` changes, by ``longer`` for each token of the limit, so
    the rows answer every limit and quantile exactly. The table has no more
    rows than the longest document has tokens, whatever the number of documents.
    """
    upwards = Window.orderBy("tokens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beyond = Window.orderBy("tokens").rowsBetween(1, Window.unboundedFollowing)
    return (
        counts.groupBy("tokens")
        .agg(F.count("*").alias("documents"))
        .select(
            "tokens",
            "documents",
            F.coalesce(F.sum("documents").over(beyond), F.lit(0)).alias("longer"),
            F.sum("documents").over(upwards).alias("_within"),
            F.sum(F.col("tokens") * F.col("documents")).over(upwards).alias("total_within"),
        )
        .select(
            "tokens",
            "documents",
            "longer",
            (F.col("_within") / (F.col("_within") + F.col("longer"))).alias("share_within"),
            "total_within",
            (F.col("total_within") + F.col("tokens") * F.col("longer")).alias("truncated_total"),
        )
    )


def totals_for_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Answer (context_limit, documents_cut, truncated_total) for any limits of 0 or more from a length histogram."""
    below = F.col("tokens") <= F.col("context_limit")
    cut = F.coalesce(F.sum(F.when(~below, F.col("documents"))), F.lit(0))
    kept = F.coalesce(F.sum(F.when(below, F.col("documents") * F.col("tokens"))), F.lit(0))
    wanted = F.explode(F.array(*(F.lit(x).cast("bigint") for x in limits))).alias("context_limit")
    return (
        histogram.select("tokens", "documents", wanted)
        .groupBy("context_limit")
        .agg(cut.alias("documents_cut"), (kept + F.col("context_limit") * cut).alias("truncated_total"))
    )
