"""Records that come after a slot map was made, balance of shards, and very long white space. Texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from gridcast.llm import slot_sharding, token_lengths


def test_later_records_find_a_shard_and_shards_are_even(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 97).cast("int")).alias("text"))
    records = slot_sharding.with_slot(docs)
    first = records.where("doc_id < 2000")
    loads = slot_sharding.slot_loads(first)
    slot_map = slot_sharding.first_map(loads, 7)
    assert slot_map.count() == slot_map.select("slot").distinct().count() == slot_sharding.SLOTS
    placed = slot_sharding.assign_shards(records, slot_map)
    assert placed.where("shard is null").count() == 0
    sizes = [r["n"] for r in placed.where("doc_id < 2000").groupBy("shard").agg(F.sum("size").alias("n")).collect()]
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 113
    later = [r["count"] for r in placed.where("doc_id >= 2000").groupBy("shard").count().collect()]
    assert max(later) < 1.5 * min(later)
    grown = slot_sharding.rebalance(slot_map, slot_sharding.slot_loads(records), 8)
    assert slot_sharding.assign_shards(records, grown).groupBy("shard").count().count() == 8
    assert grown.count() == slot_sharding.SLOTS


@pytest.fixture(scope="module")
def encoding():
    ranks = {bytes([b]): b for b in range(256)} | {b" " * 2**k: 255 + k for k in range(1, 8)} | {b" a": 300, b"\n ": 301}
    return tiktoken.Encoding("made-up", pat_str=token_lengths.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_long_white_space_is_counted_like_any_other(encoding, monkeypatch):
    texts = [" " * 1_000_000 + "a", "a" + " " * 1_000_000, " " * 999_999 + "\na"]
    assert [token_lengths.count_tokens(encoding, t) for t in texts] == [7812 + 6 + 1, 7812 + 1 + 1, 7812 + 6 + 2]
    monkeypatch.setattr(token_lengths, "LONG_SPACE", regex.compile(r"\p{White_Space}{3,}"))
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b1", ".", " ", "  ", "    ", "\n", "\t", " ", "\x1c", "é"]) for _ in range(rng.randrange(30)))
        assert token_lengths.count_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    assert token_lengths.count_tokens(encoding, None) == 0
