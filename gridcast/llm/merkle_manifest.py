"""Merkle trees over a table: one root for the whole, and a proof for every row.

Rows are leaves in key order. Each level finds the other nodes of a run by an
equijoin of the level with itself: the place of a sibling follows from the own
place (its last bit flipped in a binary tree, other slots of the run otherwise).
The row in slot zero of every run then emits the parent. A tree is grown per
part of the table, such as a language, and one more over the parts' roots, so
parts can be rebuilt and checked alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.operators.ordinal import global_row_number
from gridcast.session import cut_lineage

#: Levels of up to so many nodes (under 100 bytes each, and as many bytes of proof per level above) are joined in one partition.
SMALL_LEVEL = 1 << 14
DIGEST_BYTES = 32
_PROOF = "array<struct<before:binary,after:binary>>"


def hash_text(text: Column) -> Column:
    """SHA-256 of a text, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def as_hex(digests: Column) -> Column:
    """Bytes as lower-case hexadecimal text; digests end to end stay end to end."""
    return F.lower(F.hex(digests))


def record_digest(*fields: Column | str) -> Column:
    """Digest of a record: each field as its number of UTF-8 bytes, a colon and its value, or ``-`` when null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return hash_text(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings of its proof; it differs from the true root if either was changed."""
    return F.aggregate(proof, leaf, lambda own, step: hash_text(F.concat(as_hex(step["before"]), as_hex(own), as_hex(step["after"]))))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the digests of the run's other nodes, end to end, to the left (``before``) and right (``after``) of each node."""
    slot = F.col("place") % arity
    none = F.lit(b"")
    joined, before, after = nodes, [], []
    for shift in range(1, arity):
        sibling = F.col("place").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("place") - slot + (slot + shift) % arity
        names = [f"{c}_{shift}" for c in ("part", "place", "digest")]
        others = nodes.select(*(F.col(c).alias(n) for c, n in zip(("part", "place", "digest"), names, strict=True)))
        same = (F.col("part") == F.col(names[0])) & (sibling == F.col(names[1]))
        joined = joined.join(others.hint("merge"), same, "left")
        found = F.coalesce(F.col(names[2]), none)
        before.append(F.when(slot + shift >= arity, found).otherwise(none))
        after.append(F.when(slot + shift < arity, found).otherwise(none))
    return joined.select(*nodes.columns, F.concat(*before).alias("before"), F.concat(*after).alias("after"))


def grow_trees(leaves: DataFrame, arity: int = 2) -> DataFrame:
    """Add ``proof`` and ``top``, the root of its part, to every leaf.

    ``leaves`` has part, place (0, 1, ... within the part), digest and other
    columns, none of them named before, after, path, proof or top. Runs of ``arity``
    nodes (at most 128) get one parent until one node of the part is left; the last run may be shorter, even a single node.
    """
    # Places have no gaps, so a node in place 0 without siblings is all that its part has left.
    last = (F.col("place") == 0) & (F.octet_length("after") == 0)
    levels, nodes = [], leaves
    for size in _level_sizes(leaves, arity):
        # A level in one partition is joined with itself without a shuffle.
        steps = cut_lineage(_with_siblings(nodes.coalesce(1) if size <= SMALL_LEVEL else nodes, arity))
        levels.append((steps, size))
        nodes = steps.where(~last & (F.col("place") % arity == 0)).select(
            "part",
            F.floor(F.col("place") / arity).alias("place"),
            hash_text(F.concat(as_hex(F.col("digest")), as_hex(F.col("after")))).alias("digest"),
        )
    # Down again: every node gets the steps above it, end to end in one column.
    above, above_size = None, 0
    for steps, size in reversed(levels):
        own = [c for c in steps.columns if c not in ("before", "after")]
        if above is None:
            above = steps.select(*own, F.lit(b"").alias("path"), F.col("digest").alias("top"))
        else:
            parents = above.select(F.col("part").alias("of_part"), F.col("place").alias("of_place"), F.col("path").alias("rest"), F.col("top").alias("of_top"))
            child = ~last & (F.col("part") == F.col("of_part")) & (F.floor(F.col("place") / arity) == F.col("of_place"))
            # Both levels are in one partition, or the rows of the larger one stay where they are, or both are shuffled.
            parents = parents.hint("merge") if size <= SMALL_LEVEL or above_size > SMALL_LEVEL else F.broadcast(parents)
            joined = steps.join(parents, child, "left")
            path = F.when(last, F.lit(b"")).otherwise(F.concat(_packed(arity), F.col("rest")))
            above = joined.select(*own, path.alias("path"), F.when(last, F.col("digest")).otherwise(F.col("of_top")).alias("top"))
        if above_size <= SMALL_LEVEL < size:
            above = cut_lineage(above)
        above_size = size
    if above is None:
        return leaves.withColumns({"proof": F.array().cast(_PROOF), "top": F.col("digest")})
    # Stored first, or the optimiser would build the whole path anew for each of its steps.
    return cut_lineage(above).select(*leaves.columns, _unpacked(F.col("path"), arity).alias("proof"), "top")


def _packed(arity: int) -> Column:
    """A step in as many bytes for any node of any run: how many digests stand before and after, and those digests."""
    counts = [F.unhex(F.lpad(F.hex(F.octet_length(c) / DIGEST_BYTES), 2, "0")) for c in ("before", "after")]
    return F.concat(*counts, F.rpad(F.concat("before", "after"), DIGEST_BYTES * (arity - 1), F.lit(b"\0")))


def _unpacked(path: Column, arity: int) -> Column:
    """The steps of a path as (before, after)."""
    width = 2 + DIGEST_BYTES * (arity - 1)

    def step(start: Column) -> Column:
        before, after = (DIGEST_BYTES * F.conv(F.hex(F.substring(path, start + k, 1)), 16, 10).cast("int") for k in (1, 2))
        return F.struct(F.substring(path, start + 3, before).alias("before"), F.substring(path, start + 3 + before, after).alias("after"))

    starts = F.when(F.octet_length(path) > 0, F.sequence(F.lit(0), F.octet_length(path) - 1, F.lit(width))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, step)


def _level_sizes(leaves: DataFrame, arity: int) -> list[int]:
    """The most nodes that all parts can have together at every level, down to the level where the tallest has one."""
    parts = leaves.groupBy("part").agg(F.count("*").alias("n"))
    tallest, total, count = parts.agg(F.max("n"), F.sum("n"), F.count("*")).head()
    sizes = [total] if tallest else []
    while sizes and tallest > 1:
        tallest = -(-tallest // arity)
        sizes.append(sizes[-1] // arity + count)
    return sizes


def build_manifest(records: DataFrame, key: str, part: str, digest: str = "digest", arity: int = 2) -> DataFrame:
    """Give every record its place in the tree: (record, digest, subroot, root, proof), one row per input row.

    Records are ordered by ``key`` within their ``part``, and parts bytewise by
    name; null keys and the null part come first. Records equal in both follow
    their digests, so the root doesn't depend on the order in which rows are read.
    ``record`` holds all columns of ``records``, whatever their names. ``proof`` lists, from the leaf to
    the root, the digests left and right of the own one. An empty table has an empty manifest.
    """
    named = records.select(
        F.struct(*(F.col(f"`{c}`") for c in records.columns)).alias("record"),
        # The sign in front sets an empty name apart from null, which comes first.
        F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit("")).alias("part"),
        F.col(digest).alias("digest"),
    )
    placed = global_row_number(named, [F.col("record")[key].asc_nulls_first(), F.col("digest")], group_by=["part"], out_col="place")
    trees = grow_trees(cut_lineage(placed.withColumn("place", F.col("place") - 1)), arity)
    # The first leaf of a part stands for it.
    parts = trees.where("place = 0").select("part", F.col("top").alias("digest"))
    parts = cut_lineage(global_row_number(parts, ["part"], out_col="place"))
    parts = parts.select(F.lit("").alias("part"), (F.col("place") - 1).alias("place"), "digest", F.col("part").alias("name"))
    few = parts.count() <= SMALL_LEVEL
    if few:
        # As local rows, the planner takes far less time over them.
        parts = records.sparkSession.createDataFrame(parts.collect(), parts.schema)
    roots = grow_trees(parts, arity).select("name", F.col("top").alias("root"), F.col("proof").alias("rest"))
    roots = F.broadcast(roots) if few else roots
    return trees.join(roots, F.col("part") == F.col("name")).select(
        "record", "digest", F.col("top").alias("subroot"), "root", F.concat("proof", "rest").alias("proof")
    )
