"""Near-duplicate groups by SuperMinHash signatures, banding, verification and connected components.

A signature has 257 registers. Every element of a set visits all registers in an
order of its own and leaves its rank there, plus a random fraction; a register
keeps the least value. Since an element's ranks all differ, registers are less
alike by chance than with independent hashes, so equal registers estimate the
similarity of two sets with less variance. Once all registers of a set hold
values below the current rank, later ranks can't change them: long sets stop
after a step or two.

Orders are steps of a fixed width through a prime number of registers. Two
registers then have any two different ranks equally often, as under random
permutations, so the variance is the same, and no permutation is stored.

Sets that agree in all five registers of one of 51 bands are candidates. Each first
goes to one centre of its bands and is compared with all others there, which
connects most groups of copies. Only bands whose members are still apart are then
searched in full: by whole signatures for groups that a set may still belong to, and
by comparing it with all members of those. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.words import NOT_SPACE, mix, split_words, text_slices
from gridcast.session import cut_lineage, ship_package

SHINGLE_WORDS = 2
#: Two sets are linked when 100 * shared >= THRESHOLD * union.
THRESHOLD = 80
REGISTERS = 257
#: At a similarity of 0.8, a pair shares no band about once in 10^9 times.
BANDS, BAND_REGISTERS = 51, 5
#: Equal registers from which a pair is confirmed: 6.5 deviations under the mean of 206 at a similarity of 0.8.
LEAST_EQUAL = 164
#: Classes of one kind that a task compares at once.
BLOCK_ROWS = 1024
#: Times that every class meets a centre of its bands before bands are searched in full.
TURNS = 1
_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 2, dtype=np.uint64)) | np.uint64(1)
_RANK_BITS = 23


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's pairs of words; a single word makes one shingle, no words make none."""
    words = split_words(texts, NOT_SPACE)
    pairs = mix(words.hashes[:-1] * _FACTORS[0] + words.hashes[1:] * _FACTORS[1])
    sets = []
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        sets.append(np.unique(pairs[start : end - 1]) if end - start >= SHINGLE_WORDS else mix(words.hashes[start:end] * _FACTORS[2]))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each set, one row per set; all ones for an empty set."""
    filled = np.full(len(sets) * REGISTERS, 0xFFFFFFFF, np.uint32)
    sizes = np.array([len(s) for s in sets])
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
    base = np.repeat(np.arange(len(sets)) * REGISTERS, sizes)
    register = (elements % np.uint64(REGISTERS)).astype(np.int64)
    width = 1 + ((elements >> np.uint64(32)) % np.uint64(REGISTERS - 1)).astype(np.int64)
    low = (elements >> np.uint64(17)).astype(np.uint32)
    for rank in range(REGISTERS):
        # The fraction is drawn anew for every rank.
        fraction = (low ^ np.uint32(rank * 0x9E3779B9 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
        fraction = (fraction ^ (fraction >> np.uint32(15))) * np.uint32(0xC2B2AE35) >> np.uint32(32 - _RANK_BITS)
        np.minimum.at(filled, base + register, fraction | np.uint32(rank << _RANK_BITS))
        settled = filled.reshape(-1, REGISTERS).max(axis=1, initial=0) >> np.uint32(_RANK_BITS) <= rank
        going = ~np.repeat(settled, sizes)
        if not going.any():
            break
        if not going.all():
            base, register, width, low = (x[going] for x in (base, register, width, low))
            sizes = np.where(settled, 0, sizes)
        register += width
        register[register >= REGISTERS] -= REGISTERS
    return filled.reshape(-1, REGISTERS)


def band_keys(signature: str) -> Column:
    """One 64-bit key for every band of a stored signature, which holds a byte of each register."""
    bands = F.sequence(F.lit(0), F.lit(BANDS - 1))
    return F.transform(bands, lambda k: F.xxhash64(k, F.substring(signature, k * BAND_REGISTERS + 1, F.lit(BAND_REGISTERS))))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the threshold, on all their elements."""
    if 100 * min(len(a), len(b)) < THRESHOLD * max(len(a), len(b)) or not len(a):
        return False
    both = np.concatenate((a, b))
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= THRESHOLD * (len(both) - shared)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        short = signatures(sets).astype(np.uint8)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("text_hash"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([r.tobytes() if len(s) else None for r, s in zip(short, sets, strict=True)], pa.binary()),
            ],
            ["id", "text_hash", "n_shingles", "class", "signature"],
        )


def connecting_pairs(sets: list[np.ndarray], registers: np.ndarray, parts: np.ndarray) -> list[tuple[int, int]]:
    """Similar pairs that connect all parts connected by similarity; ``parts`` numbers what is connected already.

    Pairs are tried from the most equal registers on, so most members of a group
    are settled by their first comparison of full sets.
    """
    parts, found = parts.copy(), []
    for k in range(1, len(sets)):
        others = np.flatnonzero(parts[:k] != parts[k])
        equal = np.count_nonzero(registers[others] == registers[k], axis=1)
        for place in np.argsort(-equal, kind="stable")[: np.count_nonzero(equal >= LEAST_EQUAL)]:
            other = others[place]
            if parts[other] != parts[k] and similar(sets[other], sets[k]):
                found.append((int(other), k))
                parts[parts == parts[k]] = parts[other]
    return found


def _confirm_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by cell; a cell may continue in the next batch."""

    def links(members: dict[bytes, tuple]) -> list[tuple[bytes, bytes]]:
        if len(members) < 2:
            return []
        names, (roots, signed, sets) = list(members), zip(*members.values(), strict=True)
        parts = np.unique(np.array(roots, dtype=object), return_inverse=True)[1]
        registers = np.frombuffer(b"".join(signed), np.uint8).reshape(-1, REGISTERS)
        return [(names[a], names[b]) for a, b in connecting_pairs(list(sets), registers, parts)]

    def batch_of(found: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.binary()) for k in (0, 1)], ["a", "b"])

    cell, members = None, {}
    for batch in text_slices(batches, "text"):
        found, sets = [], shingle_sets(batch.column("text"))
        own_columns = (batch.column(c).to_pylist() for c in ("cell", "class", "root", "signature"))
        for own_cell, name, root, signature, own in zip(*own_columns, sets, strict=True):
            if own_cell != cell:
                found += links(members)
                cell, members = own_cell, {}
            members[name] = (root, signature, own)
        yield batch_of(found)
    yield batch_of(links(members))


def _confirmed(places: DataFrame, rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (a, b) between classes of different roots that ``places`` (class, root, cell) brings together."""
    cells = places.groupBy("class", "root").agg(F.collect_set("cell").alias("cells"))
    wanted = cells.join(classes.select("class", "signature", F.col("first.id").alias("first_id"), F.col("first.text_hash").alias("first_hash")), "class")
    same_row = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("text_hash") == F.col("first_hash"))
    texts = rows.join(wanted, same_row).select("class", "root", "signature", "text", F.explode("cells").alias("cell"))
    in_order = texts.repartition("cell").sortWithinPartitions("cell")
    return cut_lineage(in_order.mapInArrow(_confirm_cells, "a binary, b binary"))


def _with_roots(bands: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Add the root of each class and the number of classes that have it."""
    if roots is None:
        return bands.withColumns({"root": F.col("class"), "size": F.lit(1).cast("bigint")})
    sizes = roots.join(roots.groupBy("root").agg(F.count("*").alias("size")), "root").withColumnRenamed("node", "class")
    return bands.join(sizes, "class", "left").withColumns({"root": F.coalesce("root", "class"), "size": F.coalesce("size", F.lit(1))})


def _homes(bands: DataFrame, roots: DataFrame | None, turn: int, block_rows: int) -> DataFrame:
    """One cell for every class: that of the centre which most of its bands share, if not connected with it yet.

    A band's centre is its first class in an order that changes with ``turn``.
    """
    rooted = _with_roots(bands, roots)
    order = F.struct(F.xxhash64("class", F.lit(turn)), "class", "root")
    centres = rooted.groupBy("band").agg(F.min(order).alias("centre"))
    foreign = rooted.join(centres, "band").where(F.col("root") != F.col("centre.root"))
    counted = foreign.groupBy("class", "root", "centre").agg(F.count("*").alias("n"))
    chosen = cut_lineage(counted.groupBy("class", "root").agg(F.max_by("centre", F.struct("n", "centre")).alias("centre")))
    # The members of a large home are dealt over several cells, each with a copy of the centre.
    parts = chosen.groupBy("centre").agg(F.ceil(F.count("*") / block_rows).alias("parts"))
    part = F.pmod(F.xxhash64("class", F.lit(turn)), "parts")
    members = chosen.join(parts, "centre").select("class", "root", F.concat_ws(":", F.hex("centre.class"), part).alias("cell"))
    each = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    own = parts.select("centre", each.alias("part")).select("centre.class", "centre.root", F.concat_ws(":", F.hex("centre.class"), "part").alias("cell"))
    return members.unionByName(own)


def _compare_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by cell; each class is paired with the larger groups of which a signature resembles its own."""

    def pairs(rows: list[tuple]) -> set[tuple[bytes, bytes]]:
        names, roots, sizes, signed = zip(*rows, strict=True)
        values, number = np.unique(np.array(roots, dtype=object), return_inverse=True)
        # Groups in order of size, equal ones in order of their roots.
        place = np.empty(len(values), np.int64)
        size_of = np.zeros(len(values), np.int64)
        size_of[number] = sizes
        place[np.lexsort((np.arange(len(values)), size_of))] = np.arange(len(values))
        rank, registers = place[number], np.frombuffer(b"".join(signed), np.uint8).reshape(-1, REGISTERS)
        found = set()
        for k in np.flatnonzero(rank < rank.max()):
            others = np.flatnonzero(rank > rank[k])
            equal = np.count_nonzero(registers[others] == registers[k], axis=1)
            found |= {(names[k], values[n]) for n in np.unique(number[others[equal >= LEAST_EQUAL]])}
        return found

    def batch_of(found: set[tuple[bytes, bytes]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.binary()) for k in (0, 1)], ["class", "host"])

    cell, rows = None, []
    for batch in batches:
        found = set()
        for own_cell, *row in zip(*(batch.column(c).to_pylist() for c in ("cell", "class", "root", "size", "signature")), strict=True):
            if own_cell != cell:
                found |= pairs(rows) if rows else set()
                cell, rows = own_cell, []
            rows.append(tuple(row))
        yield batch_of(found)
    if rows:
        yield batch_of(pairs(rows))


def _visits(bands: DataFrame, roots: DataFrame, classes: DataFrame, block_rows: int) -> DataFrame:
    """Classes and the groups that they may still belong to: (class, host), from bands whose members are not all connected."""
    rooted = _with_roots(bands, roots)
    sizes = rooted.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("least"), F.max("root").alias("most"))
    open_bands = sizes.where("least <> most").select("band", F.ceil(F.col("n") / block_rows).alias("blocks"))
    # A band above block_rows is cut into blocks, and each block meets every other one.
    block = F.pmod(F.xxhash64("class"), "blocks")
    cells = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda x: F.concat_ws(":", "band", F.least(x, block), F.greatest(x, block)))
    placed = rooted.join(open_bands, "band").select("class", "root", "size", F.explode(cells).alias("cell"))
    signed = placed.join(classes.select("class", "signature"), "class").repartition("cell").sortWithinPartitions("cell")
    return cut_lineage(signed.mapInArrow(_compare_signatures, "class binary, host binary").distinct())


def _visiting_cells(visits: DataFrame, roots: DataFrame, block_rows: int) -> DataFrame:
    """Cells in which all members of a host meet all its visitors, both in blocks: (class, root, cell)."""

    def blocks(column: str) -> F.Column:
        return F.ceil(F.count("*") / block_rows).alias(column)

    def each(column: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(column) - 1))

    guests = visits.groupBy("host").agg(blocks("guest_blocks"))
    # A host that nothing is connected with has no row among the roots.
    members = guests.select("host").join(roots.withColumnRenamed("root", "host"), "host", "left").select("host", F.coalesce("node", "host").alias("class"))
    sizes = guests.join(members.groupBy("host").agg(blocks("member_blocks")), "host")
    own = F.xxhash64("class")
    hosts = members.join(sizes, "host").select("class", F.col("host").alias("root"), "host", F.pmod(own, "member_blocks").alias("x"), each("guest_blocks").alias("y"))
    coming = visits.join(sizes, "host").join(roots.withColumnRenamed("node", "class"), "class", "left")
    coming = coming.select("class", F.coalesce("root", "class").alias("root"), "host", each("member_blocks").alias("x"), F.pmod(own, "guest_blocks").alias("y"))
    return hosts.unionByName(coming).select("class", "root", F.concat_ws(":", F.hex("host"), "x", "y").alias("cell"))


def _joined(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components of ``links`` and of what is connected already; a root stands for all links that led to it."""
    return connected_components(links if roots is None else links.union(roots.select("node", "root")))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Give every row of ``docs`` its set size and group: (id, n_shingles, component_id, kept), one row per input row.

    ``component_id`` is the smallest id that links of at least the threshold reach,
    the own one included; ``kept`` marks the row that has it. Texts that are null or
    without words have no shingles and stay alone. Ids may repeat or be null: rows are
    linked by their texts, all rows with the smallest id are kept, and a group of null
    ids only has a null ``component_id`` and keeps its rows. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    id_type = rows.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, text_hash bigint, n_shingles bigint, class binary, signature binary"
    sketches = cut_lineage(rows.mapInArrow(_sketch, columns))
    classes = cut_lineage(
        sketches.where("class is not null")
        .groupBy("class")
        .agg(
            F.min("id").alias("least_id"),
            F.min(F.struct("id", "text_hash")).alias("first"),
            F.first("signature").alias("signature"),
        )
    )
    # Counting and joining read the same partitions, so the bands move once.
    exploded = classes.select("class", F.explode(band_keys("signature")).alias("band")).repartition("band")
    shared = exploded.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least <> most")
    bands = cut_lineage(exploded.join(shared.select("band"), "band"))
    roots = None
    for turn in range(TURNS):
        roots = _joined(roots, _confirmed(_homes(bands, roots, turn, block_rows), rows, classes))
    visits = _visits(bands, roots, classes, block_rows)
    if not visits.isEmpty():
        roots = _joined(roots, _confirmed(_visiting_cells(visits, roots, block_rows), rows, classes))
    named = classes.select("class", "least_id").join(roots.withColumnRenamed("node", "class"), "class", "left")
    named = named.withColumn("root", F.coalesce("root", "class"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    grouped = sketches.select("id", "n_shingles", "class").join(named.join(least, "root").select("class", "component_id"), "class", "left")
    component = F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return grouped.select("id", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
