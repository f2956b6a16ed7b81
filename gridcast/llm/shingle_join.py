"""Near-duplicate documents: a Jaccard join on word shingles with signature trees.

1. Each document becomes the set of its distinct five-word shingles. Documents
   with equal sets form one class and are compared once.
2. Min-hash bands bring classes together that may be similar. At a similarity
   of 0.8 a pair shares none of the 32 bands once in about ten billion pairs.
   Bands that gather the same classes are joined once.
3. Every gathering is joined by a signature tree: nodes hold the OR of their
   members' token bitmaps and the range of set sizes. Two nodes are compared
   only if their largest possible overlap could reach the threshold, and pairs
   that survive are decided on the exact sets.
4. Links between classes give the components.

Gatherings above ``block_rows`` classes are cut into blocks, so no task holds an
unbounded group. A few hubs of the gathering join every block, which connects a
group of near copies without comparing all its pairs. Classes that are still
apart from the gathering's main part afterwards meet all blocks, so no link is lost.

Components need only enough links to connect them. ``near_duplicate_links`` counts
all links of every document; there each block meets every other one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.words import NOT_SPACE, mix, split_words, text_slices
from gridcast.session import cut_lineage, ship_package

SHINGLE_WORDS = 5
BANDS, BAND_HASHES = 32, 3
THRESHOLD = 80
#: Classes of a large gathering, on average, that meet each of its blocks at first.
HUBS = 16
_FACTORS = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)
_SEEDS = mix(np.arange(101, 101 + 2 * BANDS * BAND_HASHES, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; fewer than five words make one shingle, none make none."""
    words = split_words(texts, NOT_SPACE)
    h, n = words.hashes, len(words.hashes)
    full = np.zeros(max(0, n - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        full += h[k : k + len(full)] * _FACTORS[k]
    full = mix(full)
    sets = []
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if end - start >= SHINGLE_WORDS:
            found = np.sort(full[start : end - SHINGLE_WORDS + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif end > start:
            sets.append(mix(np.sum(h[start:end] * _FACTORS[: end - start], keepdims=True)))
        else:
            sets.append(h[:0])
    return sets


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, equal for two sets with the probability of their similarity cubed."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * BAND_HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 4096):
        part = (low[None, start : start + 4096] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint32(1))
        np.minimum(least, part.min(axis=1), out=least)
    rows = least.astype(np.uint64).reshape(BANDS, BAND_HASHES)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_HASHES):
        key = mix(key * _FACTORS[3] + rows[:, k])
    return key.view(np.int64)


def class_name(shingles: np.ndarray) -> bytes | None:
    """A 128-bit name shared by all documents with the same set; None for the empty set."""
    return hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None


class _Links:
    """Union-find over the members of one gathering; remembers the pairs that joined two parts."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))
        self.pairs: list[tuple[int, int]] = []

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, x: int, y: int) -> None:
        self.pairs.append((x, y))
        self.parent[self.root(x)] = self.root(y)


class _Node:
    """A run of members in size order: the OR of their bitmaps, sizes, and the most tokens that shared a bit."""

    def __init__(self, members: range, bits: np.ndarray, sizes: np.ndarray, slack: np.ndarray, leaf: int) -> None:
        own = slice(members.start, members.stop)
        self.members = members
        self.bits = np.bitwise_or.reduce(bits[own], axis=0)
        self.least, self.most, self.slack = int(sizes[own].min()), int(sizes[own].max()), int(slack[own].max())
        middle = (members.start + members.stop) // 2
        self.parts = (
            [_Node(r, bits, sizes, slack, leaf) for r in (range(members.start, middle), range(middle, members.stop))]
            if len(members) > leaf
            else []
        )


def tree_links(sets: list[np.ndarray], threshold: int = THRESHOLD, leaf: int = 8, every: bool = False) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets connected by similarity: a spanning forest, or each pair if ``every`` is set.

    Similar means 100 * shared >= threshold * union. Empty sets are linked with nothing.
    """
    order = sorted((i for i in range(len(sets)) if len(sets[i])), key=lambda i: (len(sets[i]), sets[i][0]))
    if len(order) < 2:
        return []
    sizes = np.array([len(sets[i]) for i in order])
    width = 64 << max(0, int(np.ceil(np.log2(max(1, 2 * np.median(sizes) / 64)))))
    bits = np.zeros((len(order), width // 64), np.uint64)
    for row, i in enumerate(order):
        place = sets[i] & np.uint64(width - 1)
        np.bitwise_or.at(bits[row], (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    slack = sizes - np.bitwise_count(bits).sum(axis=1)
    links = _Links(len(order))

    def may_link(x: _Node, y: _Node) -> bool:
        shared = int(np.bitwise_count(x.bits & y.bits).sum())
        overlap = min(x.most, y.most, x.slack + shared, y.slack + shared)
        return 100 * overlap >= threshold * (x.least + y.least - overlap)

    def one_part(x: _Node) -> int | None:
        first = links.root(x.members.start)
        return first if all(links.root(m) == first for m in x.members) else None

    def compare(a: int, b: int) -> None:
        small, large = sizes[a], sizes[b]
        if 100 * min(small, large) < threshold * max(small, large) or not every and links.root(a) == links.root(b):
            return
        shared = int(np.bitwise_count(bits[a] & bits[b]).sum())
        overlap = min(small, large, slack[a] + shared, slack[b] + shared)
        if 100 * overlap < threshold * (small + large - overlap):
            return
        both = np.concatenate((sets[order[a]], sets[order[b]]))
        both.sort()
        overlap = int((both[1:] == both[:-1]).sum())
        if 100 * overlap >= threshold * (len(both) - overlap):
            links.join(a, b)

    pending = [(root := _Node(range(len(order)), bits, sizes, slack, leaf), root)]
    while pending:
        x, y = pending.pop()
        part = None if every else one_part(x)
        if part is not None and part == one_part(y):
            continue
        if x is not y and not may_link(x, y):
            continue
        if x.parts and (not y.parts or len(x.members) >= len(y.members)):
            left, right = x.parts
            pending += [(left, right), (right, right), (left, left)] if x is y else [(left, y), (right, y)]
        elif y.parts:
            pending += [(x, part) for part in y.parts]
        else:
            for a in x.members:
                for b in y.members:
                    if x is not y or a < b:
                        compare(a, b)
    return [(order[a], order[b]) for a, b in links.pairs]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        bands = [band_keys(s) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("unnamed"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([class_name(s) for s in sets], pa.binary()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["id", "unnamed", "n_shingles", "class", "bands"],
        )


def _join_gatherings(batches: Iterator[pa.RecordBatch], every: bool) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by gathering; a gathering may continue in the next batch."""

    def links(members: dict[bytes, np.ndarray]) -> list[tuple[bytes, bytes]]:
        names = list(members)
        return [(names[a], names[b]) for a, b in tree_links(list(members.values()), every=every)]

    found: list[tuple[bytes, bytes]] = []
    current, members = None, {}
    for batch in text_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        for key, name, own in zip(batch.column("gathering").to_pylist(), batch.column("class").to_pylist(), sets, strict=True):
            if key != current:
                found += links(members)
                current, members = key, {}
            if name == class_name(own):  # another text may carry the same id
                members[name] = own
        yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.binary()) for k in (0, 1)], ["a", "b"])
        found = []
    found = links(members)
    yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in found], pa.binary()) for k in (0, 1)], ["a", "b"])


def _first_places(gathered: DataFrame) -> DataFrame:
    """One block for each class of a gathering, and all blocks for its hubs: (class, gathering)."""
    hub = F.pmod(F.xxhash64("class", F.lit("hub")), "n") < HUBS
    blocks = F.when(hub, F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).otherwise(F.array("block"))
    return gathered.select("class", "n", "x", "y", F.explode(blocks).alias("block")).select(
        "class", F.concat_ws(":", "n", "x", "y", "block").alias("gathering")
    )


def _open_places(large: DataFrame, roots: DataFrame, block_rows: int) -> DataFrame:
    """Tasks in which classes outside the main part of a large gathering meet all its classes: (class, gathering)."""
    keys = ["n", "x", "y"]
    rooted = large.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    parts = rooted.groupBy(*keys, "root").agg(F.count("*").alias("size"))
    main = parts.groupBy(*keys).agg(
        F.max_by("root", F.struct("size", "root")).alias("main"),
        F.ceil((F.sum("size") - F.max("size")) / block_rows).alias("others"),
    )
    # Rows of the grid are blocks of all classes, its columns are blocks of those outside the main part.
    column = F.pmod(F.xxhash64("class", F.lit("other")), "others")
    along = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("others") - 1), lambda c: F.concat_ws(":", "block", c))
    down = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda r: F.concat_ws(":", r, column))
    cells = F.when(F.col("root") == F.col("main"), along).otherwise(F.array_union(along, down))
    return (
        rooted.join(main.where("others > 0"), keys)
        .select("class", *keys, F.explode(cells).alias("cell"))
        .select("class", F.concat_ws(":", *keys, "cell").alias("gathering"))
    )


def _classes(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows as (id, text, unnamed), their sketches, and one row for each class."""
    ship_package(docs.sparkSession)
    # Rows without an id are told apart by their texts.
    unnamed = F.when(F.col(id_col).isNull(), F.xxhash64(text_col)).alias("unnamed")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), unnamed)
    id_type = rows.schema["id"].dataType.simpleString()
    sketches = cut_lineage(
        rows.mapInArrow(_sketch, f"id {id_type}, unnamed bigint, n_shingles bigint, class binary, bands array<bigint>")
    )
    classes = (
        sketches.where("class is not null")
        .groupBy("class")
        .agg(F.min("id").alias("id"), F.when(F.min("id").isNull(), F.min("unnamed")).alias("unnamed"), F.first("bands").alias("bands"))
    )
    return rows, sketches, classes


def _gather(classes: DataFrame, block_rows: int) -> DataFrame:
    """Classes that share a band, each gathering once: (class, n, x, y, blocks, block)."""
    same_band = Window.partitionBy("band")
    gathered = cut_lineage(
        classes.select("class", F.explode("bands").alias("band"))
        .select(
            "class",
            F.count("*").over(same_band).alias("n"),
            F.expr("bit_xor(xxhash64(class)) over (partition by band)").alias("x"),
            F.expr("bit_xor(xxhash64(class, 1)) over (partition by band)").alias("y"),
        )
        .where("n > 1")
        .distinct()
    )
    return gathered.withColumn("blocks", F.ceil(F.col("n") / block_rows)).withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))


def _links_within(places: DataFrame, rows: DataFrame, classes: DataFrame, every: bool = False) -> DataFrame:
    """Links (a, b) between the classes that ``places`` (class, gathering) brings together."""
    tasks = places.groupBy("class").agg(F.collect_list("gathering").alias("gatherings"))
    tasks = tasks.join(classes.select("class", F.col("id").alias("first_id"), F.col("unnamed").alias("first_unnamed")), "class")
    same_row = F.col("id").eqNullSafe(F.col("first_id")) & F.col("unnamed").eqNullSafe(F.col("first_unnamed"))
    members = rows.join(tasks, same_row).select(F.explode("gatherings").alias("gathering"), "class", "text")
    in_order = members.repartition("gathering").sortWithinPartitions("gathering")
    return cut_lineage(in_order.mapInArrow(lambda batches: _join_gatherings(batches, every), "a binary, b binary"))


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_rows: int = 4096) -> DataFrame:
    """Give every row of ``docs`` its set size and component: (id, n_shingles, component_id).

    The result has one row per input row and keeps no other columns, so extra
    ones never clash. ``component_id`` is the smallest id that links reach, the
    own one included. Texts that are null or without words have no shingles and
    stay alone. Ids may repeat or be null; rows are linked by their texts, and
    a component with null ids only has a null ``component_id``. Ids of any
    ordered type will do. An empty table gives an empty result.
    """
    rows, sketches, classes = _classes(docs, id_col, text_col)
    gathered = _gather(classes, block_rows)
    links = _links_within(_first_places(gathered), rows, classes)
    roots = connected_components(links)
    large = gathered.where("blocks > 1")
    if not large.isEmpty():
        more = _links_within(_open_places(large, roots, block_rows), rows, classes)
        if not more.isEmpty():
            roots = connected_components(links.unionByName(more))
    named = classes.select("class", "id").join(roots.withColumnRenamed("node", "class"), "class", "left")
    named = named.withColumn("root", F.coalesce("root", "class"))
    least = named.groupBy("root").agg(F.min("id").alias("component_id"))
    return (
        sketches.select("id", "n_shingles", "class")
        .join(named.join(least, "root").select("class", "component_id"), "class", "left")
        .select("id", "n_shingles", F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
    )


def near_duplicate_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_rows: int = 512) -> DataFrame:
    """Count for every row of ``docs`` the other rows that are similar to it, copies included: (id, n_links).

    All candidate pairs of classes are compared, so the work grows with the
    square of the number of different texts in a group of near copies. Rows are
    treated as in ``near_duplicate_components``; texts without words have no links.
    """
    rows, sketches, classes = _classes(docs, id_col, text_col)
    others = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    cells = F.transform(others, lambda other: F.concat_ws(":", "n", "x", "y", F.least("block", other), F.greatest("block", other)))
    places = _gather(classes, block_rows).select("class", F.explode(cells).alias("gathering"))
    # Two classes may meet in several gatherings.
    pairs = _links_within(places, rows, classes, every=True).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both_ways = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("link"))
    sizes = sketches.where("class is not null").groupBy("class").agg(F.count("*").alias("size"))
    near = both_ways.select(F.col("link.a").alias("linked"), F.col("link.b").alias("class")).join(sizes, "class")
    near = near.groupBy(F.col("linked").alias("class")).agg(F.sum("size").alias("near"))
    links = sizes.join(near, "class", "left").select("class", (F.col("size") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"))
    return sketches.select("id", "class").join(links, "class", "left").select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"))
