"""A positional inverted index over training text, searched for benchmark passages.

The index is cut by document: each row of the index table is a segment that
holds the postings of a run of documents, as a search engine's shards do. A
posting list gives every position of one term within the segment. Phrases are
found by intersecting the lists of their terms, shifted by the term's place in
the phrase and starting from the rarest term, so that text is never read again.

Terms are kept as 64-bit hashes of their lower-cased words; a phrase matches
only if all its terms do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import LETTERS_DIGITS, split_words, text_slices
from gridcast.session import cut_lineage, ship_package

WINDOW_WORDS = 13
_MATCH = "struct<first:bigint,last:bigint,item:bigint>"


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Postings of all words of all documents, one row per segment of about two megabytes of text.

    Columns: segment number; ids and n_words of the segment's documents; terms (sorted hashes),
    list_ends and positions (32-bit gaps), which are the posting lists end to
    end. Positions count words through the segment and skip one number between
    documents, so no phrase runs from one document into the next. Null and
    empty texts are kept as documents without words. The table is stored in the
    checkpoint folder; written as Parquet it can be searched in later sessions.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    columns = f"segment bigint, ids array<{id_type}>, n_words array<bigint>, terms binary, list_ends binary, positions binary"
    return cut_lineage(rows.mapInArrow(_index_segments, columns))


def _index_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 32
    for segment, batch in enumerate(text_slices(batches, "text"), first):
        words = split_words(batch.column("text"), LETTERS_DIGITS)
        places = np.arange(len(words.hashes), dtype=np.int64) + words.text_of_word
        order = np.argsort(words.hashes, kind="stable")
        hashes, places = words.hashes[order], places[order].astype(np.int32)
        ends = np.flatnonzero(np.append(hashes[1:] != hashes[:-1], len(hashes) > 0)) + 1
        ids = batch.column("id")
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([segment]),
                pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                pa.array([words.counts], pa.list_(pa.int64())),
                *(
                    pa.array([x.tobytes()], pa.binary())
                    for x in (hashes[ends - 1], ends.astype(np.int32), np.diff(places, prepend=np.int32(0)))
                ),
            ],
            ["segment", "ids", "n_words", "terms", "list_ends", "positions"],
        )


class Segment:
    """Posting lists of one index row."""

    def __init__(self, terms: bytes, list_ends: bytes, positions: bytes) -> None:
        self.terms = np.frombuffer(terms, np.uint64)
        self.ends = np.append(np.frombuffer(list_ends, np.int32), 0)  # the last is for terms that do not occur
        self.starts = np.append(np.append(0, self.ends[:-2]), 0)[: len(self.ends)]
        self.positions = np.cumsum(np.frombuffer(positions, np.int32), dtype=np.int32)

    def lookup(self, terms: np.ndarray) -> np.ndarray:
        """List number of each term; the last, empty list stands for terms that do not occur."""
        at = np.searchsorted(self.terms, terms)
        found = at < len(self.terms)
        found[found] = self.terms[at[found]] == terms[found]
        return np.where(found, at, len(self.terms))

    def postings(self, number: int) -> np.ndarray:
        return self.positions[self.starts[number] : self.ends[number]]

    def phrase(self, lists: np.ndarray) -> np.ndarray:
        """Start positions of the phrase whose terms have these lists."""
        rarest = np.argsort(self.ends[lists] - self.starts[lists], kind="stable")
        starts = self.postings(lists[rarest[0]]) - np.int32(rarest[0])
        for k in rarest[1:]:
            if not len(starts):
                break
            starts = starts[_member(self.postings(lists[k]), starts + np.int32(k))]
        return starts

    def near(self, lists: np.ndarray, distance: int) -> np.ndarray:
        """Positions of the rarest term that have every other term within ``distance`` words."""
        rarest = np.argsort(self.ends[lists] - self.starts[lists], kind="stable")
        anchors = self.postings(lists[rarest[0]])
        for k in rarest[1:]:
            other = self.postings(lists[k])
            low, high = (np.searchsorted(other, anchors + d, side) for d, side in ((-distance, "left"), (distance, "right")))
            anchors = anchors[high > low]
        return anchors


def _member(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.searchsorted(sorted_values, wanted)
    found = at < len(sorted_values)
    found[found] = sorted_values[at[found]] == wanted[found]
    return found


def _phrase_blocks(items: DataFrame, window: int | None, block_words: int) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """The items' phrases in blocks of bounded size: item ids, terms end to end, and phrase lengths."""
    ids: list[int | None] = []
    terms: list[np.ndarray] = []
    for item, text in items.toLocalIterator(prefetchPartitions=True):
        words = split_words(pa.array([text], pa.string()), LETTERS_DIGITS).hashes
        if not len(words):
            continue
        size = min(window or len(words), len(words))
        for start in range(len(words) - size + 1):
            ids.append(item)
            terms.append(words[start : start + size])
            if len(terms) * size >= block_words:
                yield ids, np.concatenate(terms), np.array([len(t) for t in terms])
                ids, terms = [], []
    if ids:
        yield ids, np.concatenate(terms), np.array([len(t) for t in terms])


def search_index(
    index: DataFrame,
    items: DataFrame,
    window: int | None = WINDOW_WORDS,
    distance: int | None = None,
    block_words: int = 2_000_000,
) -> DataFrame:
    """Find the phrases of ``items`` (item_id, text) in an index: (segment, place, id, n_words, matches) per document.

    With ``window``, every run of so many consecutive words of an item is a
    phrase (an item of fewer words is one phrase); with None the whole item is.
    Items without words match nothing.
    ``matches`` lists word ranges (first, last, item) in each document. With
    ``distance`` the terms may stand in any order within so many words of the
    phrase's rarest term, and the range is that term's place. Items pass through the driver in blocks of
    ``block_words`` words at most, each searched against the whole index.
    """
    columns = f"segment bigint, place bigint, id {index.schema['ids'].dataType.elementType.simpleString()}, n_words bigint"

    def search(phrases):
        def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, terms, lengths = phrases.value
            bounds = np.append(0, np.cumsum(lengths))
            for batch in batches:
                for row in range(batch.num_rows):
                    yield _search_segment(batch.slice(row, 1), ids, terms, bounds, distance)

        return segments

    parts = []
    for block in _phrase_blocks(items, window, block_words):
        phrases = index.sparkSession.sparkContext.broadcast(block)
        parts.append(index.mapInArrow(search(phrases), f"{columns}, matches array<{_MATCH}>"))
    if not parts:
        phrases = index.sparkSession.sparkContext.broadcast(([], np.zeros(0, np.uint64), np.zeros(0, np.int64)))
        parts.append(index.mapInArrow(search(phrases), f"{columns}, matches array<{_MATCH}>"))
    if len(parts) == 1:
        return parts[0]
    found = reduce(DataFrame.unionByName, parts)
    return found.groupBy("segment", "place").agg(
        F.first("id").alias("id"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches")
    )


def _search_segment(row: pa.RecordBatch, ids: list, terms: np.ndarray, bounds: np.ndarray, distance: int | None) -> pa.RecordBatch:
    segment = Segment(*(row.column(c)[0].as_py() for c in ("terms", "list_ends", "positions")))
    counts = row.column("n_words").flatten().to_numpy()
    offsets = np.append(0, np.cumsum(counts + 1))
    lists = segment.lookup(terms)
    possible = np.flatnonzero(np.logical_and.reduceat(lists < len(segment.terms), bounds[:-1])) if len(terms) else []
    found: list[list[dict[str, int]]] = [[] for _ in counts]
    for k in possible:
        own = lists[bounds[k] : bounds[k + 1]]
        starts = segment.phrase(own) if distance is None else segment.near(own, distance)
        length = len(own) if distance is None else 1
        for start, place in zip(starts.tolist(), (np.searchsorted(offsets, starts, "right") - 1).tolist(), strict=True):
            first = start - int(offsets[place])
            own_matches = found[place]
            last = own_matches[-1] if own_matches else None
            if last and last["item"] == ids[k] and last["first"] <= first <= last["last"] + 1:
                last["last"] = max(last["last"], first + length - 1)
            else:
                own_matches.append({"first": first, "last": first + length - 1, "item": ids[k]})
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(counts), row.column("segment")[0].as_py())),
            pa.array(np.arange(len(counts))),
            row.column("ids").flatten(),
            pa.array(counts),
            pa.array(found, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("item", pa.int64())]))),
        ],
        ["segment", "place", "id", "n_words", "matches"],
    )


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far each document is covered by benchmark items: (id, n_words, n_hit, items, contaminated), one row per input row.

    ``items`` has item_id and text. A word is hit if it lies in an occurrence
    of 13 consecutive words of an item; ``items`` names the items that occur,
    sorted as text. A document is contaminated when a twentieth of its words or
    more are hit. Null or empty texts have no words and are never contaminated.
    Items with a null id count as hits but have no name to list. Ids may repeat;
    other columns of either table are ignored.
    """
    found = search_index(build_index(docs, id_col, text_col), items.select("item_id", "text"))
    covered = F.expr("""aggregate(
        array_sort(matches), named_struct('reach', -1L, 'n', 0L),
        (a, m) -> named_struct(
            'reach', greatest(a.reach, m.last), 'n', a.n + greatest(0L, m.last - greatest(a.reach, m.first - 1))),
        a -> a.n)""")
    names = F.expr("array_sort(array_distinct(filter(transform(matches, m -> string(m.item)), i -> i is not null)))")
    return found.select("id", "n_words", covered.alias("n_hit"), names.alias("items")).withColumn(
        "contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")
    )
