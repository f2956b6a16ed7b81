"""Ranked word search for many items at once, by trees over items and documents.

Every item gets the documents with the highest sum, over its terms, of a term's
weight (rare terms weigh more) times its share in the document (which levels off
with repeats and falls with the document's length). All of it is integer arithmetic
after the weights, so results don't depend on the order of adding.

Nodes of both trees hold the largest value that any member has for each term. The
product of two nodes is thus a bound on every pair below them. If it stays under
the weakest k-th score among the node's items, the whole pair of branches is left
out, and no document is lost.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.words import LETTERS_DIGITS, Words, split_words, text_slices
from gridcast.session import ship_package

BEST = 20
#: Most words of items that are searched together; more items take further passes over the documents.
BLOCK_WORDS = 200_000
#: Documents of one tree: three levels of eight branches.
FAN, TREE_DOCS = 8, 8**3


@dataclass(frozen=True)
class Corpus:
    """Documents with at least one term, and the terms of all of them, repeats included."""

    documents: int
    terms: int


@dataclass
class ItemNode:
    """Items ``first`` to ``last``: the terms they use and, per branch (or item, in a leaf), the largest weight of each."""

    first: int
    last: int
    terms: np.ndarray
    weights: np.ndarray
    branches: list[ItemNode]


def _item_blocks(items: DataFrame, block_words: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Item ids and their term hashes, in blocks of at most ``block_words`` words or one longer item."""
    ids, terms, size = [], [], 0
    for item, text in items.toLocalIterator(prefetchPartitions=True):
        found = split_words(pa.array([text], pa.string()), LETTERS_DIGITS).hashes
        if not len(found):
            continue
        if ids and size + len(found) > block_words:
            yield ids, terms
            ids, terms, size = [], [], 0
        ids.append(item)
        terms.append(found)
        size += len(found)
    if ids:
        yield ids, terms


def _term_counts(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place in the vocabulary and occurrences of every listed term of some texts."""
    place = np.searchsorted(vocabulary, words.hashes)
    place[place == len(vocabulary)] = 0
    listed = vocabulary[place] == words.hashes
    pairs, times = np.unique(words.text_of_word[listed] * len(vocabulary) + place[listed], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), times


def _document_counts(docs: DataFrame, vocabulary: np.ndarray) -> tuple[Corpus, np.ndarray]:
    """The corpus size and, for every term of the vocabulary, the documents that hold it."""
    listed = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = listed.value
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in text_slices(batches, "text"):
            words = split_words(batch.column("text"), LETTERS_DIGITS)
            totals[: len(terms)] += np.bincount(_term_counts(words, terms)[1], minlength=len(terms))
            totals[len(terms) :] += np.count_nonzero(words.counts), len(words.hashes)
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["place", "n"])

    found = np.zeros(len(vocabulary) + 2, np.int64)
    # One row for each term of the block of items.
    for place, n in docs.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect():
        found[place] = n
    listed.unpersist()
    return Corpus(int(found[-2]), int(found[-1])), found[:-2]


def term_weights(corpus: Corpus, documents: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how rare each term is, rounded down."""
    return np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * int(n) + 1))) for n in documents], np.int64)


def term_shares(times: np.ndarray, lengths: np.ndarray, corpus: Corpus) -> np.ndarray:
    """A term's share in documents of these lengths: grows with its occurrences up to a million, less in long documents."""
    damping = 75 + 25 * lengths * corpus.documents // corpus.terms
    return 1_000_000_000 * times // (1000 * times + 12 * damping)


def item_tree(terms: list[np.ndarray], weights: list[np.ndarray], number_type: type = np.float64) -> ItemNode:
    """A tree of three levels over items in their given order; each item has sorted term places and their weights."""
    fan = max(2, math.ceil(len(terms) ** (1 / 3)))

    def node(first: int, last: int, step: int) -> ItemNode:
        runs = [(at, min(at + step, last)) for at in range(first, last, step)]
        branches = [node(a, b, step // fan) for a, b in runs] if step > 1 else []
        own = [(b.terms, b.weights.max(axis=0)) for b in branches] or [(terms[a], weights[a]) for a, _ in runs]
        used = np.unique(np.concatenate([t for t, _ in own]))
        table = np.zeros((len(own), len(used)), number_type)
        for row, (t, w) in enumerate(own):
            table[row, np.searchsorted(used, t)] = w
        return ItemNode(first, last, used, table, branches)

    return node(0, len(terms), fan * fan)


class Best:
    """The highest-scoring documents of every item so far; ``weakest`` is the score that a further one must reach."""

    def __init__(self, items: int, keep: int) -> None:
        self.keep = keep
        self.lists: list[list[tuple]] = [[] for _ in range(items)]
        self.weakest = np.ones(items)

    def add(self, item: int, scores: np.ndarray, ids: list) -> None:
        """Keep what belongs to the best: equal scores by ascending id, null ids last."""
        new = [(-int(s), i is None, 0 if i is None else i) for s, i in zip(scores, ids, strict=True)]
        self.lists[item] = heapq.nsmallest(self.keep, self.lists[item] + new)
        if len(self.lists[item]) == self.keep:
            self.weakest[item] = -self.lists[item][-1][0]


def search_pair(items: ItemNode, shares: np.ndarray, column_of: np.ndarray, ids: list, best: Best) -> int:
    """Search the documents of one tree for all items; returns how many pairs of nodes were compared.

    ``shares`` has a row per document and a column per term, ``column_of`` gives the
    column of each term of the vocabulary; terms that no document holds share a column of zeros.
    """
    levels = [shares]
    for _ in range(2):
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN), axis=0))
    pending, compared = [(items, 2, slice(0, len(levels[2])))], 0
    while pending:
        node, level, rows = pending.pop()
        compared += 1
        bounds = node.weights @ levels[level][rows][:, column_of[node.terms]].T
        if node.branches:
            for branch, bound in zip(node.branches, bounds, strict=True):
                for row in np.flatnonzero(bound >= best.weakest[branch.first : branch.last].min()):
                    at = rows.start + int(row)
                    pending.append((branch, level - 1, slice(at * FAN, min((at + 1) * FAN, len(levels[level - 1])))))
        else:
            # Both nodes are leaves: rows are documents, and the bounds are their scores.
            for item, scores in enumerate(bounds, node.first):
                reached = np.flatnonzero(scores >= best.weakest[item])
                if len(reached):
                    best.add(item, scores[reached], [ids[rows.start + int(r)] for r in reached])
    return compared


def _search_block(docs: DataFrame, ids: list, terms: list[np.ndarray], keep: int, item_type: str) -> DataFrame:
    vocabulary = np.unique(np.concatenate(terms))
    corpus, documents = _document_counts(docs, vocabulary)
    rarity = term_weights(corpus, documents)
    places, weights = [], []
    for own in terms:
        place, times = np.unique(np.searchsorted(vocabulary, own), return_counts=True)
        places.append(place)
        weights.append(times * rarity[place])
    # Items with the same leading term stand together, which keeps the bounds of their nodes tight.
    order = sorted(range(len(ids)), key=lambda k: int(places[k][np.argmax(weights[k])]))
    # Sums of whole numbers are exact in floating point up to 2^53.
    exact = max(int(w.sum()) for w in weights) * 1_000_000 < 1 << 53
    tree = item_tree([places[k] for k in order], [weights[k] for k in order], np.float64 if exact else np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, rarity, corpus, tree, [ids[k] for k in order]))
    id_type = docs.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, rarity, corpus, tree, names = shared.value
        best = Best(len(names), keep)
        id_column = None
        for batch in text_slices(batches, "text"):
            id_column = batch.schema.field("id").type
            words = split_words(batch.column("text"), LETTERS_DIGITS)
            text, term, times = _term_counts(words, vocabulary)
            share = term_shares(times, words.counts[text], corpus)
            # Documents with the same leading term stand together, like the items.
            leading = np.lexsort((term, share * rarity[term], text))
            ends = np.flatnonzero(np.append(text[leading][1:] != text[leading][:-1], len(text) > 0))
            held = text[leading][ends][np.argsort(term[leading][ends], kind="stable")]
            for start in range(0, len(held), TREE_DOCS):
                rows = held[start : start + TREE_DOCS]
                row_of = np.full(batch.num_rows, -1)
                row_of[rows] = np.arange(len(rows))
                own = row_of[text] >= 0
                used, column = np.unique(term[own], return_inverse=True)
                shares = np.zeros((len(rows), len(used) + 1), tree.weights.dtype)
                shares[row_of[text[own]], column] = share[own]
                column_of = np.full(len(vocabulary), len(used))
                column_of[used] = np.arange(len(used))
                search_pair(tree, shares, column_of, batch.column("id").take(pa.array(rows)).to_pylist(), best)
        if id_column is not None:
            found = [(k, None if no_id else i, -s) for k, own in enumerate(best.lists) for s, no_id, i in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], id_column), pa.array([f[2] for f in found], pa.int64())],
                ["item", "id", "score"],
            )

    found = docs.mapInArrow(search, f"item bigint, id {id_type}, score bigint")
    by_rank = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = found.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= keep)
    names = docs.sparkSession.createDataFrame(list(enumerate(ids[k] for k in order)), f"item bigint, item_id {item_type}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "id", "score")


def best_documents(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: int = BEST, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """The ``keep`` documents that match each item best: (item_id, rank, id, score), best first.

    ``items`` has item_id and text; rows that share an id are one item with the terms of
    all its different texts. Equal scores are ranked by ascending id, null ids last.
    Documents without any of an item's terms, null texts among them, are not listed for
    it, so an item may have fewer rows or none. Every row of ``docs`` counts as a
    document, also where ids repeat; its other columns are ignored.

    Items go through the driver in blocks of ``block_words`` words; documents never do.
    """
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    whole = items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    item_type = items.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {item_type}, rank int, id {rows.schema['id'].dataType.simpleString()}, score bigint")
    parts = [_search_block(rows, ids, terms, keep, item_type) for ids, terms in _item_blocks(whole, block_words)]
    for k, part in enumerate(parts):
        result = part if k == 0 else result.unionByName(part)
    return result
