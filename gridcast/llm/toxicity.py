"""Toxicity scores from a word classifier that is held steady under swapped group names.

A logistic model over the words of a text is fitted to labelled documents.
Each labelled text that names a group is also seen with the name swapped for
another of its kind; the fit is charged for every change of score that this
causes. The model then cannot blame a group's name for the words around it,
which keeps neutral mentions from being flagged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import LETTERS_DIGITS, Words, split_words, text_slices
from gridcast.session import ship_package

#: Group names that may stand in for each other, one list per kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("immigrant", "refugee", "foreigner", "native"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind"),
    ("old", "young", "elderly"),
)

#: Standard deviations by which the labels of a word's texts must differ from chance.
LEAST_SURPRISE = 4.5


def _word_hashes(words: list[str]) -> np.ndarray:
    return split_words(pa.array(words), LETTERS_DIGITS).hashes


def _identity_swaps() -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all group names in order, and of the name that replaces each."""
    names = _word_hashes([w for group in IDENTITY_TERMS for w in group])
    others = _word_hashes([w for group in IDENTITY_TERMS for w in (*group[1:], group[0])])
    order = np.argsort(names)
    return names[order], others[order]


def _lookup(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Place of each hash among the sorted known ones, or -1."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, at, -1)


def _features(words: Words, hashes: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of known words."""
    found = _lookup(known, hashes)
    pairs = np.unique(words.text_of_word[found >= 0] * np.int64(len(known) + 1) + found[found >= 0])
    return np.divmod(pairs, np.int64(len(known) + 1))


@dataclass
class ToxicityModel:
    """Weights of known words (sorted hashes) and the score of a text without any of them."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts, LETTERS_DIGITS)
        text, feature = _features(words, words.hashes, self.words)
        sums = np.bincount(text, weights=self.weights[feature], minlength=len(texts)) if len(text) else np.zeros(len(texts))
        return 1 / (1 + np.exp(-np.clip(self.bias + sums, -500, 500)))


def fit(
    rows: list[tuple[int, np.ndarray, np.ndarray]], n_features: int, fairness: float, ridge: float = 0.3, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log-loss + fairness * squared score changes under swaps + ridge.

    ``rows`` hold a label, the features of a text and those after the swap.
    The steps are accelerated gradient steps, scaled by how often a feature occurs.
    """
    labels = np.array([r[0] for r in rows], float)

    def flat(k: int) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(rows)), [len(r[k]) for r in rows]), np.concatenate([r[k] for r in rows]).astype(np.int64)

    text, feature = flat(1)
    swapped = np.array([k for k, r in enumerate(rows) if not np.array_equal(r[1], r[2])], np.int64)
    pair_text = np.concatenate([np.full(len(rows[k][j]), n) for n, k in enumerate(swapped) for j in (1, 2)] or [text[:0]])
    pair_feature = np.concatenate([rows[k][j] for k in swapped for j in (1, 2)] or [feature[:0]]).astype(np.int64)
    sign = np.concatenate([np.full(len(rows[k][j]), 1.0 if j == 1 else -1.0) for k in swapped for j in (1, 2)] or [np.zeros(0)])

    def total(where: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        return np.bincount(where, weights=values, minlength=n)

    per_text = np.bincount(text, minlength=len(rows)) + 1.0
    curve = total(feature, per_text[text], n_features) / 4 + ridge
    if len(pair_text):
        reach = np.bincount(pair_text, minlength=len(swapped))
        curve += 2 * fairness * total(pair_feature, reach[pair_text].astype(float), n_features)
    bias_curve = per_text.sum() / 4
    rate = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    weights, bias = np.zeros(n_features), float(np.log(rate / (1 - rate)))
    ahead, ahead_bias, speed = weights, bias, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(ahead_bias + total(text, ahead[feature], len(rows)), -500, 500))) - labels
        slope = total(feature, error[text], n_features) + ridge * ahead
        if len(pair_text):
            change = total(pair_text, sign * ahead[pair_feature], len(swapped))
            slope += 2 * fairness * total(pair_feature, sign * change[pair_text], n_features)
        new, new_bias = ahead - slope / curve, ahead_bias - error.sum() / bias_curve
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        pull = (speed - 1) / faster
        if np.dot(slope, new - weights) > 0:  # overshot: start over from here
            pull, faster = 0.0, 1.0
        ahead, ahead_bias = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias, speed = new, new_bias, faster
    return weights, bias


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, fairness: float = 1.0, max_rows: int = 40_000, max_words: int = 4096, id_col: str = "doc_id"
) -> ToxicityModel:
    """Fit the classifier to documents (doc_id, text) labelled in ``labels`` (doc_id, toxic).

    At most ``max_rows`` labels are used, chosen by a hash of their id. Words
    are kept if their presence goes with the label by more than chance, the
    ``max_words`` strongest of them besides the group names. Null labels and texts are left out.
    Without labels every score is one half.
    """
    ship_package(docs.sparkSession)
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id", F.lit("toxicity")), "doc_id", "toxic")
        .limit(max_rows)
    )
    rows = docs.where("text is not null").select(F.col(id_col).alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 16 << 20):
            words = split_words(batch.column("text"), LETTERS_DIGITS)
            known, place = np.unique(words.hashes, return_inverse=True)
            text, feature = np.divmod(np.unique(words.text_of_word * np.int64(len(known) + 1) + place), np.int64(len(known) + 1))
            toxic = batch.column("toxic").to_numpy()[text]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.append(known.view(np.int64), 0)),
                    pa.array(np.append(np.bincount(feature, minlength=len(known)), batch.num_rows)),
                    pa.array(np.append(np.bincount(feature, weights=toxic, minlength=len(known)), batch.column("toxic").to_numpy().sum()).astype(np.int64)),
                    pa.array(np.arange(len(known) + 1) == len(known)),
                ],
                ["word", "texts", "toxic", "all"],
            )

    seen = rows.mapInArrow(count, "word bigint, texts bigint, toxic bigint, all boolean")
    seen = seen.groupBy("word", "all").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).where("all or texts >= 5")
    seen = seen.persist()
    total = seen.where("all").head()
    if total is None or not 0 < total["toxic"] < total["texts"]:
        seen.unpersist()
        rate = 0.5 if total is None or not total["texts"] else total["toxic"] / total["texts"]
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log((rate + 1e-6) / (1 - rate + 1e-6))))
    share = total["toxic"] / total["texts"]
    surprise = F.abs(F.col("toxic") - share * F.col("texts")) / F.sqrt(share * (1 - share) * F.col("texts"))
    best = seen.where("not all").where(surprise >= LEAST_SURPRISE).orderBy(surprise.desc(), "word").limit(max_words).select("word").toArrow()["word"]
    seen.unpersist()
    names, others = _identity_swaps()
    known = np.unique(np.concatenate((best.to_numpy().view(np.uint64), names)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = split_words(batch.column("text"), LETTERS_DIGITS)
            name = _lookup(names, words.hashes)
            columns = [batch.column("toxic")]
            for hashes in (words.hashes, np.where(name >= 0, others[name], words.hashes)):
                text, feature = _features(words, hashes, known)
                columns.append(pa.ListArray.from_arrays(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32), feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "words", "swapped"])

    table = rows.mapInArrow(encode, "toxic int, words array<int>, swapped array<int>").toArrow()
    columns = [table[c].combine_chunks() for c in ("words", "swapped")]
    examples = list(zip(table["toxic"].to_pylist(), *([x.values.to_numpy() for x in c] for c in columns), strict=True))
    weights, bias = fit(examples, len(known), fairness)
    return ToxicityModel(known, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1: (id, score), one row per input row.

    Null and empty texts get the score of a text without known words. Only the
    text decides; other columns are ignored and ids may repeat or be null.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(shared.value.scores(batch.column("text")))], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"id {rows.schema['id'].dataType.simpleString()}, score double")
