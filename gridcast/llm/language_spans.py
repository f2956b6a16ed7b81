"""Language identification of mixed-language text.

Every word gets a score per language from byte n-grams. The script of its
first letter narrows the languages that it may belong to, and a Viterbi pass
with a penalty for switching labels the words of a text, so that spans in
another language are found while single odd words are not.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.words import LETTERS, Words, split_words, text_slices
from gridcast.session import ship_package

GRAMS = (2, 3, 5)
BUCKETS = 1 << 17
UNKNOWN = "und"
#: Pattern that every text in some language matches.
LETTER = r"\p{L}"
#: First and last code point of the scripts told apart; other letters may belong to any language.
SCRIPTS = {
    "latin": (0x41, 0x24F),
    "greek": (0x370, 0x3FF),
    "cyrillic": (0x400, 0x52F),
    "hebrew": (0x590, 0x5FF),
    "arabic": (0x600, 0x6FF),
    "devanagari": (0x900, 0x97F),
    "thai": (0xE00, 0xE7F),
    "kana": (0x3040, 0x30FF),
    "han": (0x4E00, 0x9FFF),
    "hangul": (0xAC00, 0xD7AF),
}


def _gram_buckets(words: Words) -> Iterator[np.ndarray]:
    """For each n-gram size, the bucket of the n-gram that ends at each byte of the words, spaces around them included."""
    data = np.append(np.where(LETTERS[words.data], words.data, np.uint8(32)), np.uint8(32))
    # Letters outside ASCII: fold the capitals of two-byte Latin letters (0xC3 0x80-0x9E) to small ones.
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)
    data[1:][capital] += 32
    key = data.astype(np.uint64)
    for back in range(1, max(GRAMS)):
        key[back:] |= data[:-back].astype(np.uint64) << np.uint64(8 * back)
        if back + 1 in GRAMS:
            yield (key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(65 - BUCKETS.bit_length())).astype(np.int64)


def _first_scripts(words: Words) -> np.ndarray:
    """Number of the script in which each word begins; the last number stands for all others."""
    padded = np.append(words.data, [0, 0, 0]).astype(np.int32)
    a, b, c = (padded[words.starts + k] for k in range(3))
    point = np.where(a < 0x80, a, np.where(a < 0xE0, (a & 31) << 6 | b & 63, (a & 15) << 12 | (b & 63) << 6 | c & 63))
    script = np.full(len(point), len(SCRIPTS), np.int8)
    for number, (first, last) in enumerate(SCRIPTS.values()):
        script[(point >= first) & (point <= last)] = number
    return script


@dataclass
class LanguageModel:
    """Learned languages, the log-probability of each n-gram bucket, and which scripts each language is written in."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        total = np.zeros((len(words.starts), len(self.languages)), np.float32)
        if not total.size:
            return total
        edges = np.stack((words.starts, words.ends + 1), axis=1).ravel()
        per_byte = np.zeros((len(words.data) + 2, total.shape[1]), np.float32)
        for table, buckets in zip(self.scores, _gram_buckets(words), strict=True):
            whole_rows = table.view(f"V{table.itemsize * table.shape[1]}").ravel()  # copies a bucket's scores at once
            per_byte[:-1] += whole_rows[buckets].view(np.float32).reshape(-1, table.shape[1])
        total = np.add.reduceat(per_byte, edges)[::2]
        total -= total.max(axis=1, keepdims=True)
        script = _first_scripts(words)
        barred = ~self.allowed[script] & self.allowed[script].any(axis=1, keepdims=True)
        total[barred] = -1e4
        return total


def learn_languages(docs: DataFrame, rows_per_language: int = 4000, id_col: str = "doc_id") -> LanguageModel:
    """Count byte n-grams of labelled documents (doc_id, text, lang).

    At most about ``rows_per_language`` documents of each language are used,
    chosen by a hash of their id; rows with a null text or language are not.
    """
    ship_package(docs.sparkSession)
    labelled = docs.where("text is not null and lang is not null").select(F.col(id_col).alias("id"), "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((len(GRAMS), BUCKETS, 0), np.float32), np.ones((len(SCRIPTS) + 1, 0), bool))
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, rows_per_language / counts[k]))))
    chosen = labelled.where(F.pmod(F.xxhash64("id", F.lit("language")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    number = {name: k for k, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros((len(languages), len(GRAMS), BUCKETS), np.int64)
        scripts = np.zeros((len(languages), len(SCRIPTS) + 1), np.int64)
        for batch in text_slices(batches, "text"):
            langs = np.array([number[x] for x in batch.column("lang").to_pylist()])
            for k in np.unique(langs):
                words = split_words(batch.filter(pa.array(langs == k)).column("text"), LETTERS)
                scripts[k] += np.bincount(_first_scripts(words), minlength=len(SCRIPTS) + 1)
                for size, buckets in enumerate(_gram_buckets(words)):
                    grams[k, size] += np.bincount(buckets, minlength=BUCKETS)
        table = np.concatenate((grams.reshape(len(languages), -1), scripts), axis=1)
        lang, place = np.nonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(place), pa.array(table[lang, place])], ["lang", "place", "n"])

    found = chosen.mapInArrow(count, "lang bigint, place bigint, n bigint").groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((len(languages), len(GRAMS) * BUCKETS + len(SCRIPTS) + 1))
    table[found["lang"].to_numpy(), found["place"].to_numpy()] = found["n"].to_numpy()
    grams = table[:, : len(GRAMS) * BUCKETS].reshape(len(languages), len(GRAMS), BUCKETS) + 0.5
    scores = np.log(grams / grams.sum(axis=2, keepdims=True)).transpose(1, 2, 0)
    scores -= scores.max(axis=2, keepdims=True)
    scripts = table[:, len(GRAMS) * BUCKETS :]
    allowed = (scripts > 0.01 * np.maximum(1, scripts.sum(axis=1, keepdims=True))).T
    return LanguageModel(languages, np.ascontiguousarray(scores, np.float32), allowed)


def _gains_elsewhere(scores: np.ndarray, labels: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per text, the most that any run of its words would score above ``labels`` in other languages."""
    gains = np.zeros(len(lengths))
    if not len(scores):
        return gains
    rows = np.arange(len(scores))
    others = scores.copy()
    others[rows, labels] = -np.inf
    # Clipping keeps sums exact enough; a loss of a thousand ends any run that could pay.
    sums = np.append(0.0, np.cumsum(np.clip(others.max(axis=1) - scores[rows, labels], -1e3, None), dtype=np.float64))
    apart = np.repeat(np.arange(len(lengths)), lengths) * (np.ptp(sums) + 1)  # the running minimum starts anew with each text
    best = sums[1:] - apart - np.minimum.accumulate(sums[:-1] - apart)
    full = lengths > 0
    gains[full] = np.maximum.reduceat(best, np.append(0, np.cumsum(lengths))[:-1][full])
    return gains


def viterbi(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word when each change of language within a text costs ``penalty``.

    ``bounds`` cuts the words into texts. A text keeps its best single language
    if no run of words would gain more than one penalty elsewhere; this settles
    most texts at once. The others advance together, one word a step.
    """
    lengths = np.diff(bounds)
    totals = np.diff(np.concatenate((np.zeros((1, scores.shape[1])), scores.cumsum(axis=0, dtype=np.float64)))[bounds], axis=0)
    labels = np.repeat(totals.argmax(axis=1), lengths).astype(np.int16)
    lengths = np.where(_gains_elsewhere(scores, labels, lengths) > penalty - 1e-2, lengths, 0)
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    if not len(order):
        return labels
    starts, lengths = bounds[:-1][order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1), side="right")
    came_from = np.zeros(scores.shape, np.int16)
    best = scores[starts].copy()
    own = np.arange(scores.shape[1], dtype=np.int16)
    for step in range(1, lengths[0]):
        n = active[step]
        row = starts[:n] + step
        before = best[:n]
        top = before.argmax(axis=1)
        switched = before[np.arange(n), top][:, None] - np.float32(penalty)
        stay = before >= switched
        came_from[row] = np.where(stay, own, top[:, None])
        now = np.where(stay, before, switched) + scores[row]
        best[:n] = now - now.max(axis=1, keepdims=True)
    label = best.argmax(axis=1).astype(np.int16)
    for step in range(lengths[0] - 1, -1, -1):
        n = active[step]
        row = starts[:n] + step
        labels[row] = label[:n]
        label[:n] = came_from[row, label[:n]] if step else label[:n]
    return labels


def label_spans(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", penalty: float = 12.0, with_text: bool = False
) -> DataFrame:
    """Label each text: (id, lang_pred, score, spans), one row per input row.

    ``spans`` are runs of words (lang, first_word, words). ``lang_pred`` is the
    language with the most bytes of words and ``score`` its share of them.
    Texts that are null or have no letter get "und", score 0 and no spans, and
    so does every text if no language was learned. Only the text decides;
    other columns are ignored and ids may repeat or be null. ``with_text`` adds the
    text itself, null if it has no letter.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).alias("id"), F.when(F.col(text_col).rlike(LETTER), F.col(text_col)).alias("text")
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        width = max(1, len(known.languages))
        for batch in text_slices(batches, "text", max(1 << 19, (16 << 20) // width)):
            scores, counts, sizes = [], [], []
            for part in text_slices(iter([batch]), "text", max(1 << 16, (4 << 20) // width)):
                words = split_words(part.column("text"), LETTERS)
                scores.append(known.word_scores(words))
                counts.append(words.counts)
                sizes.append(words.ends - words.starts)
            bounds, sizes = np.append(0, np.cumsum(np.concatenate(counts))), np.concatenate(sizes)
            labels = viterbi(np.concatenate(scores), bounds, penalty) if known.languages else sizes
            changes = np.flatnonzero(np.diff(labels)) + 1
            predicted, shares, spans = [], [], []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if start == end or not known.languages:
                    predicted.append(UNKNOWN)
                    shares.append(0.0)
                    spans.append([])
                    continue
                cuts = changes[np.searchsorted(changes, start, "right") : np.searchsorted(changes, end)].tolist()
                runs = list(zip([start, *cuts], [*cuts, end], strict=True))
                weight = np.bincount(labels[start:end], weights=sizes[start:end])
                predicted.append(known.languages[int(weight.argmax())])
                shares.append(float(weight.max() / weight.sum()))
                spans.append([{"lang": known.languages[labels[a]], "first_word": a - start, "words": b - a} for a, b in runs])
            span = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())])
            labelled = [batch.column("id"), pa.array(predicted, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, pa.list_(span))]
            text = [batch.column("text")] if with_text else []
            yield pa.RecordBatch.from_arrays(labelled + text, ["id", "lang_pred", "score", "spans", "text"][: 4 + len(text)])

    id_type = rows.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, lang_pred string, score double, spans array<struct<lang:string,first_word:bigint,words:bigint>>"
    return rows.mapInArrow(label, columns + ", text string" * with_text)
