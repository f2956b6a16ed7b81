"""Near-duplicate groups, manifests and ranked search against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import components, merkle_manifest, minhash_groups, ranked_search
from gridcast.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, digest string, record string, place string, id string"


def prose(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, texts that share most words with many others, short, empty, null and long texts, a repeated row and a null id."""
    rng = random.Random(5)
    base = [prose(rng, n) for n in (60, 80, 200, 300, 5, 4, 1)]
    rows: list[tuple[int | None, str | None]] = list(enumerate(base))
    for k in range(60):
        words = base[k % 4].split()
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = f"changed{k}"
        rows.append((100 + k, " ".join(words)))
    passage = prose(rng, 90, 5000)
    rows += [(300 + k, passage + " " + prose(rng, rng.randrange(8, 40), 5000)) for k in range(40)]
    rows += [(200, base[0].upper()), (201, ""), (202, None), (203, "  \n"), (204, base[4]), (205, prose(rng, 30_000)), (206, "É é ß 漢字 😀 x"), (0, base[0])]
    return [*rows, (None, base[1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with other columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, ("en", None, "", "de")[(i or 0) % 4], "s", "x", "y", "z", "a", "b") for i, t in texts], SCHEMA)


def test_groups_match_all_pairs(spark, docs, texts):
    sets = []
    for _, t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(words[k : k + 2]) for k in range(max(1, len(words) - 1))} if words else set())
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
            old, new = root[a], root[b]
            root = [new if r == old else r for r in root]
    least = defaultdict(list)
    for r, (i, _) in zip(root, texts, strict=True):
        least[r] += [i] if i is not None else []
    ids = [min(least[r], default=None) for r in root]
    expected = Counter((i, len(s), c, i == c) for (i, _), s, c in zip(texts, sets, ids, strict=True))
    # Blocks of 3 rows make every open band take the path for large ones.
    for rows in (4096, 3):
        assert Counter(map(tuple, minhash_groups.duplicate_groups(docs, block_rows=rows).collect())) == expected
    assert minhash_groups.duplicate_groups(docs.limit(0)).count() == 0


def test_chains_are_followed_to_their_end(spark):
    """Only neighbours are similar, so no centre links them all."""
    rng = random.Random(8)
    words, rows = prose(rng, 100, 5000).split(), []
    for k in range(12):
        words[7 * k] = f"new{k}"
        rows.append((k, " ".join(words)))
    found = minhash_groups.duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(tuple, found)) == [(k, 99, 0, k == 0) for k in range(12)]


def test_equal_registers_estimate_similarity():
    rng = np.random.default_rng(1)
    for size, shared in ((40, 20), (300, 250), (5000, 4000), (3, 2)):
        errors = []
        for _ in range(60):
            common = rng.integers(0, 1 << 63, shared, np.int64)
            sets = [np.unique(np.concatenate((common, rng.integers(0, 1 << 63, size - shared, np.int64)))).astype(np.uint64) for _ in range(2)]
            a, b = minhash_groups.signatures(sets)
            errors.append((a == b).mean() - shared / (2 * size - shared))
        true = shared / (2 * size - shared)
        independent = math.sqrt(true * (1 - true) / minhash_groups.REGISTERS)
        assert abs(np.mean(errors)) < 4 * independent / math.sqrt(60)
        assert np.std(errors) < 1.25 * independent
    # The last sets are far smaller than the signature; there the variance falls towards half that of independent hashes.
    assert np.std(errors) < 0.9 * independent


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of some digests and, for each, what stands left and right of it at every level."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, place in zip(proofs, at, strict=True):
            first = place // arity * arity
            proof.append(("".join(level[first:place]), "".join(level[place + 1 : first + arity])))
        at = [place // arity for place in at]
        level = [h(*level[k : k + arity]) for k in range(0, len(level), arity)]
    return level[0], proofs


@pytest.mark.parametrize(("arity", "small"), [(2, 1 << 14), (2, 10), (3, 1 << 14), (5, 0)])
def test_manifest_matches_plain_trees(docs, texts, monkeypatch, arity, small):
    monkeypatch.setattr(merkle_manifest, "SMALL_LEVEL", small)
    parts = defaultdict(list)
    for i, text in texts:
        lang = ("en", None, "", "de")[(i or 0) % 4]
        fields = (None if i is None else str(i), lang, text)
        parts[lang].append(((i is not None, i or 0), h(*("-" if f is None else f"{len(f.encode())}:{f}" for f in fields)), i))
    subroots, expected = [], Counter()
    names = sorted(parts, key=lambda x: (x is not None, x or ""))
    for name in names:
        subroots.append(tree([leaf for _, leaf, _ in sorted(parts[name])], arity))
    root, above = tree([s for s, _ in subroots], arity)
    for name, (subroot, proofs), rest in zip(names, subroots, above, strict=True):
        for (_, leaf, i), proof in zip(sorted(parts[name]), proofs, strict=True):
            expected[i, leaf, subroot, root, tuple(proof + rest)] += 1
    records = docs.withColumn("digest", merkle_manifest.record_digest("doc_id", "lang", "text"))
    manifest = merkle_manifest.build_manifest(records, "doc_id", "lang", arity=arity)
    manifest = manifest.withColumn("again", merkle_manifest.folded(F.col("digest"), F.col("proof")))
    found = Counter()
    for r in manifest.collect():
        assert r.again == r.root
        steps = tuple((s.before.hex(), s.after.hex()) for s in r.proof)
        found[r.record.doc_id, r.digest.hex(), r.subroot.hex(), r.root.hex(), steps] += 1
    assert found == expected


def test_changed_records_fail_their_proof(spark):
    rows = spark.range(50).select(F.col("id").alias("key"), F.lit("all").alias("part"), merkle_manifest.record_digest("id").alias("digest"))
    manifest = merkle_manifest.build_manifest(rows, "key", "part")
    other = merkle_manifest.record_digest(F.col("record.key") + 1)
    assert manifest.where(merkle_manifest.folded(other, F.col("proof")) == F.col("root")).count() == 0
    assert merkle_manifest.build_manifest(rows.limit(0), "key", "part").count() == 0


def ranked(texts, items, keep):
    def terms(text):
        return re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    bags = [(i, Counter(terms(t))) for i, t in texts]
    held = Counter(t for _, bag in bags for t in bag)
    n_docs, n_terms = sum(1 for _, b in bags if b), sum(b.total() for _, b in bags)
    by_item = defaultdict(set)
    for item, text in items:
        by_item[item] |= {text} - {None}
    out = []
    for item, own in by_item.items():
        wanted, scores = terms(" ".join(sorted(own))), []
        for i, bag in bags:
            m = 75 + 25 * bag.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in wanted
            )
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        out += [(item, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:keep], 1)]
    return Counter(out)


@pytest.mark.parametrize("block_words", [200_000, 60])
def test_search_matches_scores_of_all_pairs(spark, docs, texts, block_words):
    rng = random.Random(9)
    by_id = dict(texts)
    items = [(1, by_id[2][40:200]), (2, "W1 w2"), (3, None), (4, ""), (5, prose(rng, 50)), (5, by_id[3][:120]), (None, by_id[1][:150]), (6, "unheard of")]
    items += [(10 + k, prose(rng, rng.randrange(1, 30))) for k in range(30)] + [(7, prose(rng, 5000))]
    table = spark.createDataFrame([(*i, "x", "y") for i in items], "item_id bigint, text string, item string, score string")
    found = ranked_search.best_documents(docs, table, keep=7, block_words=block_words)
    assert Counter(map(tuple, found.collect())) == ranked(texts, items, 7)


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "w1")], "item_id bigint, text string")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0


def test_bounds_leave_out_branches_without_losing_documents():
    """Documents and items come in ten topics of their own terms; most pairs of topics are never compared."""
    rng = np.random.default_rng(4)
    items = [(np.sort(rng.choice(20, 6, replace=False)) + 20 * (k // 20), rng.integers(1, 9, 6) * 1000) for k in range(200)]
    node = ranked_search.item_tree([t for t, _ in items], [w for _, w in items])
    shares = np.zeros((512, 201))
    for d in range(512):
        shares[d, rng.choice(20, 10, replace=False) + 20 * (d * 10 // 512)] = rng.integers(1, 1000, 10)
    best = ranked_search.Best(200, 5)
    compared = ranked_search.search_pair(node, shares, np.arange(200), list(range(512)), best)
    assert compared < 1 + 6 * 8 + 36 * 64 // 3
    for (terms, weights), own in zip(items, best.lists, strict=True):
        scores = shares[:, terms] @ weights
        assert own == sorted((-int(s), False, d) for d, s in enumerate(scores) if s > 0)[:5]


def test_components_of_a_long_chain_keep_a_plain_size_estimate(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    roots = connected_components(links)
    assert roots.agg(F.count("*"), F.max("root")).first() == (301, 0)
    estimate = roots._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert estimate < 10**6


def test_later_passes_over_links_are_small(spark, monkeypatch):
    """Each pass over a long chain must only hold what is still to be joined, whatever the order of its nodes."""
    sizes, stored = [], components._stored

    def counted(df):
        kept = stored(df)
        sizes.append(kept.count())
        return kept

    monkeypatch.setattr(components, "_stored", counted)
    for order in (range(300), random.Random(3).sample(range(300), 300)):
        sizes.clear()
        found = connected_components(spark.createDataFrame(list(itertools.pairwise(order)), "a long, b long"))
        assert sorted(map(tuple, found.collect())) == [(k, 0) for k in range(300)]
        assert sum(sizes) < 6 * 300
