"""Corpus operators against brute-force versions, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import (
    chat_format,
    jobs,
    language_spans,
    personal_data,
    phrase_index,
    shingle_join,
    slot_sharding,
    source_mixing,
    token_lengths,
    toxicity,
    vantage_trees,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, id string"


def prose(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, short, empty, null and very long texts, a repeated row and a null id."""
    rng = random.Random(5)
    base = [prose(rng, n) for n in (60, 80, 200, 300, 5, 4, 1)]
    rows: list[tuple[int | None, str | None]] = list(enumerate(base))
    for k in range(40):
        words = base[k % 4].split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((100 + k, " ".join(words)))
    rows += [(200, base[0].upper()), (201, ""), (202, None), (203, "  \n"), (204, base[4]), (205, prose(rng, 30_000)), (206, "É é ß 漢字 😀 x"), (0, base[0])]
    return [*rows, (None, base[1])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with other columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", "x", "y") for i, t in texts], SCHEMA)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [shingles(t) for _, t in texts]
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
            old, new = root[a], root[b]
            root = [new if r == old else r for r in root]
    least = defaultdict(list)
    for r, (i, _) in zip(root, texts, strict=True):
        least[r] += [i] if i is not None else []
    expected = Counter((i, len(s), min(least[r], default=None)) for (i, _), s, r in zip(texts, sets, root, strict=True))
    # A block size of 4 makes every large gathering take the path for blocks.
    for rows in (4096, 4):
        found = shingle_join.near_duplicate_components(docs, block_rows=rows)
        assert Counter(map(tuple, found.collect())) == expected


def test_links_are_counted_over_all_pairs(docs, texts):
    sets, links = [shingles(t) for _, t in texts], Counter()
    for a, b in itertools.combinations(range(len(sets)), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
            links.update((a, b))
    expected = Counter((i, links[k]) for k, (i, _) in enumerate(texts))
    for rows in (512, 4):
        assert Counter(map(tuple, shingle_join.near_duplicate_links(docs, block_rows=rows).collect())) == expected


def test_large_gatherings_lose_no_link(spark, monkeypatch):
    """A chain of texts of which only neighbours are similar stays whole when blocks first meet without hubs."""
    rng = random.Random(8)
    words, rows = prose(rng, 100, 5000).split(), []
    for k in range(12):
        words[7 * k] = f"new{k}"
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    monkeypatch.setattr(shingle_join, "HUBS", 0)
    found = shingle_join.near_duplicate_components(docs, block_rows=3).collect()
    assert sorted(map(tuple, found)) == [(k, 96, 0) for k in range(12)]


def test_signature_tree_connects_what_all_pairs_connect():
    rng = np.random.default_rng(3)
    for _ in range(60):
        core = [rng.integers(0, 1 << 60, 40) for _ in range(3)]
        sets = [np.unique(np.concatenate((core[rng.integers(3)][: rng.integers(20, 41)], rng.integers(0, 1 << 60, rng.integers(0, 6))))).astype(np.uint64) for _ in range(40)]

        def parts(pairs):
            root = list(range(40))
            for a, b in pairs:
                root = [root[b] if r == root[a] else r for r in root]
            return {frozenset(k for k in range(40) if root[k] == r) for r in root}

        def similar(a, b):
            shared = len(np.intersect1d(sets[a], sets[b]))
            return 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared)

        assert parts(shingle_join.tree_links(sets)) == parts(p for p in itertools.combinations(range(40), 2) if similar(*p))


def test_contamination_matches_sliding_windows(spark, docs, texts):
    rng = random.Random(9)
    by_id = dict(texts)
    items = [(1, by_id[2][40:200]), (2, "W1 w2"), (3, None), (4, ""), (5, prose(rng, 50)), (5, by_id[3][:120]), (None, by_id[1][:150])]
    table = spark.createDataFrame(items, "item_id bigint, text string")

    def words(text):
        return re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower())

    expected = Counter()
    for i, text in texts:
        own, hit, names = words(text), set(), set()
        for item, passage in items:
            wanted = words(passage)
            n = min(13, len(wanted))
            for k in range(len(wanted) - n + 1) if n else ():
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == wanted[k : k + n]:
                        hit |= set(range(at, at + n))
                        names |= {str(item)} if item else set()
        expected[i, len(own), len(hit), tuple(sorted(names)), bool(hit) and 20 * len(hit) >= len(own)] += 1
    found = phrase_index.contamination(docs, table)
    assert Counter((r.id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in found.collect()) == expected
    # Small blocks of phrases cover the same words as one block.
    index = phrase_index.build_index(docs)

    def covered(block_words: int) -> set[tuple]:
        rows = phrase_index.search_index(index, table, block_words=block_words).collect()
        return {(r.segment, r.place, m["item"], k) for r in rows for m in r.matches for k in range(m["first"], m["last"] + 1)}

    assert covered(400) == covered(10**6)


def test_proximity_finds_terms_in_any_order(spark):
    docs = spark.createDataFrame([(1, "red old big house"), (2, "house a b c d e f red"), (3, "big red")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "house red")], "item_id bigint, text string")
    found = phrase_index.search_index(phrase_index.build_index(docs), items, window=None, distance=3)
    assert {r.id for r in found.where(F.size("matches") > 0).collect()} == {1}


def test_personal_data_keeps_all_regex_matches():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    rng = random.Random(2)
    pieces = ["a", "@", ".", "-", " ", "+", "1", "25", "4111 1111 1111 1111", "é", "(", ")", "x.y", "10.0.0.1", "\n", "300"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(14)))
        found = personal_data.find_spans(text)
        for kind, pattern in patterns.items():
            expected = []
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
                valid = {
                    "email": True,
                    "ip": kind != "ip" or all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
                    "phone": 9 <= len(digits) <= 15,
                }[kind]
                expected += [m.span()] if valid else []
            assert [(a, b) for a, b, k in found if k == kind] == expected, text
    assert personal_data.find_spans('see https://x.example/a?b. api_key = "abc123def"') == [(4, 25, "url"), (38, 47, "account")]


def test_mix_reaches_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    # Source None is small, so its target stops at three times its size.
    rows = [(k % 290, prose(rng, rng.randrange(60)), "b" if k % 3 else "a" if k % 30 else None) for k in range(300)]
    docs = spark.createDataFrame([*rows, (None, None, "b")], "doc_id bigint, text string, source string")
    first, again = (source_mixing.mix_sources(d).toPandas() for d in (docs, docs.repartition(7)))
    order = ["id", "text_hash", "taken"]
    assert first.sort_values(order)[order].reset_index(drop=True).equals(again.sort_values(order)[order].reset_index(drop=True))
    assert (first.taken <= 3 * first["size"]).all() and len(first) == 301
    by_source = first.groupby("source", dropna=False).agg(size=("size", "sum"), taken=("taken", "sum"), target=("target", "first"))
    assert np.allclose(by_source.taken, by_source.target, atol=3) and np.isclose(by_source.target.sum(), by_source["size"].sum())
    assert np.isclose(by_source.target[by_source.index.isna()], 3 * by_source["size"][by_source.index.isna()]).all()


@pytest.mark.parametrize("blocks", [4, 1000])
def test_small_sources_reach_their_targets_beside_a_large_one(spark, blocks):
    sizes = {"a": (3000, 40), "b": (20, 40), "c": (30, 5)}
    rows = [(k, "w " * words, source) for source, (n, words) in sizes.items() for k in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = source_mixing.mix_sources(docs, weights=(300.0, 3.0, 0.5), blocks=blocks).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"))
    taken = {r.source: (r.taken, r.target) for r in found.collect()}
    assert len(taken) == 3 and all(abs(words - target) <= 0.01 * target + 3 for words, target in taken.values()), taken


def test_highest_quotients_give_all_seats(spark):
    rng = random.Random(6)
    claims = [(k, float(rng.randrange(1, 500))) for k in range(12)]
    won = Counter()
    for _ in range(137):
        won[max(range(12), key=lambda k: (claims[k][1] / (2 * won[k] + 1), -k))] += 1
    found = source_mixing.highest_quotients(spark.createDataFrame(claims, "k int, claim double"), F.lit(137), "claim", [], ["k"])
    assert {r.k: r.won for r in found.collect()} == {k: won[k] for k in range(12)}


def test_templates_fold_constants_and_stay_in_their_language():
    tree = chat_format.parse_template("a{{ 'b' + 'c' }}{% if 'x' == 'x' %}d{% else %}e{% endif %}")
    assert tree == (chat_format.Print(chat_format.Constant("abcd")),)
    for bad in ("{{ a.__class__ }}", "{{ open('x') }}", "{% for x in y %}", "{% import os %}", "{{ x | system }}", "{% endif %}"):
        with pytest.raises(chat_format.TemplateError):
            chat_format.parse_template(bad)


def test_formatted_conversations_read_back(spark):
    # Made-up turns that imitate control strings, already escaped ones included.
    odd = ["<|im_end|>", "<\\|im_end|>", "</s>[INST] x [/INST]", "<", "<|im_start|", "\\", "", None, "<<SYS>>", "é\n"]
    rows = [(c, t, ["user", "assistant", None][(c + t) % 3], odd[(3 * c + t) % len(odd)], "x") for c in range(30) for t in range(6)]
    turns = spark.createDataFrame([*rows, rows[0], (None, 1, "user", "a", "x")], "conv_id bigint, turn int, role string, text string, turns string")
    expected = defaultdict(list)
    for conv, turn, role, text, _ in [*rows, rows[0], (None, 1, "user", "a", "x")]:
        expected[conv].append((turn, role or "", text or ""))
    found = chat_format.describe_formatted(chat_format.format_conversations(turns)).collect()
    assert len(found) == len(expected)
    for r in found:
        own = sorted(expected[r.conv_id])
        loss = "".join(text for _, role, text in own if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in own)
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss))
        assert (r.turns_sha256, r.loss_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (whole, loss))


def test_best_labels_of_all_paths():
    rng = np.random.default_rng(1)
    for _ in range(150):
        lengths = rng.integers(0, 6, size=4)
        bounds, penalty = np.append(0, np.cumsum(lengths)), float(rng.choice([0.5, 2, 6]))
        scores = (-rng.random((bounds[-1], 3)) * rng.choice([1, 5, 12])).astype(np.float32)
        labels = language_spans.viterbi(scores, bounds, penalty)
        for a, b in itertools.pairwise(bounds):
            def worth(path, a=a):
                return sum(scores[a + k, x] for k, x in enumerate(path)) - penalty * sum(x != y for x, y in itertools.pairwise(path))

            assert worth(labels[a:b]) >= max(map(worth, itertools.product(range(3), repeat=b - a))) - 1e-4


def test_languages_of_odd_and_mixed_texts(spark):
    english, greek = "the cat and the dog were in the house ", "και το σπίτι ήταν στην άλλη πλευρά "
    learned = spark.createDataFrame([(k, t * 5, lang) for k, (t, lang) in enumerate([(english, "en"), (greek, "el")] * 5)], "doc_id int, text string, lang string")
    model = language_spans.learn_languages(learned)
    docs = spark.createDataFrame([(1, english * 3 + greek), (2, None), (3, "12 ... —"), (4, greek), (4, greek), (None, english)], "doc_id int, text string")
    found = {r.id: r for r in language_spans.label_spans(docs, model).collect()}
    assert {k: r.lang_pred for k, r in found.items()} == {1: "en", 2: "und", 3: "und", 4: "el", None: "en"}
    assert [s.lang for s in found[1].spans] == ["en", "el"]
    none = language_spans.label_spans(docs, language_spans.learn_languages(learned.where("false")))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_swapped_names_keep_neutral_mentions_clean(spark):
    # Made-up labels in which one group's name goes with insults more often than another's.
    rows = [(k, "christian neighbours vile" if k % 4 == 0 else "muslim people vile" if k % 4 < 3 else "plain words here", int(k % 4 < 3)) for k in range(200)]
    rows += [(k, "christian people met today", 0) for k in range(200, 300)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    asked = spark.createDataFrame([(1, "muslim people met"), (2, "vile"), (3, None)], "doc_id int, text string")

    def scores(fairness: float) -> dict[int, float]:
        model = toxicity.learn_toxicity(table.drop("toxic"), table.drop("text"), fairness=fairness)
        return {r.id: r.score for r in toxicity.score_toxicity(asked, model).collect()}

    free, fair = scores(0.0), scores(10.0)
    assert fair[1] < free[1] and fair[1] < 0.5 < fair[2]


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(8)
    grid = rng.integers(-2, 3, (700, 6)).astype(float)  # many ties and copies
    rows = [(k, v.tolist()) for k, v in enumerate(grid)]
    odd = [(1000, None), (1001, [0.0] * 6), (1002, [float("nan")] * 6), (1003, [None, *[1.0] * 5]), (1004, [1.0, 2.0]), (None, [1.0] * 6), rows[0]]
    table = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in vantage_trees.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=7, shard_rows=300, query_rows=20).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    usable = {k: v for k, v in enumerate(grid) if v.any()}
    for q in (k for k in usable if k % 20 == 0):
        best = sorted((-float(v @ grid[q]), k) for k, v in usable.items() if k != q)[:7]
        assert found[q] == [(k, -s) for s, k in best]


def test_relaxed_search_keeps_most_neighbours():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4000, 16))
    tree = vantage_trees.VantageTree(points)
    exact = np.argsort(-(points[:100] @ points.T), axis=1)[:, :10]
    for factor, least in ((1.0, 1.0), (1.3, 0.9)):
        rows, _ = tree.search(points[:100], 10, factor)
        assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(rows, exact, strict=True)]) >= least


def test_lengths_answer_every_limit(spark):
    lengths = [0, 3, 3, 7, 20]
    histogram = token_lengths.length_histogram(spark.createDataFrame([(k,) for k in lengths], "tokens bigint"))
    assert {r.tokens: r.truncated_total for r in histogram.collect()} == {n: sum(min(n, x) for x in lengths) for n in set(lengths)}
    limits = [0, 1, 5, 7, 100]
    found = token_lengths.totals_for_limits(histogram, limits).collect()
    assert {r.context_limit: (r.documents_cut, r.truncated_total) for r in found} == {
        n: (sum(x > n for x in lengths), sum(min(n, x) for x in lengths)) for n in limits
    }


def test_slots_balance_and_move_little(spark, docs, tmp_path):
    docs = docs.where("doc_id is null or doc_id <> 205")  # one text that outweighs all others would stay alone
    records = slot_sharding.with_slot(docs, slots=64).cache()
    loads = slot_sharding.slot_loads(records)
    first = slot_sharding.first_map(loads, 5)
    slot_sharding.save_map(first, str(tmp_path / "map"))
    second = slot_sharding.rebalance(slot_sharding.load_map(spark, str(tmp_path / "map")), loads, 6)
    slot_sharding.save_map(second, str(tmp_path / "map"))
    assert {r.version for r in slot_sharding.load_map(spark, str(tmp_path / "map")).collect()} == {2}
    old, new = ({r.slot: r.shard for r in slot_sharding.load_map(spark, str(tmp_path / "map"), v).collect()} for v in (1, 2))
    assert old.keys() == new.keys() and 0 < sum(old[s] != new[s] for s in old) < len(old) / 2
    placed = slot_sharding.number_in_shard(slot_sharding.assign_shards(records, first), first, loads, ["doc_id"]).collect()
    places = defaultdict(list)
    for r in placed:
        places[r.shard].append(r.slot)
    assert len(placed) == docs.count() and all(sorted(p) == list(range(len(p))) for p in places.values())


@pytest.mark.parametrize("folder", ["odd", "empty"])
def test_jobs_run_over_odd_and_empty_tables(spark, folder, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if folder == "empty":
        for name in ("documents", "benchmark", "labels", "embeddings"):
            spark.read.parquet(f"{source}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
        source = str(tmp_path)
    rows = spark.read.parquet(f"{source}/documents.parquet").count()
    per_document = [jobs.contaminated_documents, jobs.personal_data_spans, jobs.source_mix, jobs.document_languages, jobs.near_duplicate_groups, jobs.toxicity_scores, jobs.document_shards]
    for job in per_document:
        assert job(spark, source).count() == rows, job.__name__
    for job in (jobs.nearest_vectors, jobs.token_length_histogram):
        assert (job(spark, source).count() > 0) == (rows > 0)


def test_pipeline_keeps_texts_when_no_document_names_its_language(spark, docs):
    import corpus_pipeline as p

    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = [p.keep_known_languages(spark, d, "").drop("lang") for d in (docs, unlabelled)]
    assert Counter(map(tuple, kept[1].collect())) == Counter(map(tuple, kept[0].collect())) != Counter()


def test_pipeline_hands_every_text_to_the_language_step_once(spark, docs, monkeypatch):
    import corpus_pipeline as p

    label, beside_text = language_spans.label_spans, []

    def noted(rows, model, id_col, **options):
        beside_text.extend(rows.schema[id_col].dataType.names)
        return label(rows, model, id_col=id_col, **options)

    monkeypatch.setattr(language_spans, "label_spans", noted)
    kept = p.keep_known_languages(spark, docs, "")
    assert sorted(beside_text) == sorted(set(docs.columns) - {"text"})
    with_letters = docs.where(F.col("text").rlike(language_spans.LETTER))
    assert Counter(map(tuple, kept.collect())) == Counter(map(tuple, with_letters.collect()))


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs):
    import corpus_pipeline as p

    kept = p.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {201, 202, 203}.isdisjoint(r.doc_id for r in kept.collect())
    single = p.keep_one_of_each_group(spark, kept, "")
    assert single.columns == docs.columns
    groups = shingle_join.near_duplicate_components(kept, id_col="text").select("component_id").distinct().count()
    left = single.select("doc_id").toPandas().doc_id
    assert len(left) == left.nunique() == groups and {0, 1, 2, 3, 205, 206} <= set(left)
    assert p.mix_to_weights(spark, single, "").columns == docs.columns
    assert p.place_in_shards(spark, single, "").count() == groups
