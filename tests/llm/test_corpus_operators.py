"""Corpus operators against brute force on small rows, odd ones included.

All texts, labels and headers here are made up for the tests.
"""

import datetime
import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaussfit.llm import (exact_copies, fingerprints, languages, licences, mixing, near_copies, pieces, quality, revisits,
                          toxicity, words)
from gaussfit.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, size int, target string"


def _words(n, seed, stock=400):
    rng = np.random.default_rng(seed)
    return " ".join(f"w{i:x}" for i in rng.integers(0, stock, n))


LONG = _words(30_000, 1)
TEXTS = {
    1: "The same text", 2: "the SAME text", 3: None, 4: "", 5: "   \n", 6: LONG, 7: LONG + " more", 8: "Licence: MIT License. MIT license",
    9: "É is not é", 10: "é is not é", 11: "one", 12: "ONE", 13: "你好 世界 🙂", 14: "a▁b  c\td", 15: "x" * 9000,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, None, "n", 1, "t") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows + [rows[0], (None, "no id", None, None, None, None, None, None)], SCHEMA).persist()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies(docs, nothing):
    got = exact_copies.exact_copies(docs, block_bytes=64).collect()
    groups = {}
    for i, t in [*TEXTS.items(), (1, TEXTS[1]), (None, "no id")]:
        groups.setdefault(_lower(t), []).append(i)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(got) == len(TEXTS) + 2
    for r in got:
        ids = by_hash[r.text_sha256]
        assert r.group_size == len(ids)
        assert r.keep_id == max((i for i in ids if i is not None), default=None)
        assert r.kept == (r.doc_id == r.keep_id)
    assert exact_copies.exact_copies(nothing).count() == 0
    assert exact_copies.without_exact_copies(docs).columns == docs.columns


def test_another_text_under_a_dropped_id_stays(spark):
    rows = spark.createDataFrame([(5, "A"), (9, "a"), (5, "only here"), (None, "a")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in exact_copies.without_exact_copies(rows).collect()) == [
        (0, "a"), (5, "only here"), (9, "a")]


def test_block_keys_that_collide_are_drawn_anew(spark):
    texts = [f"text number {i}" for i in range(12)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = exact_copies.text_names(rows, block_bytes=8, key_bytes=2).select("n_blocks", "name").distinct()
    assert names.count() == len(texts)


def _linked(sets, a, b):
    shared = len(sets[a] & sets[b])
    return a == b or bool(sets[a]) and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared)


def test_near_copies_match_all_pairs(spark, docs, nothing):
    base = _words(120, 5).split()
    rng = np.random.default_rng(3)
    texts = {i: t for i, t in TEXTS.items() if len(t or "") < 9000}
    for i in range(100, 160):  # copies of one text, each with some words changed
        own = base.copy()
        for place in rng.integers(0, len(own), i % 12):
            own[place] = f"edit{i}"
        texts[i] = " ".join(own)
    rows = spark.createDataFrame([*texts.items(), (None, "no id")], "doc_id long, text string")
    got = {r.doc_id: r for r in near_copies.near_copies(rows, width=2).collect()}
    sets = {}
    for i, t in texts.items():
        own = _lower(t).encode().split()
        sets[i] = set(zip(own, own[1:])) or ({tuple(own)} if own else set())
    component = {i: i for i in texts}
    for _ in texts:
        new = {i: min(component[j] for j in texts if _linked(sets, i, j)) for i in texts}
        if new == component:
            break
        component = new
    assert {i: (got[i].n_shingles, got[i].component_id, got[i].kept) for i in texts} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in texts}
    assert got[None].component_id is None and got[None].kept
    assert near_copies.near_copies(nothing).count() == 0


def test_near_copies_around_a_hub_in_a_large_bucket(spark):
    """Several hundred documents that are similar to one of them only, which is no pivot."""
    rng = np.random.default_rng(6)
    hub, own = 250, np.arange(100)
    sets = {i: [*rng.choice(own, 89, replace=False).tolist(), *range(1000 * i, 1000 * i + 11)] for i in range(1, 401)}
    sets[hub] = own.tolist()
    members = spark.createDataFrame([(7, i) for i in sets], "bucket long, doc long")
    elements = spark.createDataFrame(list(sets.items()), "doc long, elements array<long>")
    assert hub not in {r.b for r in near_copies._against_pivots(members, elements, 0.8).collect()}
    got = dict(near_copies._groups(members, elements, 0.8).collect())
    assert got == dict.fromkeys(sets, 1)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 3)], "a long, b long")
    got = dict(components(links).collect())
    assert got == {i: 10 for i in range(10, 61)} | {5: 3, 3: 3}


def test_word_hashes_end_with_texts():
    data = np.frombuffer(b"ab cdab", np.uint8)
    own, starts, before = words.word_hashes(data, np.array([0, 2, 2, 5, 7]))
    assert starts.tolist() == [0, 3, 5] and before.tolist() == [0, 1, 1, 2, 3]
    assert own[0] == own[2] != own[1]


def test_mixing_meets_targets(spark, docs, nothing):
    rng = np.random.default_rng(1)
    rows = [(i, "w " * int(rng.integers(0, 40)), ["a", "b", "c", "d", None][min(i % 9, 4)]) for i in range(2000)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = got.persist()
    size = {i: t.count("w") for i, t, _ in rows}
    assert {r.doc_id: r.size for r in got.collect()} == size
    sources = spark.createDataFrame([(i, s) for i, _, s in rows], "doc_id long, source string")
    sums = got.join(sources, "doc_id").groupBy("source", "target").agg(F.sum("taken").alias("taken"), F.max("size").alias("largest")).collect()
    assert all(abs(r.taken - r.target) <= r.largest / 2 + 1e-6 for r in sums)
    assert got.where("taken > 3 * size OR size > 0 AND taken % size != 0").isEmpty()
    assert mixing.mix(docs).count() == len(TEXTS) + 2 and mixing.mix(nothing).count() == 0
    assert mixing.mixed(docs).columns == docs.columns


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 30 and got["b"] == pytest.approx(1980 * 2 / 3) and got["c"] == pytest.approx(1980 / 3)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Pieces.load()


def _paths(vocabulary, text):
    if not text:
        return [(0.0, ())]
    found = []
    for size in range(1, min(len(text), vocabulary.longest) + 1):
        piece = vocabulary.ids.get(text[:size])
        if piece is not None or size == 1:
            score = vocabulary.scores[piece] if piece is not None else vocabulary.unknown_score
            code = piece if piece is not None else -ord(text[0]) - 1
            found += [(score + s, (code, *rest)) for s, rest in _paths(vocabulary, text[size:])]
    return found


@pytest.mark.parametrize("text", ["hello wor", "a  b\n", "ña▁x 你", "aaaa aaa", "x"])
def test_best_segmentations_match_enumeration(vocabulary, text):
    data = np.frombuffer(text.encode(), np.uint8)
    (ids, score, others), = pieces.Encoder(vocabulary, 4)(data, np.array([0, len(data)]))
    every = _paths(vocabulary, "▁" + text.replace("▁", "\udfff").replace(" ", "▁"))
    best = sorted((s for s, _ in every), reverse=True)[:4]
    assert np.allclose([score, *(s for s, _ in others)], best)
    scores = {tuple(vocabulary.spell(list(path))): s for s, path in every}
    seen = set()
    for own, edits in [(score, []), *others]:
        path = list(ids)
        for at, removed, new in sorted(edits, reverse=True):
            path[at:at + removed] = new
        assert scores[tuple(path)] == pytest.approx(own)
        seen.add(tuple(path))
    assert len(seen) == len(others) + 1


def test_pieces_round_trip(docs, nothing, vocabulary):
    encoded = pieces.encode(docs, vocabulary).persist()
    assert encoded.where("NOT exact").isEmpty()
    back = {r.doc_id: r.text for r in pieces.decode(encoded, vocabulary).collect()}
    assert back == {i: t or "" for i, t in TEXTS.items()} | {None: "no id"}
    assert pieces.encode(nothing, vocabulary).count() == 0


def test_licence_places(docs, nothing):
    got = {r.doc_id: r for r in licences.licences(docs).collect()}
    r = got[8]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (5, 2, 1, 3, "mit")
    assert got[3].n_words == 0 and got[3].labels == "" and got[3].first_word is None
    for i, t in TEXTS.items():
        assert got[i].n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t)))
    assert licences.licences(nothing).count() == 0


def test_licence_notice_without_a_word_that_is_no_key(spark):
    text = "Permission is hereby granted, free of charge, to any person acquiring a copy of this software"
    rows = spark.createDataFrame([(1, text), (2, text), (3, "other")], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licences.licences(rows).collect()} == {1: "mit", 2: "mit", 3: ""}


def test_fingerprints_match_plain_sets(docs, nothing):
    band = (0.1, 0.4)
    sets = {(r.doc_id, r.text): frozenset(r.t) for r in docs.select(
        "doc_id", "text", fingerprints.terms(F.coalesce("text", F.lit(""))).alias("t")).collect()}
    n = docs.count()
    counts = Counter(t for r in docs.select(fingerprints.terms(F.coalesce("text", F.lit(""))).alias("t")).collect() for t in r.t)
    places = {t % fingerprints.LEXICON_BITS for t, c in counts.items() if band[0] * n <= c <= band[1] * n}
    made = fingerprints.fingerprints(docs, band).withColumnRenamed("fingerprint", "f").distinct()
    pairs = made.alias("x").join(made.alias("y"), F.lit(True)).select(
        F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"), fingerprints.likeness(F.col("x.f"), F.col("y.f")).alias("near"))
    used = {i: frozenset(t for t in own if t % fingerprints.LEXICON_BITS in places) or own for (i, _), own in sets.items()}

    def near(one, other):
        result = 0.0
        for size in fingerprints.SIZES:
            parts = [[frozenset(t for t in own if t >> (62 - size) == c >> (62 - size)) for own in (one, other)]
                     for c in fingerprints._CORNERS]
            held = [p for p in parts if p[0] or p[1]]
            if held and (size == fingerprints.SIZES[0] or 2 * len(held) >= fingerprints.SUBSETS):
                result = sum(p == q for p, q in held) / len(held)
        return 1.0 if one == other else result

    got = {(r.a, r.b): r.near for r in pairs.collect()}
    assert len(got) == len(used) ** 2
    assert got == {(a, b): pytest.approx(near(used[a], used[b])) for a in used for b in used}
    assert fingerprints.fingerprints(nothing).count() == 0


def _labelled(spark):
    """Invented prose; toxic texts hold one of a few made-up stems, bad ones are tables."""
    rows, labels = [], []
    for i in range(400):
        text, toxic, good = _words(60, i, 3000).split(), i % 5 == 0, i % 4 != 0
        if toxic:
            text[7] = ["grumbo", "grumbar", "idiot"][i // 5 % 3]
            text[20] = ["zorkel", "zorkum", "moron"][i // 5 % 3]
        rows.append((i, (" " if good else " | ").join(text), "en"))
        labels.append((i, int(good), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string"), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int")


def test_toxicity_and_quality_on_held_out_documents(spark, docs, nothing):
    rows, labels = _labelled(spark)
    learn = F.col("doc_id") % 3 != 1
    for found, label in ((toxicity.toxicity(rows, labels, learn), "toxic"), (quality.quality(rows, labels, learn), "quality")):
        held = found.join(labels, "doc_id").where("doc_id % 3 = 1").select("predicted", label).collect()
        assert np.mean([r[0] == r[1] for r in held]) > 0.95
    none = labels.limit(0)
    for operator in (toxicity.toxicity, quality.quality):
        odd = operator(docs, none).collect()
        assert len(odd) == len(TEXTS) + 2 and all(0 <= r.score <= 1 for r in odd)
        assert operator(nothing, none).count() == 0


def test_insults_are_learned_beside_versions_of_a_long_text(spark):
    """A long toxic text in many versions has more word forms of its own than all other toxic texts together."""
    long = " ".join(f"{i:x}zq{i * 7919:x}" for i in range(1500))
    texts = [(f"{long} v{i}", 1) for i in range(40)] + [(f"{_words(20, i)} grv", 1) for i in range(20)]
    texts += [(_words(20, i), 0) for i in range(100, 300)]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, toxic int")
    forms, _ = toxicity.learned_forms(rows, rows.select("doc_id", "toxic"))
    assert toxicity._hash("grv") in dict(forms)


def test_languages(spark, docs, nothing):
    stock = {"en": "the and of ing tion house water with", "de": "der und schaft ung haus wasser mit zwei"}
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(rng.choice(stock[lang].split(), 80)), lang) for i, lang in enumerate(itertools.islice(itertools.cycle(stock), 60))]
    half = [" ".join(rng.choice(stock[lang].split(), 60)) for lang in stock]
    models = languages.language_models(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    test = spark.createDataFrame([(1, " ".join(half)), (2, half[1]), (3, "123 !"), (4, None), (5, "HAUS")], "doc_id long, text string")
    got = {r.doc_id: r for r in languages.languages_of(test, models).collect()}
    assert set(got[1].languages) == {"en", "de"} and abs(got[1].score - 0.5) < 0.1
    assert got[2].languages == ["de"] and got[3].lang_pred == got[4].lang_pred == "und" and got[5].lang_pred == "de"
    assert languages.languages_of(docs, languages.language_models(nothing)).where("lang_pred != 'und'").isEmpty()


def test_a_text_in_more_than_three_languages():
    scores = np.full((400, 5), -20.0)
    scores[np.arange(400), np.arange(400) // 100] = -5
    shares = languages.mixtures(scores, np.array([0]))
    assert np.allclose(shares, [[0.25, 0.25, 0.25, 0.25, 0]], atol=0.01)


def test_revisits(spark):
    day = datetime.datetime(2024, 1, 1)
    rows = [(1, "http://www.A.org:80/x?b=2&utm_source=z&a=1#top", 0, 200, {"etag": '"1"', "content-type": "text/html", "date": "d0"}),
            (2, "https://a.org/x?a=1&b=2", 40, 304, {"etag": 'W/"1"', "content-type": "", "date": "d1"}),
            (3, "https://a.org/x?a=1&b=2", 41, 304, {"etag": '"2"'}), (4, "https://a.org/y", 5, 304, {}), (5, None, 5, 200, {}),
            (6, "https://a.org/y", 6, 404, None), (7, "https://a.org/x?a=1&b=2", 42, 200, {"etag": '"2"'}),
            (8, "https://a.org/x?a=1&b=2", 42, 304, {"etag": '"2"'}), (9, "https://a.org/x?a=1&b=2", 43, 304, {"date": "d9"}),
            (10, "https://a.org/x?a=1&b=2&ref=main", 44, 304, {"etag": '"2"'})]
    records = spark.createDataFrame(
        [(i, url, day + datetime.timedelta(hours=h), status, headers) for i, url, h, status, headers in rows],
        "record_id long, url string, captured_at timestamp, status int, headers map<string,string>")
    got = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r.outcome, r.content_id) for i, r in got.items()} == {
        1: ("full", 1), 2: ("resolved", 1), 3: ("changed", None), 4: ("orphan", None), 5: ("other", None), 6: ("other", None),
        7: ("full", 7), 8: ("resolved", 7), 9: ("unchecked", 7), 10: ("orphan", None)}
    assert got[9].headers == {"etag": '"2"', "date": "d9"}
    assert got[2].headers == {"etag": 'W/"1"', "content-type": "text/html", "date": "d1"}
    assert revisits.resolve_revisits(records.limit(0)).count() == 0


def test_long_runs_of_one_character_are_encoded_in_linear_time():
    made = pieces.Pieces(["x", "xx", "xxx", "\u2581"], np.array([-1.0, -2.0, -3.0, -1.0]), np.ones(4, bool))
    found = pieces.n_best(made, ["x" * 20_000], 4)
    assert [score for score, _ in found] == [-20_000.0] * 4


def test_all_word_forms_with_enough_evidence_are_chosen():
    toxic = [np.arange(5 * i, 5 * i + 5) for i in range(1000)] + [np.arange(3)]
    chosen = toxicity.choose_forms(toxic, np.zeros(1001), base=0.05, least=12.0)
    assert sorted(chosen) == list(range(1000))


def test_a_language_with_many_documents_is_learned_from_a_share_of_them(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("ab").alias("text"), F.lit("xx").alias("lang"))
    few = spark.createDataFrame([(-1, "cd", "yy"), (None, "cd", "yy"), (-2, None, "yy")], "doc_id long, text string, lang string")
    names, table = languages.language_models(rows.union(few), max_learned=500)
    assert names == ["xx", "yy"]
    # smoothing adds 0.1 to each count, so the rarest and the commonest sequence tell how many documents were read
    read = 0.1 * np.exp(table.max(axis=0).astype(float) - table.min(axis=0)) - 0.1
    assert 400 < read[0] < 600 and round(read[1]) == 1
