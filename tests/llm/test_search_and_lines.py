"""Ranked search, hard negatives and repeated lines against brute force on small rows.

All texts and vectors here are made up for the tests.
"""

import math
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from gaussfit.llm import hard_negatives, ranked_search, repeated_lines

SCHEMA = "doc_id long, text string, n long, n_lines string, rank int"


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _documents(seed=4, size=150):
    rng = np.random.default_rng(seed)
    stock = [f"w{i}" for i in range(300)] + ["Straße", "é", "É", "你好", "a1"]
    chance = 1 / np.arange(1, len(stock) + 1)
    texts = [" ".join(rng.choice(stock, rng.integers(1, 120), p=chance / chance.sum())) for _ in range(size)]
    texts += [texts[3]] * 20 + [texts[5].upper()] * 3 + [None, "", "  \n", "...", " ".join(stock * 300)]
    return list(enumerate(texts, 10))


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", 0) for i, t in texts], SCHEMA)


def _expected_ranks(texts, items, k):
    terms = {i: Counter(_lower(x) for x in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")) for i, t in texts}
    sizes = {i: sum(c.values()) for i, c in terms.items() if c}
    df = Counter(t for c in terms.values() for t in c)
    n_docs, n_terms = len(sizes), sum(sizes.values())
    found = set()
    for item, text in items:
        own = {_lower(x) for x in re.findall(r"[^\W_]+", text or "")}
        scores = []
        for i, n in sizes.items():
            m = 10 + 90 * n * n_docs // n_terms
            total = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c // (1000 * c + 8 * m))
                        for t in own if (c := terms[i][t]))
            scores += [(-total, i)] if total and i is not None else []
        found |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("tree_size", [60, 1_000_000])
def test_ranked_search_matches_scores_of_all_documents(spark, monkeypatch, tree_size):
    monkeypatch.setattr(ranked_search, "TREE_SIZE", tree_size)
    texts = _documents()
    items = [(1, "W1 w2 w50 w51 w200 straße"), (2, "é é w7"), (3, "None has this"), (4, None), (5, "..."), (6, texts[3][1]), (None, "w9 a1")]
    docs = _frame(spark, texts).repartition(3)
    got = ranked_search.ranked_search(docs, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert {tuple(r) for r in got.collect()} == _expected_ranks(texts, items, 7)


def test_ranked_search_of_nothing_and_in_several_turns(spark, monkeypatch):
    texts, items = _documents(), [(1, "w1 w3"), (2, "w80"), (2, "w90"), (3, "w4")]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert ranked_search.ranked_search(_frame(spark, []), table).count() == 0
    assert ranked_search.ranked_search(_frame(spark, texts), table.limit(0)).count() == 0
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 5)
    texts.append((None, "w1"))
    got = ranked_search.ranked_search(_frame(spark, texts), table)
    assert {tuple(r) for r in got.collect()} == _expected_ranks(texts, [(1, "w1 w3"), (2, "w80 w90"), (3, "w4")], 10)


def _vectors(seed=2, size=400, width=20):
    rng = np.random.default_rng(seed)
    rows = [(i, rng.normal(0, 0.2, width).tolist(), int(rng.integers(0, 4))) for i in range(size)]
    same = rows[7][1]
    rows += [(i, same, i % 4) for i in range(size, size + 60)]
    odd = [(900, None, 1), (901, same, None), (902, [None, *same[1:]], 1), (903, [math.nan, *same[1:]], 1),
           (904, [math.inf, *same[1:]], 1), (910, same[:5], 2), (920, [], 3)]
    return rows + odd


def _expected_negatives(rows, every, n_positives, n_negatives):
    usable = {i: (label, np.floor(256 * np.array(v + [0.0] * (20 - len(v))))) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (label, v) in usable.items():
        if a % every:
            continue
        ranked = sorted((-int(v @ w), i, other) for i, (other, w) in usable.items() if i != a)
        for p, positive, _ in [x for x in ranked if x[2] == label][:n_positives]:
            near = [(-s, i) for s, i, other in ranked if other != label and 30 * -p <= 100 * -s <= 90 * -p]
            found |= {(a, positive, r, i, -p, s) for r, (s, i) in enumerate(near[:n_negatives], 1)}
    return found


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    rows = _vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("x"))
    expected = _expected_negatives(rows, 10, 5, 10)
    assert len(expected) > 500
    got = hard_negatives.hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 15)
    monkeypatch.setattr(hard_negatives, "_PAIRS", 200)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert hard_negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_segment_bounds_hold_at_every_level():
    rng = np.random.default_rng(8)
    a, b = np.floor(rng.normal(0, 80, (50, 64))), np.floor(rng.normal(5, 90, (70, 64)))
    scores, width = a @ b.T, math.inf
    for one, other in ((hard_negatives.Summary.of(a).coarser(), hard_negatives.Summary.of(b).coarser()),
                       (hard_negatives.Summary.of(a), hard_negatives.Summary.of(b))):
        low, high = one.bounds(other)
        assert (low <= scores).all() and (scores <= high).all()
        assert (high - low).mean() < width
        width = (high - low).mean()


def _without_repeats(texts, least=2):
    cut = {i: (t or "").split("\n") for i, t in texts}
    key = lambda line: _lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, lines in cut.items():
        for line in lines:
            holders.setdefault(key(line), set()).add(i)
    gone = {k: min(ids) for k, ids in holders.items() if len(k) >= 10 and len(ids) >= least}
    return {i: (len(lines), "\n".join(x for x in lines if gone.get(key(x), i) == i)) for i, lines in cut.items()}


@pytest.mark.parametrize("least", [2, 3])
def test_repeated_lines(spark, least):
    banner, menu = "All rights are reserved", "home | about | help"
    texts = [(5, f"first\n{banner}\nfirst line of five\n{banner}"), (3, f"  {banner.upper()}\t\n\n{menu}\r\nshort\nend\n"), (4, None), (6, ""),
             (7, f"{menu}\n{menu}\nshort"), (8, "\n" * 5), (9, banner), (10, "ÀÉÎ are other letters"), (11, "àéî are other letters"),
             (12, "\n".join(f"line number {i % 700}" for i in range(9000))), (13, "\n".join(f"line number {i}" for i in range(900))),
             (14, "exactly 10"), (15, "exactly 10"), (16, "only nine"), (17, "only nine")]
    want = _without_repeats(texts, least)
    docs = _frame(spark, texts)
    got = repeated_lines.without_repeated_lines(docs, min_documents=least)
    assert got.columns == ["doc_id", "text", "n", "rank", "n_lines", "n_dropped"]
    assert {r.doc_id: (r.n_lines, r.text) for r in got.collect()} == want
    assert repeated_lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_repeated_ids_and_of_rows_without_one(spark):
    rows = [(1, "the same line\nown part"), (2, "the same line"), (2, "the same line"), (2, "new text here\nthe same line"), (None, "the same line")]
    got = repeated_lines.without_repeated_lines(_frame(spark, rows))
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [
        (0, "the same line"), (1, "the same line\nown part"), (2, ""), (2, ""), (2, "new text here")]


@pytest.mark.parametrize("query, sql, key", [
    (repeated_lines.documents_repeated_lines, repeated_lines.DOCUMENTS_REPEATED_LINES_SQL, "doc_id"),
    (ranked_search.benchmark_documents, ranked_search.BENCHMARK_DOCUMENTS_SQL, "item_id, rank"),
])
def test_queries_match_their_sql(spark, data_dir, query, sql, key):
    folder = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want = con.execute(f"SELECT * FROM ({sql}) ORDER BY {key}").fetchall()
    got = query(spark, folder)
    assert [tuple(r) for r in got.orderBy(*key.split(", ")).collect()] == want
