"""Lexical search, hard negatives and URL filters against brute force, on small rows with odd ones among them."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridspark.llm import hard_negatives, lexical_search, url_filter

WORDS = [f"w{i}" for i in range(40)] + ["the"] * 20 + ["café", "ÉTÉ"]


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    return [None, "", "...", "the the THE", *(", ".join(rng.choice(WORDS, rng.integers(1, 60))) for _ in range(150)), "w1-w2 " * 5000]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def test_ranking_equals_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(lexical_search, "PART_CHARS", 30)  # several automata
    monkeypatch.setattr(lexical_search, "CELLS", 64)
    items = [(1, "The W1, the café"), (2, "w2 w3 w3 w39"), (3, None), (4, "unheard of"), (5, "the"), (5, "the"), (6, "w1 w2 ÉTÉ w7 w8 w9 w10")]
    held = [Counter(terms(t)) for t in texts]
    n = [sum(c.values()) for c in held]
    documents, length, frequency = sum(x > 0 for x in n), sum(n), Counter(t for c in held for t in c)
    want = []
    for item, text in sorted({(i, t or "") for i, t in items}):
        scores = []
        for doc, c in enumerate(held):
            m = 75 + 25 * n[doc] * documents // length
            weight = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c), doc))
        want += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:20], 1) if score < 0]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int, score int")
    items = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, lexical_search.rank_documents(docs, items).collect())) == want
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def test_repeated_documents_and_those_without_an_id_are_ranked(spark):
    docs = spark.createDataFrame([(7, "rare word"), (7, "rare word"), (None, "rare word"), (3, "other")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "rare")], "item_id long, text string")
    found = lexical_search.rank_documents(docs, items).orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in found] == [(1, 7), (2, 7), (3, None)]


def negatives_by_hand(ids, x, labels, is_anchor):
    x, want = np.floor(256 * x).astype(np.int64), []
    for a in np.flatnonzero(is_anchor):
        score = x @ x[a]
        order = [j for j in np.lexsort((ids, -score)) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:5]:
            near = [j for j in order if labels[j] != labels[a] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]][:5]
            want += [(ids[a], ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(near, 1)]
    return sorted(tuple(map(int, w)) for w in want)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    for name, value in {"LEAF_VECTORS": 20, "FANOUT": 4, "BLOCK_VECTORS": 30, "BLOCK_ASKING": 7}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(12, 6))
    x = np.concatenate([centres[rng.integers(12, size=590)] + rng.normal(size=(590, 6)) * 0.3, np.repeat(centres[:1], 9, 0), np.zeros((1, 6))])
    labels, ids = rng.integers(4, size=600), rng.permutation(600)
    odd = [(900, None, 1), (905, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (910, [float("nan")] * 6, 1), (915, [1.0] * 6, None), (920, [9.0], 1), (925, [], 1)]
    rows = [*zip(ids.tolist(), x.tolist(), labels.tolist(), strict=True), *odd]
    rows = spark.createDataFrame([(*r, 1, 2) for r in [*rows, rows[0]]], "vec_id long, embedding array<double>, label int, leaf int, score int")
    got = hard_negatives.mine_hard_negatives(rows, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == negatives_by_hand(ids, x, labels, ids % 5 == 0)
    assert hard_negatives.mine_hard_negatives(rows.limit(0), F.lit(True)).count() == 0


def test_tree_leaves_subtrees_out_that_no_window_reaches():
    rng = np.random.default_rng(7)
    x = np.concatenate([c + rng.normal(size=(3000, 8)) for c in 60 * np.eye(8)])
    tree = hard_negatives.Tree(x[::8], (x * x).sum(1).max(), len(x))
    leaf = tree.place(x, widen=True)
    score = x @ x[0]
    low, high = np.full(1, np.partition(score, -50)[-50]), np.full(1, score.max())
    reached = set(tree.reached(x[:1], low, high)[1].tolist())
    assert set(leaf[score >= low].tolist()) <= reached and len(reached) < tree.leaves / 2


def test_longest_rule_decides(spark):
    urls = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "x://b.example.com/de/#a": ("b.example.com", "/de/", "example.com/de/", "block"), "x://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://net?://x.net/": ("net", "", None, None), "http://badexample.com/de/": ("badexample.com", "/de/", None, None), "no url": ("", "", None, None),
        "http://h.org\n/fr/\n": ("h.org\n", "/fr/\n", None, None), "": ("", "", None, None), None: ("", "", None, None),
    }
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: (r.host, r.path, r.rule, r.ruled) for r in url_filter.apply_rules(rows).collect()} == urls


def test_trees_judge_unseen_urls_by_their_form(spark):
    # Invented sites: unwanted ones have long names with digits and hyphens.
    rng = np.random.default_rng(2)
    name = lambda bad: "-".join("".join(rng.choice(list("abcde0123" if bad else "abcdefghij"), 7)) for _ in range(1 + 2 * bad))
    rows = [(f"https://{name(i % 3 == 0)}.example.com/{i}", int(i % 3 == 0), i, "x") for i in range(600)]
    urls = spark.createDataFrame([*rows, (None, 1, 600, "x"), (rows[0][0], 1, 0, "x")], "url string, block int, row int, host string")
    found = url_filter.filter_urls(urls, urls.where("row < 300")).select("row.*", "blocked", "verdict").collect()
    assert len(found) == 602 and all(0 <= r.blocked <= 1 for r in found)
    assert np.mean([(r.verdict == "block") == (r.block == 1) for r in found if 300 <= r.row < 600]) > 0.95
    assert url_filter.filter_urls(urls, urls.where("block = 0")).where("verdict = 'block'").count() == 0
    assert url_filter.filter_urls(urls.limit(0), urls.limit(0)).count() == 0
