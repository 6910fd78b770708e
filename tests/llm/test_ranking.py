"""Ranked search against scoring every document. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re

import numpy as np

from leadline.llm import ranking

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_scoring_everything(docs, queries, k):
    texts = {i: words(t) for i, t in docs.items() if words(t)}
    n_docs, n_words = len(texts), sum(map(len, texts.values()))
    out = []
    for query, text in queries.items():
        scores = dict.fromkeys(texts, 0)
        for word in set(words(text)):
            df = sum(word in t for t in texts.values())
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for i, t in texts.items():
                tf, m = t.count(word), 100 - 50 + 50 * len(t) * n_docs // n_words
                scores[i] += weight * (10 ** 9 * tf // (1000 * tf + 20 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


def test_every_rank_and_score(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = ["the", "The", "of", "Éa", "éa", "漢字", "b2", "x", *[f"w{i}" for i in range(60)]]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n):
        return "".join(rng.choices(vocabulary, weights)[0] + rng.choice([" ", "-", "\n", "_", "\x7f"]) for _ in range(n))

    docs = {i: text(rng.randint(0, 40)) for i in range(700)}
    docs |= {i: docs[5] for i in range(700, 800)} | {800: None, 801: "", 802: " .. ", 803: text(60_000), 804: "İK ß²"}
    queries = {1: text(12), 2: text(3), 3: "nothing shared", 4: None, 5: docs[5], 6: "İK ß² w1", 7: "the the the"}
    table = spark.createDataFrame([(i, t, 1, 2) for i, t in docs.items()], "doc_id long, text string, rank int, n int").repartition(3)
    asked = spark.createDataFrame([*queries.items(), (1, queries[1]), (None, "the")], "item_id long, text string")
    for k in (7, 50, 2000):
        got = ranking.rank_documents(table, asked, k)
        assert sorted(map(tuple, got.collect())) == by_scoring_everything(docs, queries, k)
    monkeypatch.setattr(ranking, "MOST_WORDS", 100)
    assert sorted(map(tuple, ranking.rank_documents(table, asked, 7).collect())) == by_scoring_everything(docs, queries, 7)


def test_lists_are_read_until_ties_are_settled():
    rng = np.random.default_rng(1)
    for size in (60, 5_000):
        for _ in range(20):
            lists, total = [], np.zeros(size, np.int64)
            for _ in range(6):
                docs = rng.permutation(size)[:rng.integers(1, size)]
                adds = -np.sort(-rng.integers(1, rng.choice([3, 1000]), len(docs)))
                total[docs] += adds
                lists.append((docs, adds))
            found, scores = ranking.best_documents(lists, size, 50, 0)
            bar = np.sort(total)[-50]
            assert sorted(found) == np.flatnonzero(total >= max(bar, 1)).tolist() and (scores == total[found]).all()


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    for d, q in ((docs, queries), (some[0], queries), (docs, some[1])):
        assert ranking.rank_documents(d, q).isEmpty()
