"""Ranked search against scoring every document. All texts here are made up for the tests."""

import math
import random
import re
from collections import Counter

from stockroom.llm import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def scored(docs, query, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    documents = sum(1 for _, c in held if c)
    total = sum(sum(c.values()) for _, c in held)
    out = []
    for i, c in held:
        score = 0
        for t, times in Counter(terms(query)).items():
            if c[t]:
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * sum(1 for _, o in held if o[t]) + 1)))
                length = 25 + 75 * sum(c.values()) * documents // total
                score += times * weight * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length))
        if score > 0:
            out.append((-score, i))
    return [(i, -s) for s, i in sorted(out)[:k]]


def test_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    pick = random.Random(2)
    words = ["Ab", "ab", "é9", "É", "cat-dog", "x_y", "the", "rare", "fox", "zoo"]
    docs = [(i, " ".join(pick.choices(words, weights=range(1, 11), k=pick.randint(0, 12)))) for i in range(120)]
    docs += [(120, None), (121, "--"), (122, docs[5][1]), (123, docs[5][1]), (124, "fox " * 5000)]
    queries = [(1, "the fox"), (2, "rare é9 rare É"), (3, None), (4, "nowhere"), (5, "cat x ab AB"), (5, "cat x ab AB")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    for size in (10_000, 10):
        found = {}
        for r in ranked_search.search(table, asked, k=7, query_bytes=size).collect():
            found.setdefault(r["query"], []).append((r["rank"], r.id, r.score))
        for i, text in queries[:5]:
            want = [(n + 1, *pair) for n, pair in enumerate(scored(docs, text, 7))]
            assert sorted(found.get(i, [])) == sorted(want * (2 if i == 5 else 1))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.search(none, one).count() == 0
    assert ranked_search.search(one.withColumnRenamed("item_id", "doc_id"), one.limit(0)).count() == 0
