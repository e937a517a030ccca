"""Ranked search against scoring every document, on small made-up texts with odd rows."""

import math
import random
import re
from collections import Counter

import pytest

from timberline.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def brute_force(docs, queries, count):
    bags = [(i, Counter(terms(text))) for i, text in docs]
    sizes = [sum(bag.values()) for _, bag in bags]
    n, length = sum(size > 0 for size in sizes), sum(sizes)
    held = Counter(term for _, bag in bags for term in bag)
    rows = []
    for item, text in queries:
        scores = []
        for (i, bag), size in zip(bags, sizes):
            relative = 25 + 75 * size * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1))) * (10 ** 9 * bag[term] // (1000 * bag[term] + 8 * relative))
                        for term in terms(text) if bag[term])
            scores += [(-score, i)] * (score > 0)
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:count], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcDEéß日7", k=rng.randint(1, 4))) for _ in range(150)]
    weights = [1 / (i + 1) for i in range(150)]
    texts = [rng.choice([" ", "-", "\n", "_"]).join(rng.choices(words, weights, k=rng.randint(1, 90))) for _ in range(300)]
    texts += texts[:15] + [None, "", " .,;", "a " * 20000, "É é E e", "x_y"]
    return [(i * 7 % 1013, text) for i, text in enumerate(texts)]


@pytest.mark.parametrize("block", [search.POSTINGS, 400])
def test_best_documents(spark, docs, monkeypatch, block):
    """Also with many small indexes in a task."""
    monkeypatch.setattr(search, "POSTINGS", block)
    queries = [(i, text) for i, (_, text) in enumerate(docs[::9])] + [(900, None), (901, ""), (902, "nowhere"), (903, "a a A b")]
    found = search.best_documents(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3),
                                  spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank int"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(docs, queries, 10)


def test_queries_in_several_passes(spark, docs, monkeypatch):
    monkeypatch.setattr(search, "QUERIES", 4)
    queries = [(i, text) for i, (_, text) in enumerate(docs[:10])]
    found = search.best_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(queries, "item_id long, text string"), 3)
    assert sorted(map(tuple, found.collect())) == brute_force(docs, queries, 3)


def test_empty_tables_and_null_ids(spark):
    docs, queries = [(None, "one two"), (None, "one two"), (1, "one two"), (2, "three")], [(None, "two"), (4, "one")]
    kinds = "doc_id long, text string", "item_id long, text string"
    found = search.best_documents(spark.createDataFrame(docs, kinds[0]), spark.createDataFrame(queries, kinds[1]))
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in found.collect() if r.doc_id) == [(0, 3, 1), (4, 3, 1)]
    assert found.count() == 6
    for some, asked in (([], queries), (docs, []), ([(1, None)], queries)):
        found = search.best_documents(spark.createDataFrame(some, kinds[0]), spark.createDataFrame(asked, kinds[1]))
        assert found.collect() == []
