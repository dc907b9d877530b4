"""Ranked search, compared with scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from flowsieve.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, queries, k):
    held = [(id_, Counter(terms(text))) for id_, text in docs]
    documents, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    frequency = Counter(term for _, c in held for term in c)
    for item, text in queries:
        found = []
        for id_, c in held:
            length = 10 + 90 * sum(c.values()) * documents // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * frequency[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length)) for t in set(terms(text)) if c[t])
            if score > 0:
                found.append((-score, id_))
        yield from ((item, rank, id_, -score) for rank, (score, id_) in enumerate(sorted(found)[:k], 1))


@pytest.fixture(scope="module")
def docs():
    """Frequent and rare words, many equal texts, a long one, nulls and a repeated row."""
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(30_000)]
    rows = [(k, " ".join(words[20 * k:20 * k + rng.randrange(1, 60)])) for k in range(1000)]
    rows += [(2000 + k, "W1 w2, w3") for k in range(300)] + [(3000, " ".join(words)), (3001, None), (3002, ""), (3003, "?!"), (7, rows[7][1])]
    return rows


def test_ranks_match_scoring_every_document(spark, docs, monkeypatch):
    monkeypatch.setattr(search, "SEGMENT_POSTINGS", 900)
    monkeypatch.setattr(search, "BLOCK", 16)
    queries = [(1, "w1 w2 w3 w1"), (2, "w40 W55 w1 unheard"), (3, "..."), (4, None), (5, "unheard"), (6, " ".join(f"w{k}" for k in range(1, 200)))]
    table = spark.createDataFrame([(id_, text, 1) for id_, text in docs] + [(None, "w1", 1)], "doc_id long, text string, score int").repartition(3)
    found = search.rank_documents(table, spark.createDataFrame([*queries, queries[0]], "item_id int, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, queries, 7))


def test_queries_in_several_passes(spark, docs, monkeypatch):
    monkeypatch.setattr(search, "PASS_BYTES", 20)
    queries = [(f"q{k}", f"w{k} w{k + 1} w{10 * k}") for k in range(12)]
    found = search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id string, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, queries, 10))


def test_empty_tables(spark, docs):
    some, none = spark.createDataFrame(docs[:3], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert search.rank_documents(some, none).count() == 0
    assert search.rank_documents(some.limit(0), spark.createDataFrame([(1, "w1")], none.schema)).count() == 0


def test_long_lists_are_skipped_without_losing_documents():
    rng = np.random.default_rng(5)
    ids = rng.permutation(20_000)
    lists = [(np.flatnonzero(rng.random(len(ids)) < share), high) for share, high in ((0.9, 50), (0.5, 200), (0.1, 3000), (0.001, 90_000))]
    lists = [(docs, rng.integers(1, high, len(docs))) for docs, high in lists]
    total = np.zeros(len(ids), np.int64)
    for docs, scores in lists:
        total[docs] += scores
    best = search.Best(10)
    search.search_segment(lists, ids, best)
    order = np.lexsort((ids, -total))[:10]
    assert best.ids.tolist() == ids[order].tolist() and best.scores.tolist() == total[order].tolist()
