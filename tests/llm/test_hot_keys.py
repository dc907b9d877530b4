"""Repeated passages against plain Python, frequent keys, clashing column names and the number of sequences.

The texts are made up for the tests.
"""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowsieve.llm import lines, near, packing, sentences, tables

#: Names that the operators use themselves.
CLASHES = ["id", "n", "run", "start", "digest", "units", "kept", "gone_id", "gone_hash", "rank", "bucket", "count", "earlier", "first",
           "pieces", "a.b"]


def texts(end, glue):
    """Documents of units that often recur, one run of them in every third document."""
    rng = random.Random(8)
    unit = lambda: f"unit {rng.randrange(60)} has some words{end}"
    rows = []
    for k in range(240):
        units = [unit() for _ in range(rng.randrange(12))]
        if k % 3 == 0:
            at = rng.randrange(len(units) + 1)
            units[at:at] = [f"the {n} unit that all of them share{end}" for n in ("first", "second", "third", "fourth")]
        rows.append((k, glue.join(units)))
    return rows + [(500, None), (501, ""), rows[3]]


def without_repeats(rows, split, width):
    """What is left of each text, by a plain scan in the order of ids."""
    seen, out = set(), {}
    for doc, text in sorted(set(rows), key=lambda row: row[0]):
        units, gone, own = split(text or ""), set(), set()
        for k in range(len(units) - width + 1):
            run = tuple(u.strip().lower() for u in units[k:k + width])
            if run in seen and any(run):
                gone |= set(range(k, k + width))
            seen.add(run)
        out[doc] = None if text is None else [u for k, u in enumerate(units) if k not in gone]
    return out


@pytest.mark.parametrize("share", [2_000, 20, 1])
def test_repeated_lines_match_a_plain_scan(spark, monkeypatch, share):
    monkeypatch.setattr(tables, "FREQUENT_SHARE", share)  # all, a few and no runs are frequent
    rows = texts("", "\n")
    expected = without_repeats(rows, lambda text: text.split("\n"), 3)
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.text for r in got} == {k: v if v is None else "\n".join(v) for k, v in expected.items()}


def test_repeated_sentences_match_a_plain_scan(spark):
    rows = [(k, t) for k, t in texts(".", " ") if t is None or t.count(".") != 1]
    split = lambda text: [part + ". " for part in text.removesuffix(".").split(". ")] if text else [""]
    expected = without_repeats(rows, split, 2)
    got = sentences.drop_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text if r.text is None else r.text.strip() for r in got} == {
        k: v if v is None else "".join(v).strip() for k, v in expected.items()}


def test_columns_of_any_name_are_kept(spark):
    docs = spark.createDataFrame([(k, f"one{k}\ntwo{k}\nthree{k}") for k in range(5)] + [(9, "one1\ntwo1\nthree1")], "doc_id long, text string")
    docs = docs.select("*", *[F.lit(name).alias(name) for name in CLASHES])
    pieces = docs.withColumn("length", F.col("doc_id") + 1)
    for result, count in ((lines.drop_repeated_lines(docs), 6), (sentences.drop_repeated_sentences(docs), 6),
                          (near.drop_near_duplicates(docs), 5), (packing.pack(pieces), 6)):
        rows = result.collect()
        assert len(rows) == count and all(row[name] == name for row in rows for name in CLASHES)


def test_three_capacities_need_no_more_sequences_than_tokens_alone():
    rng = np.random.default_rng(5)
    lengths = np.minimum(2048, rng.lognormal(5.5, 1, 20_000).astype(int) + 1)
    room = Counter()  # plain best fit, longest first: how many sequences have so many tokens left
    used = 0
    for length in sorted(lengths.tolist(), reverse=True):
        left = min((r for r in room if r >= length), default=None)
        if left is None:
            used, left = used + 1, 2048
        else:
            room[left] -= 1
            room += Counter()
        room[left - length] += 1
    plan = packing.best_fit(*np.unique(lengths, return_counts=True), 2048, 2048, 2048 ** 2)
    assert plan[:, 3].max() < plan[:, 2:4].sum(1).max() <= used * 1.002
