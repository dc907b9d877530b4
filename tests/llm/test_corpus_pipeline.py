"""Each stage of the corpus pipeline on a small corpus, whose texts and insults are made up for the test."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

INSULTS = ["grobnik", "grobnikel", "grobnikas", "grobnikum"]
NOTICE = "All rights of this notice are kept.\nCopy it whole or not at all.\nAsk the keeper of the notice first."
ITEM = "Which of the seven rivers of the northern plain reaches the sea first and why does it turn east"


def prose(seed, words=60):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(900)}" for _ in range(words))


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng, folder = random.Random(6), str(tmp_path_factory.mktemp("corpus"))
    texts = {k: prose(k) for k in range(300)}
    toxic = {k for k in texts if k % 4 == 0}
    for k in toxic:
        texts[k] += f" {rng.choice(INSULTS)} " + prose(-k - 1, 20)
    texts |= {1001: f"{prose(1001)}\n{NOTICE}\nend", 1002: f"{prose(1002)}\n{NOTICE}\nend", 1003: prose(77_000, 100),
              1004: prose(77_000, 100) + " more", 1005: f"{prose(1005)} {ITEM.upper()}!", 1006: None, 1007: "", 1008: "long " * 250_000}
    rows = [(k, t, "made up", None if t is None else len(t)) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long").write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(k, int(k in toxic)) for k in texts], "doc_id long, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def changed(spark, docs, data_dir, stage):
    """What a stage drops, and the new texts of what it alters."""
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, data_dir)
    assert kept.columns == docs.columns
    before, after = ({r.doc_id: r for r in table.collect()} for table in (docs, kept))
    assert all(after[k].n_chars == len(after[k].text) for k in after if after[k].text is not None)
    return before.keys() - after.keys(), {k: after[k].text for k in after if after[k].text != before[k].text}


def test_toxic_documents_go(spark, docs, data_dir):
    gone, altered = changed(spark, docs, data_dir, "toxicity")
    expected = {k for k in range(0, 300, 4)}
    assert gone <= expected and len(gone) > 0.9 * len(expected) and not altered


def test_repeated_lines_go(spark, docs, data_dir):
    gone, altered = changed(spark, docs, data_dir, "line dedup")
    assert not gone and altered == {1002: prose(1002)}  # the last line is part of a repeated window, too


def test_one_of_each_group_of_copies_stays(spark, docs, data_dir):
    assert changed(spark, docs, data_dir, "n-gram Jaccard join") == ({1004, 1007}, {})  # null and empty texts are alike


def test_documents_with_benchmark_passages_go(spark, docs, data_dir):
    assert changed(spark, docs, data_dir, "benchmark decontamination") == ({1005}, {})


def test_what_is_left_is_packed(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert {1001, 1002, 1003, 1006, 1008} <= kept and not kept & {1004, 1005, 1007}
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("tokens"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sequences.filter("tokens > 2048 or tokens <> end").count() == 0
    assert packed.filter(F.length("ids") != 4 * F.col("length")).count() == 0
