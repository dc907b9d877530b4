"""Jobs over the tables of a data folder: ``(spark, data_dir) -> DataFrame``.

They read ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
Digests stand in for long texts, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm import (alignment, decontamination, language, lines, near, packing, search, secrets, sentences, suffixes, topk,
                           toxicity, warc)
from flowsieve.llm.tables import written
from flowsieve.sources.tables import read_table

#: Texts that score at least this much are called toxic.
TOXIC = 0.7


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the three basic kinds, a digest of their
    places, and the places of all kinds as ``kind:start:end``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    basic = ("assign", "access", "hex")

    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return secrets.find_secrets(docs).select(
        "doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic],
        F.sha2(told(of(*basic)), 256).alias("base_sha256"), told(F.col("secrets")).alias("spans"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that repeat an earlier three-line window."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one."""
    return topk.top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(docs, tokenizer_file).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(pieces)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and report what they hold when read again."""
    folder, index = warc.write_archives(read_table(spark, data_dir, "pages"))
    return warc.read_archives(folder, index, with_payload=False).select(
        F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of each document lie in passages of benchmark items, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark"))
    hit = decontamination.hit_words(F.col("passages"))
    return found.select(
        "doc_id", F.col("passages.words").alias("n_words"), hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def documents_without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without sentences that repeat a passage of an earlier one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sentences.drop_repeated_sentences(docs)


def _held_out(doc_id: Column) -> Column:
    """A third of the documents, by id, whose labels no model sees."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def fitted_toxicity(spark: SparkSession, data_dir: str) -> toxicity.Model:
    """The toxicity model fitted on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    # The sample is drawn from ids and hashes, so that only its own texts are moved.
    hashed = docs.filter("text is not null").select(
        "doc_id", F.xxhash64("text").alias("order"), F.octet_length("text").alias("size"))
    drawn = toxicity.draw_sample(hashed.join(labels, "doc_id"), "toxic")
    sample = docs.join(F.broadcast(drawn.select("doc_id", "toxic")), "doc_id")
    return toxicity.fit_toxicity(written(sample, "toxicity-sample"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, fitted_toxicity(spark, data_dir))
    return scored.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur again."""
    cut = suffixes.drop_repeated_strings(read_table(spark, data_dir, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and how many partners it has."""
    similar = near.similar_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return similar.select(F.col("id").alias("doc_id"), F.col("group_id").alias("class_id"), "n_links", "is_first")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def aligned_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document, with a digest of the groups."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align_tokenizers(read_table(spark, data_dir, "documents"), *files, kept=lambda groups: F.when(
        groups == "", "").otherwise(F.sha2(groups, 256)))
    return aligned.withColumnRenamed("groups", "groups_sha256").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is to models that learn from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    pieces_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = language.score_language(read_table(spark, data_dir, "documents"), ~held_out, pieces_file)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
