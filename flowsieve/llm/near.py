"""Similarity join of documents: pairs whose sets of word n-grams have a high Jaccard index.

MinHash values, cut into bands, bring similar documents together: two documents meet in a
bucket when all values of some band agree.  Only band hashes are shuffled to find the
buckets; the full n-gram sets are then compared within them, so every link found is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.components import connected_components
from flowsieve.llm.tables import quoted, unused, written
from flowsieve.llm.words import mixed, shingle_hashes, split_words, text_slices

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995
#: A bucket is compared in blocks of about so many n-grams, two blocks to a task.
BLOCK_NGRAMS = 400_000
#: Buckets are dealt into lots of about so many n-grams, which a task handles one by one.
LOT_NGRAMS = 1_000_000
_COLUMNS = 2048


def banding(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = 3) -> tuple[int, int]:
    """(bands, rows a band) by which a pair at ``similarity`` meets with probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows)), rows


def _sketches(bands: int, rows: int, width: int):
    """Of each text: how many n-grams it has, a digest of them (its class), and a hash of each band."""
    seeds = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64))
    factors = seeds[::2] | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                grams, first = shingle_hashes(split_words(data, offsets), width)
                full = np.flatnonzero(np.diff(first))
                cuts = first[:-1][full]
                keys = np.zeros((len(offsets) - 1, bands), np.int64)
                part = batch.slice(row, len(offsets) - 1)
                digest = part.column("text_hash").to_numpy().copy()
                if len(full):
                    digest[full] = np.add.reduceat(mixed(grams + seeds[1]), cuts).view(np.int64)
                    for band in range(bands):
                        key = np.full(len(full), band, np.uint64)
                        for k in range(band * rows, band * rows + rows):
                            values = grams * factors[k]
                            values ^= values >> np.uint64(32)
                            key = mixed(key * factors[0] + np.minimum.reduceat(values * factors[k], cuts))
                        keys[full, band] = key.view(np.int64)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, bands, dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_hash"), pa.array(digest), pa.array(np.diff(first)), lists],
                    ["id", "text_hash", "class", "ngrams", "bands"])

    return sketch


def _ngram_sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                grams, first = shingle_hashes(split_words(data, offsets), width)
                packed = [np.unique(grams[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
                part = batch.slice(row, len(offsets) - 1)
                names = ["class", "copies", "met", "buckets"]
                yield pa.RecordBatch.from_arrays([*map(part.column, names), pa.array(packed, pa.binary())],
                                                 [*names, "grams"])
    return sets


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set on the left shares with each on the right."""
    both = left + right
    owner = np.repeat(np.arange(len(both)), [len(x) for x in both])
    _, column, count = np.unique(np.concatenate(both), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    owner = owner[shared]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [low, low + _COLUMNS])
        matrix = np.zeros((len(both), _COLUMNS), np.float32)
        matrix[owner[a:b], column[a:b] - low] = 1
        out += matrix[:len(left)] @ matrix[len(left):].T
    return out


def _joined(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows the least row that the pairs (a, b) connect it with."""
    label, before = np.arange(size), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        label = label[label]
    return label


def _links(similarity: float):
    """Compare the sets of each two blocks of a bucket.  Give each class that has links their
    number, copies counted, and one class that it is connected with."""

    def linked(table: pa.Table) -> pa.Table:
        parts = [table.column(c).to_numpy() for c in ("bucket", "low", "high", "block", "class")]
        order = np.lexsort(parts[::-1])
        moved = np.array([np.diff(p[order]) != 0 for p in parts])
        table = table.take(order[np.concatenate([[True], moved.any(0)])])  # without repeated rows
        bucket, low, high, block, classes = (
            table.column(c).to_numpy() for c in ("bucket", "low", "high", "block", "class"))
        copies = table.column("copies").to_numpy()
        buckets = table.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(classes), -1)
        grams = [np.frombuffer(x, np.uint64) for x in table.column("grams").to_pylist()]
        sizes = np.array([len(x) for x in grams], np.float32)
        cuts = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
        out: tuple[list, list, list] = ([], [], [])
        for rows in np.split(np.arange(len(classes)), cuts):
            left, right = rows[block[rows] == low[rows]], rows[block[rows] == high[rows]]
            if not len(left) or not len(right) or len(rows) < 2:
                continue
            shared = _overlaps([grams[i] for i in left], [grams[i] for i in right])
            alike = shared >= similarity * (sizes[left][:, None] + sizes[right][None, :] - shared) - 1e-3
            i, j = np.nonzero(np.triu(alike, 1) if low[rows[0]] == high[rows[0]] else alike)
            # A pair that meets in several buckets counts in the first of them only.
            common = (buckets[left[i]] == buckets[right[j]]) & (buckets[left[i]] != 0)
            first = np.take_along_axis(buckets[left[i]], common.argmax(1)[:, None], 1)[:, 0] == bucket[rows[0]]
            a, b = left[i][first] - rows[0], right[j][first] - rows[0]
            own, weight = classes[rows], copies[rows]
            links = np.bincount(a, weight[b], len(rows)) + np.bincount(b, weight[a], len(rows))
            hit = np.flatnonzero(links)
            out[0].append(own[hit])
            out[1].append(links[hit].astype(np.int64))
            out[2].append(own[_joined(len(rows), a, b)][hit])
        return pa.table([np.concatenate([np.zeros(0, np.int64), *x]) for x in out], ["class", "links", "neighbour"])

    return linked


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, width: int = NGRAM_WORDS,
                      recall: float = RECALL, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``id``, ``text_hash``, ``group_id``, ``n_links``
    and ``is_first`` (the one document of its group to keep).

    Two documents are linked when their sets of ``width``-word n-grams have a Jaccard index of
    ``similarity`` or more.  ``n_links`` counts a document's partners; ``group_id`` is the least
    id among all documents that links connect it with, itself included.  A link at exactly
    ``similarity`` is found with probability ``recall``, a closer one with a higher.

    A text of fewer words has one n-gram of all of them.  Texts without any word, null
    taken as empty, are linked when equal.  Documents with equal n-grams form a class,
    known by a 64-bit digest, that is compared once.  Repeated rows are linked like others.
    A null id is larger than any other.
    """
    bands, rows = banding(similarity, recall)
    text = F.coalesce(quoted(text_column), F.lit(""))
    texts = docs.select(quoted(id_column).alias("id"), F.xxhash64(text).alias("text_hash"), F.lower(text).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = written(texts.mapInArrow(
        _sketches(bands, rows, width),
        f"id {id_type}, text_hash long, class long, ngrams long, bands array<long>"), "sketches")

    # Exact copies stay together from here on: one text stands for each class.
    classes = sketches.groupBy("class").agg(
        F.count("*").alias("copies"), F.min("ngrams").alias("ngrams"), F.min("bands").alias("bands"),
        F.min(_place()).alias("sample"))
    members = written(classes.filter("ngrams > 0").select("class", "copies", "ngrams", "bands", "sample.id", "sample.text_hash"), "classes")
    met = members.select("class", "ngrams", F.explode("bands").alias("bucket"))
    buckets = (met.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.sum("ngrams").alias("total"), F.min("class").alias("least"),
                    F.bit_xor(F.xxhash64("class")).alias("mix")).filter("n > 1")
               # Buckets of the same documents say the same: one of them is enough.
               .groupBy("n", "total", "least", "mix").agg(F.min("bucket").alias("bucket"))
               .select("bucket", F.ceil(F.col("total") / BLOCK_NGRAMS).cast("long").alias("blocks"), "total"))
    buckets = written(buckets, "buckets")
    kept = (met.join(buckets, "bucket").groupBy("class")
            .agg(F.collect_list(F.struct("bucket", "blocks")).alias("met")))
    pending = members.join(kept, "class").select(
        "class", "copies", "id", "text_hash", "met",
        F.transform("bands", lambda b: F.when(F.array_contains(F.col("met.bucket"), b), b).otherwise(F.lit(0))).alias("buckets"))
    found = pending.withColumnRenamed("id", "own").withColumnRenamed("text_hash", "own_hash")
    sets = (texts.join(found, (F.col("text_hash") == F.col("own_hash")) & F.col("id").eqNullSafe(F.col("own")))
            .select("class", "copies", "met", "buckets", "text"))
    sets = sets.mapInArrow(_ngram_sets(width), "class long, copies long, met array<struct<bucket:long,blocks:long>>, "
                                               "buckets array<long>, grams binary")
    load = buckets.agg(F.sum(F.col("total") * F.col("blocks"))).first()[0] or 0
    compared = (sets.select("class", "copies", "buckets", "grams", F.explode("met").alias("at"))
                .withColumn("block", F.pmod(F.xxhash64("class", "at.bucket"), F.col("at.blocks")))
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("at.blocks") - 1)))
                .select("class", "copies", "buckets", "grams", "block", F.col("at.bucket").alias("bucket"),
                        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    links = written(
        compared.groupBy(F.pmod(F.xxhash64("bucket", "low", "high"), F.lit(1 + load // LOT_NGRAMS)).alias("lot"))
        .applyInArrow(_links(similarity), "class long, links long, neighbour long"), "links")

    groups = connected_components(links.select(F.col("class").alias("a"), F.col("neighbour").alias("b")))
    counted = links.groupBy("class").agg(F.sum("links").alias("links"))
    joined = (classes.select("class", "copies", "sample")
              .join(counted, "class", "left").join(groups.withColumnRenamed("node", "class"), "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    firsts = joined.groupBy("component").agg(F.min("sample").alias("first"))
    named = joined.join(firsts, "component").select(
        "class", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return sketches.join(named, "class").select(
        "id", "text_hash", F.col("first.id").alias("group_id"), "n_links",
        _place().eqNullSafe(F.col("first")).alias("is_first"))


def _place() -> Column:
    """Documents in order: by id, null last, then by text hash."""
    return F.struct(F.col("id").isNull().alias("none"), F.col("id"), F.col("text_hash"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that with the least id.

    Rows that share id and text are one document and stay or go together.  For nulls and
    the options see ``similar_documents``.
    """
    similar = similar_documents(docs, id_column=id_column, text_column=text_column, **options)
    id_, hash_ = unused(docs.columns, "gone_id"), unused(docs.columns, "gone_hash")
    gone = similar.filter(~F.col("is_first")).select(F.col("id").alias(id_), F.col("text_hash").alias(hash_))
    kept = docs.join(
        gone, quoted(id_column).eqNullSafe(F.col(id_))
        & (F.xxhash64(F.coalesce(quoted(text_column), F.lit(""))) == F.col(hash_)), "left_anti")
    return kept.select(*map(quoted, docs.columns))
