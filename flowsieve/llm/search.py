"""Ranked lexical search: the documents that match each of many queries best.

Documents are indexed in segments: for each term of a query, the documents that hold it.
A segment is searched for one query in two ways at once.  The short lists are summed term
after term; their sums then act as one more list with a known highest value.  It and the
long lists are read document after document: lists that cannot lift a document into the best
ones any more are only looked up for documents that the other lists name, and skipped
between them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.llm.tables import quoted, written
from flowsieve.llm.words import split_words, text_slices, word_hashes

#: Queries are answered in passes over so many bytes of their texts, which bounds what each task holds.
PASS_BYTES = 2_000_000
#: Places of terms in a segment of the index.  A document is never split.
SEGMENT_POSTINGS = 1 << 20
#: A list is short if it names at most one in so many documents of the segment.
SHORT = 64
#: Documents that are read before the bounds are compared with the best scores again; doubled each time.
BLOCK = 2048

_SEGMENT = ("ids array<long>, lengths array<long>, terms array<int>, counts array<long>, "
            "docs array<int>, times array<long>")


def _terms(text: str) -> np.ndarray:
    """The hashes of the distinct terms of a text."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(
        word_hashes(split_words(data, offsets)) for _, data, offsets in text_slices(pa.array([text])))]))


def _index(vocabulary):
    """Segments of the documents in a task, for the terms of ``vocabulary`` (sorted hashes)."""
    def segment(parts: list[tuple]) -> pa.RecordBatch:
        starts = np.cumsum([0, *(len(ids) for ids, *_ in parts)])
        term = np.concatenate([p[2] for p in parts])
        doc = np.concatenate([p[3] + start for p, start in zip(parts, starts)])
        order = np.argsort(term, kind="stable")
        terms, counts = np.unique(term, return_counts=True)
        columns = (np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]),
                   terms.astype(np.int32), counts, doc[order].astype(np.int32), np.concatenate([p[4] for p in parts])[order])
        return pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], [c.split()[0] for c in _SEGMENT.split(", ")])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, parts, size = vocabulary.value, [], 0
        for batch in batches:
            ids, texts = batch.columns
            for row, data, offsets in text_slices(texts):
                words = split_words(data, offsets)
                hashes, length = word_hashes(words), np.diff(words.first)
                term = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                doc = np.repeat(np.arange(len(length)), length)
                wanted = known[term] == hashes
                place, times = np.unique(term[wanted] * len(length) + doc[wanted], return_counts=True)
                parts.append((ids.slice(row, len(length)).to_numpy(), length, *np.divmod(place, len(length)), times))
                size += len(place) + len(length)
                if size >= SEGMENT_POSTINGS:
                    yield segment(parts)
                    parts, size = [], 0
        if parts:
            yield segment(parts)
    return index


class Best:
    """The ``k`` highest scores so far, equal ones by ascending id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document needs to get in; an equal one may do, if its id is smaller."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


def search_segment(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best) -> None:
    """Add to ``best`` the documents of a segment for one query.

    ``lists`` holds, for each of its terms, the documents (positions in ``ids``, ascending)
    and what the term adds to the score of each, above 0.
    """
    short = [x for x in lists if len(x[0]) * SHORT <= len(ids)]
    lists = [x for x in lists if len(x[0]) * SHORT > len(ids)]
    if short:
        docs, owner = np.unique(np.concatenate([d for d, _ in short]), return_inverse=True)
        sums = np.zeros(len(docs), np.int64)
        np.add.at(sums, owner, np.concatenate([s for _, s in short]))
        lists.append((docs, sums))
    highest = np.array([s.max() for _, s in lists], np.int64)
    order = np.argsort(-highest, kind="stable")
    lists = [lists[i] for i in order]
    # What a list and all behind it can add to a document.
    rest = np.append(np.cumsum(highest[order][::-1])[::-1], 0)
    begin, size = 0, BLOCK
    while begin < len(ids) and rest[0] >= best.least:
        end = min(begin + size, len(ids))
        leading = int((rest[:-1] >= best.least).sum())
        sums = np.zeros(end - begin, np.int64)
        for docs, scores in lists[:leading]:
            a, b = np.searchsorted(docs, (begin, end))
            sums[docs[a:b] - begin] += scores[a:b]
        found = np.flatnonzero(sums)
        sums = sums[found]
        for (docs, scores), bound in zip(lists[leading:], rest[leading:]):
            going = sums + bound >= best.least
            found, sums = found[going], sums[going]
            at = np.minimum(np.searchsorted(docs, found + begin), len(docs) - 1)
            sums = sums + np.where(docs[at] == found + begin, scores[at], 0)
        good = sums >= best.least
        best.add(ids[begin:end][found[good]], sums[good])
        begin, size = end, 2 * size


def _search(queries, weights, documents: int, total: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, terms = queries.value
        best = [Best(k) for _ in terms]
        for batch in batches:
            for row in range(len(batch)):
                ids, lengths, held, counts, docs, times = (c[row].values.to_numpy() for c in batch.columns)
                # Beyond 64 bits, Python's own numbers take over.
                wide = 90 * documents * int(lengths.max(initial=0)) >= 1 << 63
                long = (10 + 90 * documents * lengths.astype(object if wide else np.int64) // total).astype(np.int64)
                scores = np.repeat(weights.value[held], counts) * (10 ** 9 * times // (1000 * times + 8 * long[docs]))
                ends = np.cumsum(counts)
                for own, found in zip(terms, best):
                    at = np.searchsorted(held, own)
                    at = at[(at < len(held)) & (np.append(held, -1)[at] == own)]
                    lists = [(docs[ends[t] - counts[t]:ends[t]], scores[ends[t] - counts[t]:ends[t]]) for t in at]
                    lists = [x for x in lists if x[1].min() > 0]
                    if lists:
                        search_segment(lists, ids, found)
        owner = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(owner)), *(pa.array(np.concatenate([np.zeros(0, np.int64), *x]))
                                            for x in ([b.ids for b in best], [b.scores for b in best]))],
            ["item_id", "doc_id", "score"])
    return search


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id",
                   text_column: str = "text", query_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """The ``k`` documents that match each query best: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, without regard to the case
    of A-Z.  Each distinct term of a query that a document holds adds to its score: more if
    few documents hold it, more often than average, in a shorter text.  With N documents that
    have terms, df of them with this one, tf occurrences and a length n times the average, it adds

        floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf div (1000 tf + 8 (10 + 90n)))

    in whole numbers.  Only scores above 0 count, and equal ones go by ascending id.

    Ids of documents are whole numbers; rows without one are passed over, and rows that
    repeat an id are documents of their own.  A null text has no terms, and a query
    without terms no results.  Queries that repeat id and text count once; those that
    share only the id are searched for apart and ranked together.  Terms are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    docs = docs.select(quoted(id_column).cast("long").alias("id"), quoted(text_column).alias("text")).filter("id is not null")
    queries = queries.select(quoted(query_column).alias("id"), quoted(query_text_column).alias("text"))
    queries = queries.filter("id is not null and text is not null").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes, found = 1 + size // PASS_BYTES, None
    for number in range(passes):
        part = queries.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == number).toArrow()
        terms = [_terms(text) for text in part.column("text").to_pylist()]
        known = np.unique(np.concatenate([np.zeros(1, np.uint64), *terms]))
        send = spark.sparkContext.broadcast  # never more than the terms of a pass
        segments = written(docs.mapInArrow(_index(send(known)), _SEGMENT), "segments")
        documents, total = segments.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        counts = np.zeros(len(known), np.int64)
        held = segments.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts"))
        for term, count in held.collect():
            counts[term] = count
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in counts.tolist()], np.int64)
        sent = send((part.column("id").combine_chunks(), [np.searchsorted(known, own).astype(np.int32) for own in terms]))
        id_type = queries.schema["id"].dataType.simpleString()
        best = segments.mapInArrow(_search(sent, send(weights), documents, total or 1, k),
                                   f"item_id {id_type}, doc_id long, score long")
        found = best if found is None else found.union(best)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
