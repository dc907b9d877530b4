"""Counts of keys over a whole corpus, told to every document that holds them.

Tasks collect the keys of many documents in runs.  A run keeps, compressed, which keys each
document holds; its distinct keys go, sorted and counted, to parts by their leading side (the
high bits of a key).  Each part merges the runs with a heap, so that all keys of one side
follow each other: when a side is complete, its highest count is known.  The counts go
back to the runs, which sum them up for their documents.  A run names a key once however
many of its documents hold it, so no frequent key fills a task.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.words import mixed

#: Keys, repeats included, after which a run ends.  A document is never split.
RUN_KEYS = 1 << 21
#: One part takes the keys of so many bytes of text.
PART_BYTES = 1 << 27
#: Keys that a run adds to the merge at a time.
_BLOCK = 1 << 13
#: The columns of spilled rows; ``part`` is null in the row that tells which keys each document holds.
COLUMNS = "run long, part int, data binary"


def part_count(docs: DataFrame, text: Column) -> int:
    """How many parts the keys of ``docs`` need."""
    return 1 + (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // PART_BYTES


def _packed(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join([np.array([a.nbytes for a in arrays]).tobytes(), *(a.tobytes() for a in arrays)]), 1)


def _unpacked(data: bytes, *types: type) -> list[np.ndarray]:
    data, at, out = zstandard.decompress(data), 8 * len(types), []
    for size, kind in zip(np.frombuffer(data, np.int64, len(types)).tolist(), types):
        out.append(np.frombuffer(data, kind, size // np.dtype(kind).itemsize, at))
        at += size
    return out


class Runs:
    """The runs of one task.  ``number`` is that of the current run, ``documents`` how many it has."""

    def __init__(self, parts: int, side_bits: int = 0, once: bool = False):
        """The lowest ``side_bits`` bits of a key don't belong to its leading side.  With ``once``,
        a document adds 1 to the count of a key, else as much as it repeats it."""
        self.parts, self.side_bits, self.once = parts, side_bits, once
        self.number = TaskContext.get().partitionId() << 32
        self._clear()

    def _clear(self) -> None:
        self.documents, self.size, self.held = 0, 0, []

    def add(self, documents: int, docs: np.ndarray, keys: np.ndarray, times: np.ndarray, counts: np.ndarray) -> None:
        """Keys (64-bit whole numbers from 0) of further documents: ``docs`` tells whose they are, from 0
        on, ``times`` how often, and ``counts`` of each document whether it counts (1) or not (0)."""
        self.held.append((docs + self.documents, keys, times, counts))
        self.documents, self.size = self.documents + documents, self.size + len(keys)

    def spilled(self, all_: bool = False) -> Iterator[dict[str, pa.Array]]:
        """The current run as columns, if it is full or ``all_`` is set; the next one begins."""
        if self.documents and (all_ or self.size >= RUN_KEYS):
            docs, keys, times, counts = map(np.concatenate, zip(*self.held))
            self.held = []
            distinct, index = np.unique(keys, return_inverse=True)
            # Parts one after the other, each with its keys in order.
            part = (mixed((distinct >> self.side_bits).astype(np.uint64)) % np.uint64(self.parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            codes, index = np.unique(docs * max(len(distinct), 1) + place[index], return_inverse=True)
            doc, key = np.divmod(codes, max(len(distinct), 1))
            times = np.bincount(index, times, len(codes)).astype(np.int64)
            count = np.bincount(key, counts[doc] * (1 if self.once else times), len(distinct)).astype(np.int64)
            size = np.bincount(part, minlength=self.parts)
            parts, ends = np.flatnonzero(size), np.cumsum(size)
            heads = [_packed(distinct[order[ends[p] - size[p]:ends[p]]], count[ends[p] - size[p]:ends[p]]) for p in parts]
            body = _packed(np.bincount(doc, minlength=self.documents).astype(np.int32), key.astype(np.int32), times.astype(np.int32))
            yield {"run": pa.array([self.number] * (1 + len(parts)), pa.int64()),
                   "part": pa.array([None, *parts.tolist()], pa.int32()), "data": pa.array([body, *heads], pa.binary())}
            self.number += 1
            self._clear()


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]], side_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All distinct keys of ``runs`` (sorted keys with their counts): keys, total counts, and
    whether a key's count is the highest of its side."""
    heap = [(int(keys[0]), number, 0) for number, (keys, _) in enumerate(runs) if len(keys)]
    heapq.heapify(heap)
    held, out = [], [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))]
    while heap:
        _, number, at = heapq.heappop(heap)
        keys, counts = runs[number]
        held.append((keys[at:at + _BLOCK], counts[at:at + _BLOCK]))
        if at + _BLOCK < len(keys):
            heapq.heappush(heap, (int(keys[at + _BLOCK]), number, at + _BLOCK))
        if heap and len(held) < 2 * len(runs):
            continue
        keys, counts = map(np.concatenate, zip(*held))
        # Sides that no block to come can add to are complete.
        done = keys >> side_bits < heap[0][0] >> side_bits if heap else np.ones(len(keys), bool)
        held = [(keys[~done], counts[~done])]
        keys, index = np.unique(keys[done], return_inverse=True)
        if len(keys):
            totals = np.bincount(index, counts[done], len(keys)).astype(np.int64)
            begins = np.flatnonzero(np.diff(keys >> side_bits, prepend=-1))
            highest = np.repeat(np.maximum.reduceat(totals, begins), np.diff(np.append(begins, len(keys))))
            out.append((keys, totals, totals == highest))
    return tuple(map(np.concatenate, zip(*out)))


def corpus_counts(spilled: DataFrame, side_bits: int = 0) -> DataFrame:
    """The counts of all keys: for each run and part those of its keys, and in a row without run
    all keys of the part with theirs."""
    def merge(rows: pa.Table) -> pa.Table:
        runs = [_unpacked(data, np.int64, np.int64) for data in rows.column("data").to_pylist()]
        keys, totals, highest = merge_runs(runs, side_bits)
        told = [_packed(keys, totals)]
        for own, _ in runs:
            at = np.searchsorted(keys, own)
            told.append(_packed(totals[at], highest[at]))
        part = rows.column("part")[0].as_py()
        return pa.table([pa.array([None, *rows.column("run").to_pylist()], pa.int64()), pa.array([part] * len(told), pa.int32()),
                         pa.array(told, pa.binary())], ["run", "part", "data"])

    return spilled.filter("part is not null").select("run", "part", "data").groupBy("part").applyInArrow(merge, COLUMNS)


def key_counts(counts: DataFrame) -> DataFrame:
    """``key`` and ``count`` of all keys that counted, from the result of ``corpus_counts``."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0).to_pylist():
                keys, totals = _unpacked(data, np.int64, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys[totals > 0]), pa.array(totals[totals > 0])], ["key", "count"])
    return counts.filter("run is null").select("data").mapInArrow(unpack, "key long, count long")


def document_sums(spilled: DataFrame, counts: DataFrame, weigh: Callable[[np.ndarray, np.ndarray], list[np.ndarray]],
                  columns: str) -> DataFrame:
    """``run``, ``doc`` (its place in the run) and, for each document, sums over its keys, repeats included.

    ``weigh`` gets the counts of keys and whether they are the highest of their side, and gives an
    array for each of ``columns`` (names with their types)."""
    names = [c.split()[0] for c in columns.split(", ")]

    def total(bodies: pa.Table, told: pa.Table) -> pa.Table:
        size, key, times = _unpacked(bodies.column("data")[0].as_py(), np.int32, np.int32, np.int32)
        parts = [_unpacked(data, np.int64, bool) for data in told.sort_by("part").column("data").to_pylist()]
        values = weigh(*map(np.concatenate, zip((np.zeros(0, np.int64), np.zeros(0, bool)), *parts)))
        held = np.flatnonzero(size)
        begins = np.cumsum(size)[held] - size[held]
        out = []
        for value in values:
            sums = np.zeros(len(size), value.dtype)
            if len(held):
                sums[held] = np.add.reduceat(value[key] * times, begins)
            out.append(pa.array(sums))
        return pa.table([pa.array(np.full(len(size), bodies.column("run")[0].as_py())), pa.array(np.arange(len(size), dtype=np.int32)), *out],
                        ["run", "doc", *names])

    bodies = spilled.filter("part is null and data is not null").select("run", "part", "data")
    told = counts.filter("run is not null")
    return bodies.groupBy("run").cogroup(told.groupBy("run")).applyInArrow(total, f"run long, doc int, {columns}")
