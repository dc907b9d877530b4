"""Removal of long byte strings that occur more than once in a corpus.

The places where a string of the wanted length may begin are cut into short blocks, at
points that follow from the bytes of the string alone.  All strings that begin in a block
share a core, so only blocks with equal cores can hold equal strings.  Where whole blocks
are equal, all their strings are.  The rest are the edges of repeated passages: there the
core counts as one symbol, and a suffix array over the edges shows which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.suffix_array import suffix_array
from flowsieve.llm.tables import join_counted, quoted, written
from flowsieve.llm.words import SLICE_BYTES, mixed, powers, text_slices

STRING_BYTES = 400
#: Places in a block.
BLOCK = 64
#: Edges that one suffix array holds, on average.
LOT_EDGES = 400
#: Of one core at most so many edges go into a suffix array; see ``_hot_edges``.
MOST_EDGES = 5_000
_GRAM = 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class _Hashes:
    """Hashes of any stretches of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        scale = powers(_BASE, len(data) + 1)
        values = (data.astype(np.uint64) + np.uint64(1)) * scale[:-1]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        self.back = powers(_BASE_INVERSE, len(data) + 1)

    def __call__(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[begin]) * self.back[begin])


def _blocks(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The blocks of a slice: text, base, low, high, core, whole.

    Blocks are laid out from a string's anchor, its 16 bytes with the least hash, so they
    fall on the same places wherever the string occurs.  A block is based at ``base``; in this
    text its strings begin at ``low`` to ``high``.  ``core`` and ``whole`` are hashes.
    """
    starts = [np.arange(a, b - size + 1) for a, b in zip(offsets[:-1], offsets[1:]) if b - a >= size]
    if not starts:
        return [np.zeros(0, np.int64)] * 6
    starts, hashes = np.concatenate(starts), _Hashes(data)
    at = np.arange(len(data) - _GRAM + 1)
    least = (hashes(at, at + _GRAM) & ~np.uint64(0xFFFFFFFF)) | at.astype(np.uint64)
    width, have = size - _GRAM + 1, 1
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    anchor = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    base = anchor - (anchor - starts + BLOCK - 1) // BLOCK * BLOCK
    text = np.searchsorted(offsets, starts, "right") - 1
    first = np.flatnonzero((np.diff(base, prepend=base[0] - 1) != 0) | (np.diff(text, prepend=-1) != 0))
    low, high = starts[first], starts[np.append(first[1:], len(starts)) - 1]
    base, text = base[first], text[first]
    whole = hashes(low, high + size) ^ mixed(((low - base) * BLOCK + high - base).astype(np.uint64))
    begin = offsets[text]
    return [text, base - begin, low - begin, high - begin, hashes(base + BLOCK - 1, base + size).view(np.int64),
            whole.view(np.int64)]


def _find_blocks(size: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc").to_numpy()
            for row, data, offsets in text_slices(batch.column("text")):
                # A very long text is searched in stretches; the strings of each begin in it.
                long = len(offsets) == 2 and len(data) > 2 * SLICE_BYTES
                for shift in range(0, len(data), SLICE_BYTES) if long else (0,):
                    part = data[shift:shift + SLICE_BYTES + size - 1] if long else data
                    text, *places, core, whole = _blocks(part, np.array([0, len(part)]) if long else offsets, size)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[row + text]), *(pa.array(p + shift) for p in places), pa.array(core), pa.array(whole)],
                        ["doc", "base", "low", "high", "core", "whole"])
    return find


def _cut_edges(size: int):
    """What lies in front of and behind the core of each listed block."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, blocks in zip(*(c.to_pylist() for c in batch.columns)):
                for b in blocks:
                    out.append({"doc": doc, "low": b["low"], "high": b["high"], "core": b["core"], "edges": b["edges"],
                                "front": text[b["low"]:b["base"] + BLOCK - 1], "back": text[b["base"] + size:b["high"] + size]})
            yield pa.RecordBatch.from_pylist(out, _EDGES)
    return cut


_EDGES = pa.schema([("doc", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("core", pa.int64()),
                    ("edges", pa.int64()), ("front", pa.binary()), ("back", pa.binary())])
_EDGE_TYPES = "doc long, low long, high long, core long, edges long, front binary, back binary"


def _repeated_edges(table: pa.Table) -> pa.Table:
    """The places of a lot's strings that occur again, as ranges (doc, low, high).

    With its core as one symbol, each string is ``BLOCK`` symbols long, and equal ones are
    neighbours in the suffix array.
    """
    cores: dict[int, int] = {}
    symbols: list[int] = []
    rows = table.to_pylist()
    begins = []
    for row in rows:
        begins.append(len(symbols))
        symbols += [b + 1 for b in row["front"]]
        symbols.append(257 + cores.setdefault(row["core"], len(cores)))
        symbols += [b + 1 for b in row["back"]]
        symbols.append(0)
    order = np.array(suffix_array(symbols), np.int64)
    strings = np.lib.stride_tricks.sliding_window_view(np.array(symbols + [0] * BLOCK, np.int32), BLOCK)
    begins, counts = np.array(begins), np.array([r["high"] - r["low"] + 1 for r in rows])
    owner = np.full(len(symbols), -1)
    for k, (begin, count) in enumerate(zip(begins, counts)):
        owner[begin:begin + count] = k
    order = order[owner[order] >= 0]  # only places where a whole string begins
    same = np.zeros(len(order) + 1, bool)
    for k in range(0, len(order) - 1, 65_536):
        stop = min(k + 65_536, len(order) - 1)
        same[k + 1:stop + 1] = (strings[order[k:stop]] == strings[order[k + 1:stop + 1]]).all(1)
    again = np.zeros(len(symbols) + 1, bool)
    again[order[same[:-1] | same[1:]]] = True
    # Ranges of repeated places; separators keep those of different blocks apart.
    edge = np.flatnonzero(np.diff(np.concatenate([[False], again])))
    first, last = edge[::2], edge[1::2] - 1
    block = owner[first]
    doc, low = table.column("doc").to_numpy()[block], table.column("low").to_numpy()[block]
    return pa.table([doc, low + first - begins[block], low + last - begins[block]], ["doc", "low", "high"])


def _hot_edges(edges: DataFrame) -> DataFrame:
    """The same for cores with very many edges: each string is counted by its hash, so that
    the work on one core is spread over all tasks."""
    place = F.col("at") - F.col("low")
    strings = edges.select("doc", "core", "low", "front", "back", F.explode(F.sequence("low", "high")).alias("at")).select(
        "doc", "at", F.xxhash64(
            "core", F.substring("front", (place + 1).cast("int"), F.lit(BLOCK)),
            F.substring("back", F.lit(1), (F.lit(BLOCK - 1) - F.length("front") + place).cast("int"))).alias("string"))
    again = strings.groupBy("string").count().filter("count > 1").select("string")
    return strings.join(again, "string").select("doc", F.col("at").alias("low"), F.col("at").alias("high"))


def _cut(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, text, spans = batch.columns
            texts, removed, runs = [], [], []
            for data, found in zip(text.to_pylist(), spans.to_pylist()):
                kept, end, gone, n = [], 0, 0, 0
                for low, high in sorted((s["low"], s["high"] + size) for s in found or ()):
                    if low > end or not n:
                        kept.append(data[end:low])
                        end, n = low, n + 1
                    gone += max(0, high - end)
                    end = max(end, high)
                kept.append(data[end:])
                texts.append(b"".join(kept))
                removed.append(gone)
                runs.append(n)
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array(texts, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                [*batch.schema.names[:-2], "kept", "n_removed", "n_spans"])
    return cut


def drop_repeated_strings(docs: DataFrame, size: int = STRING_BYTES, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """For each row of ``docs``: its id, ``n_bytes``, ``kept`` (the bytes that no repeated string
    covers), ``n_removed`` and ``n_spans`` (runs of removed bytes).

    Texts count as UTF-8; null is empty.  A string of ``size`` bytes is repeated when it begins
    at two places of the corpus, which may overlap; every occurrence goes, the first
    included.  Cutting may split a character, so ``kept`` is binary.  Repeated rows are
    documents of their own, so they remove each other.  Cores and blocks are told apart
    by 64-bit hashes.
    """
    if size < 4 * BLOCK:
        raise ValueError(f"strings must have {4 * BLOCK} bytes or more")
    text = F.coalesce(quoted(text_column), F.lit(""))
    texts = docs.select(quoted(id_column).alias("id"), text.alias("text"), F.xxhash64(quoted(id_column), text).alias("doc"))
    blocks = written(texts.select("doc", "text").mapInArrow(
        _find_blocks(size), "doc long, base long, low long, high long, core long, whole long"), "blocks")
    cores = blocks.groupBy("core").agg(F.count("*").alias("n"), (F.min("whole") == F.max("whole")).alias("alike"))
    total = blocks.count()
    shared = written(join_counted(blocks, written(cores.filter("n > 1"), "cores"), ["core"], total), "shared")

    # Blocks that occur as a whole, and one sample of each that another block shares its core with.
    kinds = written(shared.filter("not alike").groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "base", "low", "high")).alias("sample")), "kinds")
    whole = shared.filter("alike").select("doc", "low", "high").union(
        join_counted(shared.filter("not alike"), kinds.filter("n > 1").select("core", "whole", "n"), ["core", "whole"], total)
        .select("doc", "low", "high"))
    unsettled = kinds.groupBy("core").agg(F.min("n").alias("least"), F.count("*").alias("edges")).filter("least = 1")
    samples = (kinds.join(unsettled, "core").groupBy("sample.doc")
               .agg(F.collect_list(F.struct("sample.base", "sample.low", "sample.high", "core", "n", "edges")).alias("blocks")))
    edges = written(texts.select("doc", F.col("text").cast("binary").alias("text"))
                    .join(samples, "doc").mapInArrow(_cut_edges(size), _EDGE_TYPES), "edges")
    count = edges.count()
    lot = F.pmod(F.xxhash64("core"), F.lit(1 + count // LOT_EDGES))
    found = edges.filter(F.col("edges") <= MOST_EDGES).groupBy(lot.alias("lot")).applyInArrow(
        _repeated_edges, "doc long, low long, high long")
    found = found.union(_hot_edges(edges.filter(F.col("edges") > MOST_EDGES)))

    spans = whole.union(found).groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    joined = texts.join(spans, "doc", "left").select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), F.col("text").cast("binary").alias("text"), "spans")
    id_type = joined.schema["id"].dataType.simpleString()
    return joined.mapInArrow(_cut(size), f"id {id_type}, n_bytes long, kept binary, n_removed long, n_spans long")
