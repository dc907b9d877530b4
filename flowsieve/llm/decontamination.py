"""Search of documents for passages of benchmark items, to keep test questions out of
training data.

A passage is a window of ten consecutive words of an item.  All windows are searched for at
once in the manner of Wu and Manber: a table tells, for the block of bytes that ends at a
position, how far the search may jump ahead; where it may not, the block's hash selects the
windows to compare directly.  Many stretches of text are searched side by side.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm.tables import quoted
from flowsieve.llm.words import spaced, split_words, text_slices

WINDOW_WORDS = 10
#: Items are searched for in passes over so many bytes of their texts, which bounds what
#: each task holds and what the driver sends.
PASS_BYTES = 2_000_000
_BLOCK = 8
#: A text is searched from several places at once, so many bytes apart.
_STRETCH = 4096


class WindowSearch:
    """Jump tables and buckets for the windows of ``items`` (id, text)."""

    def __init__(self, items: list[tuple[str | None, str]], width: int = WINDOW_WORDS):
        self.width = width
        owners: dict[tuple[int, bytes], set[str]] = defaultdict(set)
        for item, text in items:
            array = pa.array([text])
            for _, data, offsets in text_slices(array):
                words = split_words(data, offsets)
                parts = [words.data[a:b].tobytes() for a, b in zip(words.begin, words.end)]
                n = min(width, len(parts))
                for i in range(len(parts) - n + 1 if n else 0):
                    owners[n, b" " + b" ".join(parts[i:i + n]) + b" "].add(item)
        # Windows of short items are searched for apart, so that they don't shorten the jumps of others.
        self.groups = []
        for short in (False, True):
            windows = {w: (n, ids) for (n, w), ids in owners.items() if (n < width) == short}
            if windows:
                self.groups.append(_Group(windows))

    def hits(self, text: np.ndarray) -> list[tuple[int, int, set[str]]]:
        """(byte where the window's first word begins, words, ids) of all occurrences."""
        return [hit for group in self.groups for hit in group.hits(text)]


class _Group:
    def __init__(self, windows: dict[bytes, tuple[int, set[str]]]):
        self.windows = windows
        self.lengths = sorted({len(w) for w in windows})
        self.reach = min(self.lengths)
        self.block = min(_BLOCK, self.reach)
        far = self.reach - self.block + 1
        # Few entries of the table are taken, else hardly any block would allow a jump.
        self.bits = max(16, (sum(map(len, windows)) // 4).bit_length())
        self.jump = np.full(1 << self.bits, far, np.int32)
        self.buckets: dict[int, list[bytes]] = defaultdict(list)
        heads = np.frombuffer(b"".join(w[:self.reach] for w in windows), np.uint8).reshape(-1, self.reach)
        for end in range(self.block, self.reach + 1):
            keys = self._keys(np.ascontiguousarray(heads[:, end - self.block:end]))
            np.minimum.at(self.jump, keys, self.reach - end)
        for window, key in zip(windows, keys.tolist()):
            self.buckets[key].append(window)

    def _keys(self, blocks: np.ndarray) -> np.ndarray:
        keys = np.zeros(len(blocks), np.uint64)
        for k in range(self.block):
            keys = keys * np.uint64(0x100000001B3) + blocks[:, k]
        keys *= np.uint64(0x9E3779B97F4A7C15)
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64)

    def hits(self, text: np.ndarray) -> Iterator[tuple[int, int, set[str]]]:
        if len(text) < self.reach:
            return
        blocks = np.lib.stride_tricks.sliding_window_view(text, self.block)
        # Positions are those of the last byte that the shortest window could cover.
        at = np.arange(self.reach, len(text) + 1, _STRETCH)
        stop = np.minimum(at + _STRETCH, len(text) + 1)
        found = []
        while len(at):
            keys = self._keys(blocks[at - self.block])
            jump = self.jump[keys]
            here = jump == 0
            found.append(np.stack([at[here], keys[here]]))
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        raw = text.tobytes()
        for end, key in np.concatenate(found, axis=1).T.tolist():
            begin = end - self.reach
            for window in self.buckets.get(key, ()):
                if raw.startswith(window, begin):
                    words, ids = self.windows[window]
                    yield begin + 1, words, ids


def _search(items, width: int, text_at: int, last_type: pa.DataType):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = WindowSearch(items.value, width)
        for batch in batches:
            *others, seen = batch.schema.names
            for row, data, offsets in text_slices(batch.column(text_at)):
                words = split_words(data, offsets)
                text, place = spaced(words)
                # Of words hit before and now: +1 where a window begins, -1 behind it.
                part = batch.slice(row, len(offsets) - 1)
                earlier = part.column(seen).to_pylist()
                hit = [set(x["items"]) for x in earlier]
                steps = np.zeros(len(place) + 1, np.int64)
                for k, x in enumerate(earlier):
                    for span in x["spans"]:
                        steps[words.first[k] + span["start"]] += 1
                        steps[words.first[k] + span["end"]] -= 1
                found = windows.hits(text)
                if found:
                    begins = np.searchsorted(place, [begin for begin, _, _ in found])
                    owners = np.searchsorted(words.first, begins, "right") - 1
                    for begin, owner, (_, n, ids) in zip(begins.tolist(), owners.tolist(), found):
                        steps[begin] += 1
                        steps[begin + n] -= 1
                        hit[owner] |= ids
                covered = np.cumsum(steps[:-1]) > 0
                result = []
                for k, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
                    spans = []
                    if hit[k]:
                        edges = np.flatnonzero(np.diff(np.concatenate([[False], covered[a:b], [False]])))
                        spans = [{"start": int(x), "end": int(y)} for x, y in zip(edges[::2], edges[1::2])]
                    result.append({"words": b - a, "spans": spans, "items": sorted(hit[k])})
                yield pa.RecordBatch.from_arrays([*map(part.column, others), pa.array(result, last_type)],
                                                 [*others, seen])
    return search


def find_passages(docs: DataFrame, items: DataFrame, width: int = WINDOW_WORDS, text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """``docs`` with the column ``passages``: ``words`` (their number in the text), ``spans``
    (start, end: words that occurrences of windows cover, as runs that do not touch) and
    ``items`` (the ids, as text, of items of which a window occurs, in order).

    A window is ``width`` consecutive words of an item; an item of fewer, but not none, is
    one window.  Null texts have no words; items without id are passed over, as nothing
    could name them.  Items may repeat.
    """
    spark = docs.sparkSession
    items = items.select(quoted(item_column).cast("string").alias("id"), quoted(item_text_column).alias("text"))
    items = items.filter("id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    own = [c for c in docs.columns if c != "passages"]
    names = [f"c{i}" for i in range(len(own))]
    found = docs.select(*[quoted(c).alias(n) for c, n in zip(own, names)], F.from_json(
        F.lit('{"words":0,"spans":[],"items":[]}'),
        "words long, spans array<struct<start:long,end:long>>, items array<string>").alias("passages"))
    last_type = pa.struct([("words", pa.int64()),
                           ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                           ("items", pa.list_(pa.string()))])
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        sent = spark.sparkContext.broadcast([(r.id, r.text) for r in part])
        found = found.mapInArrow(_search(sent, width, own.index(text_column), last_type), found.schema)
    return found.select(*[F.col(n).alias(c) for c, n in zip(own, names)], F.col("passages"))


def hit_words(passages: Column) -> Column:
    """How many words the spans of ``passages`` cover."""
    return F.aggregate(passages["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no passage of an item."""
    found = find_passages(docs, items, text_column=text_column, **options)
    return found.filter(F.size("passages.spans") == 0).select(*map(quoted, docs.columns))
