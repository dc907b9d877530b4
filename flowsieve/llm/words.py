"""Words of whole batches of texts as NumPy arrays.

A word is a run of letters, digits and characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: For each byte: its lower-case form if it belongs to a word, else 0.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0
                       for b in range(256)], np.uint8)

#: The same for words that are parted by white space alone.  255 stands for 0; no text in UTF-8 holds it.
SPACED_WORD_BYTES = np.array([0 if b == 32 or 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b or 255
                              for b in range(256)], np.uint8)

#: Texts are worked on in slices of about so many bytes, which bounds the memory of a task.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """``data``: the texts' bytes after ``WORD_BYTES``.  ``begin`` and ``end``: of each word in
    ``data``.  ``first``: the index of each text's first word, and the number of words."""

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The texts in slices of about ``SLICE_BYTES``: the first row, the UTF-8 bytes of its
    texts one after the other, and where each begins (with the end of the last).  Null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """The words of a slice; none crosses from one text into the next."""
    data = word_bytes[data]
    inside = data != 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    begin = np.flatnonzero(after & (~before | edge))
    end = np.flatnonzero(before & (~after | edge))
    return Words(data, begin, end, np.searchsorted(begin, offsets))


def spaced(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of a slice with one space around each and a line feed before each text;
    and where in it each word begins."""
    size = words.end - words.begin
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    # Before a word stand the words before it, a space after each, and two bytes for each text.
    place = np.cumsum(size + 1) - size - 1 + 2 * (text + 1)
    total = int(size.sum()) + len(size) + 2 * (len(words.first) - 1)
    out = np.full(total, 32, np.uint8)
    ends = np.concatenate([[0], np.cumsum(size + 1)])[words.first[:-1]]
    out[ends + 2 * np.arange(len(words.first) - 1)] = 10
    inside = words.data != 0
    shift = np.repeat(place, size) + np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
    out[shift] = words.data[inside]
    return out, place


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits spread, so that any part of them serves as a hash."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def powers(base: np.uint64, count: int) -> np.ndarray:
    """base^0 ... base^(count - 1), modulo 2^64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word."""
    scale = powers(_BASE, len(words.data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.data * scale[:-1], dtype=np.uint64)])
    back = powers(_BASE_INVERSE, len(words.data) + 1)
    return mixed((sums[words.end] - sums[words.begin]) * back[words.begin])


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and each text's first one (with their number).

    A text of fewer words, but not none, has one shingle of all of them.
    """
    hashes = word_hashes(words)
    count, n = np.diff(words.first), len(hashes)
    last = np.repeat(words.first[1:], count)
    at = np.arange(n)
    runs = hashes.copy()
    for k in range(1, width):
        more = at + k < last
        runs = np.where(more, runs * _BASE + hashes[np.minimum(at + k, max(n - 1, 0))], runs)
    kept = (at + width <= last) | (at == np.repeat(words.first[:-1], count))
    return mixed(runs[kept]), np.concatenate([[0], np.cumsum(kept)])[words.first]
