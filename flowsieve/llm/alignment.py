"""Alignment of two tokenizers: which tokens of one stand for which of the other.

Where a token of both ends at the same byte of a text, a group of tokens ends.  All tokens
of one group are linked.  How many documents hold a pair of ids linked tells which id of the
second vocabulary is the usual partner of one of the first.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.llm import spills
from flowsieve.llm.tables import quoted, written

#: A pair of ids is one key: the first id, then so many bits for the second.
ID_BITS = 20
#: How texts are split before byte-level merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts are tokenized together up to so many characters.
_TOGETHER = 1 << 19


class ByteLevel:
    """A byte-level BPE vocabulary (JSON file of the tokenizers library); keeps every byte of a text."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            read = json.load(file)
        special = {token["content"] for token in read["added_tokens"]}
        # Printable bytes stand for themselves, the others for characters from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        ranks = {bytes(map(byte_of.__getitem__, token)): id_ for token, id_ in read["model"]["vocab"].items() if token not in special}
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = list(map(len, ranks))
        self._fast = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self._any = Tokenizer.from_file(path)
        self._any.encode_special_tokens = True  # the strings of special tokens are ordinary text

    def encode(self, text: str) -> list[int]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            # Libraries know different versions of Unicode's classes, so the file's own one decides.
            return self._any.encode(text, add_special_tokens=False).ids
        return self._fast(text)


class Pieces:
    """A SentencePiece vocabulary with byte fallback.  A text gets a space in front."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self._model.vocab_size())
        self.bytes = [bytes([int(self._model.id_to_piece(i)[3:-1], 16)]) if self._model.is_byte(i)
                      else self._model.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.lengths = np.array(list(map(len, self.bytes)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class Aligned:
    """Groups and links of the tokens ``a`` and ``b`` (ids of all texts, one after the other) of
    ``counts_a`` and ``counts_b`` tokens a text.  A text has as many bytes in both."""

    def __init__(self, a, b, counts_a, counts_b, lengths_a, lengths_b):
        self.a, self.b, texts = a, b, len(counts_a)
        ends_a, ends_b = np.cumsum(lengths_a[a]), np.cumsum(lengths_b[b])
        ends = np.zeros((ends_a[-1] if len(a) else 0) + 1, np.uint8)
        ends[ends_a] = 1
        ends[ends_b] |= 2
        before = np.cumsum(ends == 3)
        self.group_a, self.group_b = before[ends_a - 1], before[ends_b - 1]
        groups = int(before[-1])
        self.size_a, self.size_b = np.bincount(self.group_a, minlength=groups), np.bincount(self.group_b, minlength=groups)
        doc_a = np.repeat(np.arange(texts), counts_a)
        self.text = doc_a[np.cumsum(self.size_a) - 1]  # of each group
        self.n_groups = np.bincount(self.text, minlength=texts)
        self.n_links = np.zeros(texts, np.int64)
        np.add.at(self.n_links, self.text, self.size_a * self.size_b)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, pair of ids, and how often, of all links; equal ones of a group may stand together."""
        a, b = self.group_a << ID_BITS | self.a, self.group_b << ID_BITS | self.b
        if self.n_links.sum() > 8 * len(a):
            # Long groups repeat few tokens: each distinct one is linked once.
            (a, times_a), (b, times_b) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
        else:
            times_a, times_b = np.ones(len(a), np.int64), np.ones(len(b), np.int64)
        group = a >> ID_BITS
        sizes = np.bincount(b >> ID_BITS, minlength=len(self.text))
        partners = sizes[group]
        left = np.repeat(np.arange(len(a)), partners)
        first = (np.cumsum(sizes) - sizes)[group] - (np.cumsum(partners) - partners)
        right = np.arange(len(left)) + first[left]
        ids = (1 << ID_BITS) - 1
        return self.text[group[left]], (a[left] & ids) << ID_BITS | b[right] & ids, times_a[left] * times_b[right]

    def told(self, marked: np.ndarray) -> pa.Array:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``.  ``marked`` has all ids as text, followed by
        a comma, a bar, a semicolon, and nothing."""
        highest, sizes = len(marked) // 4, np.char.str_len(marked)
        last_a, last_b = np.cumsum(self.size_a), np.cumsum(self.size_b)
        mark_a, mark_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        mark_a[last_a - 1], mark_b[last_b - 1] = 1, 2
        ends = np.cumsum(self.n_groups)  # of each text's groups
        mark_b[last_b[ends[self.n_groups > 0] - 1] - 1] = 3
        codes = np.empty(len(self.a) + len(self.b), np.int64)
        codes[np.arange(len(self.a)) + (last_b - self.size_b)[self.group_a]] = mark_a * highest + self.a
        codes[np.arange(len(self.b)) + last_a[self.group_b]] = mark_b * highest + self.b
        written_ = np.append(0, np.cumsum(sizes[codes]))
        tokens = np.append(0, last_a + last_b)[np.append(0, ends)]
        data = marked[codes].tobytes().replace(b"\0", b"")
        return pa.Array.from_buffers(pa.large_string(), len(self.n_groups), [
            None, pa.py_buffer(written_[tokens].astype(np.int64).tobytes()), pa.py_buffer(data)]).cast(pa.string())


def _align(byte_level_file: str, pieces_file: str, parts: int):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        first, second = ByteLevel(byte_level_file), Pieces(pieces_file)
        highest = max(len(first.lengths), len(second.lengths))
        marked = np.array([f"{i}{mark}".encode() for mark in (",", "|", ";", "") for i in range(highest)])
        runs = spills.Runs(parts, ID_BITS, once=True)

        def batch_of(columns: dict[str, pa.Array]) -> pa.RecordBatch:
            types = {"run": pa.int64(), "part": pa.int32(), "data": pa.binary(), "doc": pa.int32(), "id": id_type,
                     **dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), pa.int64()), "groups": pa.string()}
            rows = len(columns["run"])
            return pa.RecordBatch.from_arrays([columns[name].cast(kind) if name in columns else pa.nulls(rows, kind)
                                               for name, kind in types.items()], list(types))

        def tokens(text: str, found: list[int]) -> tuple[list[int], list[int]]:
            whole = b" " + text.encode()
            if not text or b"".join(map(second.bytes.__getitem__, found)) != whole:
                return [], []
            ids = first.encode(" " + text)
            return (ids, found) if first.lengths[ids].sum() == len(whole) else ([], [])

        for batch in batches:
            id_type = batch.column(0).type
            texts = [text or "" for text in batch.column(1).to_pylist()]
            size = np.cumsum([len(text) for text in texts])
            row = 0
            while row < len(texts):
                stop = max(row + 1, int(np.searchsorted(size, (size[row - 1] if row else 0) + _TOGETHER, "right")))
                own = texts[row:stop]
                both = [tokens(text, found) for text, found in zip(own, second.encode(own))]
                counts_a, counts_b = (np.array([len(pair[side]) for pair in both]) for side in (0, 1))
                a, b = (np.concatenate([np.zeros(0, np.int64), *(np.array(pair[side], np.int64) for pair in both)]) for side in (0, 1))
                aligned = Aligned(a, b, counts_a, counts_b, first.lengths, second.lengths)
                places = np.arange(len(own)) + runs.documents
                yield batch_of({
                    "run": pa.array([runs.number] * len(own)), "doc": pa.array(places), "id": batch.column(0).slice(row, len(own)),
                    "n_a": pa.array(counts_a), "n_b": pa.array(counts_b), "n_groups": pa.array(aligned.n_groups),
                    "n_links": pa.array(aligned.n_links), "groups": aligned.told(marked)})
                runs.add(len(own), *aligned.links(), np.ones(len(own), np.int64))
                yield from map(batch_of, runs.spilled())
                row = stop
        yield from map(batch_of, runs.spilled(all_=True))
    return align


def align_tokenizers(docs: DataFrame, byte_level_file: str, pieces_file: str, id_column: str = "doc_id",
                     text_column: str = "text", kept: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """How the tokens of two vocabularies line up in each document.

    ``byte_level_file`` (A) is a byte-level BPE vocabulary of the tokenizers library, which reads a
    space and the text; ``pieces_file`` (B) a SentencePiece model, which adds that space
    itself.  Returns, with the id column, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of
    tokens in one group), ``groups`` (their ids, as ``a1,a2|b1;a3|b2,b3``), ``n_best`` (links that are,
    by the number of documents that hold them, the most frequent of their A id, ties
    included) and ``count_sum`` (the sum of these numbers).

    ``kept`` says what is kept of ``groups``, such as a digest.  Texts that are null, empty or
    not kept whole by a vocabulary have no tokens.  Each row is a document of its own.
    """
    docs = docs.select(quoted(id_column).alias("id"), quoted(text_column).cast("string").alias("text"))
    parts = spills.part_count(docs, F.col("text"))
    table = docs.mapInArrow(_align(byte_level_file, pieces_file, parts), (
        f"{spills.COLUMNS}, doc int, id {docs.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
        "n_links long, groups string"))
    table = written(table.withColumn("groups", kept(F.col("groups"))), "alignment")
    spilled = table.filter("data is not null")
    sums = spills.document_sums(spilled, spills.corpus_counts(spilled, ID_BITS),
                                lambda counts, highest: [highest.astype(np.int64), counts], "n_best long, count_sum long")
    return table.filter("data is null").join(sums, ["run", "doc"]).select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
