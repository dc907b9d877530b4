"""Packing of tokenized documents into training sequences of a fixed length.

Documents go, longest first, where they fit best.  A sequence has three capacities: tokens,
documents, and attention cost (the sum of squared document lengths).  Pieces of one length
are alike, and so are sequences with equal room left, so the driver packs numbers of
pieces, not pieces: its work is bounded by the length of a sequence, whatever the corpus.
"""

from __future__ import annotations

import os
import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from flowsieve.llm.tables import quoted, unused, written

SEQUENCE_TOKENS = 2048
#: How much the room left for tokens, documents and attention cost counts when a piece looks for its sequence.
WEIGHTS = (1.0, 0.5, 0.5)
#: Words whose token ids a worker remembers: the first ones it meets, which are the frequent ones.
KNOWN_WORDS = 600_000
#: White space for Python, but not for tokenizers.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


def _known_words(tokenizer_file: str) -> dict[str, bytes]:
    """The words that this worker process has tokenized so far.

    Functions reach a worker by value, with new globals for every task; a module made here
    lasts as long as the process.
    """
    store = sys.modules.setdefault("token_ids_of_words", types.ModuleType("token_ids_of_words"))
    return vars(store).setdefault(tokenizer_file, {})


def _tokenize(tokenizer_file: str, end_id: int):
    """Each text's token ids as little-endian 32-bit numbers, with ``end_id`` at the end."""
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.encode_special_tokens = True  # the strings of special tokens are ordinary text
        known, end = _known_words(tokenizer_file), np.array([end_id], "<u4").tobytes()

        def encoded(texts: list[str]) -> list[bytes]:
            return [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

        def ids(texts: list[str]) -> list[bytes]:
            split = [[text] if any(c in text for c in _SEPARATORS) else text.split() for text in texts]
            parts = [list(map(known.get, words)) for words in split]
            open_ = [k for k, found in enumerate(parts) if None in found]
            new = list({word for k in open_ for word, part in zip(split[k], parts[k]) if part is None})
            found = dict(zip(new, encoded(new)))
            for k in open_:
                parts[k] = [found[word] if part is None else part for word, part in zip(split[k], parts[k])]
            if len(known) < KNOWN_WORDS:
                known.update(found)
            return [b"".join(part) + end for part in parts]

        for batch in batches:
            *others, text = batch.columns
            for row in range(0, len(text), 128):
                tokens = pa.array(ids([t or "" for t in text.slice(row, 128).to_pylist()]), pa.binary())
                yield pa.RecordBatch.from_arrays([*(c.slice(row, 128) for c in others), tokens], batch.schema.names)
    return tokenize


def token_pieces(docs: DataFrame, tokenizer_file: str, most_tokens: int = SEQUENCE_TOKENS, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of each text, cut into pieces of ``most_tokens``: the id column, ``piece``
    (from 0), ``start`` (ids before it), ``length`` and ``ids`` (little-endian 32-bit numbers).

    ``tokenizer_file`` is a JSON file of the tokenizers library that every worker can read.
    Its splits must never join text across white space, as is usual for vocabularies with
    word ends; words are then tokenized once and remembered.  ``end_id`` closes each
    document, so a null or empty text has one id.
    """
    tokens = docs.select(quoted(id_column).alias("id"), quoted(text_column).cast("string").alias("ids"))
    id_type = tokens.schema["id"].dataType.simpleString()
    tokens = tokens.mapInArrow(_tokenize(tokenizer_file, end_id), f"id {id_type}, ids binary")
    size = 4 * most_tokens
    last = F.floor((F.length("ids") - 1) / size).cast("int")
    pieces = tokens.select("id", "ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    part = F.substring("ids", F.col("piece") * size + 1, F.lit(size))
    return pieces.select(F.col("id").alias(id_column), "piece", (F.col("piece").cast("long") * most_tokens).alias("start"),
                         (F.length(part) / 4).cast("long").alias("length"), part.alias("ids"))


def best_fit(lengths: np.ndarray, counts: np.ndarray, most_tokens: int, most_documents: int, most_cost: int,
             weights: tuple[float, float, float] = WEIGHTS, rule: str = "norm") -> np.ndarray:
    """Pack ``counts[i]`` pieces of ``lengths[i]`` tokens each.

    Returns rows (length, first, count, sequence, offset): the pieces of that length with
    ranks first ... first + count - 1 go to the sequences from ``sequence`` on, one each,
    at ``offset``.  ``rule`` chooses among the sequences with room under every
    constraint: "norm" takes the one that the piece leaves the least weighted residual,
    "dot" that with the greatest weighted dot product of its residual and the piece.
    """
    capacity = np.array([most_tokens, most_documents, most_cost], float)
    scale = np.array(weights) / capacity ** 2
    # Ranges of sequences with equal room: what is left, how many, the first.
    room, size, begin = np.zeros((0, 3)), np.zeros(0, np.int64), np.zeros(0, np.int64)
    used, out = 0, []
    order = np.argsort(-lengths)
    smallest = np.array([lengths.min(initial=most_tokens), 1, lengths.min(initial=most_tokens) ** 2], float)
    for length, count in zip(lengths[order].tolist(), counts[order].tolist()):
        item, first = np.array([length, 1, length ** 2], float), 0
        if (item > capacity).any():
            raise ValueError(f"a piece of {length} tokens does not fit into an empty sequence")
        while count:
            fits = np.flatnonzero((room >= item).all(1))
            if not len(fits):
                # The first piece of a new sequence makes it the best fit for the next ones of this length.
                each = int((capacity // item).min())
                groups = [(count // each, each), (1, count % each)]
                for sequences, pieces in groups:
                    if sequences and pieces:
                        for k in range(pieces):
                            out.append((length, first, sequences, used, k * length))
                            first += sequences
                        room = np.vstack([room, capacity - pieces * item])
                        size, begin = np.append(size, sequences), np.append(begin, used)
                        used += sequences
                break
            left = room[fits]
            value = ((left - item) ** 2 @ scale) if rule == "norm" else -(left * item @ scale)
            best = fits[np.argmin(value)]
            placed = min(count, int(size[best]))
            out.append((length, first, placed, int(begin[best]), int(most_tokens - room[best, 0])))
            if placed < size[best]:
                room = np.vstack([room, room[best]])
                size, begin = np.append(size, size[best] - placed), np.append(begin, begin[best] + placed)
                size[best] = placed
            room[best] -= item
            first, count = first + placed, count - placed
        open_ = (room >= smallest).all(1)
        room, size, begin = room[open_], size[open_], begin[open_]
    return np.array(out, np.int64).reshape(-1, 5)


def _place(plan):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value
        keys = rows[:, 0] << 40 | rows[:, 1]
        for batch in batches:
            *others, length, rank = batch.columns
            length, rank = length.to_numpy(), rank.to_numpy()
            at = np.searchsorted(keys, length << 40 | rank, "right") - 1
            row = rows[at]
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array(length), pa.array(row[:, 3] + rank - row[:, 1]), pa.array(row[:, 4])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])
    return place


def pack(pieces: DataFrame, most_tokens: int = SEQUENCE_TOKENS, most_documents: int | None = None,
         most_cost: int | None = None, weights: tuple[float, float, float] = WEIGHTS,
         rule: str = "norm") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    A piece has ``length`` tokens, 1 to ``most_tokens``.  A sequence holds at most ``most_tokens``
    tokens and ``most_documents`` pieces, whose squared lengths add up to ``most_cost`` at
    most; the last two don't bind by default, but what is left of them counts in the choice
    of a sequence.  Offsets follow each other without gaps.
    For ``weights`` (of tokens, documents, cost) and ``rule`` see ``best_fit``.
    """
    pieces = written(pieces.drop("sequence_id", "offset"), "pieces")
    others = [c for c in pieces.columns if c != "length"]
    counts = pieces.groupBy("length").agg(F.count("*").alias("pieces")).toPandas()  # at most a row for each length
    plan = best_fit(counts["length"].to_numpy(np.int64), counts["pieces"].to_numpy(np.int64), most_tokens,
                    most_documents or most_tokens, most_cost or most_tokens ** 2, weights, rule)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    # Ranks among the pieces of a length, counted in buckets so that no length is one task's work.
    buckets = 1 + int(counts["pieces"].sum()) // 10_000
    bucket, count, rank, earlier = (unused(pieces.columns, name) for name in ("bucket", "count", "rank", "earlier"))
    dealt = pieces.withColumn(bucket, F.pmod(F.xxhash64(*map(quoted, others)), F.lit(buckets)))
    within = F.row_number().over(Window.partitionBy("length", bucket).orderBy(*map(quoted, others)))
    sizes = dealt.groupBy("length", bucket).agg(F.count("*").alias(count))
    before = F.sum(count).over(Window.partitionBy("length").orderBy(bucket)) - F.col(count)
    ranked = dealt.withColumn(rank, within).join(
        sizes.select("length", bucket, before.alias(earlier)), ["length", bucket])
    ranked = ranked.select(*map(quoted, others), "length", (F.col(earlier) + F.col(rank) - 1).alias(rank))
    ranked = ranked.toDF(*(f"c{k}" for k in range(len(ranked.columns))))  # mapInArrow takes no names with dots
    placed = StructType([*ranked.schema[:-1],
                         StructField("sequence_id", LongType()), StructField("offset", LongType())])
    sent = pieces.sparkSession.sparkContext.broadcast(plan)  # bounded by the length of a sequence
    return ranked.mapInArrow(_place(sent), placed).toDF(*others, "length", "sequence_id", "offset").select(
        *map(quoted, pieces.columns), "sequence_id", "offset")
