"""A classifier of toxic texts, trained on labelled ones.

A word is the average of the vectors of its character n-grams, so misspellings and new
forms of a word are close to it.  A passage is the average of its words, and a linear
softmax judges it; n-gram vectors and softmax are trained together.  A text is as toxic as
its worst passage, so a long text does not dilute an insult.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowsieve.llm.tables import quoted
from flowsieve.llm.words import Words, spaced, split_words, text_slices

NGRAMS = (4, 5, 6)
BUCKET_BITS = 18
DIMENSIONS = 4
PASSAGE_WORDS = 40
#: The classifier is fitted on at most so many labelled texts of each class, of at most so
#: many bytes in all, as the driver holds them.  Texts are learnt and scored whole.
SAMPLE_TEXTS = 2_000
SAMPLE_BYTES = 40_000_000
ROUNDS, WARM_UP, RATE = 120, 20, 0.1


class Model(NamedTuple):
    """What the softmax makes of each n-gram (log-odds of "toxic" for its vector), and of no words."""

    ngram_logits: np.ndarray
    bias: float


def _word_ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length in ``NGRAMS``: the hashed n-grams of all words, a space at both ends
    of a word included, and the word each belongs to."""
    text, place = spaced(words)
    size = words.end - words.begin
    rolling, done = np.zeros(len(text), np.uint32), 0
    padded = np.concatenate([text, np.zeros(max(NGRAMS), np.uint8)]).astype(np.uint32)
    for n in NGRAMS:
        for k in range(done, n):
            rolling = rolling * np.uint32(0x01000193) + padded[k:k + len(text)]
        done = n
        count = np.maximum(size + 3 - n, 0)
        word = np.repeat(np.arange(len(size)), count)
        at = np.repeat(place - 1 - (np.cumsum(count) - count), count) + np.arange(len(word))
        mixed = (rolling[at] ^ np.uint32(n)) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        yield (mixed * np.uint32(0x85EBCA77)) >> np.uint32(32 - BUCKET_BITS), word


def _passages(first: np.ndarray) -> np.ndarray:
    """Where passages of about ``PASSAGE_WORDS`` words begin, for texts beginning at ``first``;
    none crosses from one text into the next."""
    starts = [np.arange(a, max(b - PASSAGE_WORDS // 2, a + 1), PASSAGE_WORDS) for a, b in zip(first[:-1], first[1:]) if b > a]
    return np.concatenate(starts) if starts else np.zeros(0, np.int64)


def _telling(held: np.ndarray, rate: float) -> np.ndarray:
    """Which n-grams tell the labels apart, given how many texts of each label hold them:
    those whose share of toxic texts would not come about by chance in any of them.  The
    others get no vector, as they would only be learnt by heart."""
    total = held.sum(0)
    share = held[1] / np.maximum(total, 1)
    part = lambda p, q: np.where(p > 0, p * np.log(np.maximum(p, 1e-12) / q), 0)
    return total * (part(share, rate) + part(1 - share, 1 - rate)) > np.log(max(np.count_nonzero(total), 1)) + 2


def _fitting_bias(score: np.ndarray, target: np.ndarray, weight: np.ndarray) -> float:
    """The bias under which the odds add up to the number of toxic passages."""
    low, high = -60.0, 60.0
    for _ in range(40):
        bias = (low + high) / 2
        more = ((1 / (1 + np.exp(-np.clip(score + bias, -30, 30))) - target) * weight).sum() > 0
        low, high = (low, bias) if more else (bias, high)
    return bias


def train(texts: list[str], toxic: np.ndarray, seed: int = 0) -> Model:
    """Fit n-gram vectors and softmax to texts and their labels (0 or 1).

    At first every passage counts with its text's label, later only the worst one of each text.
    """
    table, ngrams, owners, first, kinds = {}, [], [], [0], []
    for _, data, offsets in text_slices(pa.array(texts, pa.large_string())):
        words = split_words(data, offsets)
        forms = [words.data[a:b].tobytes() for a, b in zip(words.begin, words.end)]
        kinds += [table.setdefault(form, len(table)) for form in forms]
        first += (first[-1] + words.first[1:]).tolist()
    # Each distinct word is spelled out once.
    for row, data, offsets in text_slices(pa.array([w.decode("utf-8", "replace") for w in table], pa.large_string())):
        words = split_words(data, offsets)
        for grams, word in _word_ngrams(words):
            ngrams.append(grams)
            owners.append(np.searchsorted(words.first, word, "right") - 1 + row)
    kinds, first = np.array(kinds, np.int64), np.array(first)
    if not len(kinds) or toxic.min() == toxic.max():
        rate = np.clip(np.mean(toxic) if len(toxic) else 0.0, 0.01, 0.99)
        return Model(np.zeros(1 << BUCKET_BITS, np.float32), float(np.log(rate / (1 - rate))))
    ngrams, owners = np.concatenate(ngrams), np.concatenate(owners)
    share = 1 / np.maximum(np.bincount(owners, minlength=len(table)), 1)
    by_word = np.argsort(owners, kind="stable")
    spelled = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(table)))])
    held = np.zeros((2, 1 << BUCKET_BITS))
    for label, a, b in zip(toxic, first[:-1], first[1:]):
        own = np.unique(kinds[a:b])
        held[label, np.unique(np.concatenate([ngrams[:0], *(ngrams[by_word[spelled[w]:spelled[w + 1]]] for w in own)]))] += 1
    telling = _telling(held, toxic.mean())[ngrams]
    used, ngrams = np.unique(ngrams[telling], return_inverse=True)
    owners = owners[telling]
    starts = _passages(first)
    lengths = np.diff(np.append(starts, len(kinds)))
    passage = np.repeat(np.arange(len(starts)), lengths)
    text = np.searchsorted(first, starts, "right") - 1
    target = toxic[text].astype(float)
    begins = np.flatnonzero(np.diff(text, prepend=-1))

    # Words without such n-grams add nothing but their number.
    spoken = np.isin(kinds, owners)
    kinds, passage = kinds[spoken], passage[spoken]

    random = np.random.default_rng(seed)
    vectors, softmax, bias = random.normal(0, 0.1, (len(used), DIMENSIONS)), random.normal(0, 1, DIMENSIONS), 0.0
    seen = [0.0, 0.0]
    average = lambda rows, of, n, weight: np.stack([np.bincount(rows, c[of], n) for c in weight.T], 1)
    for turn in range(ROUNDS):
        meanings = average(owners, ngrams, len(table), vectors) * share[:, None]
        passages = average(passage, kinds, len(starts), meanings) / lengths[:, None]
        score = passages @ softmax
        weight = 1 / np.bincount(text, minlength=len(texts))[text]
        if turn >= WARM_UP:
            worst = np.maximum.reduceat(score, begins)[np.searchsorted(text[begins], text)]
            weight = (score >= worst).astype(float)
        bias = _fitting_bias(score, target, weight)
        error = (1 / (1 + np.exp(-np.clip(score + bias, -30, 30))) - target) * weight
        back = average(kinds, passage, len(table), error[:, None] * softmax / lengths[:, None]) * share[:, None]
        for k, (values, step) in enumerate(((vectors, average(ngrams, owners, len(used), back)), (softmax, error @ passages))):
            seen[k] = 0.9 * seen[k] + 0.1 * np.square(step)
            values -= RATE * step / (np.sqrt(seen[k]) + 1e-9)
    logits = np.zeros(1 << BUCKET_BITS, np.float32)
    logits[used] = vectors @ softmax
    return Model(logits, float(bias))


def text_scores(model: Model, words: Words) -> np.ndarray:
    """The probability that each text of a slice is toxic; of one without words, the bias alone."""
    n = len(words.begin)
    total, count = np.zeros(n), np.zeros(n)
    for grams, word in _word_ngrams(words):
        total += np.bincount(word, model.ngram_logits[grams], n)
        count += np.bincount(word, minlength=n)
    logits = np.full(len(words.first) - 1, min(model.bias, 0.0))
    starts = _passages(words.first)
    if len(starts):
        means = np.add.reduceat(total / np.maximum(count, 1), starts) / np.diff(np.append(starts, n))
        text = np.searchsorted(words.first, starts, "right") - 1
        begins = np.flatnonzero(np.diff(text, prepend=-1))
        logits[text[begins]] = np.maximum.reduceat(means, begins) + model.bias
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def draw_sample(rows: DataFrame, label_column: str, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """One row for each of the first ``sample`` texts of each label, 0 and 1, by ``order``, a hash
    of the text.  Copies would fill the sample with a few texts.  Where the ``size`` of a label's
    texts adds up to more than ``SAMPLE_BYTES``, the longest are left out."""
    texts = rows.dropDuplicates([label_column, "order"])
    drawn = [texts.filter(quoted(label_column) == k).orderBy("order").limit(sample) for k in (0, 1)]
    total = F.sum("size").over(Window.partitionBy(quoted(label_column)).orderBy("size", "order"))
    return drawn[0].union(drawn[1]).withColumn("total", total).filter(F.col("total") <= SAMPLE_BYTES).drop("total")


def fit_toxicity(texts: DataFrame, text_column: str = "text", label_column: str = "toxic",
                 sample: int = SAMPLE_TEXTS) -> Model:
    """A model fitted on at most ``sample`` distinct texts with label 1 and as many with label 0,
    drawn by a hash of the text.  Rows with a null text or another label are passed over."""
    text, label = quoted(text_column), quoted(label_column)
    known = texts.filter(text.isNotNull() & label.isin(0, 1)).select(
        text.alias("text"), label.cast("int").alias("label"), F.xxhash64(text).alias("order"), F.octet_length(text).alias("size"))
    # Drawn from hashes, so that only the texts of the sample are moved.
    drawn = draw_sample(known.drop("text"), "label", sample)
    rows = known.join(F.broadcast(drawn.drop("size")), ["label", "order"]).dropDuplicates(["label", "order"]).toArrow()
    rows = rows.sort_by([("label", "ascending"), ("order", "ascending")])
    return train(rows.column("text").to_pylist(), rows.column("label").to_numpy())


def score_toxicity(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """``docs`` with the column ``toxicity``, the probability that the whole text is toxic.

    A null or empty text, or one without words, gets the probability of no evidence,
    which never exceeds one half.  A column ``toxicity`` of ``docs`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))  # 2^18 numbers, plain so that workers need no package
    own = [c for c in docs.columns if c != "toxicity"]
    plain = docs.select(*[quoted(c).alias(f"c{i}") for i, c in enumerate(own)], F.lit(0.0).alias("toxicity"))
    text_at = own.index(text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [text_scores(Model(*sent.value), split_words(data, offsets))
                      for _, data, offsets in text_slices(batch.column(text_at))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(np.concatenate([np.zeros(0), *scores]))],
                                             batch.schema.names)

    return plain.mapInArrow(score, plain.schema).select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(own)], "toxicity")
