"""Alignment of two tokenizers, compared with plain loops over tokens."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowsieve.llm import alignment, spills

# Made-up texts: markup of special tokens, a character that stands for spaces in pieces, scripts, and long repeats.
TEXTS = ["The cat sat on the mat.", "the cat  sat\n\n on <|endoftext|> a <s>mat</s>", "naïve café – déjà vu", "日本語のテキスト。 中文", "a▁b", "", None,
         "🙂🙃 x", "=" * 900, " " * 300, "The cat sat on the mat.", "x", "1234567 891011 \t tab 　 wide", "ab" * 700]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts, files):
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in own)}
    bytes_a = lambda i: bytes(byte[c] for c in first.id_to_token(i))
    bytes_b = lambda i: bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found, counts = [], Counter()
    for text in texts:
        whole = f" {text or ''}".encode()
        a, b = first.encode(f" {text or ''}", add_special_tokens=False).ids, second.encode(text or "")
        groups = []
        if text and b"".join(map(bytes_a, a)) == whole == b"".join(map(bytes_b, b)):
            ends = [list(np.cumsum([len(f(i)) for i in ids])) for f, ids in ((bytes_a, a), (bytes_b, b))]
            begin = 0
            for end in sorted(set(ends[0]) & set(ends[1])):
                groups.append([[i for i, e in zip(ids, of) if begin < e <= end] for ids, of in zip((a, b), ends)])
                begin = end
        links = [(x, y) for left, right in groups for x in left for y in right]
        counts.update(set(links))
        found.append((groups, links))
    highest = defaultdict(int)
    for (x, _), count in counts.items():
        highest[x] = max(highest[x], count)
    for groups, links in found:
        yield (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
               ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups),
               sum(counts[x] == highest[x[0]] for x in links), sum(counts[x] for x in links))


def test_links_match_plain_loops(spark, files, monkeypatch):
    monkeypatch.setattr(spills, "RUN_KEYS", 40)
    monkeypatch.setattr(spills, "PART_BYTES", 300)
    monkeypatch.setattr(alignment, "_TOGETHER", 60)
    docs = spark.createDataFrame([(f"d{k}", text, k) for k, text in enumerate(TEXTS)], "doc_id string, text string, run int").repartition(3)
    found = {row.doc_id: tuple(row)[1:] for row in alignment.align_tokenizers(docs, *files).collect()}
    assert found == {f"d{k}": row for k, row in enumerate(plain(TEXTS, files))}
    assert alignment.align_tokenizers(docs.limit(0), *files, kept=F.length).count() == 0


def test_fast_encoding_equals_that_of_the_file(files, spark, data_root):
    texts = [row.text for row in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("text").collect() if row.text]
    both, plain_ = alignment.ByteLevel(files[0]), Tokenizer.from_file(files[0])
    assert [both.encode(text) for text in texts] == [encoding.ids for encoding in plain_.encode_batch(texts, add_special_tokens=False)]


def test_merged_counts_are_those_of_all_runs(monkeypatch):
    monkeypatch.setattr(spills, "_BLOCK", 7)
    rng = np.random.default_rng(2)
    runs = [(np.unique(rng.integers(0, 900, size)), None) for size in (0, 1, 50, 300, 300, 1200)]
    runs = [(keys, rng.integers(0, 5, len(keys))) for keys, _ in runs]
    keys, totals, highest = spills.merge_runs(runs, 4)
    expected = Counter()
    for own, counts in runs:
        expected.update(dict(zip(own.tolist(), counts.tolist())))
    assert dict(zip(keys.tolist(), totals.tolist())) == dict(expected) and (np.diff(keys) > 0).all()
    best = {side: max(n for k, n in expected.items() if k >> 4 == side) for side in {k >> 4 for k in expected}}
    assert highest.tolist() == [expected[k] == best[k >> 4] for k in keys.tolist()]
