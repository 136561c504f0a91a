"""Packed sequences: every token is placed once, within every limit, in few sequences."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ratinglab.llm.packing import Limits, _small_parts, _token_ids, _WordIds, pack_documents, plan_sequences
from ratinglab.llm.queries import packed_sequences

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, docs, tokens=4096, spare=1.02):
    tokenizer = Tokenizer.from_file(PATH)
    want = set()
    for doc, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), tokens)):
            part = np.array(ids[at:at + tokens], "<u4")
            want.add((doc, piece, at, len(part), zlib.crc32(part.tobytes())))
    assert {tuple(r)[:5] for r in rows} == want and len(rows) == len(want)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= tokens
    assert len(sequences) <= spare * sum(r["length"] for r in rows) / tokens + 1


def test_odd_texts(documents, odd_rows):
    check(pack_documents(documents(odd_rows), PATH, Limits(64)).collect(), odd_rows, 64)


def test_corpus(spark, corpus):
    check(packed_sequences(spark, corpus[0]).collect(), corpus[1])


def test_a_word_is_encoded_once_wherever_it_stands():
    # texts made up for the test
    texts = ["Do not. NOT so, do!", "", "x<|endoftext|> <|ENDOFTEXT|>, İx! dogs' it's, ΣΑΣ. 1.5, a\tb, ab\u0338="]
    _WordIds.path = None
    _token_ids(pa.array(texts[:1]), PATH, 1)
    assert set(_WordIds.ids) == {"", "do", "not", "so", ".", ",", "!"}
    ids, ends = _token_ids(pa.array(texts), PATH, 1)
    tokenizer = Tokenizer.from_file(PATH)
    for text, low, high in zip(texts, [0, *ends], ends):
        assert ids[low:high].tolist() == tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_memory_does_not_grow_with_the_batch():
    # texts made up for the test: 10 MB in one batch, with a null
    texts = [None] + [" ".join(f"word{(i * j) % 5000}" for j in range(1000)) for i in range(1250)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    usual, pool = pa.default_memory_pool(), pa.proxy_memory_pool(pa.default_memory_pool())
    pa.set_memory_pool(pool)
    try:
        done = 0
        for part in _small_parts(batch):
            _, ends = _token_ids(part["text"].fill_null(""), PATH, 1)
            done += len(ends)
    finally:
        pa.set_memory_pool(usual)
    assert done == len(texts)
    assert pool.max_memory() < 8_000_000


def test_empty_table(documents):
    assert pack_documents(documents([]), PATH).count() == 0


@pytest.mark.parametrize("fit", ["norm", "dot"])
def test_every_limit_holds(fit):
    rng = np.random.default_rng(3)
    limits = Limits(tokens=100, documents=6, attention=3000)
    counts = {int(n): int(rng.integers(1, 400)) for n in range(1, limits.piece_tokens() + 1)}
    sequences, placed = defaultdict(list), defaultdict(int)
    plan = plan_sequences(counts, limits, fit)
    for row, (length, rank, each, first, offset) in enumerate(plan):
        last = plan[row + 1][1] if row + 1 < len(plan) and plan[row + 1][0] == length else counts[length]
        assert placed[length] == rank
        for n in range(last - rank):
            sequences[first + n // each].append((offset + n % each * length, length))
            placed[length] += 1
    assert placed == counts
    for pieces in sequences.values():
        assert [o for o, _ in sorted(pieces)] == np.cumsum([0] + [n for _, n in sorted(pieces)])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 100 and len(pieces) <= 6 and sum(n * n for _, n in pieces) <= 3000
