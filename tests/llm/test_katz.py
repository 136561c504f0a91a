"""Katz backoff scores against the same model in plain dictionaries."""

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ratinglab.llm import katz
from ratinglab.llm.queries import language_model_scores

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def model(rows, train):
    """The probability function p(word, context), the base model, and the tokens of each text."""
    texts = {d: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [0] for d, t in rows}
    one = Counter(w for d in train for w in texts[d])
    two = Counter(p for d in train for p in zip([None] + texts[d], texts[d]))
    context, after = Counter(v for v, _ in two.elements()), defaultdict(list)
    for v, w in two:
        after[v].append(w)
    cut = katz.discounts([sum(c == r for c in two.values()) for r in range(1, 7)])
    n, v_size = sum(one.values()), len(one)
    base = lambda w: (one[w] + 0.1) / (n + 0.1 * (v_size + 1))
    seen = lambda w, v: (cut[two[v, w] - 1] if two[v, w] <= 5 else 1) * two[v, w] / (context[v] + 1)

    def p(w, v):
        if not context[v]:
            return base(w)
        if two[v, w]:
            return seen(w, v)
        return (1 - sum(seen(x, v) for x in after[v])) / (1 - sum(base(x) for x in after[v])) * base(w)

    return p, base, texts, one, n


def check(result, rows, train):
    p, base, texts, one, n = model(rows, train)
    got = {r["doc_id"]: r for r in result.collect()}
    assert got.keys() == texts.keys()
    for doc, tokens in texts.items():
        r = got[doc]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(one[w] > 0 for w in tokens), n)
        assert r["base_score"] == pytest.approx(sum(math.log10(base(w)) for w in tokens), rel=1e-9, abs=1e-9)
        assert r["score"] == pytest.approx(sum(math.log10(p(w, v)) for v, w in zip([None] + tokens, tokens)), rel=1e-9, abs=1e-9)
    return p, one


def test_odd_texts_and_normalisation(documents, odd_rows):
    rows = odd_rows + [(100 + i, "the cat sat on the mat " * (i % 4) + f"new{i} the dog") for i in range(30)]
    train = {d for d, _ in rows if d % 3}
    p, one = check(katz.score_texts(documents(rows), F.col("doc_id") % 3 != 0), rows, train)
    for context in (None, "the", "cat", "word", "never seen"):
        assert sum(p(w, context) for w in [*one, "an unseen word"]) == pytest.approx(1)


def test_corpus(spark, corpus):
    fold = lambda d: zlib.crc32(str(d).encode()) % 10
    result = language_model_scores(spark, corpus[0])
    check(result, corpus[1], {d for d, _ in corpus[1] if fold(d)})
    assert {r["doc_id"] for r in result.where("held_out").collect()} == {d for d, _ in corpus[1] if not fold(d)}


def test_copies_are_spread_over_buckets(documents):
    others = ["the dog sat", "the cat ran off", "a cat", "", None, "sat the cat sat"]
    rows = [(i, others[i // 500 % 6] if i % 500 == 0 else "The cat sat") for i in range(20_000)]
    docs, size = documents(rows), 8000
    check(katz.score_texts(docs, F.col("doc_id") % 3 != 0, size), rows, {d for d, _ in rows if d % 3})
    tokens = docs.select("doc_id", "text", F.lit(True).alias("train"))
    common, words, contexts = katz._common(tokens, size)
    entries = tokens.mapInArrow(katz._entries(common, katz._pair(words, contexts), 10), katz._ENTRIES)
    buckets = entries.groupBy("bucket").agg(F.sum(F.size("word")).alias("n")).collect()
    assert max(r["n"] for r in buckets) < 2 * size


def test_nothing_to_learn_from(documents):
    assert katz.score_texts(documents([]), F.lit(True)).count() == 0
    assert [tuple(r)[1:] for r in katz.score_texts(documents([(1, "a b")]), F.lit(None)).collect()] == [(3, 0, 0, 0.0, 0.0)]
