"""Removed passages against a dictionary of all windows."""

import hashlib
import random
import re

import numpy as np
import pytest

from ratinglab.llm.queries import repeated_passages
from ratinglab.llm.repeats import node_names, repeat_report


def expected(rows, window=50):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - window + 1):
            first.setdefault(hash(tuple(words[doc][i:i + window])), doc)
    out = set()
    for doc, w in words.items():
        gone = [False] * len(w)
        for i in range(len(w) - window + 1):
            if first[hash(tuple(w[i:i + window]))] < doc:
                gone[i:i + window] = [True] * window
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        out.add((doc, len(w), sum(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


def test_odd_texts(documents, odd_rows):
    assert {tuple(r) for r in repeat_report(documents(odd_rows), 8).collect()} == expected(odd_rows, 8)


@pytest.mark.parametrize("options", [{}, {"group_documents": 3}, {"task_words": 200}])
def test_shared_passages(documents, options):
    rng = random.Random(4)
    pool = [[f"w{rng.randrange(30)}" for _ in range(40)] for _ in range(12)]
    rows = [(i, " ".join(w for _ in range(rng.randrange(6)) for w in
                         (rng.choice(pool)[rng.randrange(15):] + [f"own{rng.randrange(99)}"] * rng.randrange(3))))
            for i in range(120)]
    rows += [(500 + i, rows[i][1]) for i in range(20)] + [(900, "again " * 300), (901, "again " * 100)]
    assert {tuple(r) for r in repeat_report(documents(rows), 12, **options).collect()} == expected(rows, 12)


def test_corpus(spark, corpus):
    assert {tuple(r) for r in repeated_passages(spark, corpus[0]).collect()} == expected(corpus[1])


def test_empty_table(documents):
    assert repeat_report(documents([])).count() == 0


def test_names_are_equal_where_words_are():
    codes = np.random.default_rng(2).integers(0, 2, 300)
    for depth in (1, 3, 7):
        names = node_names(codes, depth)
        runs = [tuple(codes[i:i + depth]) for i in range(len(codes) - depth + 1)]
        assert len(names) == len(runs) and len(set(zip(names.tolist(), runs))) == len(set(runs)) == len(set(names.tolist()))
