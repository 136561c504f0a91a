"""Exact de-duplication against grouping in plain Python."""

import hashlib
import re

from ratinglab.llm.exact_dedup import exact_duplicates
from ratinglab.llm.queries import duplicate_texts


def expected(rows):
    classes = {}
    for doc, text in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        classes.setdefault(plain, []).append((-len(text or ""), doc))
    out = set()
    for plain, members in classes.items():
        keep = min(members)[1]
        digest = hashlib.sha256(plain.encode()).hexdigest()
        out |= {(doc, keep, len(members), doc == keep, digest) for _, doc in members}
    return out


def test_odd_texts(documents, odd_rows):
    assert {tuple(r) for r in exact_duplicates(documents(odd_rows)).collect()} == expected(odd_rows)


def test_tables_that_are_too_small_recurse(documents):
    rows = [(i, f"text {i % 40} " * 30) for i in range(200)]
    assert {tuple(r) for r in exact_duplicates(documents(rows), table_bytes=2000).collect()} == expected(rows)


def test_corpus(spark, corpus):
    assert {tuple(r) for r in duplicate_texts(spark, corpus[0]).collect()} == expected(corpus[1])


def test_empty_table(documents):
    assert exact_duplicates(documents([])).count() == 0
