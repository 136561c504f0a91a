"""Periodic runs against a search of every period at every place."""

import hashlib
import re
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratinglab.llm.periodic import collapse_runs, frequent_segments, lag_scan, run_report


def runs_by_force(words, least=24, times=3):
    found = {}
    for q in range(1, len(words) // times + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i - start + q >= max(least, times * q):
                    found.setdefault((start, i + q), q)  # the smallest period comes first
                start = i + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def left_by_force(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def runs_by_segments(words, least, times):
    codes = np.unique(words, return_inverse=True)[1].astype(np.int64)
    found = [(a + s, n, q) for a, b in frequent_segments(codes, np.zeros(len(codes), np.int64), least, times)
             for s, n, q in lag_scan(codes[a:b], least, times)]
    return sorted(found)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.text("abc", min_size=1, max_size=6), st.integers(1, 6)), min_size=1, max_size=8),
       st.sampled_from([(24, 3), (6, 3), (4, 2), (8, 4)]))
def test_all_runs_of_small_alphabets(pieces, limits):
    words = list("".join(p * n for p, n in pieces))
    assert runs_by_segments(words, *limits) == runs_by_force(words, *limits)


def test_large_periods_and_nested_runs():
    rng = np.random.default_rng(5)
    inner = [f"w{i}" for i in rng.integers(0, 40, 300)]
    words = ["x"] * 50 + (inner + ["y", "z"] * 20) * 4 + inner[:7] + ["end"]
    found = runs_by_segments(words, 24, 3)
    assert found == runs_by_force(words)
    assert (49 + 1, 4 * 340 + 7, 340) in found


# Invented for the test: loops in and around ordinary words, nulls, blanks and repeated rows.
TEXTS = [None, "", " \n\t ", "one two three", "go " * 23, "go " * 24, "a b c " * 8 + "a b", "x " * 30 + "y " * 30,
         "lead in " + "one two three four five six seven eight nine " * 3 + "way out", "a b c " * 8 + "a b",
         "Go go " * 12, "über 漢字\x1c 😀\xa0x " * 9, ("p q " * 15 + "stop ") * 5]


def test_report(documents):
    rows = [(i * 5 % 13, t) for i, t in enumerate(TEXTS)]
    expected = set()
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_force(words)
        top = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
        digest = hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in sorted(runs, key=lambda r: (r[0], r[2]))).encode())
        expected.add((doc, len(runs), *(top or (None,) * 3), 1000 * top[1] // top[2] if top else None, digest.hexdigest(),
                      hashlib.sha256(left_by_force(words, runs).encode()).hexdigest()))
    assert {tuple(r) for r in run_report(documents(rows)).collect()} == expected


def test_very_long_texts(documents):
    rows = [(1, "again " * 300_000), (2, " ".join(f"w{i % 50_000}" for i in range(200_000)))]
    found = {r["doc_id"]: r for r in collapse_runs(documents(rows)).collect()}
    assert [tuple(r) for r in found[1]["runs"]] == [(0, 300_000, 1)] and found[1]["collapsed"] == "again"
    assert [tuple(r) for r in found[2]["runs"]] == [(0, 200_000, 50_000)]


def test_empty_table_and_bad_limits(documents):
    assert run_report(documents([])).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(documents([]), times=1)
