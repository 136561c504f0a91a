"""Periodic runs: stretches of words that repeat with a fixed period, as in looping or templated text.

A word of a run that is at least three periods long occurs at least three
times in it.  So a word that is rarer than that within its segment splits the
segment there, and the pieces are counted again, until every word left is
frequent in its own segment.  Ordinary prose falls apart in a few steps.  What
survives is scanned at every lag.  Within a run, a block of words equals the
block one period later.  Blocks at fixed steps, about half as long as the
shortest run of that period, are compared by rolling hashes, and each hit is
extended word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
PAIRS = 1_000_000          # of blocks compared at once
BATCH_WORDS = 500_000      # of whole texts, split together

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def frequent_segments(words: np.ndarray, text: np.ndarray, min_words: int = MIN_WORDS,
                      times: int = MIN_PERIODS) -> list[tuple[int, int]]:
    """Stretches (first, end) in which each word occurs ``times`` times or more.

    ``words`` are word numbers and ``text`` says which text each stands in.
    Only segments that lost a word are counted again.
    """
    done, at, segment = [], np.arange(len(words)), text
    different = int(words.max()) + 1 if len(words) else 1
    while len(at):
        _, name, n = np.unique(segment * different + words[at], return_inverse=True, return_counts=True)
        before = np.bincount(segment)
        stays = n[name] >= times
        at, segment = at[stays], segment[stays]
        if not len(at):
            break
        cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(segment) != 0)) + 1
        first, end = np.concatenate(([0], cut)), np.concatenate((cut, [len(at)]))
        size = end - first
        whole = size == before[segment[first]]
        done += [(int(at[a]), int(at[b - 1]) + 1) for a, b in zip(first[whole & (size >= min_words)],
                                                                  end[whole & (size >= min_words)])]
        again = ~whole & (size >= min_words)
        keep = np.repeat(again, size)
        at, segment = at[keep], np.repeat(np.arange(again.sum()), size[again])
    return sorted(done)


def _mismatch(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """The first place from ``at`` on, going right or left, where the word ``lag`` later is another."""
    size = 64
    while 0 <= at < len(words) - lag:
        low, high = (at, min(at + size, len(words) - lag)) if step > 0 else (max(0, at - size + 1), at + 1)
        differ = np.flatnonzero(words[low:high] != words[low + lag:high + lag])
        if len(differ):
            return low + int(differ[0 if step > 0 else -1])
        at, size = (high if step > 0 else low - 1), 2 * size
    return at


def _covered(lag: np.ndarray, at: np.ndarray, end: np.ndarray, found: dict[int, list[tuple[int, int]]]) -> np.ndarray:
    """Whether a hit lies in a run whose period divides its lag: then it is that run again."""
    covered = np.zeros(len(lag), bool)
    for period, runs in found.items():
        multiple = np.flatnonzero(lag % period == 0)
        if len(multiple):
            run_start, run_end = np.array(sorted(runs)).T
            last = np.searchsorted(run_start, at[multiple], "right") - 1
            covered[multiple] |= (last >= 0) & (run_end[last] >= end[multiple])
    return covered


def lag_scan(words: np.ndarray, min_words: int = MIN_WORDS, times: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of one segment."""
    n = len(words)
    code = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    code = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    code ^= code >> np.uint64(32)
    power = np.full(n + 1, 0xD6E8FEB86659FD93, np.uint64)
    power[0] = 1
    power = np.cumprod(power, dtype=np.uint64)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(code * power[:n], dtype=np.uint64)))
    found: dict[int, list[tuple[int, int]]] = {}
    seen, low = set(), 1
    while low <= n // times:
        # no lag below ``high`` is a multiple of another from ``low`` on
        high = min(2 * low, n // times + 1, low + max(1, PAIRS * low // n))
        lags = np.arange(low, high)
        equal_words = np.maximum(min_words, times * lags) - lags  # at least, in a run of this period
        step = np.maximum(1, equal_words // 2)
        size = equal_words - step + 1
        blocks = np.maximum(0, (n - lags - size) // step + 1)
        lag, step, size = np.repeat(lags, blocks), np.repeat(step, blocks), np.repeat(size, blocks)
        at = (np.arange(len(lag)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * step
        end = at + lag + size
        equal = (total[at + size] - total[at]) * power[lag] == total[end] - total[at + lag]
        lag, at, end = lag[equal], at[equal], end[equal]
        new = ~_covered(lag, at, end, found)
        scanned, reach = 0, 0
        for q, i in zip(lag[new].tolist(), at[new].tolist()):
            if q == scanned and i < reach:
                continue
            start, reach = _mismatch(words, i, q, -1) + 1, _mismatch(words, i, q, 1)
            scanned, last = q, reach + q
            if last - start >= max(min_words, times * q) and (start, last) not in seen:
                seen.add((start, last))
                found.setdefault(q, []).append((start, last))
        low = high
    return sorted((start, last - start, q) for q, runs in found.items() for start, last in runs)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and words of some texts at a time."""
    docs, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words = (text.as_py() or "").encode().split()
            docs.append(doc)
            texts.append(words)
            size += len(words) + 1
            if size >= BATCH_WORDS:
                yield docs, texts
                docs, texts, size = [], [], 0
    if docs:
        yield docs, texts


def _scan(min_words: int, times: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, texts in _batches(batches):
            number = defaultdict(count().__next__)
            sizes = np.array([len(t) for t in texts])
            words = np.fromiter((number[w] for t in texts for w in t), np.int64, sizes.sum())
            begin = np.cumsum(sizes) - sizes
            text = np.repeat(np.arange(len(texts)), sizes)
            runs: list[list[dict]] = [[] for _ in texts]
            for first, end in frequent_segments(words, text, min_words, times):
                for start, length, period in lag_scan(words[first:end], min_words, times):
                    runs[text[first]].append({"start": int(first - begin[text[first]]) + start,
                                              "length": length, "period": period})
            left = []
            for t, rs in zip(texts, runs):
                if rs:
                    gone = np.zeros(len(t), bool)
                    for r in rs:
                        gone[r["start"] + r["period"]:r["start"] + r["length"]] = True
                    t = [w for w, g in zip(t, gone.tolist()) if not g]
                left.append(b" ".join(t).decode())
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(sizes, pa.int64()), pa.array(runs, _RUNS),
                 pa.array(left, pa.string())], names=["doc_id", "n_words", "runs", "collapsed"])
    return run


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, times: int = MIN_PERIODS) -> DataFrame:
    """Every document's periodic runs, and its text with each run cut to one period.

    A run is a longest stretch of words with smallest period q, at least
    ``min_words`` words and ``times`` periods long.  Returns doc_id, n_words,
    runs (start, length and period in words, by start, then period) and
    collapsed: the words, joined by one blank, that no run contains after its
    first period.  Words are separated by blanks, tabs and line ends and
    compared exactly.  Null and blank texts have no words and collapse to an
    empty text.  Each row is handled on its own, so repeated rows and ids, null
    ids and other columns make no difference; a very long text takes time in
    proportion to its length, almost.  An empty table gives no rows.
    """
    if times < 2 or min_words < 2:
        raise ValueError("a run has at least two periods and two words")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scan(min_words, times),
                           "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, "
                           "collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the run with most periods, and digests of all runs and of the text left.

    Among equal numbers of periods the first run counts, then the shortest period.
    """
    found = collapse_runs(docs)
    # quotients of counts below 2**26 differ as doubles when they differ at all
    top = F.array_min(F.transform("runs", lambda r: F.struct(
        (-(r["length"] / r["period"])).alias("order"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(
        *[x for f in ("start", "length", "period") for x in (r[f].cast("string"), F.lit("\n" if f == "period" else ","))]))
    return found.withColumn("_top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_top.start", "_top.length", "_top.period",
        F.expr("1000 * _top.length div _top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
