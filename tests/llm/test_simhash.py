"""SimHash components against comparing every pair of fingerprints."""

import re

import numpy as np
import xxhash

from ratinglab.llm.components import connected_components
from ratinglab.llm.queries import similar_documents
from ratinglab.llm.simhash import majority_bits, near_duplicates

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    counts = [0] * 64
    for s in shingles:
        h = xxhash.xxh64_intdigest(s.encode(), 42)
        for b in range(64):
            counts[b] += h >> b & 1
    return sum(1 << b for b in range(64) if 2 * counts[b] > len(shingles))


def reach(prints):
    """The smallest id reachable from each id over links of at most 4 bits."""
    root = {d: d for d in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(prints)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: find(d) for d in ids}


def check(result, rows):
    prints = {d: fingerprint(t) for d, t in rows}
    component = reach(prints)
    assert {tuple(r) for r in result.collect()} == {(d, f"{prints[d]:016x}", component[d]) for d in prints}


def test_odd_texts(documents, odd_rows):
    check(near_duplicates(documents(odd_rows)), odd_rows)


def test_corpus(spark, corpus):
    check(similar_documents(spark, corpus[0]), corpus[1])


def test_a_large_group_of_near_copies(documents):
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[:i % 390] + [f"new{i}"] + words[i % 390 + 1:])) for i in range(300)]
    check(near_duplicates(documents(rows)), rows)


def test_empty_table(documents):
    assert near_duplicates(documents([])).count() == 0


def test_majority_over_more_hashes_than_a_lane_counts():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 200_001, np.uint64)
    counts = np.array([0, 140_000, 0, 60_000, 1])
    bits = majority_bits(hashes, counts)
    at = np.cumsum(counts)
    for i, n in enumerate(counts):
        part = hashes[at[i] - n:at[i]]
        want = sum(1 << b for b in range(64) if n and 2 * int(((part >> np.uint64(b)) & np.uint64(1)).sum()) > n)
        assert int(bits[i]) == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100)] + [(1000, 1001 + i) for i in range(50)] + [(5, 5)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["root"], set()).add(r["node"])
    assert sorted(map(sorted, groups.values())) == [list(range(101)), list(range(1000, 1051))]
