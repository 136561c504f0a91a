"""Near-duplicates by SimHash, found through the bit counts of fingerprint segments.

A fingerprint is mapped to the numbers of set bits in its 2-bit segments.
Two fingerprints differ in at least as many bits as those counts differ in
total (Manhattan distance), so a grid join on the counts misses no pair, and
the fingerprints themselves then settle each candidate exactly.

The join: if two count vectors differ by at most 4 in total, then in one of
their halves they differ by at most 2, and there a vector exists within 1 of
both.  So each fingerprint enters, for either half, the cells of its own
counts and of all counts one step away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.components import connected_components
from ratinglab.llm.tables import saved

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_EVEN = np.uint64(0x5555555555555555)
_SMALL_CELL = 24


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of every run of ``words`` words, A-Z lower-cased; of all words if there are fewer."""
    found = (text or "").encode().translate(_LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    line, size = b" ".join(found), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in found])
    starts, ends = [0, *ends[:-1].tolist()], (ends - 1).tolist()
    return np.array([size(line[s:e], SEED) for s, e in zip(starts, ends[words - 1:] or ends[-1:])], np.uint64)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For consecutive runs of ``counts`` hashes: the bits set in more than half of each run.

    Sixteen-bit lanes count four bit positions at a time, over at most 65,535 hashes.
    """
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    pieces = -(-counts[full] // 65535)
    begin = np.repeat(np.cumsum(counts[full]) - counts[full], pieces)
    owner = np.repeat(np.arange(len(full)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.flatnonzero(nth == 0)
    lane = np.uint64(0x0001000100010001)
    for shift in range(16):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & lane, begin + nth * 65535)
        for quarter in range(4):
            ones = np.add.reduceat((sums >> np.uint64(16 * quarter)) & np.uint64(65535), first)
            out[full] |= (2 * ones > counts[full]).astype(np.uint64) << np.uint64(16 * quarter + shift)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``bits``, the SimHash of the whole text as a long; 0 if it has no words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                each = [shingle_hashes(t.as_py(), shingle_words) for t in part["text"]]
                bits = majority_bits(np.concatenate(each), np.array([len(h) for h in each], np.int64))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(bits.view(np.int64))],
                                                 names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, "doc_id long, bits long")


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """The number of set bits, 0 to 2, of each 2-bit segment, in that segment's place."""
    return (bits & _EVEN) + ((bits >> np.uint64(1)) & _EVEN)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The grid cells that each fingerprint enters."""
    for batch in batches:
        for start in range(0, len(batch), 20_000):
            bits = batch["bits"].slice(start, 20_000).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            counts = segment_counts(bits)
            cells, owners = [], []
            for half in range(2):
                own = (counts >> np.uint64(32 * half)) & np.uint64(0xFFFFFFFF)
                tag = np.uint64(half << 32)
                cells.append(own | tag)
                owners.append(bits)
                for segment in range(16):
                    at = np.uint64(2 * segment)
                    here = (own >> at) & np.uint64(3)
                    for fits, near in ((here < 2, own + (np.uint64(1) << at)), (here > 0, own - (np.uint64(1) << at))):
                        cells.append(near[fits] | tag)
                        owners.append(bits[fits])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (cells, owners)],
                                             names=["cell", "bits"])


def _spanning_links(bits: np.ndarray, most: int) -> list[np.ndarray]:
    """Links that join what belongs together among ``bits``, at most one per fingerprint."""
    links, rest = [], bits
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= most
            if near.any():
                hits, rest = rest[near], rest[~near]
                links.append(np.stack([np.full(len(hits), one), hits]))
                reached.extend(hits)
    return links


def _links(most: int):
    """Links within each cell; the rows come sorted by cell."""
    def within(cell: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
        edge = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
        size = np.diff(edge)
        links = []
        for k in np.flatnonzero(size > _SMALL_CELL):
            links += _spanning_links(bits[edge[k]:edge[k + 1]], most)
        small = np.repeat(size <= _SMALL_CELL, size)
        cell, bits = cell[small], bits[small]
        for gap in range(1, min(_SMALL_CELL, len(cell))):
            same = np.flatnonzero(cell[gap:] == cell[:-gap])
            if not len(same):
                break
            near = same[np.bitwise_count(bits[same] ^ bits[same + gap]) <= most]
            links.append(np.stack([bits[near], bits[near + gap]]))
        pairs = np.unique(np.concatenate(links, axis=1), axis=1) if links else np.zeros((2, 0), np.uint64)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in np.ascontiguousarray(pairs)],
                                          names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, bits = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            cell = np.concatenate([cell, batch["cell"].to_numpy(zero_copy_only=False)])
            bits = np.concatenate([bits, batch["bits"].to_numpy(zero_copy_only=False).view(np.uint64)])
            if len(cell) > 500_000 and cell[0] != cell[-1]:
                cut = np.searchsorted(cell, cell[-1])  # the last cell may go on
                yield within(cell[:cut], bits[:cut])
                cell, bits = cell[cut:], bits[cut:]
        if len(cell):
            yield within(cell, bits)

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Fingerprints that differ in at most ``max_bits`` bits (up to 4) link
    their documents; component_id is the smallest doc_id reachable.  Null and
    empty texts have fingerprint 0 and link like any other.  Documents with
    the same fingerprint are compared once, so repeated rows cost nothing more
    and agree.  Long texts are read whole.  An empty table gives no rows.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0 to 4: farther pairs may share no grid cell")
    own = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = own.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    cells = distinct.select("bits").mapInArrow(_cells, "cell long, bits long")
    links = (cells.repartition("cell").sortWithinPartitions("cell", "bits")
             .mapInArrow(_links(max_bits), "a long, b long"))
    roots = connected_components(links).withColumnRenamed("node", "bits")
    rooted = distinct.join(roots, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = saved(rooted.join(least, "root").select("bits", "component_id"), "components")
    return own.join(component, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
