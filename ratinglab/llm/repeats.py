"""Removal of passages that repeat across documents, by prefix-partitioned suffix trees.

Every 50-word window is a suffix cut at depth 50.  A window's group is named
by the least hash among the 8-word prefixes of the suffixes that start in it,
so equal windows, wherever they stand, share a group, and neighbouring windows
mostly do too.  Groups met in one document only are done.  For the others the
words are shuffled by group, and each task names the nodes of its groups'
suffix trees at depths 1, 2, 4 ... 50: two suffixes have the same name at a
depth if they run through the same node.  A node at depth 50 with several
documents is a repeat.  Groups too large for a task get the longest prefix,
the whole window: such a group is one node, and its least document is a plain
aggregate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.tables import saved

WINDOW = 50
PREFIX = 8
GROUP_DOCUMENTS = 20_000   # larger groups are split by whole windows
TASK_WORDS = 1_000_000     # of whole groups, named together

_NOTHING = hashlib.sha256(b"").hexdigest()


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _runs(codes: np.ndarray, length: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of every run of ``length`` codes."""
    n = max(0, len(codes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = (out ^ (out >> np.uint64(29))) * np.uint64(factor) + codes[i:i + n]
    return out ^ (out >> np.uint64(32))


def window_groups(codes: np.ndarray, window: int) -> np.ndarray:
    """The group of the window that starts at each word: the least hash of a prefix in it."""
    least, have, want = _runs(codes, PREFIX), 1, window - PREFIX + 1
    while have < want:
        step = min(have, want - have)
        least, have = np.minimum(least[:-step], least[step:]), have + step
    return least.view(np.int64)


def _stretches(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last position of each stretch of equal keys."""
    edge = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True]))) if len(keys) else np.zeros(1, int)
    return edge[:-1], edge[1:]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _outline(window: int):
    """Per document: word count, digest of its words, and the groups of its windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, digest, groups = [], [], []
            for text in batch["text"]:
                words = (text.as_py() or "").encode().split()
                count.append(len(words))
                digest.append(hashlib.sha256(b" ".join(words)).hexdigest())
                groups.append(np.unique(window_groups(_codes(words), window)) if len(words) >= window else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(count, pa.int64()), pa.array(digest, pa.string()),
                 pa.array(groups, pa.list_(pa.int64()))], names=["doc_id", "n_words", "digest", "groups"])
    return run


def _passages(window: int):
    """The words of all windows in shared groups, a row for each stretch of windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part, rows = batch.slice(start, 500), []
                for doc, text, shared in zip(part["doc_id"].to_pylist(), part["text"], part["small"]):
                    words = text.as_py().encode().split()
                    keys = window_groups(_codes(words), window)
                    first, end = _stretches(keys)
                    wanted = np.isin(keys[first], shared.values.to_numpy())
                    rows += [(int(keys[a]), doc, a, b" ".join(words[a:b + window - 1]))
                             for a, b in zip(first[wanted].tolist(), end[wanted].tolist())]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        names=["group", "doc_id", "at", "words"])
    return run


def _whole_windows(window: int):
    """Two hashes of every single window in the groups that are too large."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, shared in zip(batch["doc_id"].to_pylist(), batch["text"], batch["large"]):
                codes = _codes(text.as_py().encode().split())
                at = np.flatnonzero(np.isin(window_groups(codes, window), shared.values.to_numpy()))
                one, two = _runs(codes, window), _runs(codes, window, 0xD6E8FEB86659FD93)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one[at].view(np.int64)), pa.array(two[at].view(np.int64)),
                     pa.array(np.full(len(at), doc)), pa.array(at)], names=["one", "two", "doc_id", "at"])
    return run


def node_names(codes: np.ndarray, depth: int) -> np.ndarray:
    """For every suffix of ``codes``, the name of its node at ``depth``; equal names, equal first words."""
    names, have = np.unique(codes, return_inverse=True)[1], 1
    while have < depth:
        step = min(have, depth - have)
        pairs = names[:-step] * np.int64(len(codes) + 1) + names[step:]
        names, have = np.unique(pairs, return_inverse=True)[1], have + step
    return names


def _repeats(window: int, task_words: int):
    """Stretches of words covered by windows that also start in an earlier document."""
    def mark(docs: list[int], starts: list[int], passages: list[bytes]) -> pa.RecordBatch:
        split = [p.split() for p in passages]
        size = np.array([len(w) for w in split])
        names = node_names(_codes([w for words in split for w in words]), window)
        row = np.repeat(np.arange(len(size)), size)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
        inside = np.flatnonzero(nth <= size[row] - window)
        row, nth, names = row[inside], nth[inside], names[inside]
        doc = np.array(docs)[row]
        least = np.full(names.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, names, doc)
        hit = least[names] < doc
        row, at = row[hit], np.array(starts)[row[hit]] + nth[hit]
        first, end = _stretches(row * np.int64(1 << 32) + at - np.arange(len(at)))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(docs, np.int64)[row[first]]), pa.array(at[first].astype(np.int64)),
             pa.array((at[end - 1] + window).astype(np.int64))], names=["doc_id", "first", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, group = [], 0, None
        for batch in batches:
            for key, *row in zip(*(batch[c].to_pylist() for c in ("group", "doc_id", "at", "words"))):
                if key != group and size > task_words:
                    yield mark(*zip(*rows))
                    rows, size = [], 0
                rows.append(row)
                size, group = size + len(row[2]) // 6, key
        if rows:
            yield mark(*zip(*rows))
    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents without their repeated stretches."""
    for batch in batches:
        removed, kept = [], []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            words = text.as_py().encode().split()
            gone = np.zeros(len(words), bool)
            for span in spans:
                gone[span["first"]:span["end"]] = True
            removed.append(int(gone.sum()))
            kept.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g]).decode())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                         names=["doc_id", "n_removed", "kept_text"])


def remove_repeats(docs: DataFrame, window: int = WINDOW, group_documents: int = GROUP_DOCUMENTS,
                   task_words: int = TASK_WORDS) -> tuple[DataFrame, DataFrame]:
    """(outline, changed): every document's words, and the text left of those that lose some.

    A word goes if a window of ``window`` words that covers it also starts in
    a document with a smaller doc_id, as the input stands.  ``outline`` has
    doc_id, n_words, digest (SHA-256 of the words joined by blanks) and
    ``copy``: all words repeat those of an earlier document.  Copies of at
    least ``window`` words lose everything and aren't in ``changed``, which has
    doc_id, n_removed and kept_text.  Null texts have no words.  A null doc_id
    is neither earlier nor later than another.  Rows that repeat a doc_id and
    its text have the same result; an id must not stand for different texts.
    An empty table gives no rows.
    """
    if window < PREFIX:
        raise ValueError(f"window must be at least {PREFIX} words")
    outline = saved(_texts(docs).mapInArrow(
        _outline(window), "doc_id long, n_words long, digest string, groups array<long>"), "outlines")
    first = outline.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    outline = outline.join(first, "digest").withColumn("copy", F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)))
    groups = (outline.where(~F.col("copy") & F.col("doc_id").isNotNull() & (F.size("groups") > 0))
              .dropDuplicates(["doc_id"]).select("doc_id", F.explode("groups").alias("group")))
    shared = groups.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    of_doc = groups.join(shared, "group").groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("n") <= group_documents, F.col("group"))).alias("small"),
        F.collect_list(F.when(F.col("n") > group_documents, F.col("group"))).alias("large"))
    open_docs = saved(_texts(docs).join(of_doc, "doc_id"), "shared-texts")

    spans = (open_docs.where(F.size("small") > 0).mapInArrow(_passages(window), "group long, doc_id long, at long, words binary")
             .repartition("group").sortWithinPartitions("group")
             .mapInArrow(_repeats(window, task_words), "doc_id long, first long, end long"))
    large = open_docs.where(F.size("large") > 0)
    if not large.isEmpty():
        windows = large.mapInArrow(_whole_windows(window), "one long, two long, doc_id long, at long")
        least = windows.groupBy("one", "two").agg(F.min("doc_id").alias("least"))
        spans = spans.unionByName(windows.join(least, ["one", "two"]).where("doc_id > least").select(
            "doc_id", F.col("at").alias("first"), (F.col("at") + window).alias("end")))
    spans = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    changed = open_docs.dropDuplicates(["doc_id"]).join(spans, "doc_id").select("doc_id", "text", "spans").mapInArrow(
        _without, "doc_id long, n_removed long, kept_text string")
    return outline.select("doc_id", "n_words", "digest", "copy"), changed


def repeat_report(docs: DataFrame, window: int = WINDOW, **options) -> DataFrame:
    """doc_id, n_words, n_removed and kept_sha256, the digest of the words that stay, joined by blanks."""
    outline, changed = remove_repeats(docs, window, **options)
    changed = changed.select("doc_id", "n_removed", F.sha2("kept_text", 256).alias("kept"))
    whole = F.col("copy") & (F.col("n_words") >= window)
    return outline.join(changed, "doc_id", "left").select(
        "doc_id", "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(whole, F.lit(_NOTHING)).otherwise(F.coalesce("kept", "digest")).alias("kept_sha256"))
