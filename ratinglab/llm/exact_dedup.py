"""Exact de-duplication by recursive hash partitioning and comparison of whole texts.

Each task first keeps one copy of every text it meets, so a text repeated
across the corpus leaves a task once.  Those copies are shuffled by digest;
each partition then fills a hash table of complete texts.  When a table is
full, texts that it doesn't hold are written out and partitioned again by
another hash, until all are settled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.tables import saved

TABLE_BYTES = 64 << 20
BLANKS = b" \t\n\v\f\r"

_COPIES = "digest string, copies long, chars long, keep_id long, content binary"
_COPIES_ARROW = pa.schema([("digest", pa.string()), ("copies", pa.int64()), ("chars", pa.int64()),
                           ("keep_id", pa.int64()), ("content", pa.binary())])


def _normal(text: str | None) -> bytes:
    return (text or "").encode().translate(None, BLANKS)


def _better(a: tuple, b: tuple) -> tuple:
    """Of two (chars, doc_id): the longer original text, then the smaller id, null last."""
    order = lambda x: (-x[0], x[1] is None, x[1] or 0)
    return a if order(a) <= order(b) else b


class _Table:
    """Complete texts by digest, with the copies seen and the row to keep."""

    def __init__(self, limit: int):
        self.limit, self.bytes, self.rows = limit, 0, {}

    def add(self, digest: str, content: bytes, copies: int, best: tuple) -> bool:
        """False if the text is new and the table is full."""
        held = self.rows.get(digest)
        if held is None:
            if self.bytes >= self.limit:
                return False
            self.rows[digest] = [content, copies, best]
            self.bytes += len(content) + 300
            return True
        if held[0] != content:
            raise ValueError(f"two different texts share the SHA-256 digest {digest}")
        held[1] += copies
        held[2] = _better(held[2], best)
        return True

    def batches(self, with_content: bool) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for digest, (content, copies, (chars, keep)) in self.rows.items():
            rows.append((digest, copies, chars, keep, content if with_content else None))
            size += len(content) * with_content
            if size > 8 << 20 or len(rows) >= 50_000:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) for c, f in zip(zip(*rows), _COPIES_ARROW)], schema=_COPIES_ARROW)


def _one_copy_a_task(limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Table(limit)
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                content = _normal(text)
                row = hashlib.sha256(content).hexdigest(), content, 1, (len(text), doc)
                if not table.add(*row):
                    yield from table.batches(True)
                    table = _Table(limit)
                    table.add(*row)
        yield from table.batches(True)
    return run


def _settle(limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Table(limit)
        for batch in batches:
            left = [r for r in zip(*(c.to_pylist() for c in batch.columns))
                    if not table.add(r[0], r[4], r[1], (r[2], r[3]))]
            if left:
                yield _batch(left)
        yield from table.batches(False)
    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digest = [hashlib.sha256(_normal(t.as_py())).hexdigest() for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(digest, pa.string())],
                                         names=["doc_id", "text_sha256"])


def text_classes(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """One row per distinct text, blanks aside: text_sha256, keep_id and group_size."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    open_rows = rows.mapInArrow(_one_copy_a_task(table_bytes // 2), _COPIES)
    settled, level = None, 0
    while open_rows is not None:
        part = saved(open_rows.repartition(F.xxhash64("digest", F.lit(level)))
                     .mapInArrow(_settle(table_bytes), _COPIES), "text-classes")
        done = part.where("content is null").select(
            F.col("digest").alias("text_sha256"), "keep_id", F.col("copies").alias("group_size"))
        settled = done if settled is None else settled.unionByName(done)
        left = part.where("content is not null")
        open_rows, level = (None if left.isEmpty() else left), level + 1
    return settled


def exact_duplicates(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Each document's class of equal texts and whether the document stays.

    Texts are equal when they are identical without blanks, tabs and line
    ends; null counts as empty.  The longest original text stays, then the
    smallest doc_id.  Rows that repeat a kept doc_id and its text stay too:
    nothing tells them apart.  An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    own = rows.mapInArrow(_digests, "doc_id long, text_sha256 string")
    return own.join(text_classes(docs, table_bytes), "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")
