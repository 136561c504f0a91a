"""Web archives in WARC files with a two-level index of their captures.

Each page becomes one compressed record.  The index holds a line per capture,
sorted by a key that starts with the reversed host name, so that a site's pages
lie together.  Its lines are compressed in blocks, and a small directory beside
each index file gives every block's first key and place.  To find a page, the
directory is searched by halves, the block read and, with the place it names,
the record: two short reads at known places, however large the archive is.

Tasks write and read the files in the shared store through ``pyarrow.fs``.  A
task gives its files new names and reports them once they are complete; what a
lost task has written is never referred to.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.tables import saved
from ratinglab.sources.storage import job_dir

REVISIT_BYTES = 100        # smaller payloads are always stored
FILE_BYTES = 1 << 30       # of one archive file
BLOCK_LINES = 3000
INDEX_FILE_LINES = 10_000  # at least; with MAX_INDEX_FILES files, they grow instead
MAX_INDEX_FILES = 4096     # so their list fits anywhere
TASK_BYTES = 16 << 20      # of records, read together
READ_GAP = 64 << 10        # records no farther apart are read at once
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURE = "key string, page_id long, file string, offset long, length long"
_RECORD = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")


def sort_key(url: str | None) -> str:
    """``http://www.Example.org/a?b#c`` as ``org,example,www)/a?b``; empty without a URL."""
    if not url or not url.strip():
        return ""
    place = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://", "", url.strip()).split("#", 1)[0]
    host, path = re.match(r"([^/?]*)(.*)", place, re.S).groups()
    host, _, port = host.rpartition("@")[2].lower().partition(":")
    name = ",".join(reversed(host.split("."))) + (f":{port}" if port not in ("", "80", "443") else "")
    return re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), f"{name}){path or '/'}")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record: the response, or a revisit that leaves out an earlier page's payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    named = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", named(page_id)),
            ("WARC-Date", date), ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if url is not None:
        head.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url)))
    if refers_to is not None:
        head += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", named(refers_to))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head).encode()
    return gzip.compress(b"WARC/1.1\r\n" + lines + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _parsed(record: bytes) -> tuple:
    """A record's values, in the order of ``_RECORD``.  Fails if the payload isn't the one that was stored."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "revisit":
        payload = None
    elif len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"the archived payload of {fields['WARC-Record-ID']} is damaged")
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI"), kind, size, digest, number("WARC-Refers-To"), payload)


def _batch(rows: list[tuple], names: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in names.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(zip(*rows), fields)],
                                      names=[n for n, _ in fields])


def _in_slices(rows: Iterator[tuple], names: str, size: Callable[[tuple], int] = lambda r: 1,
               limit: int = 10_000) -> Iterator[pa.RecordBatch]:
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= limit:
            yield _batch(held, names)
            held, total = [], 0
    if held:
        yield _batch(held, names)


def _write_records(folder: str, date: str, file_bytes: int):
    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store, path = FileSystem.from_uri(folder)
        out, name, at = None, None, 0
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "refers_to"))):
                if out is None or at >= file_bytes:
                    if out:
                        out.close()
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                page_id, url = page_id.as_py(), url.as_py()
                record = _record(page_id, url, (html.as_py() or "").encode(), digest.as_py(), refers_to.as_py(), date)
                out.write(record)
                yield sort_key(url), page_id, name, at, len(record)
                at += len(record)
        if out:
            out.close()
    return lambda batches: _in_slices(captures(batches), _CAPTURE)


def _write_index(folder: str, block_lines: int):
    """Sorted captures into one file of compressed blocks and its directory."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        name, lines, directory, last = f"index-{uuid.uuid4().hex}", [], [], None
        with store.open_output_stream(f"{path}/{name}.cdxj.gz", compression=None) as out:
            def flush():
                block = gzip.compress("".join(lines).encode(), 6, mtime=0)
                directory.append((lines[0].split(" ", 1)[0], out.tell(), len(block)))
                out.write(block)
                lines.clear()
            for batch in batches:
                for key, *values in zip(*(c.to_pylist() for c in batch.columns)):
                    lines.append(f"{key} {json.dumps(dict(zip(batch.schema.names[1:], values)))}\n")
                    last = key
                    if len(lines) >= block_lines:
                        flush()
            if lines:
                flush()
        if directory:
            with store.open_output_stream(f"{path}/{name}.idx", compression=None) as out:
                out.write("".join(f"{key} {at} {size}\n" for key, at, size in directory).encode())
            yield _batch([(name, directory[0][0], last)], "name string, first string, last string")
    return run


def _search(folder: str):
    """The captures of each key, from the index file named beside it; rows come sorted."""
    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store, path = FileSystem.from_uri(folder)
        opened, held = None, None
        for batch in batches:
            for name, key in zip(batch["name"].to_pylist(), batch["key"].to_pylist()):
                if name != opened:
                    with store.open_input_stream(f"{path}/{name}.idx", compression=None) as idx:
                        blocks = [(k, int(at), int(size)) for k, at, size in
                                  (line.split(" ") for line in idx.read().decode().splitlines())]
                    firsts, opened, held = [b[0] for b in blocks], name, None
                    file = store.open_input_file(f"{path}/{name}.cdxj.gz")
                # the key may begin in the block before the first that starts with it
                for b in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                    if held != b:
                        text = gzip.decompress(file.read_at(blocks[b][2], blocks[b][1])).decode()
                        rows, held = [line.split(" ", 1) for line in text.splitlines()], b
                        keys = [r[0] for r in rows]
                    for _, values in rows[bisect_left(keys, key):bisect_right(keys, key)]:
                        yield key, *json.loads(values).values()
    return lambda batches: _in_slices(captures(batches), _CAPTURE)


def _read_records(folder: str):
    """Records by their places, which come sorted; near ones are read at once."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        store, path = FileSystem.from_uri(folder)
        opened, near = None, []

        def fetch():
            start = near[0][0]
            data = file.read_at(near[-1][0] + near[-1][1] - start, start)
            for at, size in near:
                yield _parsed(data[at - start:at - start + size])
            near.clear()
        for batch in batches:
            for name, at, size in zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))):
                if near and (name != opened or at > near[-1][0] + near[-1][1] + READ_GAP or at - near[0][0] > TASK_BYTES // 4):
                    yield from fetch()
                if name != opened:
                    file, opened = store.open_input_file(f"{path}/{name}"), name
                near.append((at, size))
        if near:
            yield from fetch()
    return lambda batches: _in_slices(records(batches), _RECORD, lambda r: 200 + len(r[-1] or b""), 8 << 20)


@dataclass
class Archive:
    """Archive files in ``folder``; ``index`` lists the index files with their first and last keys."""

    folder: str
    index: list[tuple[str, str, str]]

    def find(self, urls: DataFrame) -> DataFrame:
        """The captures (key, page_id, file, offset, length) of every URL in column ``url``.

        URLs with the same key, such as ``http`` and ``https`` ones, find each
        other's captures, once.  A null URL finds pages stored without one.
        """
        index = self.index

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([sort_key(u) for u in batch["url"].to_pylist()], pa.string())], names=["key"])

        def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lasts, firsts = [i[2] for i in index], [i[1] for i in index]
            for batch in batches:
                rows = ((index[i][0], key) for key in batch["key"].to_pylist()
                        for i in range(bisect_left(lasts, key), bisect_right(firsts, key)))
                yield from _in_slices(rows, "name string, key string")
        wanted = urls.select(F.col("url").cast("string").alias("url")).distinct().mapInArrow(keys, "key string").distinct()
        return (wanted.mapInArrow(routed, "name string, key string").repartition(max(1, len(index)), "name")
                .sortWithinPartitions("name", "key").mapInArrow(_search(self.folder), _CAPTURE))

    def read(self, captures: DataFrame) -> DataFrame:
        """The records at the places that ``captures`` names.

        Columns: page_id, url, record_type, payload_bytes, payload_digest,
        refers_to and payload, which revisits lack.
        """
        places = saved(captures.select("file", "offset", "length"), "record-places")
        total = places.agg(F.sum("length")).first()[0] or 0
        return (places.repartitionByRange(total // TASK_BYTES + 1, "file", "offset").sortWithinPartitions("file", "offset")
                .mapInArrow(_read_records(self.folder), _RECORD))


def write_archive(pages: DataFrame, captured: datetime | None = None, file_bytes: int = FILE_BYTES,
                  index_lines: int = INDEX_FILE_LINES, block_lines: int = BLOCK_LINES) -> Archive:
    """Archive ``pages`` (page_id, url, html) in a new folder of the shared store.

    Of pages with equal payloads of at least 100 bytes, the one with the
    smallest page_id is stored as a response and the others as revisits of it.
    A null html is an empty payload.  A null url is stored without a target.  A
    null page_id is never referred to unless nothing else can be: pages that
    all lack an id are all stored.  Rows that repeat the stored page's id are
    stored too.  An empty table gives an empty archive.
    """
    folder = job_dir(pages.sparkSession, "llm/archive", fresh=True)
    store, path = FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    date = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
                        ).withColumn("digest", F.sha2("html", 256))
    first = (rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeats = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    placed = rows.join(first, "digest", "left").withColumn("refers_to", F.when(repeats, F.col("first_id")))
    captures = saved(placed.select("page_id", "url", "html", "digest", "refers_to")
                     .mapInArrow(_write_records(folder, date, file_bytes), _CAPTURE), "captures")
    files = min(MAX_INDEX_FILES, captures.count() // index_lines + 1)
    index = saved(captures.repartitionByRange(files, "key", "page_id").sortWithinPartitions("key", "page_id", "file", "offset")
                  .mapInArrow(_write_index(folder, block_lines), "name string, first string, last string"), "archive-index")
    return Archive(folder, sorted((tuple(r) for r in index.collect()), key=lambda r: r[1:]))
