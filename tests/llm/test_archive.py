"""Archives written and read back, whole and by single URLs."""

import gzip
import hashlib
import os

import pytest

from ratinglab.llm.archive import sort_key, write_archive
from ratinglab.llm.queries import archived_pages

SCHEMA = "page_id long, url string, html string, key string, file string, n int"


def expected(pages):
    first = {}
    for page, _, html in pages:
        if page is not None and len((html or "").encode()) >= 100:
            first[html] = min(page, first.get(html, page))
    out = []
    for page, _, html in pages:
        payload = (html or "").encode()
        other = first.get(html) if first.get(html) != page else None
        out.append((page, len(payload), hashlib.sha256(payload).hexdigest(), "response" if other is None else "revisit", other))
    return sorted(out, key=str)


def report(records):
    return sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"])
                   for r in records), key=str)


# Invented for the test.  The payload holds line ends and header lines like those of an archive.
LONG = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "ü 漢 text " * 20
PAGES = [(7, "http://www.example.org/a", LONG), (3, "https://example.org/b?x=1#top", LONG), (9, None, LONG),
         (None, "http://example.org/no-id", LONG), (4, "http://example.org/a", "short"), (5, "http://example.org/a", "short"),
         (6, " ", None), (8, "http://example.org:8080/with space\n", ""), (3, "https://example.org/b?x=1#top", LONG),
         (None, "http://none.example.org", "n" * 100), (None, "http://none.example.org", "n" * 100),
         (10, "http://example.org/long", "long " * 100_000), (11, "", "x" * 99), (12, "", "x" * 99)]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "a", "b", 1) for p in PAGES], SCHEMA).repartition(3)


@pytest.mark.parametrize("sizes", [{}, {"file_bytes": 1, "index_lines": 3, "block_lines": 2}])
def test_pages_come_back(spark, pages, sizes):
    archive = write_archive(pages, **sizes)
    records = archive.read(archive.find(pages)).collect()
    assert report(records) == expected(PAGES)
    stored = {r["page_id"]: r["payload"] for r in records if r["record_type"] == "response"}
    assert stored[3] == LONG.encode() and stored[6] == b"" and len(stored[10]) == 500_000
    wanted = spark.createDataFrame([("http://EXAMPLE.org:80/a#x",), ("http://example.org/none",), ("zz",)], "url string")
    assert {r["page_id"] for r in archive.find(wanted).collect()} == {4, 5}


def test_one_url_over_many_blocks_and_files(spark):
    rows = [(i, f"http://example.org/{'same' if i % 3 else i}", f"page {i}", "a", "b", 1) for i in range(60)]
    archive = write_archive(spark.createDataFrame(rows, SCHEMA), index_lines=10, block_lines=3)
    assert len(archive.index) > 3
    one = spark.createDataFrame([("http://example.org/same",)], "url string")
    assert sorted(r["page_id"] for r in archive.find(one).collect()) == [i for i in range(60) if i % 3]


def test_files_are_plain_archives(pages):
    archive = write_archive(pages)
    folder = archive.folder.removeprefix("file://")
    text = b"".join(gzip.open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".warc.gz"))
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: ") and text.endswith(b"\r\n\r\n")
    assert text.count(b"WARC-Record-ID: <urn:page:") == len(PAGES)


def test_damage_is_noticed(spark, pages):
    archive = write_archive(pages.where("page_id = 10"))
    captures = archive.find(pages)
    path = os.path.join(archive.folder.removeprefix("file://"), captures.first()["file"])
    record = gzip.decompress(open(path, "rb").read())
    with open(path, "wb") as out:
        out.write(gzip.compress(record.replace(b"long long", b"long lung", 1), 6))
    with pytest.raises(Exception, match="damaged|gzip|Compressed|CRC"):
        archive.read(captures).collect()


def test_empty_table(pages):
    archive = write_archive(pages.limit(0))
    assert archive.read(archive.find(pages)).count() == 0


def test_corpus_pages(spark, corpus):
    rows = [tuple(r) for r in spark.read.parquet(f"{corpus[0]}/pages.parquet").select("page_id", "url", "html").collect()]
    assert report(archived_pages(spark, corpus[0]).collect()) == expected(rows)


def test_sort_keys():
    assert sort_key("http://user@www.Example.org:443/A?b#c") == "org,example,www)/A?b"
    assert sort_key("example.org") == "org,example)/" and sort_key(None) == sort_key("  ") == ""
    assert sort_key("http://a.b:81?q=1 2") == "b,a:81)?q=1%202"
