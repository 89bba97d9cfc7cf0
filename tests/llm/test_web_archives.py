"""Pages come back from web archives as they were, and the ZIP reader agrees with the standard one."""

from __future__ import annotations

import base64
import hashlib
import io
import tempfile
import zipfile

import pytest

from roomrank.llm import web_archives
from roomrank.llm.web_archives import archive_index, read_records, write_archives, zip_members

PAGES = "page_id long, url string, html string, digest string, archive string, refers_to long"
# Made-up pages: copies, null and empty bodies, line ends that look like record ends, a repeated and a missing id.
ROWS = [
    (5, "https://a.example/x", "<p>same</p>"), (3, "https://a.example/y z", "<p>same</p>"), (9, None, "<p>same</p>"), (3, "https://a.example/y", "<p>same</p>"),
    (1, "https://b.example/", None), (2, "https://b.example/\r\nWARC-Type: x", ""), (4, "https://b.example/é", "a\r\n\r\nb\r\n\r\n"), (None, "https://c.example/", "<p>same</p>"),
    (6, "", "x" * 3_000_000 + "é"), (7, "https://d.example/", "WARC/1.1\r\n"),
]


def written(spark, rows, **options) -> str:
    path = f"{tempfile.mkdtemp(prefix='archives-')}/new"
    write_archives(spark.createDataFrame([(*row, "x", "y", 8) for row in rows], PAGES).repartition(3), path, **options)
    return path


def expected(rows, least=0):
    first = {}
    for page_id, _, html in rows:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    for page_id, _, html in rows:
        body = (html or "").encode()
        to = first.get(html or "") if len(body) >= least and page_id is not None else None
        to = None if to == page_id else to
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        yield page_id, "response" if to is None else "revisit", len(body), digest, to, body if to is None else None


@pytest.mark.parametrize("options", [{}, {"archive_bytes": 1}, {"least_bytes": 5}])
def test_pages_come_back(spark, options):
    path = written(spark, ROWS, **options)
    got = read_records(archive_index(spark, path), path)
    rows = [(r.page_id, r.record_type, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in got.collect()]
    assert sorted(rows, key=repr) == sorted(expected(ROWS, options.get("least_bytes", 0)), key=repr)
    assert {r.url for r in got.filter("page_id in (2, 4)").collect()} == {"https://b.example/%0D%0AWARC-Type:%20x", "https://b.example/é"}


def test_single_records_are_read_through_the_index(spark):
    path = written(spark, ROWS)
    wanted = archive_index(spark, path).filter("url = 'https://d.example/'")
    assert [bytes(r.payload) for r in read_records(wanted, path).collect()] == [b"WARC/1.1\r\n"]


def test_no_pages(spark):
    path = written(spark, [])
    assert read_records(archive_index(spark, path), path).count() == 0


@pytest.mark.parametrize("comment", [b"", b"PK\5\6 is how a directory ends" + bytes(30)])
@pytest.mark.parametrize("wide", [False, True])
def test_members_of_any_zip(monkeypatch, comment, wide):
    if wide:  # every size and place is stored in the 64-bit records
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as archive:
        archive.comment = comment
        archive.writestr("archive/data.warc.gz", b"stored bytes")
        archive.writestr("indexes/é.cdxj", b"line " * 99, zipfile.ZIP_DEFLATED)
    found = zip_members(file)
    start, size, deflated = found["archive/data.warc.gz"]
    assert (file.getvalue()[start : start + size], deflated) == (b"stored bytes", False)
    start, size, deflated = found["indexes/é.cdxj"]
    assert (web_archives.zlib.decompress(file.getvalue()[start : start + size], -15), deflated) == (b"line " * 99, True)


def test_no_zip():
    with pytest.raises(ValueError):
        zip_members(io.BytesIO(b"PK"))
