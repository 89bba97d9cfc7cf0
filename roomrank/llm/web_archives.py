"""Web pages in WARC archives packed as ZIP files, written and read in place.

An archive holds two stored members: ``archive/data.warc.gz`` with one gzip
member per record, and ``indexes/index.cdxj`` with a line per record that says
where it stands. A reader finds both through the ZIP directory and reads only
the bytes of the records it wants, so archives of any size need no unpacking.

Archives are plain files in any store that Arrow can open (local or shared
folders, HDFS, S3, GCS). The folder also holds a table of its finished
archives; what a lost or repeated task left behind is not in it and is never read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from struct import unpack_from
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomrank.session import run_dir

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PIECE = 1 << 20  # bytes read at a time
_RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def _store(path: str) -> tuple[FileSystem, str]:
    """Arrow's file system for a folder that Spark names, and the folder's path in it."""
    return FileSystem.from_uri(re.sub(r"^file:/*", "/", re.sub(r"^s3[an]:", "s3:", path)))


# --- Writing ---------------------------------------------------------------------

def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: the page as an HTTP response, or only its HTTP head where it revisits another page."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = url
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    head |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"])


def _write_archive(stream: BinaryIO, rows: Iterator[tuple], date: str, most_bytes: int) -> int:
    """Pack rows into one archive until it holds ``most_bytes``; returns how many it took."""
    index, at = [], 0
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as archive:
        with archive.open("archive/data.warc.gz", "w", force_zip64=True) as records:
            for page_id, url, payload, digest, refers_to in rows:
                url = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
                gzip = zlib.compressobj(1, wbits=31)
                packed = gzip.compress(_record(page_id, url, payload, digest, refers_to, date)) + gzip.flush()
                records.write(packed)
                place = {"url": url, "mime": "text/html", "digest": f"sha1:{digest}", "offset": at, "length": len(packed), "filename": "data.warc.gz"}
                index.append(f"{url or '-'} {re.sub('[^0-9]', '', date)} {json.dumps(place)}\n".encode())
                at += len(packed)
                if at >= most_bytes:
                    break
        with archive.open("indexes/index.cdxj", "w", force_zip64=True) as lines:
            lines.writelines(sorted(index))
    return len(index)


def write_archives(pages: DataFrame, path: str, archive_bytes: int = 1 << 30, least_bytes: int = 0) -> None:
    """Write each row of ``pages(page_id, url, html)`` as a record of the archives in the new folder ``path``.

    The payload is the html in UTF-8, nothing for null. Of pages with equal
    payloads of at least ``least_bytes`` bytes, the one with the smallest
    ``page_id`` holds it and the others revisit that one. Rows that share this
    smallest id all hold it, and so do pages without an id; no page refers to
    those. White space and control characters of a url are percent-encoded. An archive is
    closed when its records fill ``archive_bytes``, or at the end of a task.
    """
    payload = F.coalesce(pages["html"].cast("string"), F.lit("")).cast("binary")
    stored = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    copied = stored.filter(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    refers_to = F.when(F.col("page_id") > F.col("first"), F.col("first"))
    rows = stored.join(copied, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _store(path)
        base32 = lambda digest: base64.b32encode(bytes.fromhex(digest)).decode()
        left = ((*(value.as_py() for value in row[:3]), base32(row[3].as_py()), row[4].as_py()) for batch in batches for row in zip(*batch.columns))
        for row in left:
            files.create_dir(folder)
            name = f"{uuid4().hex}.wacz"
            with files.open_output_stream(f"{folder}/{name}") as stream:
                records = _write_archive(stream, _from(row, left), date, archive_bytes)
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": pa.array([records], pa.int64())})

    rows.mapInArrow(write, "archive string, records long").write.parquet(f"{path}/finished")


def _from(first: tuple, rest: Iterator[tuple]) -> Iterator[tuple]:
    yield first
    yield from rest


# --- Reading ---------------------------------------------------------------------

def zip_members(file: BinaryIO) -> dict[str, tuple[int, int, bool]]:
    """Each member of a ZIP file: where its bytes begin, how many there are, and whether they are deflated.

    Reads the end of the file, its central directory and the members' own
    heads. Sizes and places beyond 32 bits come from the ZIP64 records.
    """
    size = file.seek(0, 2)
    file.seek(max(0, size - 22 - 65_535 - 20))  # the closing record with its longest comment, and the ZIP64 locator
    tail = file.read()
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + unpack_from("<H", tail, end + 20)[0] != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)
    if end < 0:
        raise ValueError("no ZIP directory found")
    length, start = unpack_from("<II", tail, end + 12)
    if end >= 20 and tail.startswith(b"PK\6\7", end - 20):
        file.seek(unpack_from("<Q", tail, end - 12)[0])
        length, start = unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    while at < len(directory):
        method, packed, whole, name, extra, comment = unpack_from("<10xH8xIIHHH", directory, at)
        (head,) = unpack_from("<I", directory, at + 42)
        title = directory[at + 46 : at + 46 + name].decode()
        more, at = at + 46 + name, at + 46 + name + extra + comment
        while more < at - comment:
            kind, n = unpack_from("<HH", directory, more)
            if kind == 1:  # 64-bit values of those fields that are full, in this order
                wide = iter(unpack_from(f"<{n // 8}Q", directory, more + 4))
                whole, packed, head = (next(wide) if value == 0xFFFFFFFF else value for value in (whole, packed, head))
            more += 4 + n
        if method not in (0, 8):
            raise ValueError(f"{title} is packed by method {method}")
        file.seek(head + 26)
        found[title] = head + 30 + sum(unpack_from("<HH", file.read(4))), packed, method == 8
    return found


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """``archive, start, length, url, digest`` of every record in the finished archives of a folder.

    Each archive's own index says where its records stand. Filter the rows to
    read only some of the records.
    """

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _store(path)
        for name in (name for batch in batches for name in batch["archive"].to_pylist()):
            with files.open_input_file(f"{folder}/{name}") as file:
                members = zip_members(file)
                for title, (start, length, deflated) in members.items():
                    if title.startswith("indexes/"):
                        file.seek(start)
                        lines = file.read(length)
                        found = [json.loads(line.split(b" ", 2)[2]) for line in (zlib.decompress(lines, -15) if deflated else lines).splitlines()]
                        data = [members[f"archive/{line['filename']}"] for line in found]
                        if any(packed for _, _, packed in data):
                            raise ValueError(f"the records of {name} are deflated, not stored")
                        yield pa.RecordBatch.from_arrays([
                            pa.array([name] * len(found), pa.string()),
                            pa.array([first + int(line["offset"]) for (first, _, _), line in zip(data, found)], pa.int64()),
                            pa.array([int(line["length"]) for line in found], pa.int64()),
                            pa.array([line["url"] for line in found], pa.string()),
                            pa.array([line["digest"].removeprefix("sha1:") for line in found], pa.string()),
                        ], ["archive", "start", "length", "url", "digest"])

    return spark.read.parquet(f"{path}/finished").select("archive").mapInArrow(entries, "archive string, start long, length long, url string, digest string")


def _unzipped(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """The gzip members between two places of a file, unpacked one by one while the file is read in pieces."""
    file.seek(start)
    held, left = b"", end - start
    while held or left:
        gzip, parts = zlib.decompressobj(31), []
        while not gzip.eof:
            if not held:
                held = file.read(min(_PIECE, left))
                left -= len(held)
                if not held:
                    raise ValueError("a record ends too early")
            parts.append(gzip.decompress(held))
            held = gzip.unused_data
        yield b"".join(parts)


def _parsed(record: bytes) -> tuple:
    """A record as a row of ``_RECORDS``; a payload that doesn't match its digest is an error."""

    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])

    cut = record.index(b"\r\n\r\n")
    head = fields(record[:cut])
    block = memoryview(record)[cut + 4 : cut + 4 + int(head["Content-Length"])]
    body = record.index(b"\r\n\r\n", cut + 4) + 4 - (cut + 4)
    digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
    number = lambda name: int(value) if (value := head.get(name, "")[10:-1]) else None
    payload, size = None, int(fields(bytes(block[:body - 4]))["Content-Length"])
    if head["WARC-Type"] == "response":
        payload = bytes(block[body:])
        if len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {head['WARC-Record-ID']} is damaged")
    return number("WARC-Record-ID"), head.get("WARC-Target-URI"), head["WARC-Type"], size, digest, number("WARC-Refers-To"), payload


def read_records(index: DataFrame, path: str, task_bytes: int = 1 << 26) -> DataFrame:
    """The records that ``index``, rows of :func:`archive_index`, points to.

    ``page_id, url, record_type, payload_bytes, payload_digest, refers_to,
    payload``; a revisit has the size and digest of the full payload but no
    payload. Records that stand side by side are read in one go, about
    ``task_bytes`` a task, so large archives are shared out among tasks.
    """
    spark = index.sparkSession
    places = run_dir(spark, "archive-index")
    index.select("archive", "start", "length").write.parquet(places)
    index = spark.read.parquet(places)
    tasks = max(spark.sparkContext.defaultParallelism, (index.agg(F.sum("length")).first()[0] or 0) // task_bytes)

    def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int, int]]:
        last = None
        for archive, start, length in (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))):
            if last and last[0] == archive and last[2] == start:
                last = archive, last[1], start + length
            else:
                if last:
                    yield last
                last = archive, start, start + length
        if last:
            yield last

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _store(path)
        rows, held = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _RECORDS)], schema=_RECORDS)

        for archive, start, end in stretches(batches):
            with files.open_input_file(f"{folder}/{archive}") as file:
                for record in _unzipped(file, start, end):
                    rows.append(_parsed(record))
                    held += len(record)
                    if held >= 8 * _PIECE:
                        yield batch()
                        rows, held = [], 0
        if rows:
            yield batch()

    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    return index.repartitionByRange(tasks, "archive", "start").sortWithinPartitions("archive", "start").mapInArrow(fetch, schema)
