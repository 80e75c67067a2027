"""Write web pages as WARC records into ZIP-packaged archives, and read them by byte ranges.

Each writing task makes one archive: a ZIP file with the records and an index of them as stored
(uncompressed) members.  The reader finds the central directory from the end of the file, in its
plain or ZIP64 form, locates the members, reads the index, and then fetches records by their
byte ranges; nothing is extracted.  Only archives of tasks that Spark counted as successful are
listed for reading, so a repeated or lost task leaves at most an unused file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import lookup, stored
from keelson.sources.store import new_work_dir
from keelson.sources.tables import read_table

RECORDS, INDEX = "archive/data.warc", "indexes/index.jsonl"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Records closer together than this are fetched with one read.
READ_BYTES = 8 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One record; a revisit keeps the HTTP head but not the payload."""
    head = _HTTP_HEAD.format(len(payload)).encode()
    block = head if revisit else head + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _page_uri(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else None,
        "WARC-Payload-Digest": "sha1:" + payload_digest(payload),
        "WARC-Refers-To": _page_uri(refers_to) if revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return b"WARC/1.1\r\n" + "".join(lines).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a folder, named by a plain path or any URI that Arrow knows."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[len("file:") :]
    return fs.FileSystem.from_uri(path)


class ZipReader:
    """Stored members of a ZIP file, located through its central directory and read by ranges."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        start = max(0, size - 65_557)
        tail = source.read_at(size - start, start)
        at = tail.rfind(b"PK\5\6")
        if at < 0:
            raise ValueError("not a ZIP file: it has no end of central directory")
        count, length, offset = struct.unpack("<HII", tail[at + 10 : at + 20])
        if count == 0xFFFF or length == 0xFFFFFFFF or offset == 0xFFFFFFFF:
            (at64,) = struct.unpack("<Q", source.read_at(20, start + at - 20)[8:16])
            count, length, offset = struct.unpack("<QQQ", source.read_at(56, at64)[32:56])
        self.members = self._members(source.read_at(length, offset), count)

    @staticmethod
    def _members(directory: bytes, count: int) -> dict[str, tuple[int, int]]:
        members, at = {}, 0
        for _ in range(count):
            method, packed, full, name_n, extra_n, note_n, offset = struct.unpack(
                "<10xH8xIIHHH8xI", directory[at : at + 46]
            )
            name = directory[at + 46 : at + 46 + name_n].decode()
            extra = directory[at + 46 + name_n : at + 46 + name_n + extra_n]
            while len(extra) >= 4:
                kind, n = struct.unpack("<HH", extra[:4])
                if kind == 1:
                    wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                    full = next(wide) if full == 0xFFFFFFFF else full
                    packed = next(wide) if packed == 0xFFFFFFFF else packed
                    offset = next(wide) if offset == 0xFFFFFFFF else offset
                extra = extra[4 + n :]
            if method == 0:
                members[name] = (offset, packed)
            at += 46 + name_n + extra_n + note_n
        return members

    def start(self, name: str) -> int:
        """Where a member's bytes begin, after its local header."""
        offset, _ = self.members[name]
        name_n, extra_n = struct.unpack("<HH", self.source.read_at(30, offset)[26:30])
        return offset + 30 + name_n + extra_n

    def read(self, name: str) -> bytes:
        return self.source.read_at(self.members[name][1], self.start(name))

    def ranges(self, name: str, ranges: list[tuple[int, int]]) -> Iterator[bytes]:
        """The bytes of every (offset, length) of a member, ordered by offset; near ones share a read."""
        base, first = self.start(name), 0
        while first < len(ranges):
            begin, last = ranges[first][0], first + 1
            while last < len(ranges) and sum(ranges[last]) - begin <= READ_BYTES:
                last += 1
            block = self.source.read_at(sum(ranges[last - 1]) - begin, base + begin)
            for offset, length in ranges[first:last]:
                yield block[offset - begin : offset - begin + length]
            first = last


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write every row of (page_id, url, html) as a record; returns the archives' paths.

    Of equal payloads of at least ``least_bytes`` bytes, the row with the largest page_id is the
    response and the others revisit it; rows that repeat that page_id are responses too, and
    null ids count as smallest.  A null html is an empty payload, a null url is left out.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("html")
    ).withColumn("content", F.sha2("html", 256))
    repeated = (
        rows.where(F.octet_length("html") >= least_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.col("content").alias("_content"), "first_id")
    )
    repeated = stored(repeated, "repeated-payloads")
    revisit = F.col("_content").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    roles = rows.join(lookup(repeated), F.col("content") == F.col("_content"), "left").select(
        "page_id", "url", "html", "first_id", revisit.alias("revisit")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        store.create_dir(root)
        name, index, offset = f"{root}/{uuid.uuid4().hex}.wacz", [], 0
        with store.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(RECORDS, "w", force_zip64=True) as member:
                for batch in batches:
                    for page_id, url, html, first_id, is_revisit in zip(*batch.columns):
                        body = html.as_py().encode("utf-8", "surrogatepass")
                        record = warc_record(page_id.as_py(), url.as_py(), body, first_id.as_py(), is_revisit.as_py())
                        member.write(record)
                        index.append((offset, len(record)))
                        offset += len(record)
            archive.writestr(INDEX, "".join(json.dumps(entry) + "\n" for entry in index))
        yield pa.record_batch([pa.array([name]), pa.array([len(index)], pa.int64())], names=["archive", "records"])

    return stored(roles.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed archives: page_id, url, payload size, digest, type, refers_to.

    The digest is taken anew from a response's payload; a revisit has that of its record.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_folder(folder)
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with store.open_input_file(name) as source:
                packed = ZipReader(source)
                ranges = [tuple(json.loads(line)) for line in packed.read(INDEX).splitlines()]
                rows = []
                for record in packed.ranges(RECORDS, ranges):
                    fields, http, payload = parse_record(record)
                    response = fields["WARC-Type"] == "response"
                    digest = payload_digest(payload) if response else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    size = len(payload) if response else int(http["Content-Length"])
                    page, refers_to = _page_of(fields["WARC-Record-ID"]), _page_of(fields.get("WARC-Refers-To"))
                    rows.append((page, fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"], refers_to))
                if rows:
                    yield pa.record_batch([pa.array(x, t.type) for x, t in zip(zip(*rows), _READ)], schema=_READ)

    listed = archives.select("archive").repartition(max(1, archives.count()))
    return listed.mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


_READ = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
    ]
)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back."""
    place = new_work_dir(spark, "web-archives")
    archives = write_archives(read_table(spark, folder, "pages"), place)
    return read_archives(archives, place).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
