"""WARC records in ZIP archives: written by Spark tasks, read back by byte ranges.

An archive is a ZIP file with two stored (uncompressed) members: the WARC file,
in which every record is a gzip member of its own, and an index with one JSON
line per record.  Readers find both through the ZIP's central directory (in its
ZIP64 form too) and fetch single records by range; nothing is extracted.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens.session import new_work_dir

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Shorter payloads are stored again rather than referred to.
MIN_REVISIT_BYTES = 100
#: Copies of one payload are spread over so many join keys.
SALTS = 64
READ_BYTES = 8 << 20


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


# ---- ZIP

class Member(NamedTuple):
    name: str
    method: int
    size: int
    header: int


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Replace values of all ones by those of the ZIP64 field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def members(read: Callable[[int, int], bytes], size: int) -> dict[str, Member]:
    """The central directory of a ZIP of ``size`` bytes; ``read(offset, length)`` fetches a range."""
    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = read(tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        wide = read(struct.unpack_from("<Q", locator, 8)[0], 56)
        length, start = struct.unpack_from("<QQ", wide, 40)
    directory, at, out = read(start, length), 0, {}
    while at < length:
        (sign, _, _, flags, method, _, _, _, packed, full, name_n, extra_n, note_n, _, _, _, header
         ) = struct.unpack_from("<4s6H3I5H2I", directory, at)
        if sign != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        name = directory[at + 46:at + 46 + name_n].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_n:at + 46 + name_n + extra_n]
        _, packed, header = _wide(extra, [full, packed, header])
        out[name] = Member(name, method, packed, header)
        at += 46 + name_n + extra_n + note_n
    return out


def data_offset(read: Callable[[int, int], bytes], member: Member) -> int:
    """Where the bytes of a stored member begin."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError(f"{member.name} is compressed; only stored members can be read by range")
    name_n, extra_n = struct.unpack("<HH", read(member.header + 26, 4))
    return member.header + 30 + name_n + extra_n


# ---- WARC

def _record(page: pd.Series, stamp: str) -> bytes:
    revisit = page.record_type == "revisit"
    payload = (page.payload or "").encode("utf-8", "surrogatepass")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [("WARC-Type", page.record_type), ("WARC-Record-ID", f"<urn:page:{page.id}>"), ("WARC-Date", stamp),
            ("WARC-Payload-Digest", f"sha256:{page.digest}"), ("Content-Type", "application/http; msgtype=response")]
    if page.url:
        head.append(("WARC-Target-URI", " ".join(page.url.split())))
    if revisit:
        head += [("WARC-Refers-To", f"<urn:page:{page.refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    else:
        block += payload
    head.append(("Content-Length", str(len(block))))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head).encode("utf-8", "surrogatepass")
    return gzip.compress(b"WARC/1.1\r\n" + lines + b"\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def _headers(data: bytes) -> dict[str, str]:
    return dict(x.split(": ", 1) for x in data.decode("utf-8", "surrogatepass").split("\r\n")[1:])


def parse_record(data: bytes) -> dict:
    """Fields of one gzipped record; its payload's digest is checked where the payload is there."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    head = _headers(head)
    http, _, payload = rest[:int(head["Content-Length"])].partition(b"\r\n\r\n")
    digest = head["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = head["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {head['WARC-Record-ID']} differs from its digest")
    name = lambda key: head[key][len("<urn:page:"):-1] if key in head else None
    return {"id": name("WARC-Record-ID"), "url": head.get("WARC-Target-URI"), "record_type": head["WARC-Type"],
            "refers_to": name("WARC-Refers-To"), "payload_digest": digest,
            "payload_bytes": int(_headers(http)["Content-Length"]),
            "payload": None if revisit else payload.decode("utf-8", "surrogatepass")}


# ---- Spark jobs

def with_revisits(pages: DataFrame) -> DataFrame:
    """Add digest, record_type and refers_to to (id, url, payload).

    Of equal payloads of at least 100 bytes the row with the smallest id is the
    response and the others revisit it; rows that repeat that smallest id are
    responses too.  Shorter payloads and null payloads (empty) are responses.
    """
    text = F.coalesce("payload", F.lit(""))
    pages = pages.withColumn("digest", F.sha2(text, 256)).withColumn("_long", F.octet_length(text) >= MIN_REVISIT_BYTES)
    first = (pages.where("_long").groupBy("digest").agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_n"))
             .where("_n > 1").select("digest", "_first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")))
    again = F.col("_first").isNotNull() & ~F.col("id").eqNullSafe(F.col("_first"))
    return (pages.withColumn("_salt", F.pmod(F.xxhash64("id", "url"), F.lit(SALTS)).cast("int"))
            .join(first, ["digest", "_salt"], "left")
            .select("id", "url", "payload", "digest", F.when(again, "revisit").otherwise("response").alias("record_type"),
                    F.when(again, F.col("_first")).alias("refers_to")))


def write_archives(pages: DataFrame, folder: str, stamp: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write (id, url, payload, digest, record_type, refers_to) as archives; returns (archive, records, bytes).

    Each task writes one archive under a new name, so a task that runs again
    never touches the file of an earlier attempt; only archives in the returned
    list count.
    """
    store, root = open_store(folder)
    store.create_dir(root, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next(batches, None)
        if batch is None:
            return
        name = f"{folder}/{uuid.uuid4().hex}.zip"
        store, path = open_store(name)
        index, at = [], 0
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                while batch is not None:
                    for page in batch.itertuples(index=False):
                        record = _record(page, stamp)
                        data.write(record)
                        index.append((at, len(record)))
                        at += len(record)
                    batch = next(batches, None)
            with archive.open(INDEX, "w", force_zip64=True) as lines:
                for offset, length in index:
                    lines.write(json.dumps({"offset": offset, "length": length}).encode() + b"\n")
        yield pd.DataFrame({"archive": [name], "records": [len(index)], "bytes": [at]})

    text = pages.withColumns({c: F.col(c).cast("string") for c in ("id", "refers_to")})
    return text.mapInPandas(write, "archive string, records long, bytes long").checkpoint()


def read_archives(archives: DataFrame) -> DataFrame:
    """Read all records of (archive, bytes): id, url, record_type, refers_to, payload_digest, payload_bytes, payload.

    The index is cut into ranges of about 8 MB, which are then read in parallel.
    """
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name in (x for b in batches for x in b["archive"]):
            store, path = open_store(name)
            with store.open_input_file(path) as file:
                read = lambda offset, length: file.read_at(length, offset)
                found = members(read, file.size())
                start, index = data_offset(read, found[DATA]), found[INDEX]
                lines = [json.loads(x) for x in read(data_offset(read, index), index.size).splitlines()]
            rows, size = [], 0
            for line in lines:
                if not rows or size >= READ_BYTES:
                    rows.append((name, start + line["offset"], []))
                    size = 0
                rows[-1][2].append(line["length"])
                size += line["length"]
            yield pd.DataFrame(rows, columns=["archive", "at", "lengths"])

    columns = ["id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (x for b in batches for x in b.itertuples(index=False)):
            store, path = open_store(row.archive)
            with store.open_input_file(path) as file:
                data, at, out = file.read_at(int(sum(row.lengths)), row.at), 0, []
            for length in row.lengths:
                out.append(parse_record(data[at:at + length]))
                at += length
            yield pd.DataFrame(out, columns=columns)

    cuts = archives.mapInPandas(ranges, "archive string, at long, lengths array<long>")
    # a fixed number, as ranges are too small for Spark to see how much work they stand for
    tasks = 1 + (archives.agg(F.sum("bytes")).first()[0] or 0) // (4 * READ_BYTES)
    return cuts.repartition(tasks, "archive", "at").mapInPandas(
        records, "id string, url string, record_type string, refers_to string, payload_digest string, "
                 "payload_bytes long, payload string")


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write pages to archives in the shared folder and read every record back.

    One row per page: page_id, payload_bytes, payload_digest, record_type,
    refers_to, url.  A null id comes back as null.
    """
    rows = with_revisits(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                                      F.col(html_col).alias("payload")))
    archives = write_archives(rows, new_work_dir(pages.sparkSession, "warc"))
    kind = pages.schema[id_col].dataType
    return read_archives(archives).select(
        F.expr("try_cast(id as " + kind.simpleString() + ")").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast(kind).alias("refers_to"), "url")
