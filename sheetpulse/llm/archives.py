"""WARC archives: writing pages, and making whole-file gzip archives seekable.

An archive that was compressed as one gzip stream can only be read from its
start. ``normalise`` inflates each such file once, as a stream, and rewrites
every record as a gzip member of its own, with an index of offsets beside the
files, so that any record can be read alone.

Both kinds of file are made by Spark's own text writer, with its commit
protocol. In the whole-file archives, the blank lines that close a record are
the line separator. A gzip member ends with the high byte of its inflated
size, which is 0 below 16 MB, and that byte is the separator of the others; a
larger record is followed by an empty member, which readers skip.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetpulse.sources.state import stored

CLOSE = b"\r\n\r\n"
RECORD_ID = "urn:page:"
#: Compressed records handed back to Spark at a time.
BATCH_BYTES = 2_000_000
INDEX = (
    "file string, offset long, length long, page_id long, record_type string, url string,"
    " payload_bytes long, payload_digest string, refers_to long"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, sha1: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record without its closing blank lines; a revisit keeps the page's HTTP header and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        head |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{RECORD_ID}{refers_to}>",
        }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page, each file as a single gzip stream; ``folder`` must not exist yet.

    ``pages`` needs page_id, url and html; other columns are left out. Null
    html is an empty payload, a null url an empty one. Of pages with equal
    payloads of at least ``least_bytes`` bytes, the one with the largest
    page_id is a response, and the others revisit it. Pages without an id are
    responses, and so are repeated rows of one id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("hash"))
    # Which pages revisit others follows from ids and hashes alone; payloads move only if that list is long.
    keys = rows.filter(F.octet_length("payload") >= least_bytes).select("page_id", "hash")
    latest = keys.groupBy("hash").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    revisits = stored(keys.join(latest.drop("copies"), "hash").filter("page_id != refers_to").distinct(), "revisits")
    rows = rows.join(revisits, ["page_id", "hash"], "left")

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fields = zip(batch["page_id"], batch["url"], batch["payload"], batch["hash"], batch["refers_to"])
            yield pd.DataFrame({"record": [record(*row, date) for row in fields]})

    # Ids travel as text, so that pandas can't round them where some are null.
    written = rows.select(F.col("page_id").cast("string"), "url", "payload", "hash", F.col("refers_to").cast("string")).mapInPandas(records, "record binary")
    written.select(F.col("record").cast("string")).write.option("lineSep", CLOSE.decode()).option("compression", "gzip").text(folder)


def split_records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, closing blank lines included, from consecutive pieces of an archive; further line ends between records are skipped."""
    held, need = bytearray(), 0
    for piece in pieces:
        held += piece
        while len(held) >= max(need, 1):
            if not need:
                held = held.lstrip(b"\r\n")
                end = held.find(CLOSE)
                if end < 0:
                    break
                size = re.search(rb"(?im)^content-length:\s*(\d+)", held[:end])
                if not held.startswith(b"WARC/") or not size:
                    raise ValueError(f"no WARC record where one should begin: {bytes(held[:40])!r}")
                need = end + len(CLOSE) + int(size[1]) + len(CLOSE)
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held.strip(b"\r\n"):
        raise ValueError("the archive ends within a record")


def member(data: bytes) -> bytes:
    """A gzip member of its own that ends with a zero byte (see the module's text)."""
    packed = gzip.compress(data, 6, mtime=0)
    return packed if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0)


def members(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, data) of each gzip member that holds data."""
    view, at = memoryview(content), 0
    while at < len(view):
        inflate, start, data = zlib.decompressobj(31), at, []
        while not inflate.eof:
            if at >= len(view):
                raise ValueError(f"the member at {start} is cut off")
            part = view[at : at + 65536]
            data.append(inflate.decompress(part))
            at += len(part) - len(inflate.unused_data)
        if any(data):
            yield start, at - start, b"".join(data)


def normalise(spark: SparkSession, source: str, folder: str, records_per_file: int = 20_000) -> None:
    """Rewrite the whole-file gzip archives in ``source`` as seekable ones under ``folder``, which must not exist yet.

    ``folder`` gets ``archives`` and ``index`` (Parquet: file, offset, length
    and what the record says). Records keep their bytes. Every file is inflated
    in one pass that holds few records at a time. Damaged archives raise an error.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A task may hold several files, one after the other. Each ends with a whole record, and with
        # one separator too many if its last payload ends in part of one.
        pieces = (line + CLOSE for b in batches for line in b["line"])
        held, size = [], 0
        for data in split_records(pieces):
            held.append(member(data)[:-1])
            size += len(held[-1])
            if size > BATCH_BYTES:
                yield pd.DataFrame({"member": held})
                held, size = [], 0
        yield pd.DataFrame({"member": held})

    lines = spark.read.option("lineSep", CLOSE.decode()).text(source).select(F.col("value").cast("binary").alias("line"))
    (
        lines.mapInPandas(rewrite, "member binary").select(F.col("member").cast("string"))
        .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(f"{folder}/archives")
    )
    read_archives(spark, f"{folder}/archives").drop("payload").write.parquet(f"{folder}/index")


def parse(data: bytes) -> dict:
    """What a record says, and its payload (None for revisits)."""
    head, block = data.split(CLOSE, 1)
    fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}
    http, payload = block[: -len(CLOSE)].split(CLOSE, 1)

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>").removeprefix(RECORD_ID)
        return int(number) if number else None

    revisit = fields["warc-type"] == "revisit"
    said = fields["warc-payload-digest"].removeprefix("sha1:")
    if not revisit and digest(payload) != said:
        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
    return {
        "page_id": page("warc-record-id"), "record_type": fields["warc-type"], "url": fields["warc-target-uri"],
        "payload_bytes": int(re.search(rb"(?im)^content-length:\s*(\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": said, "refers_to": page("warc-refers-to"), "payload": None if revisit else payload,
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of seekable archives: its place (file, offset, length), what it says, and its payload."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, content in chain.from_iterable(zip(b["path"], b["content"]) for b in batches):
            rows = []
            for offset, length, data in members(content):
                rows.append({"file": path.rsplit("/", 1)[-1], "offset": offset, "length": length} | parse(data))
                if len(rows) == 200:
                    yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})
                    rows = []
            if rows:
                yield pd.DataFrame(rows).astype({"page_id": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInPandas(read, f"{INDEX}, payload binary")
