"""Writing pages as WARC archives and reading archives back, damaged ones included.

Each record is a gzip member of its own, so a reader can start at any of them. Spark's
text writer stores the members, which works on every file system that Spark can
write to. It ends each row with a separator; a gzip member ends with the high byte of
its length, which is zero below 16 MiB, so the separator is that byte.

The reader checks each record: the gzip checksum, the header, the lengths and the payload's
digest, if it has one in a known form. After a failed check it searches for the next gzip
member or version line that holds a valid record, goes on from there, and reports the bytes
between as a gap. Within a readable gzip member it searches the uncompressed bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatsheet.llm.storage import stored
from heatsheet.sources.tables import bounded_broadcast, new_run_dir, read_table

#: Payloads from this size up are stored once; later copies refer to the stored one.
REVISIT_BYTES = 1000
#: A file holds about this many bytes of payload at most, or one record.
FILE_BYTES = 1 << 27
#: Payloads are written in classes below these sizes, each with as many records a file as fit.
PAYLOAD_SIZES = (1 << 16, 1 << 21, 1 << 31)
_GZIP, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_START = re.compile(re.escape(_GZIP) + b"|" + re.escape(_VERSION))
_STEP = 1 << 16
_ALGORITHMS = ("md5", "sha1", "sha256", "sha384", "sha512")
_FIELDS = "path string, offset long, length long, gap string, record_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes long, payload binary"


def _member(raw: bytes) -> bytes:
    """A gzip member without its last byte, which is zero."""
    pack = lambda x: (z := zlib.compressobj(6, wbits=31)).compress(x) + z.flush()
    packed = pack(raw)
    return (packed if packed[-1] == 0 else packed + pack(b""))[:-1]


def _record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) under ``path``.

    The payload is the html in UTF-8; null is empty. Of rows with equal payloads of at least
    ``REVISIT_BYTES``, the one with the largest ``page_id`` is a response and the others
    revisit it; of repeated rows with that id, each is a response. Rows without an id are responses.
    An empty table gives no records. A file is read back as one value, so its size is bounded: see ``FILE_BYTES``.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = rows.where((F.octet_length("payload") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
    kept = large.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(bounded_broadcast(stored(kept, "warc-copies")), "digest", "left")
    rows = rows.select("page_id", "url", "payload", "digest", F.expr("IF(page_id <> kept, kept, NULL)").alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, min(500, len(batch) * FILE_BYTES // (4 * max(1, batch.nbytes))))
            for at in range(0, len(batch), step):
                part = [c.to_pylist() for c in batch.slice(at, step).columns]
                yield pa.RecordBatch.from_arrays([pa.array([_member(_record(*row)) for row in zip(*part, strict=True)], pa.binary())], names=["record"])

    for above, size in zip((0, *PAYLOAD_SIZES), PAYLOAD_SIZES):
        some = rows.where((F.octet_length("payload") >= above) & (F.octet_length("payload") < size))
        records = some.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
        records.write.mode("append").option("lineSep", "\x00").option("maxRecordsPerFile", max(1, FILE_BYTES // size)).text(path)


def _inflate(data: memoryview, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at`` and where it ends; ``ValueError`` if it is damaged."""
    unzip, out, pos = zlib.decompressobj(31), [], at
    while not unzip.eof:
        piece = data[pos : pos + _STEP]
        if not piece:
            raise ValueError("gzip member is cut off")
        try:
            out.append(unzip.decompress(piece))
        except zlib.error as e:
            raise ValueError("gzip member is damaged") from e
        pos += len(piece)
    return b"".join(out), pos - len(unzip.unused_data)


def _differs(payload: bytes, label: str) -> bool:
    """Whether ``payload`` contradicts a digest like ``sha1:...`` in hexadecimal or base32; other forms can't be checked."""
    algorithm, _, value = label.partition(":")
    algorithm = algorithm.strip().lower().replace("-", "")
    if algorithm not in _ALGORITHMS:
        return False
    digest, value = hashlib.new(algorithm, payload).digest(), value.strip().rstrip("=").lower()
    forms = digest.hex(), base64.b32encode(digest).decode().rstrip("=").lower()
    return value not in forms and len(value) in map(len, forms)


def _parse(raw: bytes, at: int) -> tuple[dict, int]:
    """The record at ``at`` of uncompressed data and where it ends."""
    stop = raw.find(b"\r\n\r\n", at)
    if not raw.startswith(_VERSION, at) or stop < 0:
        raise ValueError("no record header")
    head = dict(line.split(": ", 1) for line in raw[at:stop].decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    head = {k.lower(): v for k, v in head.items()}
    if not head.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    end = stop + 4 + int(head["content-length"])
    if raw[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record is cut off")
    http, _, payload = raw[stop + 4 : end].partition(b"\r\n\r\n")
    size = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
    kind, digest = head.get("warc-type"), head.get("warc-payload-digest", "")
    if kind == "response" and _differs(payload, digest):
        raise ValueError("payload differs from its digest")
    name = lambda key: head.get(key, "").removeprefix("<urn:page:").removesuffix(">") or None
    found = {"record_id": name("warc-record-id"), "record_type": kind, "refers_to": name("warc-refers-to"), "url": head.get("warc-target-uri")}
    return found | {"payload_digest": digest.removeprefix("sha1:") or None, "payload_bytes": int(size[1]) if size else len(payload), "payload": payload}, end + 4


def _unpacked(raw: bytes) -> Iterator[dict]:
    """Every valid record of uncompressed data in order, and a row with ``gap`` for each run of lost bytes."""
    at, why = 0, None
    while at < len(raw):
        try:
            record, end = _parse(raw, at)
        except ValueError as e:
            why, following = why or str(e), raw.find(_VERSION, at + 1)
            at = following if following >= 0 else len(raw)
            continue
        if why:
            yield {"gap": why}
        yield record
        at, why = end, None
    if why:
        yield {"gap": why}


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive in order, and a row with ``gap`` (the reason) for each run of lost bytes.

    ``offset`` and ``length`` are those of the whole gzip member for all records and gaps within it.
    """
    view, at, lost, why = memoryview(data), 0, None, ""
    while at < len(data):
        try:
            if data.startswith(_GZIP, at):
                raw, end = _inflate(view, at)
                found = list(_unpacked(raw))
                if found and all("gap" in row for row in found):
                    raise ValueError(found[0]["gap"])
            else:
                record, end = _parse(data, at)
                found = [record]
        except ValueError as e:
            if lost is None:
                lost, why = at, str(e)
            following = _START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield {"offset": lost, "length": at - lost, "gap": why}
            lost = None
        yield from ({"offset": at, "length": end - at} | record for record in found)
        at = end
    if lost is not None:
        yield {"offset": lost, "length": at - lost, "gap": why}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all archives under ``path``; ``gap`` is null for records.

    One file is one row while it is read, so archives should stay well below the memory of
    a task. ``payloads`` false leaves the payload column null.
    """
    names = [f.split()[0] for f in _FIELDS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[k]) for n, k in (f.split() for f in _FIELDS.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns, strict=True):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    size += len(row.get("payload") or b"") if payloads else 0
                    rows.append(dict.fromkeys(names) | row | {"path": file.as_py()} | ({} if payloads else {"payload": None}))
                    if len(rows) == 5_000 or size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, _FIELDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list the records by page."""
    path = new_run_dir(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    records = read_archives(spark, path, payloads=False).where("gap is null")
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url")
