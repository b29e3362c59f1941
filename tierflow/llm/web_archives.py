"""Convert ARC web archives, the format before WARC, into WARC archives, and read WARC archives.

An ARC file opens with a version block that names the fields of its record
headers: five in version 1, ten in version 2. Every record is one header line,
the declared number of bytes, and a line end. Records become WARC records with
the same content; identifiers, timestamps, types and digests that ARC lacks
are made from it. Of large equal payloads one is kept as a response, and the
others become revisit records that refer to it.

Files are read whole by Spark, one per row, and parsed as a stream of their
decompressed bytes; keep archives at the usual size of up to about a gigabyte.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Payloads below this size are always stored.
REVISIT_BYTES = 1000
RECORD_END = "\r\n\r\n"
_BATCH_BYTES = 8_000_000
ARC_FIELDS = {
    "1": ["url", "ip", "date", "content_type", "length"],
    "2": ["url", "ip", "date", "content_type", "result_code", "checksum", "location", "offset", "filename", "length"],
}


class Stream:
    """Reads lines and counted bytes from an archive, compressed with gzip or not."""

    def __init__(self, data: bytes):
        self._data, self._at, self._ready, self._from = data, 0, b"", 0
        self._unzip = zlib.decompressobj(31) if data[:2] == b"\x1f\x8b" else None

    def _more(self) -> bool:
        part = self._data[self._at : self._at + 1_000_000]
        self._at += len(part)
        if self._unzip and part:
            made = self._unzip.decompress(part)
            while self._unzip.eof and self._unzip.unused_data:  # the next gzip member
                rest, self._unzip = self._unzip.unused_data, zlib.decompressobj(31)
                made += self._unzip.decompress(rest)
            part = made
            if not part and self._at < len(self._data):
                return self._more()
        self._ready = self._ready[self._from :] + part
        self._from = 0
        return bool(part)

    def line(self) -> bytes | None:
        """The next line without its end; None at the end of the archive."""
        while (end := self._ready.find(b"\n", self._from)) < 0:
            if not self._more():
                rest, self._from = self._ready[self._from :], len(self._ready)
                return rest or None
        found = self._ready[self._from : end]
        self._from = end + 1
        return found.rstrip(b"\r")

    def take(self, size: int) -> bytes:
        while len(self._ready) - self._from < size and self._more():
            pass
        found = self._ready[self._from : self._from + size]
        self._from += len(found)
        return found


def arc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and content of every capture, in order; the version block is not a capture.

    A header that does not fit its version, or a content cut short, raises.
    """
    stream, fields = Stream(data), ARC_FIELDS["1"]
    while (line := stream.line()) is not None:
        if not line:
            continue
        text = line.decode("utf-8", "surrogateescape")
        first = text.startswith("filedesc://")
        parts = text.rsplit(" ", len(ARC_FIELDS["1" if first else "2" if len(fields) == 10 else "1"]) - 1)
        names = ARC_FIELDS["1"] if first else fields
        if first and len(text.split(" ")) == 10:
            parts, names = text.split(" "), ARC_FIELDS["2"]
        if len(parts) != len(names) or not parts[-1].isdigit():
            raise ValueError(f"not an ARC record header: {text[:200]!r}")
        header = dict(zip(names, parts, strict=True))
        content = stream.take(int(header["length"]))
        if len(content) != int(header["length"]):
            raise ValueError(f"ARC record cut short: {text[:200]!r}")
        if first:
            fields = ARC_FIELDS[content[:1].decode("ascii")]
        else:
            yield header, content


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, names in lower case, and block of every WARC record, by declared lengths."""
    stream = Stream(data)
    while (line := stream.line()) is not None:
        if not line:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        header = {}
        while line := stream.line():
            name, _, value = line.decode("utf-8", "surrogateescape").partition(":")
            header[name.lower()] = value.strip()
        yield header, stream.take(int(header["content-length"]))


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with its closing blank line, and payload; content without one is all payload."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    end = content.find(b"\r\n\r\n")
    return (content, b"") if end < 0 else (content[: end + 4], content[end + 4 :])


def _described(path: str, data: bytes) -> Iterator[tuple[dict, bytes]]:
    """Every capture of a file with its description; its place tells equal captures apart."""
    for number, (header, content) in enumerate(arc_records(data)):
        yield _describe(header, content, f"{path}#{number}"), content


def _describe(header: dict[str, str], content: bytes, place: str) -> dict:
    """What WARC asks of a record and ARC does not state."""
    http, payload = split_http(content)
    digits = header["date"].ljust(14, "0")[:14]
    name = "\n".join((place, header["url"], digits, hashlib.sha1(content).hexdigest()))
    return {
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name.encode('utf-8', 'replace').decode())}>",
        "url": header["url"].encode("utf-8", "replace").decode(), "ip": header["ip"],
        "date": f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z",
        "content_type": header["content_type"], "http": http.decode("latin-1"),
        "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(),
    }


_INFO = [(n, pa.string()) for n in ("record_id", "url", "ip", "date", "content_type", "http")] + [
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
]
INFO_SCHEMA = "record_id string, url string, ip string, date string, content_type string, http string, payload_bytes long, payload_digest string"


def _in_batches(rows: Iterator[dict], schema: pa.Schema, size_of) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 500 + size_of(row)
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def _rows_of(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, pa.RecordBatch, bytes]]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield at, batch, batch.column(column)[at].as_py()


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Captures of all ARC files under a path: file, and the fields of their future WARC records.

    Repeated captures stay, each with an id of its own; archives without captures give no rows.
    """

    def parse(batches):
        files = ((b.column("path")[at].as_py(), data) for at, b, data in _rows_of(batches, "content"))
        rows = ({"file": path, **info} for path, data in files for info, _ in _described(path, data))
        return _in_batches(rows, pa.schema([("file", pa.string()), *_INFO]), lambda r: len(r["http"]))

    return _files(spark, path).mapInArrow(parse, f"file string, {INFO_SCHEMA}")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")


def choose_revisits(captures: DataFrame, order: Column, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``file, record_id, refers_to, refers_date, refers_url`` of the captures that repeat a payload.

    Of equal payloads of at least ``least_bytes``, the capture greatest in
    ``order`` keeps its payload; ties go to the greater record id.
    """
    keeper = F.max_by(F.struct("record_id", "date", "url"), F.struct(order, F.col("record_id")))
    large = captures.filter(F.col("payload_bytes") >= least_bytes)
    kept = large.groupBy("payload_digest").agg(keeper.alias("k"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    return large.join(kept, "payload_digest").filter("record_id <> k.record_id").select(
        "file", "record_id", F.col("k.record_id").alias("refers_to"), F.col("k.date").alias("refers_date"), F.col("k.url").alias("refers_url")
    )


def _warc_text(info: dict, content: bytes, revisit: dict | None) -> bytes:
    """One WARC record without its closing line ends."""
    http, _ = split_http(content)
    digest = b32encode(bytes.fromhex(info["payload_digest"])).decode()
    block = http if revisit else content
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response' if http else 'resource'}", f"WARC-Record-ID: {info['record_id']}",
        f"WARC-Date: {info['date']}", f"WARC-Target-URI: {info['url']}", f"WARC-IP-Address: {info['ip']}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"Content-Type: {'application/http;msgtype=response' if http else info['content_type']}",
    ]
    if revisit:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {revisit['refers_to']}", f"WARC-Refers-To-Date: {revisit['refers_date']}",
            f"WARC-Refers-To-Target-URI: {revisit['refers_url']}", f"X-Payload-Length: {info['payload_bytes']}",
        ]
    lines += [f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block


def convert(spark: SparkSession, arc_path: str, warc_path: str, revisits: DataFrame) -> None:
    """Write every capture under ``arc_path`` as a WARC record, one gzipped WARC file per ARC file.

    ``revisits`` comes from ``choose_revisits``; the list of one file travels with that file.
    """
    entry = F.struct("refers_to", "refers_date", "refers_url")
    by_file = revisits.groupBy(F.col("file").alias("path")).agg(F.map_from_entries(F.collect_list(F.struct("record_id", entry))).alias("revisits"))

    def rewrite(batches):
        def rows():
            for at, batch, data in _rows_of(batches, "content"):
                known = dict(batch.column("revisits")[at].as_py() or [])
                for info, content in _described(batch.column("path")[at].as_py(), data):
                    yield {"record": _warc_text(info, content, known.get(info["record_id"]))}

        return _in_batches(rows(), pa.schema([("record", pa.binary())]), lambda r: len(r["record"]))

    files = _files(spark, arc_path).join(by_file, "path", "left")
    # A text file whose rows end as WARC records end is a WARC file.
    files.mapInArrow(rewrite, "record binary").select(F.col("record").cast("string")).write.option("lineSep", RECORD_END).option(
        "compression", "gzip"
    ).text(warc_path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files under a path, without their payloads.

    ``record_id, record_type, url, date, refers_to, http, payload_bytes,
    payload_digest``; size and hexadecimal SHA-1 digest of a revisit are those
    of the payload it repeats. Payloads that are present are checked against
    their digest.
    """
    names = ["record_id", "record_type", "url", "date", "refers_to", "http", "payload_bytes", "payload_digest"]
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in names])

    def parse(batches):
        def rows():
            for _, _, data in _rows_of(batches, "content"):
                for header, block in warc_records(data):
                    http, payload = split_http(block)
                    found, stated = hashlib.sha1(payload), header["warc-payload-digest"].partition(":")[2]
                    revisit = header["warc-type"] == "revisit"
                    if not revisit and b32encode(found.digest()).decode() != stated:
                        raise ValueError(f"payload differs from its digest: {header['warc-record-id']}")
                    yield dict(zip(names, [
                        header["warc-record-id"], header["warc-type"], header["warc-target-uri"], header["warc-date"],
                        header.get("warc-refers-to"), http.decode("latin-1"),
                        int(header["x-payload-length"]) if revisit else len(payload), _hex(stated),
                    ], strict=True))

        return _in_batches(rows(), schema, lambda r: len(r["http"]))

    kinds = ", ".join(f"{n} {'long' if n == 'payload_bytes' else 'string'}" for n in names)
    return _files(spark, path).mapInArrow(parse, kinds)


def _hex(base32: str) -> str:
    return b32decode(base32).hex()
