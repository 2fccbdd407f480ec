"""Web pages as WARC archives, compressed record by record with a shared Zstandard dictionary.

Every archive starts with a skippable frame that holds the dictionary, built
from the first records of that archive; every record is a frame of its own, so
a reader can start at any record.  Spark's text writer stores the files, which
makes them whole and safe to retry on any file system that Spark can write.
That writer ends each row with a line break; a skippable frame header before
it takes the line break in, and decoders pass over it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import io
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = 0x184D2A5D
_LINE_BREAK_FRAME = struct.pack("<II", 0x184D2A50, 1)

#: Records a dictionary is built from: at most so many, and so many bytes.
SAMPLE_RECORDS = 500
SAMPLE_BYTES = 4 << 20
DICTIONARY_BYTES = 64 << 10

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_revisits(pages: DataFrame, id_column: str, payload_column: str, min_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the least id with an equal payload, or NULL if that is the row's own.

    Payloads under ``min_bytes`` bytes are always stored.  Only ids and
    digests are grouped; the pages themselves are shuffled once at most.
    """
    payload = F.coalesce(F.col(payload_column).cast("string"), F.lit("")).cast("binary")
    keys = pages.select(F.col(id_column).alias("_id"), F.sha1(payload).alias("digest"), F.length(payload).alias("bytes")).where(F.col("bytes") >= min_bytes)
    firsts = keys.groupBy("digest").agg(F.min("_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = keys.join(firsts, "digest").where(F.col("_id") > F.col("refers_to")).select("_id", "refers_to").distinct()
    return pages.drop("refers_to").join(revisits, F.col(id_column) == F.col("_id"), "left").drop("_id")


def record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {_SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary's frame, then one frame a record."""
    first, size = [], 0
    for r in records:
        first.append(r)
        size += len(r)
        if len(first) >= SAMPLE_RECORDS or size >= SAMPLE_BYTES:
            break
    if not first:
        return
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, max(1024, size // 10)), first).as_bytes()
    except zstandard.ZstdError:  # too few or too small records to learn from
        dictionary = b""
    if dictionary:
        yield struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    for part in (first, records):
        for r in part:
            yield packer.compress(r)


def write_archives(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", min_bytes: int = 0, date: str | None = None) -> None:
    """Write one record per row to archives under ``path``, one archive per task.

    NULL payloads are empty, a NULL URL is ``about:blank``.  Of rows with
    equal payloads the least id is a response and greater ids revisit it; rows
    that repeat the least id are responses too.  Ids must not be NULL.  Other
    columns are not archived.  An empty table writes no record.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        held, size = [], 0
        for frame in _frames(record(i, url, (html or "").encode(), to, date) for i, url, html, to in rows):
            held.append(frame + _LINE_BREAK_FRAME)
            size += len(frame)
            if size > 8 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], ["value"])

    marked = mark_revisits(pages.select(id_column, url_column, payload_column), id_column, payload_column, min_bytes)
    marked.mapInArrow(archive, "value binary").select(F.col("value").cast("string")).write.text(path)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an archive, in order."""
    dictionary = None
    if len(archive) > 8:
        magic, size = struct.unpack("<II", archive[:8])
        if magic == DICTIONARY_FRAME:
            dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size])
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    with io.BufferedReader(unpacker.stream_reader(io.BytesIO(archive), read_across_frames=True), 1 << 20) as stream:
        while line := stream.readline():
            fields = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                fields[name] = value
            yield fields, stream.read(int(fields["Content-Length"]))
            stream.read(4)


ARCHIVED = "page_id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under ``path``; ``payload`` is NULL for revisits.

    A response's length and digest are taken from the payload as read, a
    revisit's from its header fields.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in ARCHIVED.split(", ")]
        kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
        as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for fields, block in read_records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    if kind == "response":
                        length, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    bare = lambda name: fields[name][len("<urn:page:") : -1] if name in fields else None
                    rows.append((bare("WARC-Record-ID"), fields["WARC-Target-URI"], kind, bare("WARC-Refers-To"), length, digest, payload if kind == "response" else None))
                    size += len(payload)
                    if size > 8 << 20:
                        yield as_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield as_batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(unpack, ARCHIVED)
