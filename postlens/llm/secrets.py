"""Secrets in texts: known forms by pattern, others by how little the surroundings explain them.

Near words such as "token" or "credential", a string is compressed with LZMA
after the text around it and common identifiers.  LZMA's range coder learns
from them which letters follow each other, so even a short name costs few
bytes, and a random key nearly as many as its entropy.  Strings above a rate
of bytes a character are reported.
"""

from __future__ import annotations

import lzma
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from postlens.llm.words import slices

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

_SENSITIVE_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key", "api key", "credential", "private key", "access key", "bearer", "authorization")
_SENSITIVE = re.compile("|".join(_SENSITIVE_WORDS), re.I | re.A)
_START = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]")
_CANDIDATE = re.compile(r"(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")

#: Characters after a sensitive word in which a candidate may start, and around a candidate that are compressed before it.
REACH = 60
SURROUNDINGS = 4000
#: Compressed bytes a character from which a string counts as random.  Hexadecimal digits take 0.5 in the long run;
#: short strings cost more, but ordinary names of up to 32 characters seldom 0.7, and random keys hardly ever less.
NOVEL_RATE = 0.5
SHORT_RATE = 0.7
SHORT = 32

_LZMA = [{"id": lzma.FILTER_LZMA1, "preset": 6, "dict_size": 1 << 16, "lc": 0, "lp": 0, "pb": 0}]

#: Names that code and configuration files are full of.
_IDENTIFIERS = b"""authorization authentication application/json access_token refresh_token client_secret client_id
configuration certificate connection_string content-type credentials database environment encryption localhost
localhost:8080 https://www.example.com/ public_key private_key username password_hash request_id response session_id
signature timestamp transaction_id 0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ utf-8 version 1.0.0
00000000-0000-0000-0000-000000000000 2020-01-01T00:00:00Z import return function const static public private """

SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


def _compressed_size(data: bytes) -> int:
    return len(lzma.compress(data, lzma.FORMAT_RAW, filters=_LZMA))


def marginal_rate(text: str, start: int, end: int) -> float:
    """Compressed bytes a character that text[start:end] adds to its surroundings."""
    around = _IDENTIFIERS + (text[end : end + SURROUNDINGS] + text[max(0, start - SURROUNDINGS) : start]).encode("utf-8")
    return (_compressed_size(around + text[start:end].encode("utf-8")) - _compressed_size(around)) / (end - start)


def is_novel(text: str, start: int, end: int) -> bool:
    """Whether text[start:end] costs as much as a random string of its length."""
    least = NOVEL_RATE + (SHORT_RATE - NOVEL_RATE) * min(1, SHORT / (end - start))
    return marginal_rate(text, start, end) >= least


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in characters, by start and then by kind as listed."""
    found = []
    low = text.lower()
    sensitive = any(w in low for w in _SENSITIVE_WORDS)
    if sensitive:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if sensitive:
        near = 0
        for word in _SENSITIVE.finditer(text):
            for start in _START.finditer(text, max(near, word.end()), word.end() + REACH + 1):
                m = _CANDIDATE.match(text, start.start())
                if not m:
                    continue
                near = m.end()
                known = any(a < m.end() and m.start() < b for _, a, b in found)
                if not known and is_novel(text, *m.span()):
                    found.append(("novel", *m.span()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def masked(text: str, spans: list[tuple[str, int, int]], by: str = "[secret]") -> str:
    """The text with every span, or run of overlapping spans, replaced."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], by]
        at = max(at, end)
    return "".join(out) + text[at:]


def scan_secrets(docs: DataFrame, text_column: str = "text", mask: bool = False) -> DataFrame:
    """``docs`` with ``spans``, the secrets of each whole text; with ``mask`` they are also cut out of the text.

    NULL and empty texts have no spans and stay as they are.  Rows are looked
    at one by one: repeated rows give equal results, and an empty table an
    empty one.  A column already named ``spans`` is replaced.
    """
    base = docs.drop("spans")
    at = base.columns.index(text_column)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in slices(batches, text_column):
            texts = batch.column(text_column).to_pylist()
            found = [find_secrets(t) if t else [] for t in texts]
            columns = list(batch.columns)
            if mask and any(found):
                columns[at] = pa.array([masked(t, s) if s else t for t, s in zip(texts, found)], columns[at].type)
            spans = pa.array([[dict(zip(("kind", "start", "end"), x)) for x in s] for s in found], kind)
            yield pa.RecordBatch.from_arrays([*columns, spans], [*batch.schema.names, "spans"])

    return base.mapInArrow(scan, StructType([*base.schema, StructField("spans", SPANS)]))


def span_text(spans: str | Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
