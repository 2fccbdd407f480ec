"""JSON payloads: decoding stream records and the producer's message envelopes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options for writing rows as JSON: NULL fields are written as JSON null.
JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}

# A number with a fraction or an exponent as a field's value, and everything before it, strings taken whole.
_FRACTIONAL = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)(?=\s*[,}])"
_NEXT_FRACTIONAL = rf"""(?s)\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*{_FRACTIONAL}))*+:\s*)({_FRACTIONAL})"""
_MAY_BE_FRACTIONAL = r":\s*-?[0-9]+[.eE]"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def decode_payload(data, schema: T.StructType) -> Column:
    """Binary UTF-8 JSON payload -> struct of ``schema``.

    Fields declared as text take any JSON value as its text (``34`` becomes
    ``'34'`` and ``12.10`` stays ``'12.10'``).  A payload that is not valid UTF-8, not JSON or not an object
    gives a struct of NULLs; a key that is missing or not an integer is NULL
    while the readable fields keep their values.
    """
    text = _col(data).cast("string")
    # As strings, fractional numbers keep their digits.
    quoted = F.when(text.rlike(_MAY_BE_FRACTIONAL), F.regexp_replace(text, _NEXT_FRACTIONAL, '$1"$2"')).otherwise(text)
    # As the one element of an array: whatever follows the object is then an error or another element.
    rows = F.from_json(F.concat(F.lit("["), quoted, F.lit("]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    nulls = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    # Bound to a variable, the parsed rows are worked out once for all their uses.
    first = F.transform(F.array(rows), lambda r: F.when(F.size(r) == 1, F.get(r, F.lit(0))))
    return F.when(F.is_valid_utf8(text), F.coalesce(F.get(first, F.lit(0)), nulls)).otherwise(nulls)


def row_json(*fields) -> Column:
    """A row's fields as one JSON object, NULLs written as JSON null."""
    return F.to_json(F.struct(*fields), JSON_WRITE_OPTIONS)


def topic_envelope(*fields) -> Column:
    """``{"records": [{"value": ROW}]}``: the message body a topic's REST proxy accepts."""
    body = F.struct(F.array(F.struct(F.struct(*fields).alias("value"))).alias("records"))
    return F.to_json(body, JSON_WRITE_OPTIONS)


def stream_envelope(stream_name: str, partition_key, *fields) -> Column:
    """``{"StreamName": ..., "Data": ROW, "PartitionKey": ...}``: one put-record request."""
    body = F.struct(
        F.lit(stream_name).alias("StreamName"),
        F.struct(*fields).alias("Data"),
        _col(partition_key).cast("string").alias("PartitionKey"),
    )
    return F.to_json(body, JSON_WRITE_OPTIONS)
