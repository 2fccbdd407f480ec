"""Values that are nearly right, repeated batch ids and late records; expected answers are worked out by hand."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from postlens.functions.columns import parse_decimal, parse_follower_count, parse_int
from postlens.functions.messages import decode_payload
from postlens.plans.reports import repeated_keys
from postlens.schemas import ENTITIES, RAW_GEO_SCHEMA
from postlens.sources.stored import merge_new_keys
from postlens.streaming.ingest import start_append, wait
from postlens.streaming.monitor import arrival_counts
from postlens.streaming.records import read_record_stream
from tests.builders import BASE_TIME, RECORD_COLUMNS, record


@pytest.mark.parametrize(
    "parse, text, value",
    [
        (parse_follower_count, "12k\n", None),
        (parse_follower_count, "735\n", None),
        (parse_follower_count, " 12k ", 12000),
        (parse_int, "34\n", None),
        (parse_int, " 34 ", 34),
        (parse_decimal, "1.5\n", None),
        (parse_decimal, "5.0E-4", 0.0005),
        (parse_decimal, "1e7", 1e7),
        (parse_decimal, "1e", None),
    ],
)
def test_text_is_read_whole(spark, parse, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(parse("t")).first()[0] == value


@pytest.mark.parametrize(
    "payload, key",
    [
        (b'{"ind": 7}', 7),
        (b' {"ind": 7, "age": 30} ', 7),
        (b'{"ind": 7} junk', None),
        (b"{'ind': 7}", None),
        (b'{"ind": 7}{"ind": 8}', None),
        (b'{"ind": 7},{"ind": 8}', None),
        (b"null", None),
        (b"", None),
        (b"5", None),
        (b'{"ind": "x", "country": "Peru"}', None),
    ],
)
def test_only_one_json_object_is_a_row(spark, payload, key):
    schema, _ = ENTITIES["geo"]
    row = spark.createDataFrame([(payload,)], "d binary").select(decode_payload("d", schema).alias("r")).first().r
    assert row.ind == key


def test_merging_with_a_used_id_keeps_stored_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="postlens-merge-"), "t")
    rows = lambda *x: spark.createDataFrame(list(x), "ind long, v string")
    merge_new_keys(spark, path, rows((1, "a"), (2, "b")), "daily")
    merge_new_keys(spark, path, rows((3, "c"), (1, "changed")), "daily")
    out = merge_new_keys(spark, path, rows((3, "c"), (1, "changed")), "daily")
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (2, "b"), (3, "c")]


def test_records_delivered_out_of_order_all_count(spark):
    root = tempfile.mkdtemp(prefix="postlens-late-")
    source = os.path.join(root, "source")
    # Made-up records over thirty days, every delivery spread over all of them.
    times = [BASE_TIME + dt.timedelta(hours=7 * i) for i in range(100)]
    parts = [[record(i, "feed-geo", b'{"ind": 1}', t) for i, t in enumerate(times) if i % 5 == k] for k in range(5)]
    for days in (80, 160):
        parts.append([record(0, "feed-geo", b'{"ind": 1}', times[-1] + dt.timedelta(days=days))])
    for rows in parts:
        spark.createDataFrame(rows, RECORD_COLUMNS).write.mode("append").parquet(source)
        wait(start_append(arrival_counts(read_record_stream(spark, source)), f"{root}/t", f"{root}/ck", "late"))
    counted = spark.read.parquet(f"{root}/t").where(F.col("window_start") <= F.lit(times[-1]))
    assert counted.agg(F.sum("record_count")).first()[0] == 100


def test_versions_tell_null_from_empty(spark):
    rows = [(1, None), (1, ""), (1, ""), (2, "x"), (2, "x"), (3, "y")]
    out = repeated_keys(spark.createDataFrame(rows, "k long, v string"), "k", "t")
    assert sorted(map(tuple, out.collect())) == [("t", 1, 3, 2), ("t", 2, 2, 1)]


def test_numbers_in_text_fields_keep_their_digits(spark):
    numbers = ["0.0005", "12.10", "10000000.5", "-1.234567890123456789012345", "1E5", "34"]
    payloads = [f'{{"ind": 1, "country": "a: 1.50, \\": 2.50,", "latitude": {n}}}'.encode() for n in numbers]
    # Made-up payloads that are no JSON, though their numbers look like some.
    payloads += [b'{"ind": 1, "latitude": 01.5}', b'{"ind": 1, "latitude": 1.5x}', b'{"ind": 1.5}']
    rows = spark.createDataFrame([(bytearray(p),) for p in payloads], "data binary").coalesce(1)
    got = rows.select(decode_payload("data", RAW_GEO_SCHEMA).alias("r")).select("r.*").collect()
    assert [r.latitude for r in got] == [*numbers, None, None, None]
    assert [r.ind for r in got] == [1] * len(numbers) + [None] * 3 and got[0].country == 'a: 1.50, ": 2.50,'
