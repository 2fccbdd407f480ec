"""Scalar cleaning rules on hand-picked values, in two session time zones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.functions import (
    age_group,
    coordinates,
    full_name,
    iso_timestamp_text,
    null_sentinel,
    parse_follower_count,
    parse_int,
    parse_iso_utc,
    strip_save_location,
    utc_year,
)
from postlens.functions.messages import decode_payload, stream_envelope, topic_envelope
from postlens.schemas import RAW_USER_SCHEMA

FOLLOWERS = [
    ("0", 0), ("735", 735), ("12k", 12000), ("3M", 3000000), ("1.5k", 1500), (" 12k ", 12000),
    ("9.4M", 9400000), ("1.2345k", 1234), ("007", 7), ("2147483647", 2147483647), ("2147483648", None),
    ("12K", None), ("abc", None), ("", None), ("3000M", None), ("1.5", 1), ("k", None), ("1e3", None),
    ("User Info Error", None), (None, None), ("99999999999999999999", None), ("-5", None),
]


def one_column(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_follower_counts(spark):
    df = one_column(spark, [v for v, _ in FOLLOWERS])
    got = dict(df.select("v", parse_follower_count("v").alias("n")).collect())
    assert got == dict(FOLLOWERS)


def test_sentinels_whole_value_case_sensitive(spark):
    values = ["User Info Error", "user info error", " User Info Error", "x User Info Error", "", None, "ok"]
    df = one_column(spark, values)
    got = [r[0] for r in df.select(null_sentinel("v", ["User Info Error"])).collect()]
    assert got == [None, "user info error", " User Info Error", "x User Info Error", "", None, "ok"]


def test_save_location_every_occurrence(spark):
    df = one_column(spark, ["Local save in /a", "/a", "x Local save in /b", "local save in /c", None])
    got = [r[0] for r in df.select(strip_save_location("v")).collect()]
    assert got == ["/a", "/a", "x /b", "local save in /c", None]


def test_full_name_null_when_part_missing(spark):
    df = spark.createDataFrame([("Ann", "Lee"), ("Ann", None), (None, "Lee"), (" A", "B ")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ann Lee", None, None, " A B "]


def test_parse_int_and_age_group(spark):
    df = one_column(spark, ["17", "18", "24", "25", "35", "36", "50", "51", "84", "unknown", None, " 34 ", "3.5"])
    got = [tuple(r) for r in df.select(parse_int("v").alias("a")).select("a", age_group("a")).collect()]
    assert got == [
        (17, "Unknown"), (18, "18-24"), (24, "18-24"), (25, "25-35"), (35, "25-35"), (36, "36-50"),
        (50, "36-50"), (51, "50+"), (84, "50+"), (None, "Unknown"), (None, "Unknown"), (34, "25-35"), (None, "Unknown"),
    ]


def test_coordinates_keep_nulls_and_out_of_range(spark):
    df = spark.createDataFrame([("1.5", "-200.25"), (None, "2"), ("abc", "0.0")], "a string, b string")
    got = [r[0] for r in df.select(coordinates("a", "b")).collect()]
    assert got == [[1.5, -200.25], [None, 2.0], [None, 0.0]]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_timestamps_read_as_utc_whatever_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = ["2020-01-02T03:04:05", "2020-01-02T03:04:05.123456", "2020-12-31T23:30:00", "junk",
                 "02/01/2020 03:04:05", "2021-02-30T00:00:00", None]
        df = one_column(spark, texts).select(parse_iso_utc("v").alias("t"))
        got = df.select(F.unix_micros("t"), utc_year("t"), iso_timestamp_text("t")).collect()
        assert [tuple(r) for r in got] == [
            (1577934245000000, 2020, "2020-01-02T03:04:05"),
            (1577934245123456, 2020, "2020-01-02T03:04:05.123456"),
            (1609457400000000, 2020, "2020-12-31T23:30:00"),
            (None, None, None), (None, None, None), (None, None, None), (None, None, None),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_iso_text_round_trip(spark):
    base = dt.datetime(2019, 7, 1, 12, 0, 0)
    df = spark.createDataFrame([(base + dt.timedelta(microseconds=m),) for m in (0, 1, 500000, 999999)], "t timestamp")
    back = df.select("t", parse_iso_utc(iso_timestamp_text("t")).alias("u"))
    assert all(r.t == r.u for r in back.collect())


def test_decode_payload_partial_and_malformed(spark):
    # Made-up payloads, some deliberately broken.
    payloads = [
        b'{"ind": 5, "first_name": "A", "age": 34}', b'{"ind": "5", "first_name": "B"}', b"null", b"",
        b'{"ind": 7, "first_na', b'\xff\xfe{"ind": 1}', b'{"ind": 12.5}', b"[1, 2]",
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "data binary")
    got = [tuple(r) for r in df.select(decode_payload("data", RAW_USER_SCHEMA).alias("r")).select("r.*").collect()]
    assert got[0] == (5, "A", None, "34", None)
    assert got[1] == (None, "B", None, None, None)
    assert all(row == (None,) * 5 for row in got[2:6])
    assert got[6][0] is None and got[7] == (None,) * 5


def test_envelopes_parse_back(spark):
    df = spark.createDataFrame([(1, "A", None, "34", "2015-01-01T00:00:00")], "ind bigint, first_name string, last_name string, age string, date_joined string")
    fields = df.columns
    out = df.select(topic_envelope(*fields).alias("t"), stream_envelope("feed-user", "ind", *fields).alias("s")).first()
    import json

    t = json.loads(out.t)
    assert t == {"records": [{"value": {"ind": 1, "first_name": "A", "last_name": None, "age": "34", "date_joined": "2015-01-01T00:00:00"}}]}
    s = json.loads(out.s)
    assert s["StreamName"] == "feed-user" and s["PartitionKey"] == "1" and s["Data"]["last_name"] is None
