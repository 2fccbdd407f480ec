"""Streaming jobs against brute-force batch answers, with restarts and malformed input."""

import datetime as dt
import json
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from postlens.operators.cleaning import clean_geo, clean_posts, clean_users
from postlens.plans import stream_jobs
from postlens.sources.landed import Landed
from postlens.streaming.ingest import dedup_within_watermark, start_append, start_ingest, start_ingest_all, wait, wait_for_all
from postlens.streaming.monitor import arrival_counts, load_batches, quarantine_paths, split_malformed, start_quarantine
from postlens.streaming.popularity import poster_popularity, top_posters
from postlens.streaming.records import decode_records, read_record_stream, records_of
from tests.builders import BASE_TIME, RECORD_COLUMNS, post_payload, record
from tests.conftest import tables_dir


def deliver(spark, rows, source):
    spark.createDataFrame(rows, RECORD_COLUMNS).coalesce(1).write.mode("append").parquet(source)


def test_restart_keeps_first_values_and_one_null_row(spark):
    root = tempfile.mkdtemp(prefix="postlens-restart-")
    source = os.path.join(root, "source")
    table = os.path.join(root, "pin_table")

    def run():
        wait(start_ingest(read_record_stream(spark, source), "pin", root, "pin_table"))
        return {r.ind: r for r in spark.read.parquet(table).collect()}

    # Made-up records; two payloads are deliberately broken.
    t = BASE_TIME
    deliver(spark, [record(1, "feed-pin", post_payload(1), t), record(2, "feed-pin", post_payload(1), t),
                    record(3, "feed-pin", b'{"index": 9, "tit', t), record(4, "feed-pin", b"not json", t)], source)
    first = run()
    assert set(first) == {1, None} and first[1].follower_count == 1000
    deliver(spark, [record(5, "feed-pin", post_payload(1, follower_count="5k"), t),
                    record(6, "feed-pin", post_payload(2), t)], source)
    second = run()
    assert set(second) == {1, 2, None} and second[1].follower_count == 1000
    third = run()
    assert spark.read.parquet(table).count() == 3 and third.keys() == second.keys()


def _hashable(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


@pytest.mark.parametrize(
    "entity,job,cleaner",
    [
        ("pin", stream_jobs.stream_ingest_posts, clean_posts),
        ("geo", stream_jobs.stream_ingest_geo, clean_geo),
        ("user", stream_jobs.stream_ingest_users, clean_users),
    ],
)
def test_ingest_equals_batch_cleaning(spark, entity, job, cleaner):
    d = tables_dir("sf0.01")
    streamed = job(spark, d).collect()
    decoded = decode_records(records_of(Landed(spark, d).records, entity), entity)
    options = defaultdict(set)
    for r in cleaner(decoded, dedup=False).collect():
        options[r.ind].add(_hashable(r))
    keys = [r.ind for r in streamed]
    assert len(keys) == len(set(keys)) and set(keys) == set(options)
    assert all(_hashable(r) in options[r.ind] for r in streamed)


def test_first_seen_emits_each_key_once(spark):
    d = tables_dir("sf0.01")
    got = stream_jobs.stream_dedup_first_seen(spark, d).collect()
    decoded = decode_records(records_of(Landed(spark, d).records, "geo"), "geo").collect()
    assert sorted((r.ind is None, r.ind) for r in got) == sorted({(r.ind is None, r.ind) for r in decoded})


def test_quarantine_and_passed_records_partition_the_stream(spark):
    d = tables_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="postlens-quarantine-")
    paths = quarantine_paths(root)
    wait(start_quarantine(stream_jobs.record_stream(spark, d), paths["quarantine"], paths["passed"], paths["checkpoint"]))
    bad = load_batches(spark, paths["quarantine"])
    good = spark.read.parquet(paths["passed"])
    records = Landed(spark, d).records
    assert bad.count() + good.count() == records.count()
    want_bad, _ = split_malformed(records)
    assert sorted(r.sequence_number for r in bad.collect()) == sorted(r.sequence_number for r in want_bad.collect())
    for entity in ("pin", "geo", "user"):
        key = "index" if entity == "pin" else "ind"
        decoded = decode_records(records_of(good, entity), entity)
        assert decoded.where(F.col(key).isNull()).count() == 0


def test_watermarked_dedup_forgets_after_the_horizon(spark):
    root = tempfile.mkdtemp(prefix="postlens-wm-")
    source = os.path.join(root, "source")
    # Made-up geolocation records for one key: a quick repeat, then one after the horizon.
    geo = json.dumps({"ind": 5, "country": "Peru", "latitude": 1, "longitude": 2, "timestamp": "x"}).encode()
    other = json.dumps({"ind": 6, "country": "Chad"}).encode()
    third = json.dumps({"ind": 7, "country": "Fiji"}).encode()
    t = BASE_TIME
    # State expires in the micro-batch after the watermark passes the horizon.
    for rows in (
        [record(1, "feed-geo", geo, t), record(2, "feed-geo", geo, t + dt.timedelta(seconds=30))],
        [record(3, "feed-geo", other, t + dt.timedelta(hours=3))],
        [record(4, "feed-geo", third, t + dt.timedelta(hours=3, seconds=1))],
        [record(5, "feed-geo", geo, t + dt.timedelta(hours=3, seconds=5))],
    ):
        deliver(spark, rows, source)
    rows = dedup_within_watermark(read_record_stream(spark, source, max_files_per_trigger=1), "geo", "1 hour")
    out = os.path.join(root, "table")
    wait(start_append(rows, out, os.path.join(root, "ck"), "wm_test"))
    got = sorted(r.ind for r in spark.read.parquet(out).collect())
    assert got == [5, 5, 6, 7]


def _timed_source(spark, d, root, pieces=4):
    records = Landed(spark, d).records
    source = os.path.join(root, "source")
    times = sorted(r.arrival_time for r in records.select("arrival_time").collect())
    cuts = [times[len(times) * i // pieces] for i in range(1, pieces)]
    bounds = [None, *cuts, None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        part = records
        if lo is not None:
            part = part.where(F.col("arrival_time") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("arrival_time") < F.lit(hi))
        part.coalesce(1).sortWithinPartitions("arrival_time").write.mode("append").parquet(source)
    # Made-up well-formed records, days after the last real one, close every
    # window; a second tick lets the later of two chained aggregations emit.
    for days in (2, 4):
        at = times[-1] + dt.timedelta(days=days)
        clock = [
            record(0, "feed-pin", post_payload(-1, poster_name="clock"), at),
            record(0, "feed-geo", b'{"ind": -1}', at),
            record(0, "feed-user", b'{"ind": -1}', at),
        ]
        spark.createDataFrame(clock, RECORD_COLUMNS).coalesce(1).write.mode("append").parquet(source)
    return source, times[-1]


@pytest.fixture(scope="module")
def windowed(spark):
    d = tables_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="postlens-windows-")
    source, last = _timed_source(spark, d, root)
    out = {}
    for name, build in (("counts", arrival_counts), ("popularity", poster_popularity)):
        stream = read_record_stream(spark, source, max_files_per_trigger=1)
        path = os.path.join(root, name)
        wait(start_append(build(stream, delay="1 hour"), path, os.path.join(root, f"ck_{name}"), f"windows_{name}"))
        out[name] = spark.read.parquet(path).where(F.col("window_start") <= F.lit(last))
    return d, out


def test_arrival_counts_match_batch(spark, windowed):
    d, out = windowed
    records = Landed(spark, d).records
    want = arrival_counts(records).collect()
    got = out["counts"].collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    assert sum(r.record_count for r in got) == records.count()


def test_popularity_matches_brute_force(spark, windowed):
    d, out = windowed
    decoded = decode_records(records_of(Landed(spark, d).records, "pin"), "pin", keep=("arrival_time",))
    rows = clean_posts(decoded, dedup=False, keep=("arrival_time",)).collect()
    groups = defaultdict(lambda: (set(), []))
    for r in rows:
        if r.ind is None or r.poster_name is None:
            continue
        hour = r.arrival_time.replace(minute=0, second=0, microsecond=0)
        keys, counts = groups[(hour, r.poster_name)]
        keys.add(r.ind)
        counts.append(r.follower_count)
    want = sorted(
        (h, p, len(k), max((c for c in fc if c is not None), default=None)) for (h, p), (k, fc) in groups.items()
    )
    got = sorted((r.window_start, r.poster_name, r.post_count, r.max_follower_count) for r in out["popularity"].collect())
    assert got == want


def test_top_posters_rank_with_ties(spark, windowed):
    _, out = windowed
    ranked = top_posters(out["popularity"], 1).collect()
    best = defaultdict(int)
    for r in out["popularity"].collect():
        best[r.window_start] = max(best[r.window_start], r.post_count)
    assert all(r.post_count == best[r.window_start] and r.poster_rank == 1 for r in ranked)
    assert {r.window_start for r in ranked} == set(best)


def test_bounded_ingest_keeps_each_key_once_within_the_horizon(spark):
    d = tables_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="postlens-bounded-")
    wait(start_ingest(stream_jobs.record_stream(spark, d), "geo", root, "geo_table", dedup_horizon="30 days"))
    got = [r.ind for r in spark.read.parquet(os.path.join(root, "geo_table")).collect()]
    decoded = decode_records(records_of(Landed(spark, d).records, "geo"), "geo")
    assert len(got) == len(set(got)) and set(got) == {r.ind for r in decoded.select("ind").distinct().collect()}


def test_well_formed_records_reach_the_entity_tables_also_after_a_restart(spark):
    root = tempfile.mkdtemp(prefix="postlens-passed-")
    source, out = os.path.join(root, "source"), os.path.join(root, "out")
    t = BASE_TIME
    # Made-up records: good ones, repeats of one key that make up most of the delivery, and payloads that are no keyed row.
    first = [record(i, "feed-geo", b'{"ind": 1, "country": "Peru"}', t) for i in range(40)]
    first += [record(50, "feed-user", b'{"ind": 2, "age": "34"}', t), record(51, "feed-geo", b'{"ind": 3} junk', t)]
    second = [record(60, "feed-geo", b'{"ind": 1, "country": "Chad"}', t), record(61, "feed-geo", b'{"ind": 4}', t)]
    second += [record(62, "feed-pin", post_payload(5, poster_name="a"), t), record(63, "feed-user", b'{"ind": null}', t)]
    for rows in (first, second):
        deliver(spark, rows, source)
        stream_jobs.ingest_well_formed(read_record_stream(spark, source), out)
    table = lambda name: spark.read.parquet(os.path.join(out, name)).collect()
    assert sorted((r.ind, r.country) for r in table("geo_table")) == [(1, "Peru"), (4, None)]
    assert [(r.ind, r.age) for r in table("user_table")] == [(2, 34)]
    assert [r.ind for r in table("pin_table")] == [5]
    bad = load_batches(spark, quarantine_paths(out)["quarantine"]).collect()
    assert sorted(bytes(r.data) for r in bad) == [b'{"ind": 3} junk', b'{"ind": null}']


def test_streams_of_any_name_are_ingested(spark):
    root = tempfile.mkdtemp(prefix="postlens-names-")
    source = os.path.join(root, "source")
    rows = [record(1, "me.pin", post_payload(1), BASE_TIME), record(2, "me.geo", b'{"ind": 2}', BASE_TIME), record(3, "me.user", b'{"ind": 3}', BASE_TIME)]
    deliver(spark, rows, source)
    names = {"pin": "me.pin", "geo": "me.geo", "user": "me.user"}
    wait_for_all(start_ingest_all(lambda e: read_record_stream(spark, source), root, stream_jobs.TABLE_NAMES, stream_names=names).values())
    assert [spark.read.parquet(os.path.join(root, t)).first().ind for t in stream_jobs.TABLE_NAMES.values()] == [1, 2, 3]
