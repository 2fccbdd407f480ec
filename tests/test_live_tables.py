"""Tables kept up to date from streams: the same for any deliveries and restarts, and equal to brute force.  All records are made up."""

import datetime as dt
import json
import os
import random
import tempfile
from itertools import groupby


from postlens.plans import stream_jobs
from postlens.sources.landed import Landed
from postlens.streaming.history import follower_history, start_follower_history
from postlens.streaming.ingest import wait_for_all
from postlens.streaming.monitor import arrival_counts
from postlens.streaming.popularity import poster_popularity
from postlens.streaming.profiles import cleaned_records, malformed_records, post_profiles, start_profiles
from postlens.streaming.recommendations import popular_now, recommend_profiles, start_popularity
from postlens.streaming.records import read_record_stream, records_of
from postlens.streaming.running import read_arrival_counts, read_popularity, start_arrival_counts, start_popularity_windows
from tests.builders import BASE_TIME, RECORD_COLUMNS, post_payload, record
from tests.conftest import tables_dir


def at(minutes: float) -> dt.datetime:
    return BASE_TIME + dt.timedelta(minutes=minutes)


def run_deliveries(spark, parts, start):
    """A fresh root after ``start(source, root)`` ran to its end once for each part, and once more for nothing."""
    root = tempfile.mkdtemp(prefix="postlens-live-")
    source = os.path.join(root, "source")
    for part in [*parts, None]:
        if part is not None:
            spark.createDataFrame(part, RECORD_COLUMNS).coalesce(1).write.mode("append").parquet(source)
        started = start(read_record_stream(spark, source), os.path.join(root, "out"))
        wait_for_all(started.values() if isinstance(started, dict) else [started])
    return os.path.join(root, "out")


def versions(rows) -> list[tuple]:
    """(poster, version, count, from, to) from (poster, position, count) rows, one after the other."""
    out = []
    for poster, own in groupby(sorted(rows), key=lambda r: r[0]):
        starts = []
        for _, position, count in own:
            if not starts or starts[-1][1] != count:
                starts.append((position[0], count))
        ends = [s[0] for s in starts[1:]] + [None]
        out += [(poster, i + 1, count, begin, end) for i, ((begin, count), end) in enumerate(zip(starts, ends))]
    return out


def test_history_is_the_same_for_any_deliveries(spark):
    rng = random.Random(4)
    made = [(rng.choice("aab"), rng.choice([5, 5, 7]), at(rng.choice([i, i, 7 * i]))) for i in range(60)]
    records = [record(i, "feed-pin", post_payload(i, poster_name=p, follower_count=str(n)), t) for i, (p, n, t) in enumerate(made)]
    want = versions([(p, (t, "shard-0", str(i)), n) for i, (p, n, t) in enumerate(made)])
    assert any(w[1] > 4 for w in want)
    skipped = [record(90, "feed-pin", post_payload(1, poster_name="a", follower_count="?"), at(1)), record(91, "feed-pin", b'{"index"', at(1)), record(92, "feed-pin", post_payload(1, poster_name=None), at(1))]
    by_time = sorted(records, key=lambda r: (r[4], r[0]))
    shuffled = rng.sample(records, len(records))
    for parts in ([records + skipped], [by_time[:20], by_time[20:21], by_time[21:] + skipped], [shuffled[:25], shuffled[25:50], shuffled[50:]]):
        root = run_deliveries(spark, parts, start_follower_history)
        assert sorted(map(tuple, follower_history(spark, root).collect())) == want


def test_history_closes_the_open_version(spark):
    record_ = lambda i, n: record(i, "feed-pin", post_payload(i, poster_name="a", follower_count=n), at(i))
    root = run_deliveries(spark, [[record_(1, "5")], [record_(2, "5"), record_(3, "6")], [record_(4, "5")]], start_follower_history)
    assert sorted(map(tuple, follower_history(spark, root).collect())) == [("a", 1, 5, at(1), at(3)), ("a", 2, 6, at(3), at(4)), ("a", 3, 5, at(4), None)]


def test_history_matches_brute_force_over_the_landed_stream(spark):
    d = tables_dir("sf0.01")
    rows = cleaned_records(records_of(Landed(spark, d).records, "pin"), "pin").where("poster_name is not null and follower_count is not null")
    want = versions([(r.poster_name, (r.arrival_time, r.shard_id, r.sequence_number), r.follower_count) for r in rows.collect()])
    assert sorted(map(tuple, stream_jobs.follower_count_history(spark, d).collect()), key=lambda r: r[:2]) == want


def test_profiles_keep_the_first_arrival_in_any_delivery_order(spark):
    geo = lambda i, minute, country, shard="s": (str(i), "feed-geo", shard, "p", at(minute), json.dumps({"ind": 1, "country": country, "latitude": 0.5, "longitude": "-2"}).encode())
    records = [
        geo(9, 5, "late"), geo(10, 3, "first"), geo(9, 3, "tie"), geo(1, 3, "other shard", "t"),
        record(1, "feed-pin", post_payload(2, poster_name="a"), at(1)), record(2, "feed-pin", post_payload(2, poster_name="b"), at(0)),
        record(3, "feed-user", b'{"ind": 1, "first_name": "A", "last_name": "B", "age": 30}', at(9)),
        record(4, "feed-user", b'{"ind": "x"}', at(9)), record(5, "feed-pin", b"\xff", at(9)),
    ]
    want = [(1, None, None, None, "first", 0.5, -2.0, None, "A B", 30, None), (2, "b", 1000, "art", None, None, None, None, None, None, None)]
    one_by_one = [[r] for r in records]
    for parts in ([records], one_by_one[:4] + [records[4:]], [records[4:]] + one_by_one[3::-1], [records[2:], records[:2], records[:1]]):
        root = run_deliveries(spark, parts, lambda stream, out: start_profiles(lambda e: stream, out))
        assert sorted(map(tuple, post_profiles(spark, root).collect())) == want
        assert sorted(r.sequence_number for r in malformed_records(spark, root).collect()) == ["4", "5"]


def test_profiles_of_the_landed_stream(spark):
    d = tables_dir("sf0.01")
    got = {r.ind: r for r in stream_jobs.live_post_profiles(spark, d).collect()}
    keys = set()
    for entity, column in (("pin", "poster_name"), ("geo", "country"), ("user", "user_name")):
        first = {}
        for r in cleaned_records(records_of(Landed(spark, d).records, entity), entity).collect():
            first.setdefault(r.ind, []).append((r.arrival_time, r.shard_id, r.sequence_number, r[column]))
        keys |= set(first)
        assert all(got[i][column] == min(rows, key=lambda x: x[:3])[3] for i, rows in first.items())
    assert set(got) == keys


def test_recommendations(spark):
    post = lambda i, day, name, count, category="art": record(i, "feed-pin", post_payload(i, poster_name=name, follower_count=count, category=category), at(1440 * day))
    parts = [
        [post(1, 0, "old", "9M"), post(2, 1, "a", "5"), post(3, 1.1, "b", "7"), post(4, 2, "c", "7")],
        [post(5, 3, "a", "6"), post(6, 7, None, "9M", None), post(7, 3, "d", "?"), post(8, 3, "e", "9M", "diy"), post(9, 0.5, "c", "8M")],
    ]
    root = run_deliveries(spark, parts, start_popularity)
    popular = popular_now(spark, root, 6.5)
    assert sorted(map(tuple, popular.collect())) == [("art", "a", 6), ("art", "b", 7), ("art", "c", 7), ("diy", "e", 9_000_000)]
    landed = [(1, "a", "art"), (2, "a", "diy"), (3, "x", "art"), (4, "b", "art"), (5, "e", "diy"), (6, "y", None), (7, None, "art")]
    posts = spark.createDataFrame(landed, "ind long, poster_name string, category string")
    want = [("a", 1, "art", "b", 7), ("a", 2, "art", "c", 7), ("b", 1, "art", "c", 7), ("b", 2, "art", "a", 6), ("x", 1, "art", "b", 7), ("x", 2, "art", "c", 7)]
    assert sorted(map(tuple, recommend_profiles(posts, popular, 2).collect())) == want


def test_recommendations_match_brute_force_over_the_landed_tables(spark):
    d = tables_dir("sf0.01")
    rows = [r for r in cleaned_records(records_of(Landed(spark, d).records, "pin"), "pin").collect()]
    since = max(r.arrival_time for r in rows) - dt.timedelta(days=7)
    best, counts = {}, {}
    for r in rows:
        if r.arrival_time > since and None not in (r.category, r.poster_name, r.follower_count):
            own = best.setdefault(r.category, {})
            own[r.poster_name] = max(own.get(r.poster_name, 0), r.follower_count)
    for r in Landed(spark, d).clean_posts().select("poster_name", "category").collect():
        if r.poster_name is not None and r.category is not None:
            counts.setdefault(r.poster_name, {}).setdefault(r.category, [0, r.category])[0] -= 1
    want = set()
    for name, own in counts.items():
        favourite = min(own.values())[1]
        top = sorted((-n, p.encode()) for p, n in best.get(favourite, {}).items() if p != name)[:5]
        want |= {(name, i + 1, favourite, p.decode(), -n) for i, (n, p) in enumerate(top)}
    got = stream_jobs.profile_recommendations(spark, d).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_windows_show_each_batch_at_once_and_late_records_too(spark):
    post = lambda i, minute, name="a", count="5": record(i, "feed-pin", post_payload(i % 10, poster_name=name, follower_count=count), at(minute))
    parts = [[post(1, 0), post(11, 5, count="9"), post(2, 59)], [post(1, 60), post(3, 61, "b", "?")], [post(4, 30, count="10"), record(50, "feed-pin", b"{", at(61))]]
    hour = [(at(60 * i), at(60 * i + 60)) for i in range(2)]
    first = (*hour[0], "a", 2, 9)
    second = [(*hour[1], "a", 1, 5), (*hour[1], "b", 1, None)]
    for n, want in ((1, [first]), (2, [first, *second]), (3, [(*hour[0], "a", 3, 10), *second])):
        root = run_deliveries(spark, parts[:n], start_popularity_windows)
        assert sorted(map(tuple, read_popularity(spark, root).collect())) == want
    root = run_deliveries(spark, parts, start_arrival_counts)
    got = {r.window_start: (r.record_count, r.malformed_count) for r in read_arrival_counts(spark, root).collect()}
    assert got == {at(0): (1, 0), at(5): (1, 0), at(59): (1, 0), at(60): (1, 0), at(61): (2, 1), at(30): (1, 0)}


def test_windows_match_batch_aggregation_over_the_landed_stream(spark):
    d = tables_dir("sf0.01")
    records = Landed(spark, d).records
    for job, want in ((stream_jobs.stream_arrival_counts, arrival_counts), (stream_jobs.poster_popularity_window, poster_popularity)):
        got = job(spark, d)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want(records).select(*got.columns).collect()))
