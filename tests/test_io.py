"""Storage and message round trips, merges and the daily batch."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens.functions import parse_iso_utc
from postlens.operators.cleaning import clean_geo, clean_posts, clean_users
from postlens.plans import io_jobs, reports
from postlens.plans.batch_jobs import answers_as_rows, current_cleaned, merge_post_batch, run_analysis, run_daily_topic_batch
from postlens.schemas import RAW_GEO_SCHEMA, RAW_USER_SCHEMA, SENTINELS
from postlens.sources.landed import Landed
from postlens.sources.stored import load_table
from postlens.sources.topics import land_topic, read_topic
from postlens.sources.versions import current_table, publish_tables
from tests.conftest import tables_dir


def _hashable(v):
    return tuple(v) if isinstance(v, list) else v


def bag(df):
    return Counter(tuple(_hashable(v) for v in r) for r in df.collect())


def test_topic_landing_round_trip_by_key(spark):
    d = tables_dir("sf0.01")
    got = io_jobs.topic_landing_write(spark, d, 4)
    users = Landed(spark, d).users
    want = users.select(*[f.name for f in RAW_USER_SCHEMA.fields], F.pmod("ind", F.lit(4)).cast("int").alias("partition"))
    assert bag(got) == bag(want)


def test_topic_scan_keeps_partitions_and_repeats(spark):
    d = tables_dir("odd")
    root = tempfile.mkdtemp(prefix="postlens-topic-")
    geo = Landed(spark, d).geo
    land_topic(geo, root, "posts", "geo", partition_col="topic_partition")
    got = read_topic(spark, root, "posts", "geo", partition_column="topic_partition")
    assert bag(got) == bag(geo)
    only0 = read_topic(spark, root, "posts", "geo", partitions=[0], partition_column="topic_partition")
    assert bag(only0) == bag(geo.where("topic_partition = 0"))


def test_topic_partition_read(spark):
    d = tables_dir("sf0.01")
    posts = Landed(spark, d).posts
    assert bag(io_jobs.topic_partition_read(spark, d, (0, 1, 2))) == bag(posts)
    assert bag(io_jobs.topic_partition_read(spark, d)) == bag(posts.where("topic_partition = 0"))


def test_envelopes_return_the_row(spark):
    d = tables_dir("odd")
    landed = Landed(spark, d)
    envelope = io_jobs.topic_envelope_encode(spark, d)
    row = F.from_json("payload", f"records array<struct<value: {RAW_USER_SCHEMA.simpleString()}>>")
    back = envelope.select(row["records"][0]["value"].alias("v")).select("v.*")
    assert bag(back) == bag(landed.users.drop("topic_partition"))
    put = io_jobs.stream_envelope_encode(spark, d)
    parsed = put.select(
        "ind", F.from_json("payload", f"StreamName string, Data {RAW_GEO_SCHEMA.simpleString()}, PartitionKey string").alias("p")
    )
    assert parsed.where("p.StreamName <> 'feed-geo' OR p.PartitionKey <> CAST(ind AS STRING)").count() == 0
    assert bag(parsed.select("p.Data.*")) == bag(landed.geo.drop("topic_partition"))


def test_published_messages_decode_to_rows(spark):
    d = tables_dir("odd")
    msgs = io_jobs.stream_message_publish(spark, d)
    back = msgs.select("key", F.from_json("value", RAW_GEO_SCHEMA).alias("v"))
    assert back.where("key <> CAST(v.ind AS STRING)").count() == 0
    assert bag(back.select("v.*")) == bag(Landed(spark, d).geo.drop("topic_partition"))


def test_iso_text_parses_back(spark):
    d = tables_dir("sf0.01")
    text = io_jobs.iso_timestamp_text(spark, d)
    geo = Landed(spark, d).clean_geo()
    joined = text.join(geo, "ind").where(parse_iso_utc("timestamp_text") != F.col("timestamp"))
    assert joined.count() == 0
    assert text.count() == geo.where("timestamp IS NOT NULL").count()


def test_cleaned_table_reload(spark):
    d = tables_dir("odd")
    got = io_jobs.cleaned_table_reload(spark, d)
    want = Landed(spark, d).clean_geo()
    assert got.schema.simpleString() == want.schema.simpleString()
    assert bag(got) == bag(want)


def test_merge_adds_new_keys_only_and_is_idempotent(spark):
    d = tables_dir("odd")
    posts = Landed(spark, d).posts
    path = os.path.join(tempfile.mkdtemp(prefix="postlens-merge-"), "posts")
    for p in (2, 0, 1, 0):
        merged = merge_post_batch(spark, path, posts.where(F.col("topic_partition") == p).drop("topic_partition"), f"p{p}")
    assert bag(merged) == bag(clean_posts(posts))


def test_daily_batch_is_retry_safe(spark):
    d = tables_dir("odd")
    landed = Landed(spark, d)
    topics = tempfile.mkdtemp(prefix="postlens-topics-")
    for entity, df in (("pin", landed.posts), ("geo", landed.geo), ("user", landed.users)):
        land_topic(df, topics, "posts", entity, partition_col="topic_partition")
    out = tempfile.mkdtemp(prefix="postlens-daily-")
    for _ in range(2):
        paths = run_daily_topic_batch(spark, topics, "posts", out)
    assert current_cleaned(spark, out) == paths
    assert bag(load_table(spark, paths["pin"])) == bag(clean_posts(landed.posts))
    assert bag(load_table(spark, paths["geo"])) == bag(clean_geo(landed.geo))
    assert bag(load_table(spark, paths["user"])) == bag(clean_users(landed.users))
    answers = answers_as_rows(run_analysis(spark, topics, "posts", out))
    assert {r.question for r in answers.select("question").distinct().collect()} >= {
        "top_category_by_country", "median_followers_by_year_and_age"
    }


def test_tables_are_replaced_together_or_not_at_all(spark):
    root = tempfile.mkdtemp(prefix="postlens-versions-")
    rows = lambda n: spark.range(n).toDF("ind")
    count = lambda name: load_table(spark, current_table(spark, root, name)).count()
    with pytest.raises(FileNotFoundError):
        current_table(spark, root, "a")
    publish_tables(spark, root, {"a": rows(1), "b": rows(2)})
    # The second table can't be worked out, after the first was written.
    broken = rows(5).select(F.raise_error(F.lit("made up")).alias("ind"))
    with pytest.raises(Exception, match="made up"):
        publish_tables(spark, root, {"a": rows(9), "b": broken})
    assert (count("a"), count("b")) == (1, 2)
    for _ in range(2):
        publish_tables(spark, root, {"a": rows(3), "b": rows(4)})
    assert (count("a"), count("b")) == (3, 4)


def test_quality_profile_matches_brute_force(spark):
    d = tables_dir("odd")
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in reports.raw_quality_profile(spark, d).collect()}
    landed = Landed(spark, d)
    for table, df in (("pin_posts", landed.posts), ("pin_geo", landed.geo), ("pin_users", landed.users)):
        rows = df.collect()
        for c in df.columns:
            if c == "topic_partition":
                assert (table, c) not in got
                continue
            vals = [r[c] for r in rows]
            marks = set(SENTINELS.get(c, ()))
            want = (len(vals), sum(v is None for v in vals), sum(v == "" for v in vals), sum(v in marks for v in vals))
            assert got[(table, c)] == want, (table, c)
