"""Small hand-built landed tables for the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import SparkSession

POST_COLUMNS = (
    "index bigint, unique_id string, title string, description string, follower_count string, "
    "poster_name string, tag_list string, is_image_or_video string, image_src string, "
    "save_location string, category string, downloaded string, topic_partition int"
)
GEO_COLUMNS = "ind bigint, country string, latitude string, longitude string, timestamp string, topic_partition int"
USER_COLUMNS = "ind bigint, first_name string, last_name string, age string, date_joined string, topic_partition int"
RECORD_COLUMNS = (
    "sequence_number string, stream_name string, shard_id string, partition_key string, "
    "arrival_time timestamp, data binary"
)

# Hand-written edge cases, one line per key; None in an entity column means
# the entity has no row for the key.  Key 1 is landed twice in every entity.
# (key, category, poster_name, follower_count, country, timestamp, age, date_joined)
EDGE_CASES = [
    (1, "art", "ann", "10k", "Peru", "2018-01-01T00:00:00", "18", "2015-01-01T00:00:00"),
    (2, "art", "bob", "2M", "Peru", "2018-06-01T12:00:00", "24", "2015-06-01T12:00:00"),
    (3, "diy", "cy", "500", "Peru", "2018-07-01T12:00:00", "25", "2016-03-01T12:00:00"),
    (4, "diy", "User Info Error", "User Info Error", "Peru", "2018-12-31T23:59:59", "50", "2020-12-31T23:59:59"),
    (5, "travel", "dee", "1.5k", "Chad", "2022-12-31T23:59:59", "51", "2021-01-01T00:00:00"),
    (6, None, "eve", "7", "Chad", "2017-12-31T23:59:59", "17", "2014-12-31T23:59:59"),
    (7, None, "eve", "9", "Chad", "2023-01-01T00:00:00", None, "2016-08-01T12:00:00"),
    (8, "art", "fay", "3k", "absent", None, "absent", None),
    (9, "absent", None, None, "Fiji", "2020-05-01T12:00:00", "35", "2016-05-01T12:00:00"),
]


def write_edge_tables(spark: SparkSession) -> str:
    """Landed tables for the edge cases, written as Parquet under a new folder."""
    root = tempfile.mkdtemp(prefix="postlens-edge-")
    posts, geo, users = [], [], []
    for key, cat, poster, fc, country, ts, age, joined in EDGE_CASES:
        copies = 2 if key == 1 else 1
        for _ in range(copies):
            if cat != "absent":
                posts.append(
                    (key, f"u{key}", f"title {key}", "about", fc, poster, "a,b", "image",
                     "https://img.example/x.jpg", "Local save in /data/x", cat, "1", key % 3)
                )
            if country != "absent":
                geo.append((key, country, "1.5", "-2.25", ts, key % 3))
            if age != "absent":
                users.append((key, f"First{key}", f"Last{key}", age, joined, key % 3))
    spark.createDataFrame(posts, POST_COLUMNS).write.parquet(os.path.join(root, "pin_posts.parquet"))
    spark.createDataFrame(geo, GEO_COLUMNS).write.parquet(os.path.join(root, "pin_geo.parquet"))
    spark.createDataFrame(users, USER_COLUMNS).write.parquet(os.path.join(root, "pin_users.parquet"))
    return root


def post_payload(key, **overrides) -> bytes:
    row = {
        "index": key, "unique_id": f"u{key}", "title": "t", "description": "d", "follower_count": "1k",
        "poster_name": f"poster{key}", "tag_list": "a", "is_image_or_video": "image", "image_src": "s",
        "save_location": "Local save in /p", "category": "art", "downloaded": 1,
    }
    row.update(overrides)
    return json.dumps(row).encode("utf-8")


def record(seq: int, stream: str, data: bytes, at: dt.datetime):
    return (str(seq), stream, "shard-0", "partition-1", at, data)


BASE_TIME = dt.datetime(2024, 3, 1, 0, 0, 0)
