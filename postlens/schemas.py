"""Declared schemas, column orders and the constants the cleaning rules use."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw post record as the producer sends it: the key is a 64-bit integer and
# every other field is text.  Numbers sent as JSON numbers decode to their text.
RAW_POST_SCHEMA = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("follower_count", T.StringType()),
        T.StructField("poster_name", T.StringType()),
        T.StructField("tag_list", T.StringType()),
        T.StructField("is_image_or_video", T.StringType()),
        T.StructField("image_src", T.StringType()),
        T.StructField("save_location", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("downloaded", T.StringType()),
    ]
)

RAW_GEO_SCHEMA = T.StructType(
    [
        T.StructField("ind", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

RAW_USER_SCHEMA = T.StructType(
    [
        T.StructField("ind", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("date_joined", T.StringType()),
    ]
)

# Records read from a stream: one binary JSON payload per record.
STREAM_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("sequence_number", T.StringType()),
        T.StructField("stream_name", T.StringType()),
        T.StructField("shard_id", T.StringType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("data", T.BinaryType()),
    ]
)

# Entity name -> (raw schema, key field in the raw record).
ENTITIES = {
    "pin": (RAW_POST_SCHEMA, "index"),
    "geo": (RAW_GEO_SCHEMA, "ind"),
    "user": (RAW_USER_SCHEMA, "ind"),
}

# Default names of the three streams, one per entity.
STREAM_NAMES = {"pin": "feed-pin", "geo": "feed-geo", "user": "feed-user"}

# Landed table names, one per entity, as they are stored by the landing job.
LANDED_TABLES = {"pin": "pin_posts", "geo": "pin_geo", "user": "pin_users"}
STREAM_RECORDS_TABLE = "stream_records"

# Column the landing job adds to say which topic partition a row came from.
TOPIC_PARTITION = "topic_partition"

# Missing-data sentinels of the source, matched on the whole value and
# case-sensitively.  Column -> sentinel texts.
SENTINELS = {
    "follower_count": ("User Info Error",),
    "poster_name": ("User Info Error",),
    "image_src": ("Image src error.",),
    "tag_list": ("N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",),
    "description": ("No description available", "No description available Story format"),
    "title": ("No Title Data Available",),
}

# Prefix that the source puts in front of every save path.
SAVE_LOCATION_PREFIX = "Local save in "

# Age bands: (label, lowest age, highest age or None for open-ended).  Ages
# below the first band or unknown get UNKNOWN_AGE_GROUP.
AGE_BANDS = (
    ("18-24", 18, 24),
    ("25-35", 25, 35),
    ("36-50", 36, 50),
    ("50+", 51, None),
)
UNKNOWN_AGE_GROUP = "Unknown"

CLEAN_POST_COLUMNS = (
    "ind",
    "unique_id",
    "title",
    "description",
    "follower_count",
    "poster_name",
    "tag_list",
    "is_image_or_video",
    "image_src",
    "save_location",
    "category",
    "downloaded",
)
CLEAN_GEO_COLUMNS = ("ind", "country", "coordinates", "timestamp")
CLEAN_USER_COLUMNS = ("ind", "user_name", "age", "date_joined")
