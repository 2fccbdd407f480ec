"""Runnable jobs for the producer's message formats and the storage round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import iso_timestamp_text as iso_text
from postlens.functions.messages import stream_envelope, topic_envelope
from postlens.operators.relational import offset_slice
from postlens.schemas import RAW_GEO_SCHEMA, RAW_USER_SCHEMA, STREAM_NAMES, TOPIC_PARTITION
from postlens.session import work_dir
from postlens.sources.landed import Landed
from postlens.sources.messages import as_messages, publish, read_published
from postlens.sources.stored import load_table, store_table
from postlens.sources.topics import land_topic, read_topic
from postlens.operators.cleaning import clean_posts
from postlens.operators.sampling import aligned_sample

_USER_FIELDS = [f.name for f in RAW_USER_SCHEMA.fields]
_GEO_FIELDS = [f.name for f in RAW_GEO_SCHEMA.fields]


def topic_envelope_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw user row wrapped in the topic message envelope."""
    users = Landed(spark, tables_dir).users
    return users.select("ind", topic_envelope(*_USER_FIELDS).alias("payload"))


def stream_envelope_encode(spark: SparkSession, tables_dir: str, stream_name: str = STREAM_NAMES["geo"]) -> DataFrame:
    """Each raw geolocation row wrapped in the stream put-record envelope."""
    geo = Landed(spark, tables_dir).geo
    return geo.select("ind", stream_envelope(stream_name, "ind", *_GEO_FIELDS).alias("payload"))


def iso_timestamp_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned post times rendered back as the producer's ISO-8601 text."""
    geo = Landed(spark, tables_dir).clean_geo()
    return geo.where(F.col("timestamp").isNotNull()).select("ind", iso_text("timestamp").alias("timestamp_text"))


def topic_partition_read(spark: SparkSession, tables_dir: str, partitions=(0,)) -> DataFrame:
    """Landed post rows of the chosen topic partitions only (pruned at the scan)."""
    posts = Landed(spark, tables_dir).posts
    return posts.where(F.col(TOPIC_PARTITION).isin(list(partitions)))


def topic_landing_write(spark: SparkSession, tables_dir: str, num_partitions: int = 4, prefix: str = "posts") -> DataFrame:
    """Land raw user rows as JSON topic files spread over partitions by key, then read them back."""
    root = work_dir(spark, "topics")
    land_topic(Landed(spark, tables_dir).users, root, prefix, "user", num_partitions=num_partitions)
    return read_topic(spark, root, prefix, "user")


def cleaned_table_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the cleaned geolocation table, then load it back for later jobs."""
    path = work_dir(spark, "clean_geo")
    store_table(Landed(spark, tables_dir).clean_geo(), path)
    return load_table(spark, path)


def stream_message_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each geolocation row as one keyed JSON message, then read the sink back."""
    target = work_dir(spark, "geo_messages")
    publish(as_messages(Landed(spark, tables_dir).geo, "geo"), target)
    return read_published(spark, target)


def post_offset_slice(spark: SparkSession, tables_dir: str, offset: int = 0, count: int = 1) -> DataFrame:
    """Cleaned posts at positions ``offset+1 .. offset+count`` in key order.

    Positions are computed on the distinct keys alone; only the chosen keys'
    raw rows are then cleaned.
    """
    posts = Landed(spark, tables_dir).posts
    keys = offset_slice(posts.select("index").distinct(), "index", offset, count)
    chosen = posts.join(keys, "index", "left_semi")
    return clean_posts(chosen)


def aligned_post_sample(spark: SparkSession, tables_dir: str, seed: int = 100, draws: int = 10) -> DataFrame:
    """A repeatable sample of posts with replacement, aligned across the three entities."""
    landed = Landed(spark, tables_dir)
    return aligned_sample(landed.posts, landed.geo, landed.users, seed, draws)

