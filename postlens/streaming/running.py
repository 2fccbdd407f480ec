"""Window results that are up to date after every micro-batch.

A record counts in its window as soon as its batch is through, and also if it
comes late.  A window's rows are final once no more of its records arrive; no
batch has to wait for that, and no state is held for open windows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postlens.schemas import STREAM_NAMES
from postlens.streaming.keyed import KeyedTable, read_batches, start_each_batch, write_batch
from postlens.streaming.monitor import arrival_counts
from postlens.streaming.profiles import cleaned_records
from postlens.streaming.records import records_of

COUNTS = StructType().add("stream_name", "string").add("window_start", "timestamp").add("record_count", "long").add("malformed_count", "long")
_WINDOW = StructType().add("window_start", "timestamp").add("window_end", "timestamp").add("poster_name", "string")
SENT_POSTS = StructType([*_WINDOW.fields]).add("ind", "long").add("follower_count", "integer")
POPULARITY = StructType([*_WINDOW.fields]).add("post_count", "long").add("max_follower_count", "integer")


def start_arrival_counts(records: DataFrame, root: str, streams=tuple(STREAM_NAMES.values()), window: str = "1 minute", available_now: bool = True) -> StreamingQuery:
    """Add each batch's records and malformed records per stream and window to the counts under ``root``."""
    path = os.path.join(root, "arrival_counts")
    update = lambda batch, batch_id: write_batch(arrival_counts(batch, streams, window), path, batch_id)
    return start_each_batch(records, update, os.path.join(root, "_checkpoints", "arrival_counts"), "query_arrival_counts", available_now)


def read_arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of all batches so far, per stream and window."""
    added = read_batches(spark, os.path.join(root, "arrival_counts"), COUNTS)
    sums = [F.sum(c).alias(c) for c in ("record_count", "malformed_count")]
    return added.groupBy("stream_name", "window_start").agg(*sums)


def _popularity(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(root, "poster_popularity"), POPULARITY, ("window_start", "poster_name"), "-batch_id")


def start_popularity_windows(records: DataFrame, root: str, window: str = "1 hour", stream_name: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep each poster's distinct posts and top follower count per window of arrival up to date under ``root``.

    A batch first logs which posts it saw in which window.  The rows of the
    windows that it touched are then counted again from that log, of which
    only the files that reach into these windows are read.
    """
    spark, log = records.sparkSession, os.path.join(root, "sent_posts")
    table = _popularity(spark, root)

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = cleaned_records(batch, "pin", keep=("arrival_time",)).where("poster_name is not null")
        rows = rows.withColumn("w", F.window("arrival_time", window))
        rows = rows.groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "poster_name", "ind")
        write_batch(rows.agg(F.max("follower_count").alias("follower_count")), log, batch_id)
        sent = read_batches(spark, log, SENT_POSTS).where(F.col("batch_id") <= batch_id)
        touched = sent.where(F.col("batch_id") == batch_id)
        first, last = touched.agg(F.min("window_start"), F.max("window_start")).first()
        if first is None:
            return
        posters = touched.select("window_start", "poster_name").distinct()
        again = sent.where(F.col("window_start").between(first, last)).join(posters, ["window_start", "poster_name"], "left_semi")
        # One row per post first, so a much posting account is spread by its posts.
        posts = again.groupBy(*_WINDOW.names, "ind").agg(F.max("follower_count").alias("follower_count"))
        counts = posts.groupBy(*_WINDOW.names).agg(F.count("*").alias("post_count"), F.max("follower_count").alias("max_follower_count"))
        table.put(counts, batch_id)

    return start_each_batch(records_of(records, "pin", stream_name), update, os.path.join(root, "_checkpoints", "poster_popularity"), "query_poster_popularity", available_now)


def read_popularity(spark: SparkSession, root: str) -> DataFrame:
    """One row per window and poster, as the batches so far have it."""
    return _popularity(spark, root).current()
