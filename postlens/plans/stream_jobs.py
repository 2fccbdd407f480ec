"""Runnable streaming jobs over landed stream record files.

Each job reads the record files under ``tables_dir`` as a file stream,
drains what is there (``availableNow``), and returns the table it appended
to.  The same query builders run continuously against a live source.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.session import work_dir
from postlens.sources.landed import Landed, stream_records_glob
from postlens.streaming.history import follower_history, start_follower_history
from postlens.streaming.ingest import (
    dedup_within_watermark,
    read_first_seen,
    read_ingested,
    start_append,
    start_first_seen,
    start_ingest,
    start_ingest_all,
    wait,
    wait_for_all,
)
from postlens.streaming.monitor import load_batches, passed_record_stream, quarantine_paths, start_quarantine
from postlens.streaming.profiles import post_profiles, start_profiles
from postlens.streaming.recommendations import popular_now, recommend_profiles, start_popularity
from postlens.streaming.popularity import top_posters
from postlens.streaming.running import read_arrival_counts, read_popularity, start_arrival_counts, start_popularity_windows
from postlens.streaming.records import decode_records, read_record_stream, records_of

TABLE_NAMES = {"pin": "pin_table", "geo": "geo_table", "user": "user_table"}


def record_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_record_stream(spark, stream_records_glob(tables_dir))


def stream_payload_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-stream payloads decoded into raw user rows (no deduplication)."""
    return decode_records(records_of(Landed(spark, tables_dir).records, "user"), "user")


def _ingest_one(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    root = work_dir(spark, "ingest")
    wait(start_ingest(record_stream(spark, tables_dir), entity, root, TABLE_NAMES[entity]))
    return read_ingested(spark, root, entity, TABLE_NAMES[entity])


def stream_ingest_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post stream decoded, cleaned and appended once per key to the posts table."""
    return _ingest_one(spark, tables_dir, "pin")


def stream_ingest_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geolocation stream decoded, cleaned and appended once per key."""
    return _ingest_one(spark, tables_dir, "geo")


def stream_ingest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User stream decoded, cleaned and appended once per key."""
    return _ingest_one(spark, tables_dir, "user")


def stream_ingest_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three ingest queries started together; returns rows and keys per table."""
    root = work_dir(spark, "ingest_all")
    queries = start_ingest_all(lambda entity: record_stream(spark, tables_dir), root, TABLE_NAMES)
    wait_for_all(queries.values())
    parts = []
    for entity, name in TABLE_NAMES.items():
        table = read_ingested(spark, root, entity, name)
        parts.append(
            table.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("ind").alias("key_count")).select(
                F.lit(name).alias("table_name"), "row_count", "key_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def stream_dedup_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geolocation keys emitted once each across all micro-batches, uncleaned."""
    root = work_dir(spark, "first_seen")
    rows = decode_records(records_of(record_stream(spark, tables_dir), "geo"), "geo")
    wait(start_first_seen(rows, "ind", os.path.join(root, "table"), os.path.join(root, "_checkpoint"), "query_geo_first_seen"))
    return read_first_seen(spark, os.path.join(root, "table"), rows.schema)


def stream_dedup_watermarked(spark: SparkSession, tables_dir: str, delay: str = "1 hour") -> DataFrame:
    """Geolocation rows deduplicated within a watermark on arrival time (bounded state)."""
    root = work_dir(spark, "dedup_watermarked")
    rows = dedup_within_watermark(record_stream(spark, tables_dir), "geo", delay)
    wait(start_append(rows, os.path.join(root, "table"), os.path.join(root, "_checkpoint"), "query_geo_dedup_wm"))
    return spark.read.parquet(os.path.join(root, "table"))


def ingest_well_formed(records: DataFrame, root: str) -> None:
    """Drain ``records``: malformed ones go to the quarantine table under ``root``, the others on to the entity tables.

    May be run again with the same ``root`` when more records have arrived, or
    after a failure: it goes on where it stopped.
    """
    paths = quarantine_paths(root)
    wait(start_quarantine(records, paths["quarantine"], paths["passed"], paths["checkpoint"]))
    passed = passed_record_stream(records.sparkSession, paths["passed"])
    wait_for_all(start_ingest_all(lambda entity: passed, root, TABLE_NAMES).values())


def malformed_stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose payload does not decode to a keyed row, set aside; the others reach the entity tables."""
    root = work_dir(spark, "quarantine")
    ingest_well_formed(record_stream(spark, tables_dir), root)
    return load_batches(spark, quarantine_paths(root)["quarantine"])


def live_post_profiles(spark: SparkSession, tables_dir: str, files_per_batch: int = 100) -> DataFrame:
    """One profile per streamed post, from the entity tables that the three streams keep up to date."""
    root = work_dir(spark, "profiles")
    source = lambda entity: read_record_stream(spark, stream_records_glob(tables_dir), max_files_per_trigger=files_per_batch)
    wait_for_all(start_profiles(source, root).values())
    return post_profiles(spark, root)


def follower_count_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every follower count that the post stream gave an account, with the time it held."""
    root = work_dir(spark, "follower_history")
    wait(start_follower_history(record_stream(spark, tables_dir), root))
    return follower_history(spark, root)


def profile_recommendations(spark: SparkSession, tables_dir: str, days: float = 7, k: int = 5) -> DataFrame:
    """For every account, the accounts most popular in the last ``days`` of the stream in its favourite category."""
    root = work_dir(spark, "recommendations")
    wait(start_popularity(record_stream(spark, tables_dir), root))
    return recommend_profiles(Landed(spark, tables_dir).clean_posts(), popular_now(spark, root, days), k)


def stream_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and malformed records that arrived per stream and minute."""
    root = work_dir(spark, "arrival_counts")
    wait(start_arrival_counts(record_stream(spark, tables_dir), root))
    return read_arrival_counts(spark, root)


def poster_popularity_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts and top follower count of each poster per hour of arrival."""
    root = work_dir(spark, "poster_popularity")
    wait(start_popularity_windows(record_stream(spark, tables_dir), root))
    return read_popularity(spark, root)


def top_posters_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most active posters in each hour of arrival, ties kept."""
    return top_posters(poster_popularity_window(spark, tables_dir))
