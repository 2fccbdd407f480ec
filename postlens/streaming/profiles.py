"""One up-to-date profile per post from the three record streams.

Each stream has a query of its own.  It sets malformed records aside and keeps
one cleaned row per key in its entity's table: the one that arrived first,
even if it is delivered after others.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.schemas import ENTITIES, STREAM_NAMES, STREAM_RECORD_SCHEMA
from postlens.streaming.ingest import CLEANERS
from postlens.streaming.keyed import KeyedTable, read_batches, start_each_batch, write_batch
from postlens.streaming.records import decode_records, records_of

TABLE_NAMES = {"pin": "live_posts", "geo": "live_geo", "user": "live_users"}
#: Where a record stands in its stream: by arrival, ties by shard and sequence number.
POSITION = ("arrival_time", "shard_id", "sequence_number")


def cleaned_records(records: DataFrame, entity: str, keep: tuple[str, ...] = POSITION) -> DataFrame:
    """Every well-formed record of ``entity`` as a cleaned row, with the record columns in ``keep``."""
    decoded = decode_records(records, entity, keep=keep).where(F.col(ENTITIES[entity][1]).isNotNull())
    return CLEANERS[entity](decoded, dedup=False, keep=keep)


def entity_table(spark: SparkSession, root: str, entity: str, name: str, fmt: str = "parquet") -> KeyedTable:
    """The stored table of one entity: the first arrival of each key."""
    schema = cleaned_records(spark.createDataFrame([], STREAM_RECORD_SCHEMA), entity).schema
    return KeyedTable(spark, os.path.join(root, name), schema, ("ind",), f"struct({', '.join(POSITION)})", fmt)


def start_profiles(
    records_for: Callable[[str], DataFrame],
    root: str,
    table_names: dict[str, str] = TABLE_NAMES,
    stream_names: dict[str, str] = STREAM_NAMES,
    fmt: str = "parquet",
    available_now: bool = True,
) -> dict[str, StreamingQuery]:
    """Start the queries that keep the three entity tables under ``root``.

    ``records_for(entity)`` gives each its source, which also limits what one
    batch reads.  Malformed records go to ``<root>/malformed/<entity>`` only.
    """

    def start(entity: str) -> StreamingQuery:
        records = records_of(records_for(entity), entity, stream_names[entity])
        table = entity_table(records.sparkSession, root, entity, table_names[entity], fmt)
        key = ENTITIES[entity][1]

        def update(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            broken = decode_records(batch, entity, keep=tuple(STREAM_RECORD_SCHEMA.names)).where(F.col(key).isNull())
            write_batch(broken.select(*STREAM_RECORD_SCHEMA.names), os.path.join(root, "malformed", entity), batch_id, fmt)
            table.merge(cleaned_records(batch, entity), batch_id)
            batch.unpersist()

        return start_each_batch(records, update, os.path.join(root, "_checkpoints", table_names[entity]), f"query_{table_names[entity]}", available_now)

    return {entity: start(entity) for entity in ENTITIES}


def malformed_records(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """All records that were set aside under ``root``."""
    parts = [read_batches(spark, os.path.join(root, "malformed", e), STREAM_RECORD_SCHEMA, fmt).select(*STREAM_RECORD_SCHEMA.names) for e in ENTITIES]
    return reduce(DataFrame.unionByName, parts)


def post_profiles(spark: SparkSession, root: str, table_names: dict[str, str] = TABLE_NAMES, fmt: str = "parquet") -> DataFrame:
    """One row per key that any entity table has, with the columns of the others NULL."""
    posts, geo, users = (entity_table(spark, root, e, table_names[e], fmt).current() for e in ("pin", "geo", "user"))
    place = [F.get("coordinates", F.lit(i)).alias(c) for i, c in enumerate(("latitude", "longitude"))]
    posts = posts.select("ind", "poster_name", "follower_count", "category")
    geo = geo.select("ind", "country", *place, F.col("timestamp").alias("post_time"))
    users = users.select("ind", "user_name", "age", "date_joined")
    return posts.join(geo, "ind", "full").join(users, "ind", "full")
