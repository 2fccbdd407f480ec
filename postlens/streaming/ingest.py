"""Streaming ingest: decode one entity's records, clean them, append each key once.

Each entity runs as its own query with its own checkpoint and table:
``read -> decode -> clean -> append the keys that the table lacks``.  The table
itself tells which keys are there, so no state grows with them, and neither a
restart nor a late repeat writes a key twice.  With ``dedup_within_watermark``
a stream forgets keys after a while and doesn't look at the table.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postlens.operators.cleaning import clean_geo, clean_posts, clean_users
from postlens.operators.relational import dedup_by_key
from postlens.schemas import ENTITIES, STREAM_NAMES, STREAM_RECORD_SCHEMA
from postlens.streaming.keyed import BATCH_COLUMN, KeyedTable, read_batches, start_each_batch
from postlens.streaming.records import decode_records, records_of

CLEANERS = {"pin": clean_posts, "geo": clean_geo, "user": clean_users}


def cleaned_rows(records: DataFrame, entity: str, stream_name: str | None = None) -> DataFrame:
    """All records of one entity's stream as cleaned rows, repeats included."""
    return CLEANERS[entity](decode_records(records_of(records, entity, stream_name), entity), dedup=False)


def start_first_seen(rows: DataFrame, key: str, table_path: str, checkpoint: str, query_name: str, available_now: bool = True, fmt: str = "parquet") -> StreamingQuery:
    """Append the first row seen of every ``key`` to the table at ``table_path``; NULL is a key, too.

    Each micro-batch is reduced to one row per key within its tasks, and then
    joined with the keys stored before.  The order of batches decides, so what
    is stored stays.  Read the table with ``read_first_seen``.
    """
    table = KeyedTable(rows.sparkSession, table_path, rows.schema, (key,), BATCH_COLUMN, fmt)
    return start_each_batch(rows, table.merge, checkpoint, query_name, available_now)


def read_first_seen(spark: SparkSession, table_path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Rows of a table that ``start_first_seen`` keeps; none before its first batch."""
    return read_batches(spark, table_path, schema, fmt).drop(BATCH_COLUMN)


def read_ingested(spark: SparkSession, root: str, entity: str, table_name: str, fmt: str = "parquet") -> DataFrame:
    """The table that ``start_ingest`` keeps for one entity."""
    schema = cleaned_rows(spark.createDataFrame([], STREAM_RECORD_SCHEMA), entity).schema
    return read_first_seen(spark, os.path.join(root, table_name), schema, fmt)


def dedup_within_watermark(
    records: DataFrame, entity: str, delay: str = "1 hour", stream_name: str | None = None
) -> DataFrame:
    """Decoded rows deduplicated on the key within a watermark on arrival time.

    State for a key is dropped once the watermark passes its first arrival
    plus ``delay``; a repeat arriving later than that is emitted again.
    """
    rows = decode_records(
        records_of(records.withWatermark("arrival_time", delay), entity, stream_name), entity, keep=("arrival_time",)
    )
    deduped = dedup_by_key(rows, [ENTITIES[entity][1]], within_watermark=True)
    return deduped.select(*[c for c in deduped.columns if c != "arrival_time"], "arrival_time")


def start_append(
    df: DataFrame,
    table_path: str,
    checkpoint: str,
    query_name: str,
    available_now: bool = True,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append a streaming frame to the table at ``table_path`` with its own checkpoint."""
    writer = (
        df.writeStream.format(fmt)
        .outputMode("append")
        .queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .option("path", table_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def wait(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain, however long that takes; its failure is raised."""
    query.awaitTermination()


def wait_for_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait until every query has ended; the first failure stops the others and is raised."""
    queries = list(queries)
    try:
        while active := [q for q in queries if q.isActive]:
            active[0].awaitTermination(10)
            for query in queries:
                if query.exception() is not None:
                    raise query.exception()
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def start_ingest(
    records: DataFrame,
    entity: str,
    root: str,
    table_name: str,
    stream_name: str | None = None,
    drop_invalid: bool = False,
    available_now: bool = True,
    dedup_horizon: str | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start the ingest query of one entity: table ``<root>/<table_name>``, checkpoint beside it.

    With ``dedup_horizon`` (e.g. ``"2 hours"``) the stream only remembers keys
    for as long after their arrival, and a later repeat is appended again.
    """
    path, checkpoint, name = os.path.join(root, table_name), os.path.join(root, "_checkpoints", table_name), f"query_{table_name}"
    if dedup_horizon is None:
        rows = cleaned_rows(records, entity, stream_name)
        rows = rows.where("ind is not null") if drop_invalid else rows
        return start_first_seen(rows, "ind", path, checkpoint, name, available_now, fmt)
    rows = dedup_within_watermark(records, entity, dedup_horizon, stream_name)
    if drop_invalid:
        rows = rows.where(F.col(ENTITIES[entity][1]).isNotNull())
    return start_append(CLEANERS[entity](rows.drop("arrival_time"), dedup=False), path, checkpoint, name, available_now, fmt)


def start_ingest_all(
    records_for, root: str, table_names: dict[str, str], available_now: bool = True, stream_names: dict[str, str] = STREAM_NAMES
):
    """Start the three ingest queries together; ``records_for(entity)`` gives each its source, ``stream_names`` its stream or topic."""
    return {
        entity: start_ingest(records_for(entity), entity, root, table_names[entity], stream_names[entity], available_now=available_now)
        for entity in ("pin", "geo", "user")
    }
