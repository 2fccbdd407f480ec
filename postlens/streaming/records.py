"""Stream record sources and payload decoding.

A record has the columns of ``STREAM_RECORD_SCHEMA``: the stream it came
from, its shard and sequence number, its arrival time and the binary payload.
File sources read landed record files; a Kafka source is mapped onto the same
columns so every downstream job is source-agnostic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.messages import decode_payload
from postlens.schemas import ENTITIES, STREAM_NAMES, STREAM_RECORD_SCHEMA


def read_record_stream(
    spark: SparkSession, path: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream of records from files under ``path`` (a folder or a glob), oldest files first."""
    reader = spark.readStream.schema(STREAM_RECORD_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_kafka_record_stream(spark: SparkSession, bootstrap_servers: str, topics: str, max_records: int | None = None) -> DataFrame:
    """Stream of records from Kafka topics, from the earliest offset, in the record layout.

    Needs the Kafka connector on the classpath.  The topic name plays the
    stream name, the Kafka partition the shard and the offset the sequence
    number.  ``max_records`` paces the reading of a backlog; nothing is skipped.
    """
    reader = spark.readStream.format("kafka")
    if max_records:
        reader = reader.option("maxOffsetsPerTrigger", str(max_records))
    raw = (
        reader
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        F.col("offset").cast("string").alias("sequence_number"),
        F.col("topic").alias("stream_name"),
        F.col("partition").cast("string").alias("shard_id"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").alias("data"),
    )


def records_of(records: DataFrame, entity: str, stream_name: str | None = None) -> DataFrame:
    """The records of one entity's stream."""
    return records.where(F.col("stream_name") == (stream_name or STREAM_NAMES[entity]))


def decode_records(records: DataFrame, entity: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Payloads as raw rows of ``entity``'s declared schema, plus the record columns in ``keep``."""
    schema, _ = ENTITIES[entity]
    return records.select(*keep, decode_payload("data", schema).alias("__row")).select(*keep, "__row.*")


def payload_key(stream_to_entity: dict[str, str] | None = None):
    """The decoded key of each record (by its stream's entity); NULL for malformed payloads."""
    mapping = stream_to_entity or {v: k for k, v in STREAM_NAMES.items()}
    expr = None
    for stream, entity in mapping.items():
        schema, key = ENTITIES[entity]
        value = decode_payload("data", schema)[key]
        cond = F.col("stream_name") == stream
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr
