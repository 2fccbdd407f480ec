"""Stream monitoring: arrivals per minute and the quarantine of malformed payloads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from postlens.schemas import STREAM_NAMES, STREAM_RECORD_SCHEMA
from postlens.streaming.records import payload_key, read_record_stream

RECORD_COLUMNS = ("stream_name", "shard_id", "sequence_number", "arrival_time", "data")
BATCH_COLUMN = "batch_id"

# How late a record may be and still count.  Windows stay open for as long,
# so a source read from several shards or files loses none of its backlog.
LATENESS = "35 days"


def with_malformed_flag(records: DataFrame, stream_to_entity: dict[str, str] | None = None) -> DataFrame:
    """Adds ``malformed``: the payload does not decode to a row with a non-NULL key."""
    return records.withColumn("malformed", payload_key(stream_to_entity).isNull())


def arrival_counts(
    records: DataFrame, streams=tuple(STREAM_NAMES.values()), window: str = "1 minute", delay: str = LATENESS
) -> DataFrame:
    """Records and malformed records per stream per arrival-time window.

    A window is final, and appended, once a record arrives ``delay`` after its
    end.  Records later than that are not counted: a shorter ``delay`` suits
    sources that deliver in arrival order only.
    """
    flagged = with_malformed_flag(records.withWatermark("arrival_time", delay))
    return (
        flagged.where(F.col("stream_name").isin(list(streams)))
        .groupBy("stream_name", F.window("arrival_time", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("record_count"), F.count_if("malformed").alias("malformed_count"))
        .select("stream_name", F.col("w.start").alias("window_start"), "record_count", "malformed_count")
    )


def split_malformed(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(malformed records, well-formed records), both with the original record columns."""
    flagged = with_malformed_flag(records)
    bad = flagged.where("malformed").select(*RECORD_COLUMNS)
    good = flagged.where(~F.col("malformed")).drop("malformed")
    return bad, good


def start_quarantine(
    records: DataFrame, quarantine_path: str, passed_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write malformed records to the quarantine table and pass the rest on.

    Each micro-batch is split once and both parts are written into a
    ``batch_id`` partition of their table with dynamic partition overwrite, so
    a replayed batch replaces its own output: exactly-once on both tables.
    The passed-on table is a record source for the entity ingest queries.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Decoded once for both writes.
        flagged = with_malformed_flag(batch).persist()
        bad = flagged.where("malformed").select(*RECORD_COLUMNS)
        good = flagged.where(~F.col("malformed")).drop("malformed")
        for part, path in ((bad, quarantine_path), (good, passed_path)):
            (
                part.withColumn(BATCH_COLUMN, F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH_COLUMN)
                .parquet(path)
            )
        flagged.unpersist()

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.queryName("query_quarantine")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


QUARANTINE_SCHEMA = StructType([STREAM_RECORD_SCHEMA[c] for c in RECORD_COLUMNS])


def load_batches(spark, path: str, schema: StructType = QUARANTINE_SCHEMA) -> DataFrame:
    """Rows of a table written by micro-batch partitions, without the batch column.

    A table that no batch has written to yet reads as empty.
    """
    try:
        return spark.read.schema(StructType(list(schema.fields)).add(BATCH_COLUMN, "long")).parquet(path).drop(BATCH_COLUMN)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def passed_record_stream(spark, path: str) -> DataFrame:
    """Stream of the records that the quarantine query passed on to ``path``, also if there are none yet."""
    none_yet = spark.createDataFrame([], StructType(list(STREAM_RECORD_SCHEMA.fields)).add(BATCH_COLUMN, "long"))
    none_yet.write.mode("append").partitionBy(BATCH_COLUMN).parquet(path)
    return read_record_stream(spark, path).select(*STREAM_RECORD_SCHEMA.names)


def quarantine_paths(root: str) -> dict[str, str]:
    return {
        "quarantine": os.path.join(root, "quarantine"),
        "passed": os.path.join(root, "passed_records"),
        "checkpoint": os.path.join(root, "_checkpoints", "quarantine"),
    }
