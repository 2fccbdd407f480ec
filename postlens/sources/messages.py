"""Publishing rows as keyed JSON messages to a stream sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.messages import row_json
from postlens.schemas import ENTITIES


def as_messages(df: DataFrame, entity: str) -> DataFrame:
    """One message per row: ``key`` the record key as text, ``value`` the row as JSON."""
    schema, key = ENTITIES[entity]
    fields = [f.name for f in schema.fields]
    return df.select(F.col(key).cast("string").alias("key"), row_json(*fields).alias("value"))


def publish(messages: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write (key, value) messages to a sink.

    With ``fmt="kafka"`` ``target`` is the topic and ``options`` carry the
    broker settings; otherwise ``target`` is a folder that a file stream source
    reads, and each call adds its messages to it.
    """
    writer = messages.write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").option("topic", target).save()
    else:
        writer.mode("append").format(fmt).save(target)


def read_published(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(target)
