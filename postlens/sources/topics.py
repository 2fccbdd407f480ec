"""Landed topic folders: JSON lines under ``<root>/<prefix>.<entity>/partition=<p>/``.

This is the layout a topic-to-storage connector lands: one folder per topic,
one sub-folder per topic partition, one JSON object per line.  Reading uses
the declared raw schema (no inference pass over the files) and takes the
partition number from the folder name, so a filter on it prunes folders.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.schemas import ENTITIES

PARTITION_FOLDER = "partition"


def topic_path(root: str, prefix: str, entity: str) -> str:
    return os.path.join(root, f"{prefix}.{entity}")


def land_topic(
    df: DataFrame,
    root: str,
    prefix: str,
    entity: str,
    num_partitions: int | None = 4,
    partition_col: str | None = None,
    mode: str = "overwrite",
) -> str:
    """Write ``df``'s rows as JSON lines into the topic folder of ``entity``.

    The topic partition is ``partition_col`` when given, else the record key
    modulo ``num_partitions`` (never negative).  NULL fields are written as
    JSON null, not left out.  Rows are written from the partitions they are
    in, each task into at most one file per topic partition: no shuffle, and
    a key repeated on a large share of the rows cannot pile up in one task.
    Returns the topic folder.
    """
    schema, key = ENTITIES[entity]
    fields = [f.name for f in schema.fields]
    part = F.col(partition_col) if partition_col else F.pmod(F.col(key), F.lit(num_partitions))
    out = df.select(*fields, part.cast("int").alias(PARTITION_FOLDER))
    path = topic_path(root, prefix, entity)
    (
        out.write.mode(mode)
        .option("ignoreNullFields", "false")
        .partitionBy(PARTITION_FOLDER)
        .json(path)
    )
    return path


def read_topic(
    spark: SparkSession,
    root: str,
    prefix: str,
    entity: str,
    partitions: Iterable[int] | None = None,
    partition_column: str = PARTITION_FOLDER,
) -> DataFrame:
    """Raw rows of a landed topic with the declared schema plus the partition number.

    ``partitions`` limits the read to those topic partitions (pruned at the
    folder level); by default every partition is read.
    """
    schema, _ = ENTITIES[entity]
    full = T.StructType([*schema.fields, T.StructField(PARTITION_FOLDER, T.IntegerType())])
    df = spark.read.schema(full).json(topic_path(root, prefix, entity))
    if partitions is not None:
        df = df.where(F.col(PARTITION_FOLDER).isin(list(partitions)))
    if partition_column != PARTITION_FOLDER:
        df = df.withColumnRenamed(PARTITION_FOLDER, partition_column)
    return df
