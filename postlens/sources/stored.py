"""Stored tables: cleaned results written once and read back by later jobs.

Tables are Parquet folders addressed by path.  Whole-table writes replace
the earlier contents, so rerunning a job after a failure leaves the same
table.  Incremental merges only ever append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

MERGE_BATCH = "merge_batch"


def store_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> str:
    """Write ``df`` as a table at ``path`` (replacing it by default)."""
    df.write.mode(mode).format(fmt).save(path)
    return path


def load_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored table back."""
    return spark.read.format(fmt).load(path)


def _stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows merged so far; none if nothing is stored at ``path`` yet."""
    try:
        return spark.read.schema(StructType(list(schema.fields)).add(MERGE_BATCH, "string")).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_new_keys(spark: SparkSession, path: str, batch: DataFrame, batch_id: str, key: str = "ind") -> DataFrame:
    """Insert the rows of ``batch`` whose ``key`` is not yet stored; stored rows are never touched.

    New rows are appended under ``merge_batch=<batch_id>``, which only tells
    where they came from: an id may be used again.  Merging a batch again, or
    after an attempt that stored a part of it, adds what is missing.  The anti
    join shuffles both sides on the key; nothing is broadcast, since both
    grow with the data.  Returns the stored table without the batch column.
    """
    stored = _stored_rows(spark, path, batch.schema)
    fresh = batch.join(stored.select(key), key, "left_anti").withColumn(MERGE_BATCH, F.lit(batch_id))
    fresh.write.mode("append").partitionBy(MERGE_BATCH).parquet(path)
    return load_merged(spark, path)


def load_merged(spark: SparkSession, path: str) -> DataFrame:
    """The merged table's rows, without the batch bookkeeping column."""
    return spark.read.parquet(path).drop(MERGE_BATCH)
