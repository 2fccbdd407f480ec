"""Parallel reads of a relational source table split on a numeric key.

The source is read in ``num_partitions`` key ranges between the key's
minimum and maximum, one JDBC query per range, instead of one row at a time.
Spark's range split sends rows below the first bound and NULL keys to the
first range and rows above the last bound to the last, so no row is lost or
read twice at the edges.  The bounds come from one aggregate query that the
database answers itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None):
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=properties or {}
    ).first()
    return bounds["lo"], bounds["hi"]


def read_jdbc_parallel(
    spark: SparkSession,
    url: str,
    table: str,
    key: str = "ind",
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """All rows of ``table``, read in parallel key ranges."""
    lo, hi = key_bounds(spark, url, table, key, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, num_partitions),
        properties=properties or {},
    )
