"""Relational building blocks: dedup, null-safe joins, top-n, medians, key ranks.

All of them are declarative DataFrame plans.  Aggregations are written so
that Spark can combine map-side before the shuffle, which keeps hot keys (one
account or category holding a large share of all rows) from landing whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import checkpointed

# Accuracy of the approximate-median sketch: the rank error is at most
# n / accuracy.
DEFAULT_MEDIAN_ACCURACY = 100_000

# Parts that the copies of one key are dealt to before a stream's dedup.
STREAM_SPREAD = 32

# Radix split used by the exact median: values are first counted per bucket
# of their high bits, then inside the chosen bucket per value, so no window
# ever holds more than 2^16 rows of one group.
_RADIX_BITS = 16


def dedup_by_key(df: DataFrame, keys: Sequence[str], within_watermark: bool = False) -> DataFrame:
    """One row per key (NULL keys form one group); which copy survives is arbitrary.

    On a static frame this is an aggregate with a map-side combine, so many
    copies of one key cost one row per map task in the shuffle.  On a
    streaming frame it is stateful: a key once emitted is never emitted again,
    or not before the watermark has passed it if ``within_watermark`` is set.
    Streams have no map-side combine, so copies are first dropped in
    ``STREAM_SPREAD`` random parts of every key, each with a task of its own.
    """
    keys = list(keys)
    if not df.isStreaming:
        return df.dropDuplicates(keys)
    drop = DataFrame.dropDuplicatesWithinWatermark if within_watermark else DataFrame.dropDuplicates
    spread = df.withColumn("__part", F.floor(F.rand(seed=11) * STREAM_SPREAD))
    return drop(drop(spread, [*keys, "__part"]).drop("__part"), keys)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; the keys appear once."""
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def top_rows_with_ties(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], k: int = 1, rank_col: str | None = None
) -> DataFrame:
    """Rows whose ``rank()`` within their group is at most ``k``; ties all kept."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    name = rank_col or "__rank"
    out = df.withColumn(name, F.rank().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def top_rows_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], k: int = 1, rank_col: str | None = None
) -> DataFrame:
    """Exactly ``min(k, group size)`` rows per group, numbered from 1 in ``rank_col``; ``order_cols`` must break ties."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    name = rank_col or "__rn"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def approx_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str, accuracy: int = DEFAULT_MEDIAN_ACCURACY
) -> DataFrame:
    """Approximate median per group from a mergeable quantile sketch.

    The result is one of the group's non-NULL values whose rank is within
    ``n / accuracy`` of the middle; NULL when the group has no value.
    """
    return df.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, 0.5, accuracy).alias(out_col)
    )


def exact_lower_median(df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str) -> DataFrame:
    """Exact lower median per group: the value at position ceil(n/2) of the sorted non-NULL values.

    Two-level radix selection over pre-aggregated ``(group, value, count)``
    rows: count per high-bits bucket, pick the bucket holding the middle
    position with a running sum, then do the same over the values of that
    bucket.  Every window holds at most 2^16 rows per group, and the values are
    combined map-side first, so neither a hot group nor a large table puts an
    unbounded group in one task.  Groups whose values are all NULL get NULL.
    """
    if not group_cols:
        whole = exact_lower_median(df.withColumn("__all", F.lit(0)), ["__all"], value_col, out_col)
        return whole.drop("__all")
    group_cols = list(group_cols)
    value = F.col(value_col)
    # One aggregate of the input feeds every later step (NULL values included,
    # so groups with no value are still seen).  It is stored, so the input is
    # read once.
    pairs = checkpointed(df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("__n")))
    counts = pairs.where(value.isNotNull()).withColumn("__hi", F.shiftright(value, _RADIX_BITS))
    by_group = Window.partitionBy(*group_cols)

    def running(order: str) -> Window:
        return by_group.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    buckets = (
        counts.groupBy(*group_cols, "__hi")
        .agg(F.sum("__n").alias("__bn"))
        .withColumn("__cum", F.sum("__bn").over(running("__hi")))
        .withColumn("__target", F.floor((F.sum("__bn").over(by_group) + 1) / 2))
    )
    before = F.col("__cum") - F.col("__bn")
    chosen = buckets.where((before < F.col("__target")) & (F.col("__cum") >= F.col("__target"))).select(
        *group_cols, "__hi", (F.col("__target") - before).alias("__rest")
    )

    inside = null_safe_join(counts, chosen, [*group_cols, "__hi"])
    cum2 = F.col("__cum2")
    picked = (
        inside.withColumn("__cum2", F.sum("__n").over(running(value_col)))
        .where((cum2 - F.col("__n") < F.col("__rest")) & (cum2 >= F.col("__rest")))
        .select(*group_cols, value.alias(out_col))
    )
    groups = pairs.select(*group_cols).distinct()
    return null_safe_join(groups, picked, group_cols, "left")


def with_key_rank(df: DataFrame, key: str, rank_col: str = "key_rank", num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ascending ``key`` order (keys distinct).

    The frame is range-partitioned on the key and sorted inside each
    partition; each row's position is its partition's start offset (a running
    sum over one count per partition) plus its place inside the partition.
    The tagged frame is checkpointed so both passes see the same partitions.
    No step gathers the rows themselves into one task.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(key).asc_nulls_first()
    tagged = checkpointed(
        df.repartitionByRange(parts, order)
        .sortWithinPartitions(order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    )
    starts = (
        tagged.groupBy("__pid")
        .agg(F.count(F.lit(1)).alias("__cnt"))
        .withColumn(
            "__start",
            F.coalesce(
                F.sum("__cnt").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("__pid", "__start")
    )
    # One row per partition: bounded by the partition count chosen above.
    ranked = tagged.join(F.broadcast(starts), "__pid")
    return ranked.withColumn(rank_col, F.col("__start") + F.col("__local") + 1).drop("__pid", "__local", "__start")


def offset_slice(df: DataFrame, key: str, offset: int = 0, count: int = 1) -> DataFrame:
    """Rows at positions ``offset+1 .. offset+count`` of ascending ``key`` order."""
    ranked = with_key_rank(df, key, "__key_rank")
    return ranked.where(F.col("__key_rank").between(offset + 1, offset + count)).drop("__key_rank")
