"""History of every account's follower count, kept up to date from the post stream.

A version is a follower count with the time from which it held and the time at
which another one replaced it.  The last version of an account is open until
then.  A batch normally goes on from the open versions of the accounts that it
mentions.  If it brings records older than what an account's open version has
seen already, as happens between shards, that account alone is worked out
again from the log of observations.  A late record can split a version but
never merge two, so the new rows always replace all old ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postlens.streaming.keyed import KeyedTable, start_each_batch
from postlens.streaming.profiles import POSITION, cleaned_records
from postlens.streaming.records import records_of

_AT = StructType().add("arrival_time", "timestamp").add("shard_id", "string").add("sequence_number", "string")
OBSERVATIONS = StructType().add("poster_name", "string").add("at", _AT).add("follower_count", "integer")
VERSIONS = (
    StructType().add("poster_name", "string").add("version", "integer").add("follower_count", "integer")
    .add("valid_from", "timestamp").add("valid_to", "timestamp").add("at", _AT).add("last_at", _AT)
)


def observations(records: DataFrame) -> DataFrame:
    """Which follower count each well-formed post record gives its poster, and where it stands in the stream."""
    rows = cleaned_records(records, "pin").where("poster_name is not null and follower_count is not null")
    return rows.select("poster_name", F.struct(*POSITION).alias("at"), "follower_count").distinct()


def _changes(rows: DataFrame, by: list) -> DataFrame:
    """Rows whose follower count differs from the one before it among those equal in ``by``."""
    before = F.lag("follower_count").over(Window.partitionBy(*by).orderBy("at"))
    return rows.withColumn("before", before).where("before is null or before <> follower_count").drop("before")


def versions_of(rows: DataFrame) -> DataFrame:
    """Versions of each poster from observations with ``earlier``, the number of versions before the first of them.

    Repeats within an hour go first, so the busiest account's records are
    spread over its hours and only changes of its count come together.
    """
    last = rows.groupBy("poster_name").agg(F.max("at").alias("last_at"), F.max("earlier").alias("earlier"))
    starts = _changes(_changes(rows.drop("earlier"), ["poster_name", F.date_trunc("hour", "at.arrival_time")]), ["poster_name"])
    in_order = Window.partitionBy("poster_name").orderBy("at")
    starts = starts.withColumn("number", F.row_number().over(in_order)).withColumn("valid_to", F.lead("at.arrival_time").over(in_order))
    version = (F.col("number") + F.col("earlier")).cast("int").alias("version")
    return starts.join(last, "poster_name").select("poster_name", version, "follower_count", F.col("at.arrival_time").alias("valid_from"), "valid_to", "at", "last_at")


def _tables(spark: SparkSession, root: str) -> tuple[KeyedTable, KeyedTable]:
    log = KeyedTable(spark, os.path.join(root, "observations"), OBSERVATIONS, ("poster_name", "at"), "batch_id")
    return log, KeyedTable(spark, os.path.join(root, "follower_history"), VERSIONS, ("poster_name", "version"), "-batch_id")


def start_follower_history(records: DataFrame, root: str, stream_name: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the history under ``root`` up to date from the post records in ``records``."""
    log, history = _tables(records.sparkSession, root)

    def update(batch: DataFrame, batch_id: int) -> None:
        log.put(observations(batch), batch_id)
        seen = log.stored().where(F.col("batch_id") == batch_id).drop("batch_id")
        first = seen.groupBy("poster_name").agg(F.min("at").alias("first_at"))
        open_ = history.current(batch_id).where("valid_to is null").join(first, "poster_name").persist()
        late = open_.where("first_at <= last_at").select("poster_name")
        again = log.stored(batch_id + 1).drop("batch_id").distinct().join(late, "poster_name", "left_semi").withColumn("earlier", F.lit(0))
        on = open_.where("first_at > last_at").select("poster_name", "at", "follower_count", (F.col("version") - 1).alias("earlier"))
        new = seen.join(late, "poster_name", "left_anti").withColumn("earlier", F.lit(0))
        history.put(versions_of(again.unionByName(on).unionByName(new)), batch_id)
        open_.unpersist()

    return start_each_batch(records_of(records, "pin", stream_name), update, os.path.join(root, "_checkpoints", "follower_history"), "query_follower_history", available_now)


def follower_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored versions of all accounts."""
    return _tables(spark, root)[1].current().select("poster_name", "version", "follower_count", "valid_from", "valid_to")
