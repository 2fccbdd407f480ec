"""Tables that a stream keeps up to date by key.

Each micro-batch writes the rows that change the table into a folder of its
own, ``batch_id=<n>``.  A batch that is repeated after a failure replaces that
folder and sees only what earlier batches stored, so a restart neither loses
nor repeats anything.  Stored rows are never rewritten: where a later batch
has a better row for a key, it is added, and readers take the best one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

BATCH_COLUMN = "batch_id"


def write_batch(rows: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Store ``rows`` as what micro-batch ``batch_id`` adds to the table at ``path``."""
    writer = rows.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.format(fmt)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).save(path)


def read_batches(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """All stored rows with their ``batch_id``; none if no batch has written yet."""
    schema = StructType([f for f in schema.fields if f.name != BATCH_COLUMN]).add(BATCH_COLUMN, "long")
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def start_each_batch(records: DataFrame, update: Callable[[DataFrame, int], None], checkpoint: str, name: str, available_now: bool = True) -> StreamingQuery:
    """Call ``update`` with every micro-batch; a restart with the same ``checkpoint`` goes on after the last finished one."""
    writer = records.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).queryName(name)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


@dataclass(frozen=True)
class KeyedTable:
    """One row counts for each ``key``: the one with the least ``order``, an SQL expression over the columns and ``batch_id``."""

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    order: str
    fmt: str = "parquet"

    def best(self, rows: DataFrame) -> DataFrame:
        """The row that counts for each key, combined in every task before the shuffle."""
        rest = [c for c in rows.columns if c not in self.key]
        best = F.min_by(F.struct(*rest), F.expr(self.order)).alias("row")
        return rows.groupBy(*self.key).agg(best).select(*self.key, "row.*").select(*rows.columns)

    def stored(self, before: int | None = None) -> DataFrame:
        """Every stored row, or those of batches before ``before``."""
        rows = read_batches(self.spark, self.path, self.schema, self.fmt)
        return rows if before is None else rows.where(F.col(BATCH_COLUMN) < before)

    def current(self, before: int | None = None) -> DataFrame:
        """The table as it stands, or stood before batch ``before``."""
        return self.best(self.stored(before)).drop(BATCH_COLUMN)

    def put(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows`` as they are."""
        write_batch(rows.select(*self.schema.names), self.path, batch_id, self.fmt)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Store the best row of each key in ``rows`` if the table lacks the key or holds a worse row.

        Of the stored rows only the keys and what orders them are read.  Both
        sides of the join are already reduced to one row per key.
        """
        order = F.expr(self.order)
        new = self.best(rows.select(*self.schema.names).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")))
        held = self.stored(batch_id).groupBy(*[F.col(k).alias(f"held {k}") for k in self.key]).agg(F.min(order).alias("held"))
        same = [F.col(k).eqNullSafe(F.col(f"held {k}")) for k in self.key]
        joined = new.withColumn("own", order).join(held, same, "left")
        self.put(joined.where(F.col("held").isNull() | (F.col("own") < F.col("held"))), batch_id)
