"""Check the stream route against the batch route, key by key and column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.schemas import ENTITIES
from postlens.sources.landed import Landed
from postlens.streaming.ingest import CLEANERS
from postlens.streaming.records import decode_records, records_of

#: What the report calls the entities.
ENTITY_LABELS = {"pin": "posts", "geo": "geo", "user": "users"}


def differing_columns(rows: DataFrame, reference: DataFrame, key: str) -> DataFrame:
    """Keys of ``rows`` that ``reference`` lacks or holds with other values, and in which columns.

    ``reference`` has one row per key, ``rows`` any number; both have the same
    columns.  NULL equals NULL.  Returns the key, ``status`` (``missing`` or
    ``different``) and ``differing_columns``, sorted, NULL for missing keys.

    Equal rows are combined before the join, and what remains of a key is
    reduced to one flag per column, so much repeated keys cost little.
    """
    columns = sorted(c for c in rows.columns if c != key)
    held = reference.select(key, F.struct(*columns).alias("held"))
    joined = rows.distinct().join(held, key, "left")
    differs = [F.bool_or(~F.col(c).eqNullSafe(F.col(f"held.`{c}`"))).alias(c) for c in columns]
    by_key = joined.groupBy(key).agg(F.bool_or(F.col("held").isNull()).alias("is missing"), *differs)
    names = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in columns]))
    found = by_key.select(
        key,
        F.when(F.col("is missing"), "missing").otherwise("different").alias("status"),
        F.when(~F.col("is missing"), names).alias("differing_columns"),
    )
    return found.where((F.col("status") == "missing") | (F.size("differing_columns") > 0))


def stream_batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed keys that the landed tables lack or hold with other cleaned values."""
    landed = Landed(spark, tables_dir)
    parts = []
    for entity, label in ENTITY_LABELS.items():
        streamed = decode_records(records_of(landed.records, entity), entity).where(F.col(ENTITIES[entity][1]).isNotNull())
        found = differing_columns(CLEANERS[entity](streamed, dedup=False), CLEANERS[entity](landed.raw(entity)), "ind")
        parts.append(found.select(F.lit(label).alias("entity"), "ind", "status", "differing_columns"))
    return reduce(DataFrame.unionByName, parts)
