"""Data-quality and audit reports over the landed topics, and the wide analyst view."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.functions import age_group, parse_follower_count
from postlens.schemas import LANDED_TABLES, SENTINELS, TOPIC_PARTITION
from postlens.sources.landed import Landed

_KEYS = {"pin": "index", "geo": "ind", "user": "ind"}


def quality_profile(df: DataFrame, table_name: str, sentinels=SENTINELS) -> DataFrame:
    """Per column of ``df``: rows, NULLs, empty strings and sentinel values.

    One global aggregate computes every count in a single scan (partial sums
    per task, one small final merge), then ``stack`` turns it into one row per
    column.
    """
    columns = [c for c in df.columns if c != TOPIC_PARTITION]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, name in enumerate(columns):
        c = F.col(name)
        is_text = isinstance(df.schema[name].dataType, T.StringType)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        aggs.append((F.count_if(c == "") if is_text else F.lit(0).cast("bigint")).alias(f"e{i}"))
        marks = sentinels.get(name, ()) if is_text else ()
        aggs.append((F.count_if(c.isin(list(marks))) if marks else F.lit(0).cast("bigint")).alias(f"s{i}"))
    totals = df.agg(*aggs)
    pieces = ", ".join(f"'{name}', n{i}, e{i}, s{i}" for i, name in enumerate(columns))
    stacked = totals.selectExpr(
        "__rows AS row_count",
        f"stack({len(columns)}, {pieces}) AS (column_name, null_count, empty_count, sentinel_count)",
    )
    return stacked.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        "row_count",
        F.col("null_count").cast("bigint"),
        F.col("empty_count").cast("bigint"),
        F.col("sentinel_count").cast("bigint"),
    )


def raw_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, empty and sentinel counts per column of the three landed topics."""
    landed = Landed(spark, tables_dir)
    parts = [quality_profile(landed.raw(e), LANDED_TABLES[e]) for e in ("pin", "geo", "user")]
    return reduce(DataFrame.unionByName, parts)


def follower_count_reject_values(posts: DataFrame, sentinel: str = SENTINELS["follower_count"][0]) -> DataFrame:
    """Follower-count texts that do not parse, with how many landed rows hold each."""
    fc = F.col("follower_count")
    return (
        posts.where(fc.isNotNull() & (fc != sentinel) & parse_follower_count(fc).isNull())
        .groupBy(fc.alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("landed_rows"))
    )


def follower_count_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower-count source texts that cleaning cannot read, to be fixed at the source."""
    return follower_count_reject_values(Landed(spark, tables_dir).posts)


def key_presence(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Keys missing from at least one entity, with where each one occurs."""
    flags = []
    for df, key, name in ((posts, "index", "in_posts"), (geo, "ind", "in_geo"), (users, "ind", "in_users")):
        flags.append(
            df.select(
                F.col(key).alias("ind"),
                *[F.lit(n == name).alias(n) for n in ("in_posts", "in_geo", "in_users")],
            )
        )
    union = reduce(DataFrame.unionByName, flags)
    presence = union.groupBy("ind").agg(*[F.bool_or(n).alias(n) for n in ("in_posts", "in_geo", "in_users")])
    return presence.where(~(F.col("in_posts") & F.col("in_geo") & F.col("in_users")))


def orphan_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post keys lacking a post, geolocation or user record."""
    landed = Landed(spark, tables_dir)
    return key_presence(landed.posts, landed.geo, landed.users)


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys landed more than once: ``copies`` rows, ``versions`` distinct rows (NULL equals NULL).

    Rows are compared by a digest, so no text is shuffled.  Grouping by key and
    digest first combines identical copies map-side, so a key repeated on a
    large share of the rows still reaches the shuffle as a few rows per task.
    """
    row = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    digests = df.select(F.col(key).alias("ind"), F.sha2(row, 256).alias("__row"))
    versions = digests.groupBy("ind", "__row").agg(F.count(F.lit(1)).alias("__copies"))
    per_key = versions.groupBy("ind").agg(
        F.sum("__copies").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("copies") > 1).select(
        F.lit(table_name).alias("table_name"), "ind", "copies", "versions"
    )


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated deliveries per topic and whether their copies agree."""
    landed = Landed(spark, tables_dir)
    parts = [repeated_keys(landed.raw(e), _KEYS[e], LANDED_TABLES[e]) for e in ("pin", "geo", "user")]
    return reduce(DataFrame.unionByName, parts)


def wide_post_profile(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """One row per cleaned post with its location and its poster's profile (left joins on ``ind``)."""
    g = geo.select(
        "ind",
        "country",
        F.col("coordinates")[0].alias("latitude"),
        F.col("coordinates")[1].alias("longitude"),
        F.col("timestamp").alias("post_time"),
    )
    u = users.select("ind", "user_name", "age", "date_joined")
    return (
        posts.select("ind", "poster_name", "follower_count", "category")
        .join(g, "ind", "left")
        .join(u, "ind", "left")
        .select(
            "ind", "poster_name", "follower_count", "category", "country", "latitude", "longitude",
            "post_time", "user_name", "age", age_group("age").alias("age_group"), "date_joined",
        )
    )


def post_profile_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide cleaned row per post for analysts."""
    landed = Landed(spark, tables_dir)
    return wide_post_profile(landed.clean_posts(), landed.clean_geo(), landed.clean_users())
