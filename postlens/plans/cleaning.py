"""Runnable cleaning jobs and per-field views of the cleaning rules.

The per-field views apply one rule to every distinct raw value present, so a
data team can see exactly how each source text is read.  ``distinct`` is an
aggregate with a map-side combine, so a value repeated on a large share of
the rows still moves once per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import (
    age_group,
    coordinates,
    full_name,
    parse_follower_count as read_follower_count,
    parse_int,
    parse_iso_utc,
    strip_save_location as strip_prefix,
)
from postlens.operators.cleaning import clean_geo as clean_geo_rows
from postlens.operators.cleaning import clean_posts as clean_post_rows
from postlens.operators.cleaning import clean_users as clean_user_rows
from postlens.operators.cleaning import null_post_sentinels
from postlens.operators.relational import dedup_by_key
from postlens.sources.landed import Landed


def distinct_values(df: DataFrame, column: str, keep_null: bool = False) -> DataFrame:
    """Distinct texts of ``column`` as ``raw_value``."""
    values = df.select(F.col(column).alias("raw_value"))
    if not keep_null:
        values = values.where(F.col("raw_value").isNotNull())
    return values.distinct()


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned posts: one row per key, sentinels nulled, follower counts parsed."""
    return clean_post_rows(Landed(spark, tables_dir).posts)


def clean_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned geolocation: one row per key, coordinates as doubles, timestamp parsed."""
    return clean_geo_rows(Landed(spark, tables_dir).geo)


def clean_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned users: one row per key, full name built, age and join time typed."""
    return clean_user_rows(Landed(spark, tables_dir).users)


def null_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed post row with its sentinel texts replaced by NULL."""
    return null_post_sentinels(Landed(spark, tables_dir).posts)


def parse_follower_counts(posts: DataFrame) -> DataFrame:
    return distinct_values(posts, "follower_count").select(
        "raw_value", read_follower_count("raw_value").alias("follower_count")
    )


def parse_follower_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct follower-count text with the integer it is read as."""
    return parse_follower_counts(Landed(spark, tables_dir).posts)


def strip_save_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct save location with the path-prefix removed."""
    return distinct_values(Landed(spark, tables_dir).posts, "save_location").select(
        "raw_value", strip_prefix("raw_value").alias("save_location")
    )


def full_user_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full name of the user row of each key."""
    users = dedup_by_key(Landed(spark, tables_dir).users, ["ind"])
    return users.select("ind", full_name("first_name", "last_name").alias("user_name"))


def parse_post_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct post-time text with the UTC timestamp it is read as."""
    return distinct_values(Landed(spark, tables_dir).geo, "timestamp").select(
        "raw_value", parse_iso_utc("raw_value").alias("parsed")
    )


def age_group_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct age text (NULL included) with its integer age and age band."""
    ages = distinct_values(Landed(spark, tables_dir).users, "age", keep_null=True)
    return ages.select("raw_value", parse_int("raw_value").alias("age")).withColumn(
        "age_group", age_group("age")
    )


def geo_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The [latitude, longitude] pair of each post location."""
    geo = dedup_by_key(Landed(spark, tables_dir).geo, ["ind"])
    return geo.select("ind", coordinates("latitude", "longitude").alias("coordinates"))
