"""Profiles to recommend: the accounts most popular of late in the category that an account posts to most.

Popularity comes from the post stream.  For each category, account and
follower count the latest arrival is enough to tell whether the count still
lies within the time looked back on, so batches add few rows and the range
moves on without anything being recounted.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postlens.operators.relational import top_rows_per_group
from postlens.streaming.keyed import KeyedTable, start_each_batch
from postlens.streaming.profiles import cleaned_records
from postlens.streaming.records import records_of

SEEN = StructType().add("category", "string").add("poster_name", "string").add("follower_count", "integer").add("arrival_time", "timestamp")


def _table(spark: SparkSession, root: str) -> KeyedTable:
    # The latest arrival counts.
    return KeyedTable(spark, os.path.join(root, "popularity_seen"), SEEN, ("category", "poster_name", "follower_count"), "-unix_micros(arrival_time)")


def start_popularity(records: DataFrame, root: str, stream_name: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep up to date under ``root`` when each follower count was last seen for a category and account."""
    table = _table(records.sparkSession, root)

    def update(batch: DataFrame, batch_id: int) -> None:
        table.merge(cleaned_records(batch, "pin", keep=("arrival_time",)), batch_id)

    return start_each_batch(records_of(records, "pin", stream_name), update, os.path.join(root, "_checkpoints", "popularity_seen"), "query_popularity_seen", available_now)


def popular_now(spark: SparkSession, root: str, days: float = 7) -> DataFrame:
    """Largest follower count of each category and account in records less than ``days`` older than the latest."""
    seen = _table(spark, root).current()
    latest = seen.agg(F.max("arrival_time")).first()[0] or dt.datetime(1970, 1, 1)
    recent = seen.where(F.col("arrival_time") > F.lit(latest - dt.timedelta(days=days)))
    recent = recent.where("category is not null and poster_name is not null and follower_count is not null")
    return recent.groupBy("category", "poster_name").agg(F.max("follower_count").alias("follower_count"))


def favourite_categories(posts: DataFrame) -> DataFrame:
    """The category that each account posts to most; ties go to the smallest."""
    counts = posts.where("poster_name is not null and category is not null").groupBy("poster_name", "category").agg(F.count("*").alias("n"))
    return top_rows_per_group(counts, ["poster_name"], [F.desc("n"), F.asc("category")]).drop("n")


def recommend_profiles(posts: DataFrame, popular: DataFrame, k: int = 5) -> DataFrame:
    """For each account the ``k`` most followed others in its favourite category, ties by name.

    One more than ``k`` accounts of a category are enough for all of its
    posters, since only the poster itself can drop out.  They come as one
    list per category, so no pair of posters is formed beyond the results.
    """
    top = top_rows_per_group(popular, ["category"], [F.desc("follower_count"), F.asc("poster_name")], k + 1, "place")
    entry = F.struct("place", F.col("poster_name").alias("name"), "follower_count")
    lists = top.groupBy("category").agg(F.array_sort(F.collect_list(entry)).alias("top"))
    others = F.slice(F.filter("top", lambda x: x["name"] != F.col("poster_name")), 1, k)
    found = favourite_categories(posts).join(lists, "category").select("poster_name", "category", F.posexplode(others).alias("i", "x"))
    rank = (F.col("i") + 1).alias("recommendation_rank")
    return found.select("poster_name", rank, "category", F.col("x.name").alias("recommended_poster"), "x.follower_count")
