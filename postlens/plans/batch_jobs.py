"""The batch jobs: the daily topic batch, the analysis run and the incremental merge.

The daily batch reads the three landed topics with their declared schemas
(every partition), cleans them and replaces the stored cleaned tables together,
so readers never see a mix of two days, and a retry after a failure, or a second
run on the same day, leaves the same three tables.  The analysis run answers the eight standing questions from those
stored tables instead of re-reading and re-cleaning the topics per question.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators.cleaning import clean_geo, clean_posts, clean_users
from postlens.plans import questions as q
from postlens.sources.stored import load_table, merge_new_keys, store_table
from postlens.sources.topics import read_topic
from postlens.sources.versions import current_table, publish_tables

CLEANED_TABLES = {"pin": "clean_posts", "geo": "clean_geo", "user": "clean_users"}
_CLEANERS = {"pin": clean_posts, "geo": clean_geo, "user": clean_users}


def read_topics(spark: SparkSession, topics_root: str, prefix: str, partitions: Iterable[int] | None = None):
    """Raw rows of the three landed topics, declared schemas, chosen (default all) partitions."""
    return {e: read_topic(spark, topics_root, prefix, e, partitions).drop("partition") for e in _CLEANERS}


def run_daily_topic_batch(spark: SparkSession, topics_root: str, prefix: str, out_root: str) -> dict[str, str]:
    """Clean the three landed topics and replace the stored cleaned tables, all at once; returns their paths."""
    raw = read_topics(spark, topics_root, prefix)
    paths = publish_tables(spark, out_root, {CLEANED_TABLES[e]: cleaner(raw[e]) for e, cleaner in _CLEANERS.items()})
    return {e: paths[name] for e, name in CLEANED_TABLES.items()}


def current_cleaned(spark: SparkSession, out_root: str) -> dict[str, str]:
    """Paths of the cleaned tables that the last finished daily batch left."""
    return {e: current_table(spark, out_root, name) for e, name in CLEANED_TABLES.items()}


def load_cleaned(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {e: load_table(spark, p) for e, p in paths.items()}


def store_joined(spark: SparkSession, cleaned: dict[str, DataFrame], out_root: str) -> tuple[DataFrame, DataFrame]:
    """Posts with their place and posts with their user, each joined once and stored with what the questions read."""
    by_geo = q.posts_with_geo(cleaned["pin"], cleaned["geo"]).select("country", "category", "post_year", "poster_name", "follower_count")
    by_user = q.posts_with_users(cleaned["pin"], cleaned["user"]).select("category", "follower_count", "age_group", "joining_year")
    named = ((by_geo, "posts_with_geo"), (by_user, "posts_with_users"))
    by_geo, by_user = (load_table(spark, store_table(df, os.path.join(out_root, name))) for df, name in named)
    return by_geo, by_user


def answer_questions(by_geo: DataFrame, by_user: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """The eight standing questions over posts joined with places and with users, keyed by question name."""
    return {
        "top_category_by_country": q.rank_top_category_by_country(by_geo),
        "top_category_by_year": q.rank_top_category_by_year(by_geo),
        "poster_followers_by_country": q.max_followers_by_country_and_poster(by_geo),
        "top_country_by_followers": q.pick_top_country_by_followers(by_geo),
        "top_category_by_age_group": q.rank_top_category_by_age_group(by_user),
        "median_followers_by_age_group": q.median_followers_per_age_group(by_user),
        "users_joined_by_year": q.count_users_joined_by_year(users),
        "median_followers_by_joining_year": q.median_followers_per_joining_year(by_user),
        "median_followers_by_year_and_age": q.median_followers_per_year_and_age(by_user),
    }


def answers_as_rows(answers: dict[str, DataFrame]) -> DataFrame:
    """All answers in one frame: ``question`` and each result row as JSON text in ``answer``."""
    parts = [
        df.select(F.lit(name).alias("question"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("answer"))
        for name, df in answers.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def run_analysis(spark: SparkSession, topics_root: str, prefix: str, out_root: str) -> dict[str, DataFrame]:
    """Build the cleaned tables from the topics, then answer every question from them."""
    cleaned = load_cleaned(spark, run_daily_topic_batch(spark, topics_root, prefix, out_root))
    return answer_questions(*store_joined(spark, cleaned, out_root), cleaned["user"])


def merge_post_batch(spark: SparkSession, table_path: str, raw_batch: DataFrame, batch_id: str) -> DataFrame:
    """Merge newly landed raw post rows into the stored cleaned posts table (new keys only)."""
    return merge_new_keys(spark, table_path, clean_posts(raw_batch), batch_id)
