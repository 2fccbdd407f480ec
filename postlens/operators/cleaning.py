"""Cleaning of landed post, geolocation and user rows.

The same three functions clean static and streaming DataFrames.  Each one
keeps one row per key, then turns every field into its typed, sentinel-free
form in a single projection, so Catalyst can prune the columns a later query
does not read all the way down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import (
    coordinates,
    full_name,
    null_sentinel,
    parse_follower_count,
    parse_int,
    parse_iso_utc,
    strip_save_location,
)
from postlens.operators.relational import dedup_by_key
from postlens.schemas import SENTINELS

_POST_TEXT_COLUMNS = ("title", "description", "follower_count", "poster_name", "tag_list", "image_src")


def null_post_sentinels(raw_posts: DataFrame, sentinels=SENTINELS) -> DataFrame:
    """Landed post rows with each column's sentinel texts replaced by NULL.

    Keeps every landed row (no deduplication); returns the key and the six
    text columns that carry sentinels.
    """
    return raw_posts.select(
        "index", *[null_sentinel(c, sentinels.get(c, ())).alias(c) for c in _POST_TEXT_COLUMNS]
    )


def clean_posts(raw_posts: DataFrame, sentinels=SENTINELS, dedup: bool = True, keep: tuple = ()) -> DataFrame:
    """One cleaned row per post key.

    ``index`` is renamed ``ind``; sentinels become NULL; ``follower_count``
    is parsed to int (``12k`` 12000, ``1.5k`` 1500, ``3M`` 3000000); the
    ``Local save in`` prefix is removed from ``save_location``; ``downloaded``
    becomes an int.  Rows of one key are copies, so any one of them is kept.
    Columns named in ``keep`` are carried through unchanged after the others.
    """
    df = dedup_by_key(raw_posts, ["index"]) if dedup else raw_posts

    def s(c):
        return null_sentinel(c, sentinels.get(c, ()))

    return df.select(
        F.col("index").alias("ind"),
        "unique_id",
        s("title").alias("title"),
        s("description").alias("description"),
        parse_follower_count(s("follower_count")).alias("follower_count"),
        s("poster_name").alias("poster_name"),
        s("tag_list").alias("tag_list"),
        "is_image_or_video",
        s("image_src").alias("image_src"),
        strip_save_location("save_location").alias("save_location"),
        "category",
        parse_int("downloaded").alias("downloaded"),
        *keep,
    )


def clean_geo(raw_geo: DataFrame, dedup: bool = True, keep: tuple = ()) -> DataFrame:
    """One cleaned row per key: ``coordinates`` [lat, lon] doubles, UTC ``timestamp``, and the columns in ``keep``."""
    df = dedup_by_key(raw_geo, ["ind"]) if dedup else raw_geo
    return df.select(
        "ind",
        "country",
        coordinates("latitude", "longitude").alias("coordinates"),
        parse_iso_utc("timestamp").alias("timestamp"),
        *keep,
    )


def clean_users(raw_users: DataFrame, dedup: bool = True, keep: tuple = ()) -> DataFrame:
    """One cleaned row per key: ``user_name``, int ``age``, UTC ``date_joined``, and the columns in ``keep``."""
    df = dedup_by_key(raw_users, ["ind"]) if dedup else raw_users
    return df.select(
        "ind",
        full_name("first_name", "last_name").alias("user_name"),
        parse_int("age").alias("age"),
        parse_iso_utc("date_joined").alias("date_joined"),
        *keep,
    )
