"""Real-time account popularity over arrival-time windows of the post stream.

Per hour of arrival and poster: how many distinct posts arrived and the
largest follower count seen.  Repeated sends of a post inside one window
count once (a first aggregation per post key), a send in another window
counts there too.  Both aggregations combine map-side, so the hot account
that makes a large share of all posts does not overload one task.  Windows
are appended once closed by the watermark, so the table only ever grows and
a restart from the checkpoint never counts a window twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.cleaning import clean_posts
from postlens.operators.relational import top_rows_with_ties
from postlens.streaming.monitor import LATENESS
from postlens.streaming.records import decode_records, records_of


def poster_popularity(records: DataFrame, window: str = "1 hour", delay: str = LATENESS) -> DataFrame:
    """Posts and top follower count per (arrival window, poster_name); works on static or streaming records."""
    posts = decode_records(
        records_of(records.withWatermark("arrival_time", delay), "pin"), "pin", keep=("arrival_time",)
    )
    cleaned = clean_posts(posts, dedup=False, keep=("arrival_time",))
    per_post = (
        cleaned.where(F.col("ind").isNotNull() & F.col("poster_name").isNotNull())
        .groupBy(F.window("arrival_time", window).alias("w"), "poster_name", "ind")
        .agg(F.max("follower_count").alias("follower_count"))
    )
    return per_post.groupBy("w", "poster_name").agg(
        F.count(F.lit(1)).alias("post_count"), F.max("follower_count").alias("max_follower_count")
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "poster_name",
        "post_count",
        "max_follower_count",
    )


def top_posters(popularity: DataFrame, k: int = 10) -> DataFrame:
    """Posters ranked by post count within each window (ties share a rank), ranks up to ``k``.

    Runs on the stored popularity table: ranking is not a streaming operation.
    """
    return top_rows_with_ties(
        popularity.select("window_start", "poster_name", "post_count"),
        ["window_start"],
        [F.desc("post_count")],
        k,
        "poster_rank",
    )
