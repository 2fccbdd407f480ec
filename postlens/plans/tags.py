"""Tags of posts: which ones go together, and which ones rise.

A post's tags are the comma-separated parts of its tag list without spaces
around them; each counts once per post, and tags are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from postlens.operators.relational import top_rows_per_group
from postlens.sources.landed import Landed


def tags_of(tag_list: str | Column) -> Column:
    """Distinct tags of a tag list; none for NULL."""
    parts = F.transform(F.split(tag_list, ",", -1), lambda t: F.trim(t))
    return F.coalesce(F.array_distinct(F.array_remove(parts, "")), F.array().cast("array<string>"))


def rank_related_tags(posts: DataFrame, k: int = 10) -> DataFrame:
    """For each tag the ``k`` tags that share the largest part of their posts with it.

    Posts with the same tags are counted first.  Every pair is written once,
    under its smaller tag, and summed in each task before the shuffle, so a
    tag on very many posts costs a task no more than its number of partners.
    """
    sets = posts.select(F.array_sort(tags_of("tag_list")).alias("tags")).groupBy("tags").agg(F.count("*").alias("posts"))
    counts = sets.select(F.explode("tags").alias("tag"), "posts").groupBy("tag").agg(F.sum("posts").alias("posts"))
    first = sets.select("posts", "tags", F.posexplode("tags").alias("place", "a"))
    pairs = first.select("a", F.explode(F.slice("tags", F.col("place") + 2, F.size("tags"))).alias("b"), "posts")
    pairs = pairs.groupBy("a", "b").agg(F.sum("posts").alias("shared_posts"))
    for end in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("tag").alias(end), F.col("posts").alias(f"posts_{end}")), end)
    either = F.col("posts_a") + F.col("posts_b") - F.col("shared_posts")
    pairs = pairs.select("a", "b", "shared_posts", (F.col("shared_posts") / either).alias("similarity"))
    ways = F.array(F.struct(F.col("a").alias("tag"), F.col("b").alias("related_tag")), F.struct(F.col("b").alias("tag"), F.col("a").alias("related_tag")))
    both = pairs.select(F.explode(ways).alias("way"), "shared_posts", "similarity").select("way.*", "shared_posts", "similarity")
    ranked = top_rows_per_group(both, ["tag"], [F.desc("similarity"), F.asc("related_tag")], k, "tag_rank")
    return ranked.select("tag", "tag_rank", "related_tag", "shared_posts", "similarity")


def rank_trending_tags(posts: DataFrame, geo: DataFrame, k: int = 10) -> DataFrame:
    """For each month the ``k`` tags that gained most posts over the calendar month before, if they gained any."""
    dated = posts.join(geo, "ind").where("timestamp is not null")
    month = F.trunc(F.col("timestamp").cast("date"), "month").alias("post_month")
    counts = dated.select(month, F.explode(tags_of("tag_list")).alias("tag")).groupBy("tag", "post_month").agg(F.count("*").alias("post_count"))
    # A tag has one row for each month that it occurs in; the one before may lie further back.
    earlier = Window.partitionBy("tag").orderBy("post_month")
    is_last_month = F.lag("post_month").over(earlier) == F.add_months("post_month", -1)
    previous = F.when(is_last_month, F.lag("post_count").over(earlier)).otherwise(F.lit(0)).cast("bigint")
    gained = counts.withColumn("previous_count", previous).where("post_count > previous_count")
    order = [F.desc(F.col("post_count") - F.col("previous_count")), F.asc("tag")]
    ranked = top_rows_per_group(gained, ["post_month"], order, k, "tag_rank")
    return ranked.select("post_month", "tag_rank", "tag", "post_count", "previous_count")


def related_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every tag, the tags that most typically appear on the same posts."""
    return rank_related_tags(Landed(spark, tables_dir).clean_posts())


def trending_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tags that rose most in each month."""
    landed = Landed(spark, tables_dir)
    return rank_trending_tags(landed.clean_posts(), landed.clean_geo())
