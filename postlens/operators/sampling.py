"""Repeatable sampling of posts, aligned across the three entities.

Draw ``i`` hashes the text ``'<seed>:<i>'`` with MD5, reads the first eight
hex digits as an integer ``h`` and takes the ``(h mod N) + 1``-th smallest
post key, ``N`` being the number of distinct post keys.  The same key is then
looked up in every entity, so the three records of a drawn post always
belong together, and the same seed always gives the same draws.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.cleaning import clean_geo, clean_posts, clean_users
from postlens.operators.relational import with_key_rank
from postlens.session import checkpointed


def draw_positions(spark, seed: int, draws: int, population: int) -> DataFrame:
    """``draw_number`` and the 1-based key position it picks."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string"))), 1, 8), 16, 10)
    return spark.range(draws).select(
        F.col("id").alias("draw_number"), (h.cast("bigint") % F.lit(population) + 1).alias("position")
    )


def sample_keys(posts: DataFrame, seed: int = 100, draws: int = 10) -> DataFrame:
    """``draw_number, ind`` for each draw; keys repeat when draws collide."""
    spark = posts.sparkSession
    keys = posts.select(F.col("index").alias("ind")).distinct()
    ranked = with_key_rank(keys, "ind", "position")
    population = ranked.agg(F.max("position")).first()[0]
    if population is None:
        return spark.createDataFrame([], "draw_number bigint, ind bigint")
    picks = draw_positions(spark, seed, draws, population)
    return checkpointed(ranked.join(picks, "position").select("draw_number", "ind"))


def aligned_sample(posts: DataFrame, geo: DataFrame, users: DataFrame, seed: int = 100, draws: int = 10) -> DataFrame:
    """One row per draw: the drawn key with its poster, country and user name (NULL where absent).

    Only the drawn keys' raw rows are cleaned: each raw table is semi-joined
    with the small set of drawn keys before deduplication.
    """
    picks = sample_keys(posts, seed, draws)
    keys = picks.select("ind").distinct()

    def only_drawn(df: DataFrame, key: str) -> DataFrame:
        return df.join(keys.withColumnRenamed("ind", key), key, "left_semi")

    p = clean_posts(only_drawn(posts, "index")).select("ind", "poster_name")
    g = clean_geo(only_drawn(geo, "ind")).select("ind", "country")
    u = clean_users(only_drawn(users, "ind")).select("ind", "user_name")
    return (
        picks.join(p, "ind", "left")
        .join(g, "ind", "left")
        .join(u, "ind", "left")
        .select("draw_number", "ind", "poster_name", "country", "user_name")
    )
