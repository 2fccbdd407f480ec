"""Analytical questions over cleaned posts joined with geolocation or user rows.

Posts, geolocation and user rows describe one post each and share its key,
so after cleaning every join is one-to-one on ``ind``.  Both sides are
deduplicated by a shuffle on the key, and the join reuses that partitioning.
The questions then aggregate with map-side combining and rank only the small
aggregated rows, so skewed categories, countries or accounts do not turn into
one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import age_group, utc_year
from postlens.operators.relational import (
    approx_median,
    exact_lower_median,
    top_rows_per_group,
    top_rows_with_ties,
)
from postlens.sources.landed import Landed

POST_YEARS = (2018, 2022)
JOINING_YEARS = (2015, 2020)


# ---------------------------------------------------------------- building blocks


def posts_with_geo(posts: DataFrame, geo: DataFrame) -> DataFrame:
    """Cleaned posts joined with cleaned geolocation; ``post_year`` is the UTC year posted."""
    return posts.join(geo, "ind").withColumn("post_year", utc_year("timestamp"))


def posts_with_users(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Cleaned posts joined with cleaned users; adds ``age_group`` and ``joining_year``."""
    return (
        posts.join(users, "ind")
        .withColumn("age_group", age_group("age"))
        .withColumn("joining_year", utc_year("date_joined"))
    )


def _years(col: str, years) -> F.Column:
    return F.col(col).between(*years)


# ---------------------------------------------------------------- country and year


def category_counts_by_country(joined: DataFrame) -> DataFrame:
    return joined.groupBy("country", "category").agg(F.count(F.lit(1)).alias("category_count"))


def rank_top_category_by_country(joined: DataFrame) -> DataFrame:
    """Most-posted category per country; all tied categories kept, NULL can win."""
    counts = category_counts_by_country(joined)
    return top_rows_with_ties(counts, ["country"], [F.desc("category_count")]).select(
        "country", "category", "category_count"
    )


def rank_top_categories_by_country(joined: DataFrame, k: int = 3) -> DataFrame:
    """Categories ranked within each country (rank with ties) up to rank ``k``."""
    counts = category_counts_by_country(joined)
    return top_rows_with_ties(counts, ["country"], [F.desc("category_count")], k, "category_rank").select(
        "country", "category", "category_count", "category_rank"
    )


def count_categories_by_year(joined: DataFrame, years=POST_YEARS) -> DataFrame:
    return (
        joined.where(_years("post_year", years))
        .groupBy("post_year", "category")
        .agg(F.count(F.lit(1)).alias("category_count"))
    )


def rank_top_category_by_year(joined: DataFrame, years=POST_YEARS) -> DataFrame:
    """One row per posting year: largest count, ties to the smallest category, NULL last."""
    counts = count_categories_by_year(joined, years)
    return top_rows_per_group(
        counts, ["post_year"], [F.desc("category_count"), F.asc_nulls_last("category")]
    ).select("post_year", "category", "category_count")


def count_posts_by_country_and_year(joined: DataFrame) -> DataFrame:
    return joined.groupBy("country", "post_year").agg(F.count(F.lit(1)).alias("post_count"))


def rank_top_category_by_country_and_year(joined: DataFrame) -> DataFrame:
    counts = joined.groupBy("country", "post_year", "category").agg(F.count(F.lit(1)).alias("category_count"))
    return top_rows_with_ties(counts, ["country", "post_year"], [F.desc("category_count")]).select(
        "country", "post_year", "category", "category_count"
    )


def max_followers_by_country_and_poster(joined: DataFrame) -> DataFrame:
    """Largest follower count of every (country, poster_name) pair, NULL being a value."""
    return joined.groupBy("country", "poster_name").agg(F.max("follower_count").alias("follower_count"))


def rank_top_poster_by_country(poster_followers: DataFrame) -> DataFrame:
    """Per country, every poster whose count equals the country's largest non-NULL count."""
    known = poster_followers.where(F.col("follower_count").isNotNull())
    return top_rows_with_ties(known, ["country"], [F.desc("follower_count")]).select(
        "country", "poster_name", "follower_count"
    )


def pick_top_country_by_followers(joined: DataFrame) -> DataFrame:
    """The one country with the largest follower count (NULL counts lowest; ties to the smallest name)."""
    per_country = joined.groupBy("country").agg(F.max("follower_count").alias("follower_count"))
    return per_country.orderBy(F.desc_nulls_last("follower_count"), F.asc_nulls_last("country")).limit(1)


def median_followers_per_country(joined: DataFrame) -> DataFrame:
    return approx_median(joined, ["country"], "follower_count", "median_follower_count")


# ---------------------------------------------------------------- age group and joining year


def count_categories_by_age_group(joined: DataFrame) -> DataFrame:
    """Non-NULL category values per (age_group, category); the NULL category counts 0."""
    return joined.groupBy("age_group", "category").agg(F.count("category").alias("category_count"))


def rank_top_category_by_age_group(joined: DataFrame) -> DataFrame:
    counts = count_categories_by_age_group(joined)
    return top_rows_per_group(
        counts, ["age_group"], [F.desc("category_count"), F.asc_nulls_last("category")]
    ).select("age_group", "category", "category_count")


def median_followers_per_age_group(joined: DataFrame, exact: bool = False) -> DataFrame:
    median = exact_lower_median if exact else approx_median
    return median(joined, ["age_group"], "follower_count", "median_follower_count").orderBy(
        F.asc_nulls_first("age_group")
    )


def count_users_joined_by_year(users: DataFrame, years=JOINING_YEARS) -> DataFrame:
    """User rows per joining year (kept under the name ``post_year``); no join with posts."""
    return (
        users.withColumn("post_year", utc_year("date_joined"))
        .where(_years("post_year", years))
        .groupBy("post_year")
        .agg(F.count("ind").alias("number_users_joined"))
    )


def median_followers_per_joining_year(joined: DataFrame, exact: bool = False, years=None, year_col="joining_year"):
    """Median followers per joining year; ``years`` optionally limits the range."""
    median = exact_lower_median if exact else approx_median
    df = joined if years is None else joined.where(_years("joining_year", years))
    if year_col != "joining_year":
        df = df.withColumnRenamed("joining_year", year_col)
    return median(df, [year_col], "follower_count", "median_follower_count")


def median_followers_per_year_and_age(joined: DataFrame, exact: bool = False, years=JOINING_YEARS) -> DataFrame:
    median = exact_lower_median if exact else approx_median
    filtered = joined.where(_years("joining_year", years))
    return (
        median(filtered, ["age_group", "joining_year"], "follower_count", "median_follower_count")
        .select("age_group", "joining_year", "median_follower_count")
        .orderBy(F.asc_nulls_first("joining_year"), F.asc_nulls_first("age_group"))
    )


# ---------------------------------------------------------------- runnable jobs over landed tables


def _geo_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = Landed(spark, tables_dir)
    return posts_with_geo(landed.clean_posts(), landed.clean_geo())


def _user_joined(spark: SparkSession, tables_dir: str) -> DataFrame:
    landed = Landed(spark, tables_dir)
    return posts_with_users(landed.clean_posts(), landed.clean_users())


def top_category_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most-posted category in each country, keeping ties."""
    return rank_top_category_by_country(_geo_joined(spark, tables_dir))


def top_categories_by_country_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most-posted categories in each country, ties sharing a rank."""
    return rank_top_categories_by_country(_geo_joined(spark, tables_dir), k)


def top_category_by_year(spark: SparkSession, tables_dir: str, years=POST_YEARS) -> DataFrame:
    """Most-posted category in each posting year of ``years``, one row per year."""
    return rank_top_category_by_year(_geo_joined(spark, tables_dir), years)


def category_counts_by_year(spark: SparkSession, tables_dir: str, years=POST_YEARS) -> DataFrame:
    """Posts per category in each posting year of ``years``."""
    return count_categories_by_year(_geo_joined(spark, tables_dir), years)


def posts_by_country_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post volume per country and posting year."""
    return count_posts_by_country_and_year(_geo_joined(spark, tables_dir))


def top_category_by_country_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most-posted category in each (country, posting year), keeping ties."""
    return rank_top_category_by_country_and_year(_geo_joined(spark, tables_dir))


def poster_followers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest follower count of every poster in every country."""
    return max_followers_by_country_and_poster(_geo_joined(spark, tables_dir))


def top_poster_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most-followed poster in each country, keeping ties."""
    return rank_top_poster_by_country(poster_followers_by_country(spark, tables_dir))


def top_country_by_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single country whose most-followed poster has the most followers."""
    return pick_top_country_by_followers(_geo_joined(spark, tables_dir))


def median_followers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median follower count of posts in each country."""
    return median_followers_per_country(_geo_joined(spark, tables_dir))


def top_category_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most-posted category in each age group, one row per group."""
    return rank_top_category_by_age_group(_user_joined(spark, tables_dir))


def category_counts_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per category in each age group."""
    return count_categories_by_age_group(_user_joined(spark, tables_dir))


def median_followers_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median follower count per age group, sorted by group label."""
    return median_followers_per_age_group(_user_joined(spark, tables_dir))


def exact_median_followers_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower median follower count per age group, sorted by group label."""
    return median_followers_per_age_group(_user_joined(spark, tables_dir), exact=True)


def users_joined_by_year(spark: SparkSession, tables_dir: str, years=JOINING_YEARS) -> DataFrame:
    """User rows that joined in each year of ``years``."""
    return count_users_joined_by_year(Landed(spark, tables_dir).clean_users(), years)


def median_followers_by_joining_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median follower count by joining year, all years."""
    return median_followers_per_joining_year(_user_joined(spark, tables_dir))


def exact_median_followers_by_joining_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower median follower count by joining year, all years."""
    return median_followers_per_joining_year(_user_joined(spark, tables_dir), exact=True)


def median_followers_joined_2015_2020(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median follower count by joining year 2015-2020 (column ``post_year``)."""
    return median_followers_per_joining_year(
        _user_joined(spark, tables_dir), years=JOINING_YEARS, year_col="post_year"
    )


def median_followers_by_year_and_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median follower count per age group and joining year 2015-2020."""
    return median_followers_per_year_and_age(_user_joined(spark, tables_dir))


def exact_median_followers_by_year_and_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower median follower count per age group and joining year 2015-2020."""
    return median_followers_per_year_and_age(_user_joined(spark, tables_dir), exact=True)
