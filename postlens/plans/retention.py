"""How many accounts of a joining year still post in later years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.functions import utc_year
from postlens.sources.landed import Landed


def cohort_retention(posts: DataFrame, geo: DataFrame, users: DataFrame) -> DataFrame:
    """Accounts of each joining year, and how many of them posted in that year and each later one.

    An account is a poster name with a joining time.  Its posts become a set
    of years first, combined in every task, so the busiest account is as small
    as any other; the cohort's size and its active accounts then come from the
    same pass over the accounts.
    """
    joined = posts.select("ind", "poster_name").join(geo.select("ind", "timestamp"), "ind").join(users.select("ind", "date_joined"), "ind")
    years = joined.withColumn("joining_year", utc_year("date_joined")).withColumn("post_year", utc_year("timestamp"))
    years = years.where("poster_name is not null and post_year >= joining_year")
    accounts = years.groupBy("poster_name", "date_joined", "joining_year").agg(F.collect_set("post_year").alias("years"))
    # The NULL year stands for the account as such.
    each = accounts.select("joining_year", F.explode(F.array_append("years", F.lit(None).cast("int"))).alias("post_year"))
    counts = each.groupBy("joining_year", "post_year").agg(F.count("*").alias("active_accounts"))
    size = F.max(F.when(F.col("post_year").isNull(), F.col("active_accounts"))).over(Window.partitionBy("joining_year"))
    counts = counts.withColumn("cohort_size", size).where("post_year is not null")
    retention = (F.col("active_accounts") / F.col("cohort_size")).alias("retention")
    return counts.select("joining_year", "post_year", "cohort_size", "active_accounts", retention)


def joining_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retention of the accounts of every joining year."""
    landed = Landed(spark, tables_dir)
    return cohort_retention(landed.clean_posts(), landed.clean_geo(), landed.clean_users())
