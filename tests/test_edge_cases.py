"""Hand-written edge cases with answers worked out by hand."""

import pytest

from postlens.plans import questions
from tests.builders import write_edge_tables


@pytest.fixture(scope="module")
def edge(spark):
    return write_edge_tables(spark)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, v) for v in r))


def test_top_category_by_country_keeps_ties_and_null(spark, edge):
    got = rows(questions.top_category_by_country(spark, edge))
    assert got == [("Chad", None, 2), ("Peru", "art", 2), ("Peru", "diy", 2)]


def test_top_category_by_year_inclusive_and_tie_break(spark, edge):
    got = rows(questions.top_category_by_year(spark, edge))
    assert got == [(2018, "art", 2), (2022, "travel", 1)]


def test_poster_followers_every_pair(spark, edge):
    got = rows(questions.poster_followers_by_country(spark, edge))
    assert got == [
        ("Chad", "dee", 1500), ("Chad", "eve", 9), ("Peru", "ann", 10000),
        ("Peru", "bob", 2000000), ("Peru", "cy", 500), ("Peru", None, None),
    ]


def test_top_poster_and_top_country(spark, edge):
    assert rows(questions.top_poster_by_country(spark, edge)) == [("Chad", "dee", 1500), ("Peru", "bob", 2000000)]
    assert rows(questions.top_country_by_followers(spark, edge)) == [("Peru", 2000000)]


def test_top_category_by_age_group_null_counts_zero(spark, edge):
    got = rows(questions.top_category_by_age_group(spark, edge))
    assert got == [("18-24", "art", 2), ("25-35", "diy", 1), ("36-50", "diy", 1), ("50+", "travel", 1), ("Unknown", None, 0)]


@pytest.mark.parametrize("job", [questions.median_followers_by_age_group, questions.exact_median_followers_by_age_group])
def test_median_by_age_group_lower_median_and_null_group(spark, edge, job):
    got = [tuple(r) for r in job(spark, edge).collect()]
    assert got == [("18-24", 10000), ("25-35", 500), ("36-50", None), ("50+", 1500), ("Unknown", 7)]


def test_users_joined_by_year_counts_users_without_posts(spark, edge):
    assert rows(questions.users_joined_by_year(spark, edge)) == [(2015, 2), (2016, 3), (2020, 1)]


@pytest.mark.parametrize(
    "job", [questions.median_followers_by_joining_year, questions.exact_median_followers_by_joining_year]
)
def test_median_by_joining_year_has_no_year_filter(spark, edge, job):
    got = rows(job(spark, edge))
    assert got == [(2014, 7), (2015, 10000), (2016, 9), (2020, None), (2021, 1500)]


@pytest.mark.parametrize(
    "job", [questions.median_followers_by_year_and_age, questions.exact_median_followers_by_year_and_age]
)
def test_median_by_year_and_age_filtered_and_sorted(spark, edge, job):
    got = [tuple(r) for r in job(spark, edge).collect()]
    assert got == [("18-24", 2015, 10000), ("25-35", 2016, 500), ("Unknown", 2016, 9), ("36-50", 2020, None)]


def test_category_counts_by_age_group_null_category_zero(spark, edge):
    got = dict(((a, c), n) for a, c, n in questions.category_counts_by_age_group(spark, edge).collect())
    assert got[("Unknown", None)] == 0
    assert got[("18-24", "art")] == 2


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_years_are_utc_whatever_the_session_zone(spark, edge, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert rows(questions.top_category_by_year(spark, edge)) == [(2018, "art", 2), (2022, "travel", 1)]
        assert rows(questions.users_joined_by_year(spark, edge)) == [(2015, 2), (2016, 3), (2020, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
