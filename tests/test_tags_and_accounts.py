"""Tags, retention and reconciliation on made-up rows with answers worked out by hand."""

import datetime as dt

from postlens.plans.reconciliation import differing_columns
from postlens.plans.retention import cohort_retention
from postlens.plans.tags import rank_related_tags, rank_trending_tags


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_related_tags(spark):
    lists = ["a,b", " a , b,a,", "a,c", "c", None, "", "B,a"]
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(lists)], "ind long, tag_list string")
    got = rows(rank_related_tags(posts, 2))
    # a is on 4 posts, b on 2, c on 2, B on 1.
    want = [("a", 1, "b", 2, 0.5), ("a", 2, "B", 1, 0.25), ("b", 1, "a", 2, 0.5), ("B", 1, "a", 1, 0.25), ("c", 1, "a", 1, 0.2)]
    assert got == sorted(want, key=str)


def test_a_tag_that_skips_a_month_starts_from_none(spark):
    days = ["2020-12-31", "2021-01-01", "2021-01-31", "2021-03-05", "2021-03-06", "2021-04-01"]
    posts = spark.createDataFrame([(i, "x,y" if i == 5 else "x") for i in range(8)], "ind long, tag_list string")
    geo = spark.createDataFrame([(i, dt.datetime.fromisoformat(d)) for i, d in enumerate(days)] + [(6, None)], "ind long, timestamp timestamp")
    month = lambda y, m: dt.date(y, m, 1)
    want = [(month(2020, 12), 1, "x", 1, 0), (month(2021, 1), 1, "x", 2, 1), (month(2021, 3), 1, "x", 2, 0), (month(2021, 4), 1, "y", 1, 0)]
    assert rows(rank_trending_tags(posts, geo)) == want


def test_retention_counts_accounts_once_a_year(spark):
    # (name, joined, posted): one account posts often, one name has two accounts, one post is older than its account.
    made = [("ann", 2015, 2015), ("ann", 2015, 2017), ("ann", 2015, 2017), ("bob", 2015, 2016), ("ann", 2016, 2016), ("cy", 2016, 2015), (None, 2015, 2015), ("dee", None, 2015)]
    made += made[:2]
    at = lambda year: year and dt.datetime(year, 6, 1)
    posts = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(made)], "ind long, poster_name string")
    geo = spark.createDataFrame([(i, at(y)) for i, (_, _, y) in enumerate(made)], "ind long, timestamp timestamp")
    users = spark.createDataFrame([(i, at(j)) for i, (_, j, _) in enumerate(made)], "ind long, date_joined timestamp")
    assert rows(cohort_retention(posts, geo, users)) == [(2015, 2015, 2, 1, 0.5), (2015, 2016, 2, 1, 0.5), (2015, 2017, 2, 1, 0.5), (2016, 2016, 1, 1, 1.0)]


def test_reconciliation_names_the_differing_columns(spark):
    kind = "ind long, name string, coordinates array<double>, age int"
    held = spark.createDataFrame([(1, "a", [1.0, None], 5), (2, None, None, None), (3, "A", [0.0, 1.0], 7)], kind)
    seen = [(1, "a", [1.0, None], 5), (2, None, None, None), (2, None, None, None), (3, "a", [0.0, 1.0], 7), (3, "A", [0.0, 2.0], 7), (4, None, None, None)]
    got = rows(differing_columns(spark.createDataFrame(seen, kind), held, "ind"))
    assert got == [(3, "different", ["coordinates", "name"]), (4, "missing", None)]
