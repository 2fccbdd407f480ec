"""Answers do not change when landed rows are repeated, reordered or repartitioned."""

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postlens.plans import questions
from postlens.sources.landed import Landed
from tests.conftest import tables_dir


def _answers(spark, d):
    return {
        "country": sorted(map(tuple, questions.top_category_by_country(spark, d).collect()), key=str),
        "age": sorted(map(tuple, questions.exact_median_followers_by_year_and_age(spark, d).collect()), key=str),
        "followers": sorted(map(tuple, questions.poster_followers_by_country(spark, d).collect()), key=str),
    }


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(repeat_mod=st.integers(min_value=2, max_value=7), parts=st.integers(min_value=1, max_value=9), seed=st.integers(0, 99))
def test_repeats_order_and_partitioning_do_not_matter(spark, repeat_mod, parts, seed):
    d = tables_dir("sf0.001")
    base = _answers(spark, d)
    landed = Landed(spark, d)
    out = tempfile.mkdtemp(prefix="postlens-prop-")
    for name, df, key in (("pin_posts", landed.posts, "index"), ("pin_geo", landed.geo, "ind"), ("pin_users", landed.users, "ind")):
        extra = df.where(F.pmod(F.col(key), F.lit(repeat_mod)) == 0)
        shuffled = df.unionByName(extra).orderBy(F.rand(seed)).repartition(parts)
        shuffled.write.parquet(os.path.join(out, f"{name}.parquet"))
    assert _answers(spark, out) == base
