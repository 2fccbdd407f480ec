"""Medians, key ranks and sampling against brute-force Python versions."""

import hashlib
import math
import random


from postlens.operators.relational import approx_median, exact_lower_median, offset_slice, with_key_rank
from postlens.operators.sampling import sample_keys
from postlens.plans import io_jobs, questions
from postlens.sources.landed import Landed
from tests.conftest import tables_dir


def lower_median(values):
    vals = sorted(v for v in values if v is not None)
    return vals[math.ceil(len(vals) / 2) - 1] if vals else None


def grouped_rows():
    rnd = random.Random(7)
    rows = []
    for g in ["a", "b", None, "c", "all-null"]:
        for _ in range(rnd.randint(1, 400)):
            if g == "all-null":
                rows.append((g, None))
                continue
            kind = rnd.random()
            if kind < 0.1:
                v = None
            elif kind < 0.4:
                v = rnd.randint(-300000, 300000)
            elif kind < 0.5:
                v = rnd.choice([2147483647, -2147483648, 0, 65535, 65536, -65536])
            else:
                v = rnd.randint(0, 50)
            rows.append((g, v))
    return rows


def test_exact_lower_median_matches_brute_force(spark):
    rows = grouped_rows()
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r.m for r in exact_lower_median(df, ["g"], "v", "m").collect()}
    want = {}
    for g in {g for g, _ in rows}:
        want[g] = lower_median([v for gg, v in rows if gg == g])
    assert got == want


def test_exact_lower_median_without_groups(spark):
    df = spark.createDataFrame([(v,) for v in [4, 1, 3, 2, None]], "v int")
    assert [tuple(r) for r in exact_lower_median(df, [], "v", "m").collect()] == [(2,)]


def test_approx_median_within_rank_tolerance(spark):
    rows = grouped_rows()
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r.m for r in approx_median(df, ["g"], "v", "m").collect()}
    for g, m in got.items():
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        if not vals:
            assert m is None
            continue
        n = len(vals)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == m]
        assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(n / 10000)


def test_approx_medians_on_landed_tables_within_tolerance(spark):
    d = tables_dir("sf0.01")
    landed = Landed(spark, d)
    joined = questions.posts_with_users(landed.clean_posts(), landed.clean_users())
    values = {}
    for r in joined.select("age_group", "follower_count").collect():
        values.setdefault(r.age_group, []).append(r.follower_count)
    for r in questions.median_followers_by_age_group(spark, d).collect():
        vals = sorted(v for v in values[r.age_group] if v is not None)
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.median_follower_count]
        assert ranks and min(abs(k - math.ceil(n / 2)) for k in ranks) <= math.ceil(n / 10000)


def test_key_rank_is_position_in_key_order(spark):
    keys = random.Random(3).sample(range(-10**12, 10**12), 3000)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.key_rank for r in with_key_rank(df, "k", num_partitions=7).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_offset_slice_edges(spark):
    df = spark.range(0, 50, 2).withColumnRenamed("id", "k")
    assert [r.k for r in offset_slice(df, "k", 0, 1).collect()] == [0]
    assert sorted(r.k for r in offset_slice(df, "k", 23, 5).collect()) == [46, 48]
    assert offset_slice(df, "k", 25, 3).count() == 0


def test_post_offset_slice_matches_sorted_keys(spark):
    d = tables_dir("sf0.01")
    keys = sorted({r[0] for r in Landed(spark, d).posts.select("index").collect()})
    got = sorted(r.ind for r in io_jobs.post_offset_slice(spark, d, 100, 4).collect())
    assert got == keys[100:104]


def test_sample_keys_follow_the_md5_rule(spark):
    d = tables_dir("sf0.01")
    posts = Landed(spark, d).posts
    keys = sorted({r[0] for r in posts.select("index").collect()})
    want = []
    for i in range(25):
        h = int(hashlib.md5(f"100:{i}".encode()).hexdigest()[:8], 16)
        want.append((i, keys[h % len(keys)]))
    got = sorted(tuple(r) for r in sample_keys(posts, 100, 25).collect())
    assert got == want


def test_aligned_sample_takes_the_same_post_everywhere(spark):
    d = tables_dir("sf0.01")
    sample = io_jobs.aligned_post_sample(spark, d, 100, 10).collect()
    assert [r.draw_number for r in sorted(sample)] == list(range(10))
    landed = Landed(spark, d)
    names = {r.ind: r.poster_name for r in landed.clean_posts().collect()}
    countries = {r.ind: r.country for r in landed.clean_geo().collect()}
    for r in sample:
        assert r.poster_name == names.get(r.ind)
        assert r.country == countries.get(r.ind)


def test_no_python_udf_or_cartesian_product_in_question_plans(spark):
    d = tables_dir("sf0.001")
    for job in (questions.top_category_by_country, questions.exact_median_followers_by_year_and_age):
        plan = job(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark):
    d = tables_dir("sf0.001")
    plan = questions.top_category_by_country(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "description" not in plan and "image_src" not in plan


def test_partition_filter_is_pushed_to_the_scan(spark):
    d = tables_dir("sf0.001")
    plan = io_jobs.topic_partition_read(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic_partition), EqualTo(topic_partition,0)]" in plan or "In(topic_partition" in plan


def test_sorted_outputs_are_sorted(spark):
    d = tables_dir("sf0.01")
    got = [r.age_group for r in questions.median_followers_by_age_group(spark, d).collect()]
    assert got == sorted(got)
    rows = [(r.joining_year, r.age_group) for r in questions.median_followers_by_year_and_age(spark, d).collect()]
    assert rows == sorted(rows)
