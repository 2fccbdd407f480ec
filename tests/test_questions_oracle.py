"""Every job with exact semantics against DuckDB SQL stating the same result."""

import pytest

from postlens.plans import cleaning, cleaning_sql, questions, questions_sql, reports, reports_sql, retention, retention_sql, tags, tags_sql
from tests.conftest import tables_dir
from tests.oracle import assert_same_rows, duck

PAIRS = [
    (cleaning.clean_posts, cleaning_sql.CLEANED_POSTS_SQL),
    (cleaning.clean_geo, cleaning_sql.CLEANED_GEO_SQL),
    (cleaning.clean_users, cleaning_sql.CLEANED_USERS_SQL),
    (cleaning.null_sentinels, cleaning_sql.POST_ROWS_WITHOUT_SENTINELS_SQL),
    (cleaning.parse_follower_count, cleaning_sql.FOLLOWER_COUNT_READINGS_SQL),
    (cleaning.strip_save_location, cleaning_sql.SAVE_LOCATION_PATHS_SQL),
    (cleaning.full_user_name, cleaning_sql.USER_FULL_NAMES_SQL),
    (cleaning.parse_post_timestamp, cleaning_sql.POST_TIME_READINGS_SQL),
    (cleaning.age_group_label, cleaning_sql.AGE_BAND_LABELS_SQL),
    (cleaning.geo_coordinates, cleaning_sql.GEO_COORDINATE_PAIRS_SQL),
    (questions.top_category_by_country, questions_sql.TOP_CATEGORY_BY_COUNTRY_SQL),
    (questions.top_categories_by_country_k, questions_sql.TOP_CATEGORIES_BY_COUNTRY_K_SQL),
    (questions.top_category_by_year, questions_sql.TOP_CATEGORY_BY_YEAR_SQL),
    (questions.category_counts_by_year, questions_sql.CATEGORY_COUNTS_BY_YEAR_SQL),
    (questions.posts_by_country_and_year, questions_sql.POSTS_BY_COUNTRY_AND_YEAR_SQL),
    (questions.top_category_by_country_and_year, questions_sql.TOP_CATEGORY_BY_COUNTRY_AND_YEAR_SQL),
    (questions.poster_followers_by_country, questions_sql.POSTER_FOLLOWERS_BY_COUNTRY_SQL),
    (questions.top_poster_by_country, questions_sql.TOP_POSTER_BY_COUNTRY_SQL),
    (questions.top_country_by_followers, questions_sql.TOP_COUNTRY_BY_FOLLOWERS_SQL),
    (questions.top_category_by_age_group, questions_sql.TOP_CATEGORY_BY_AGE_GROUP_SQL),
    (questions.category_counts_by_age_group, questions_sql.CATEGORY_COUNTS_BY_AGE_GROUP_SQL),
    (questions.exact_median_followers_by_age_group, questions_sql.EXACT_MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL),
    (questions.exact_median_followers_by_joining_year, questions_sql.EXACT_MEDIAN_FOLLOWERS_BY_JOINING_YEAR_SQL),
    (questions.exact_median_followers_by_year_and_age, questions_sql.EXACT_MEDIAN_FOLLOWERS_BY_YEAR_AND_AGE_SQL),
    (questions.users_joined_by_year, questions_sql.USERS_JOINED_BY_YEAR_SQL),
    (reports.follower_count_rejects, reports_sql.FOLLOWER_COUNT_REJECT_VALUES_SQL),
    (reports.orphan_keys_report, reports_sql.KEYS_MISSING_AN_ENTITY_SQL),
    (reports.duplicate_key_report, reports_sql.REPEATED_DELIVERIES_SQL),
    (reports.post_profile_wide, reports_sql.WIDE_POST_PROFILE_SQL),
    (reports.raw_quality_profile, reports_sql.LANDED_COLUMN_PROFILE_SQL),
    (retention.joining_cohort_retention, retention_sql.COHORT_RETENTION_SQL),
    (tags.related_tags, tags_sql.RELATED_TAGS_SQL),
    (tags.trending_tags, tags_sql.TRENDING_TAGS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_matches_sql(spark, scale, job, sql):
    d = tables_dir(scale)
    assert_same_rows(job(spark, d), duck(d), sql)
