"""DuckDB SQL stating what the per-field cleaning views return (a test oracle)."""

from postlens.operators.cleaning_sql import (
    CLEAN_GEO_SQL,
    CLEAN_POSTS_SQL,
    CLEAN_USERS_SQL,
    age_group_sql,
    decimal_sql,
    follower_count_sql,
    int_sql,
    iso_utc_sql,
    sentinel_sql,
)
from postlens.schemas import SENTINELS

CLEANED_POSTS_SQL = CLEAN_POSTS_SQL
CLEANED_GEO_SQL = CLEAN_GEO_SQL
CLEANED_USERS_SQL = CLEAN_USERS_SQL

POST_ROWS_WITHOUT_SENTINELS_SQL = f"""
SELECT CAST("index" AS BIGINT) AS "index",
       {sentinel_sql('title', SENTINELS['title'])} AS title,
       {sentinel_sql('description', SENTINELS['description'])} AS description,
       {sentinel_sql('follower_count', SENTINELS['follower_count'])} AS follower_count,
       {sentinel_sql('poster_name', SENTINELS['poster_name'])} AS poster_name,
       {sentinel_sql('tag_list', SENTINELS['tag_list'])} AS tag_list,
       {sentinel_sql('image_src', SENTINELS['image_src'])} AS image_src
FROM pin_posts
"""

FOLLOWER_COUNT_READINGS_SQL = f"""
SELECT raw_value, {follower_count_sql('raw_value')} AS follower_count
FROM (SELECT DISTINCT follower_count AS raw_value FROM pin_posts WHERE follower_count IS NOT NULL)
"""

SAVE_LOCATION_PATHS_SQL = """
SELECT raw_value, replace(raw_value, 'Local save in ', '') AS save_location
FROM (SELECT DISTINCT save_location AS raw_value FROM pin_posts WHERE save_location IS NOT NULL)
"""

USER_FULL_NAMES_SQL = """
SELECT CAST(ind AS BIGINT) AS ind, first_name || ' ' || last_name AS user_name
FROM (SELECT DISTINCT ON (ind) * FROM pin_users)
"""

POST_TIME_READINGS_SQL = f"""
SELECT raw_value, {iso_utc_sql('raw_value')} AS parsed
FROM (SELECT DISTINCT "timestamp" AS raw_value FROM pin_geo WHERE "timestamp" IS NOT NULL)
"""

AGE_BAND_LABELS_SQL = f"""
SELECT raw_value, age, {age_group_sql('age')} AS age_group
FROM (SELECT raw_value, {int_sql('raw_value')} AS age FROM (SELECT DISTINCT age AS raw_value FROM pin_users))
"""

GEO_COORDINATE_PAIRS_SQL = f"""
SELECT CAST(ind AS BIGINT) AS ind, [{decimal_sql('latitude')}, {decimal_sql('longitude')}]::DOUBLE[] AS coordinates
FROM (SELECT DISTINCT ON (ind) * FROM pin_geo)
"""

__all__ = [
    "AGE_BAND_LABELS_SQL",
    "CLEANED_GEO_SQL",
    "CLEANED_POSTS_SQL",
    "CLEANED_USERS_SQL",
    "FOLLOWER_COUNT_READINGS_SQL",
    "GEO_COORDINATE_PAIRS_SQL",
    "POST_ROWS_WITHOUT_SENTINELS_SQL",
    "POST_TIME_READINGS_SQL",
    "SAVE_LOCATION_PATHS_SQL",
    "USER_FULL_NAMES_SQL",
]
