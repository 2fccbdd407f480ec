"""DuckDB SQL stating what the audit reports and the wide view return (a test oracle)."""

from postlens.operators.cleaning_sql import (
    CLEAN_GEO_SQL,
    CLEAN_POSTS_SQL,
    CLEAN_USERS_SQL,
    age_group_sql,
    follower_count_sql,
)
from postlens.schemas import SENTINELS

FOLLOWER_COUNT_REJECT_VALUES_SQL = f"""
SELECT follower_count AS raw_value, COUNT(*) AS landed_rows FROM pin_posts
WHERE follower_count IS NOT NULL AND follower_count <> '{SENTINELS["follower_count"][0]}'
  AND {follower_count_sql('follower_count')} IS NULL
GROUP BY follower_count
"""

KEYS_MISSING_AN_ENTITY_SQL = """
WITH k AS (
  SELECT "index" AS ind, TRUE AS p, FALSE AS g, FALSE AS u FROM pin_posts
  UNION ALL SELECT ind, FALSE, TRUE, FALSE FROM pin_geo
  UNION ALL SELECT ind, FALSE, FALSE, TRUE FROM pin_users),
a AS (SELECT ind, bool_or(p) AS in_posts, bool_or(g) AS in_geo, bool_or(u) AS in_users FROM k GROUP BY ind)
SELECT CAST(ind AS BIGINT) AS ind, in_posts, in_geo, in_users FROM a WHERE NOT (in_posts AND in_geo AND in_users)
"""

REPEATED_DELIVERIES_SQL = """
WITH v AS (
  SELECT 'pin_posts' AS table_name, "index" AS ind, COUNT(*) AS c FROM pin_posts
  GROUP BY "index", unique_id, title, description, follower_count, poster_name, tag_list,
           is_image_or_video, image_src, save_location, category, downloaded, topic_partition
  UNION ALL SELECT 'pin_geo', ind, COUNT(*) FROM pin_geo
  GROUP BY ind, country, latitude, longitude, "timestamp", topic_partition
  UNION ALL SELECT 'pin_users', ind, COUNT(*) FROM pin_users
  GROUP BY ind, first_name, last_name, age, date_joined, topic_partition)
SELECT table_name, CAST(ind AS BIGINT) AS ind, CAST(SUM(c) AS BIGINT) AS copies, COUNT(*) AS versions
FROM v GROUP BY table_name, ind HAVING SUM(c) > 1
"""

WIDE_POST_PROFILE_SQL = f"""
WITH posts AS ({CLEAN_POSTS_SQL}), geo AS ({CLEAN_GEO_SQL}), users AS ({CLEAN_USERS_SQL})
SELECT p.ind, p.poster_name, p.follower_count, p.category, g.country,
       g.coordinates[1] AS latitude, g.coordinates[2] AS longitude, g."timestamp" AS post_time,
       u.user_name, u.age, {age_group_sql('u.age')} AS age_group, u.date_joined
FROM posts p LEFT JOIN geo g ON p.ind = g.ind LEFT JOIN users u ON p.ind = u.ind
"""


def _profile_sql(table: str, key: str, text_columns, sentinels) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{key}' AS column_name, COUNT(*) AS row_count, "
        f"COUNT(*) - COUNT(\"{key}\") AS null_count, CAST(0 AS BIGINT) AS empty_count, "
        f"CAST(0 AS BIGINT) AS sentinel_count FROM {table}"
    ]
    for c in text_columns:
        marks = sentinels.get(c, ())
        sentinel = (
            "COUNT(*) FILTER (WHERE \"{c}\" IN ({v}))".format(c=c, v=", ".join(f"'{m}'" for m in marks))
            if marks
            else "CAST(0 AS BIGINT)"
        )
        parts.append(
            f"SELECT '{table}', '{c}', COUNT(*), COUNT(*) - COUNT(\"{c}\"), "
            f"COUNT(*) FILTER (WHERE \"{c}\" = ''), {sentinel} FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


_SENTINELS = SENTINELS

LANDED_COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    [
        _profile_sql(
            "pin_posts",
            "index",
            ["unique_id", "title", "description", "follower_count", "poster_name", "tag_list",
             "is_image_or_video", "image_src", "save_location", "category", "downloaded"],
            _SENTINELS,
        ),
        _profile_sql("pin_geo", "ind", ["country", "latitude", "longitude", "timestamp"], _SENTINELS),
        _profile_sql("pin_users", "ind", ["first_name", "last_name", "age", "date_joined"], _SENTINELS),
    ]
)
