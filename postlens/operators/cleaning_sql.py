"""The cleaning rules restated in DuckDB SQL, as an independent check of the Spark code.

Each constant is one SELECT over the landed tables registered as views
(``pin_posts``, ``pin_geo``, ``pin_users``).  The tests run these in DuckDB
and compare with the Spark jobs row for row.
"""

from postlens.schemas import AGE_BANDS, SENTINELS, UNKNOWN_AGE_GROUP

# Pattern fragments shared with the Spark expressions' rules.
_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"


def sentinel_sql(column: str, sentinels) -> str:
    values = ", ".join("'" + s.replace("'", "''") + "'" for s in sentinels)
    return f"CASE WHEN {column} IN ({values}) THEN NULL ELSE {column} END"


def follower_count_sql(column: str) -> str:
    t = f"trim({column})"
    whole = f"regexp_extract({t}, '^0*([0-9]+)', 1)"
    frac = rf"regexp_extract({t}, '\.([0-9]+)', 1)"
    num = f"(CASE WHEN length({whole}) <= 12 THEN TRY_CAST({whole} AS BIGINT) END)"
    value = (
        f"(CASE right({t}, 1) "
        f"WHEN 'k' THEN {num} * 1000 + TRY_CAST(rpad(substr({frac}, 1, 3), 3, '0') AS BIGINT) "
        f"WHEN 'M' THEN {num} * 1000000 + TRY_CAST(rpad(substr({frac}, 1, 6), 6, '0') AS BIGINT) "
        f"ELSE {num} END)"
    )
    return (
        rf"(CASE WHEN regexp_full_match({t}, '[0-9]+(\.[0-9]+)?[kM]?') AND {value} <= 2147483647 "
        f"THEN CAST({value} AS INTEGER) END)"
    )


def int_sql(column: str) -> str:
    return f"(CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({column}) AS INTEGER) END)"


def decimal_sql(column: str) -> str:
    return (
        rf"(CASE WHEN regexp_full_match({column}, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') "
        f"THEN TRY_CAST(trim({column}) AS DOUBLE) END)"
    )


def iso_utc_sql(column: str) -> str:
    return f"(CASE WHEN regexp_full_match({column}, '{_ISO}') THEN TRY_CAST(replace({column}, 'T', ' ') AS TIMESTAMP) END)"


def age_group_sql(column: str) -> str:
    branches = " ".join(
        f"WHEN {column} >= {low} THEN '{label}'" if high is None else f"WHEN {column} BETWEEN {low} AND {high} THEN '{label}'"
        for label, low, high in AGE_BANDS
    )
    return f"(CASE {branches} ELSE '{UNKNOWN_AGE_GROUP}' END)"


CLEAN_POSTS_SQL = f"""
SELECT CAST("index" AS BIGINT) AS ind,
       unique_id,
       {sentinel_sql('title', SENTINELS['title'])} AS title,
       {sentinel_sql('description', SENTINELS['description'])} AS description,
       {follower_count_sql(sentinel_sql('follower_count', SENTINELS['follower_count']))} AS follower_count,
       {sentinel_sql('poster_name', SENTINELS['poster_name'])} AS poster_name,
       {sentinel_sql('tag_list', SENTINELS['tag_list'])} AS tag_list,
       is_image_or_video,
       {sentinel_sql('image_src', SENTINELS['image_src'])} AS image_src,
       replace(save_location, 'Local save in ', '') AS save_location,
       category,
       {int_sql('downloaded')} AS downloaded
FROM (SELECT DISTINCT ON ("index") * FROM pin_posts)
"""

CLEAN_GEO_SQL = f"""
SELECT CAST(ind AS BIGINT) AS ind,
       country,
       [{decimal_sql('latitude')}, {decimal_sql('longitude')}]::DOUBLE[] AS coordinates,
       {iso_utc_sql('"timestamp"')} AS "timestamp"
FROM (SELECT DISTINCT ON (ind) * FROM pin_geo)
"""

CLEAN_USERS_SQL = f"""
SELECT CAST(ind AS BIGINT) AS ind,
       first_name || ' ' || last_name AS user_name,
       {int_sql('age')} AS age,
       {iso_utc_sql('date_joined')} AS date_joined
FROM (SELECT DISTINCT ON (ind) * FROM pin_users)
"""
