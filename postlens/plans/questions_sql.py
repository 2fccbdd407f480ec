"""DuckDB SQL stating what the analytical questions return (a test oracle).

Each constant is a complete query over the landed tables registered as views
(``pin_posts``, ``pin_geo``, ``pin_users``).  Only questions with one exact
answer have SQL here; the approximate medians are checked against their rank
tolerance in the tests instead.
"""

from postlens.operators.cleaning_sql import CLEAN_GEO_SQL, CLEAN_POSTS_SQL, CLEAN_USERS_SQL, age_group_sql

_GEO_JOINED = f"""
WITH posts AS ({CLEAN_POSTS_SQL}),
     geo AS ({CLEAN_GEO_SQL}),
     j AS (SELECT p.*, g.country, g."timestamp", CAST(year(g."timestamp") AS INTEGER) AS post_year
           FROM posts p JOIN geo g ON p.ind = g.ind)
"""

_USER_JOINED = f"""
WITH posts AS ({CLEAN_POSTS_SQL}),
     users AS ({CLEAN_USERS_SQL}),
     j AS (SELECT p.*, u.user_name, u.age, u.date_joined,
                  {age_group_sql('u.age')} AS age_group,
                  CAST(year(u.date_joined) AS INTEGER) AS joining_year
           FROM posts p JOIN users u ON p.ind = u.ind)
"""

TOP_CATEGORY_BY_COUNTRY_SQL = _GEO_JOINED + """
, c AS (SELECT country, category, COUNT(*) AS category_count FROM j GROUP BY country, category)
SELECT country, category, category_count FROM (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY category_count DESC) AS r FROM c) WHERE r = 1
"""

TOP_CATEGORIES_BY_COUNTRY_K_SQL = _GEO_JOINED + """
, c AS (SELECT country, category, COUNT(*) AS category_count FROM j GROUP BY country, category)
SELECT country, category, category_count, CAST(r AS INTEGER) AS category_rank FROM (
  SELECT *, rank() OVER (PARTITION BY country ORDER BY category_count DESC) AS r FROM c) WHERE r <= 3
"""

TOP_CATEGORY_BY_YEAR_SQL = _GEO_JOINED + """
, c AS (SELECT post_year, category, COUNT(*) AS category_count FROM j
        WHERE post_year BETWEEN 2018 AND 2022 GROUP BY post_year, category)
SELECT post_year, category, category_count FROM (
  SELECT *, row_number() OVER (PARTITION BY post_year
                               ORDER BY category_count DESC, category ASC NULLS LAST) AS r FROM c) WHERE r = 1
"""

CATEGORY_COUNTS_BY_YEAR_SQL = _GEO_JOINED + """
SELECT post_year, category, COUNT(*) AS category_count FROM j
WHERE post_year BETWEEN 2018 AND 2022 GROUP BY post_year, category
"""

POSTS_BY_COUNTRY_AND_YEAR_SQL = _GEO_JOINED + """
SELECT country, post_year, COUNT(*) AS post_count FROM j GROUP BY country, post_year
"""

TOP_CATEGORY_BY_COUNTRY_AND_YEAR_SQL = _GEO_JOINED + """
, c AS (SELECT country, post_year, category, COUNT(*) AS category_count FROM j GROUP BY country, post_year, category)
SELECT country, post_year, category, category_count FROM (
  SELECT *, rank() OVER (PARTITION BY country, post_year ORDER BY category_count DESC) AS r FROM c) WHERE r = 1
"""

POSTER_FOLLOWERS_BY_COUNTRY_SQL = _GEO_JOINED + """
SELECT country, poster_name, MAX(follower_count) AS follower_count FROM j GROUP BY country, poster_name
"""

TOP_POSTER_BY_COUNTRY_SQL = _GEO_JOINED + """
, c AS (SELECT country, poster_name, MAX(follower_count) AS follower_count FROM j GROUP BY country, poster_name)
SELECT country, poster_name, follower_count FROM (
  SELECT *, MAX(follower_count) OVER (PARTITION BY country) AS top FROM c) WHERE follower_count = top
"""

TOP_COUNTRY_BY_FOLLOWERS_SQL = _GEO_JOINED + """
SELECT country, MAX(follower_count) AS follower_count FROM j GROUP BY country
ORDER BY follower_count DESC NULLS LAST, country ASC NULLS LAST LIMIT 1
"""

TOP_CATEGORY_BY_AGE_GROUP_SQL = _USER_JOINED + """
, c AS (SELECT age_group, category, COUNT(category) AS category_count FROM j GROUP BY age_group, category)
SELECT age_group, category, category_count FROM (
  SELECT *, row_number() OVER (PARTITION BY age_group
                               ORDER BY category_count DESC, category ASC NULLS LAST) AS r FROM c) WHERE r = 1
"""

CATEGORY_COUNTS_BY_AGE_GROUP_SQL = _USER_JOINED + """
SELECT age_group, category, COUNT(category) AS category_count FROM j GROUP BY age_group, category
"""

EXACT_MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL = _USER_JOINED + """
SELECT age_group, CAST(quantile_disc(follower_count, 0.5) AS INTEGER) AS median_follower_count
FROM j GROUP BY age_group ORDER BY age_group
"""

EXACT_MEDIAN_FOLLOWERS_BY_JOINING_YEAR_SQL = _USER_JOINED + """
SELECT joining_year, CAST(quantile_disc(follower_count, 0.5) AS INTEGER) AS median_follower_count
FROM j GROUP BY joining_year
"""

EXACT_MEDIAN_FOLLOWERS_BY_YEAR_AND_AGE_SQL = _USER_JOINED + """
SELECT age_group, joining_year, CAST(quantile_disc(follower_count, 0.5) AS INTEGER) AS median_follower_count
FROM j WHERE joining_year BETWEEN 2015 AND 2020 GROUP BY age_group, joining_year
ORDER BY joining_year, age_group
"""

USERS_JOINED_BY_YEAR_SQL = f"""
WITH users AS ({CLEAN_USERS_SQL})
SELECT CAST(year(date_joined) AS INTEGER) AS post_year, COUNT(ind) AS number_users_joined
FROM users WHERE year(date_joined) BETWEEN 2015 AND 2020 GROUP BY 1
"""
