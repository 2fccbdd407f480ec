"""DuckDB SQL stating what the retention report returns (a test oracle)."""

from postlens.operators.cleaning_sql import CLEAN_GEO_SQL, CLEAN_POSTS_SQL, CLEAN_USERS_SQL

COHORT_RETENTION_SQL = f"""
WITH posts AS ({CLEAN_POSTS_SQL}), geo AS ({CLEAN_GEO_SQL}), users AS ({CLEAN_USERS_SQL}),
     j AS (SELECT (poster_name, date_joined) AS account, year(date_joined) AS joining_year, year("timestamp") AS post_year
           FROM posts JOIN geo USING (ind) JOIN users USING (ind)
           WHERE poster_name IS NOT NULL AND date_joined IS NOT NULL AND year("timestamp") >= year(date_joined)),
     size AS (SELECT joining_year, COUNT(DISTINCT account) AS cohort_size FROM j GROUP BY 1),
     active AS (SELECT joining_year, post_year, COUNT(DISTINCT account) AS active_accounts FROM j GROUP BY 1, 2)
SELECT CAST(joining_year AS INTEGER), CAST(post_year AS INTEGER), cohort_size, active_accounts, active_accounts / cohort_size
FROM active JOIN size USING (joining_year)
"""
