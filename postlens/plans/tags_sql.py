"""DuckDB SQL stating what the tag reports return (a test oracle)."""

from postlens.operators.cleaning_sql import CLEAN_GEO_SQL, CLEAN_POSTS_SQL

_TAGGED = f"""
WITH posts AS ({CLEAN_POSTS_SQL}),
     geo AS ({CLEAN_GEO_SQL}),
     tagged AS (SELECT DISTINCT ind, tag FROM (SELECT ind, trim(unnest(string_split(tag_list, ',')), ' ') AS tag FROM posts) WHERE tag <> '')
"""

RELATED_TAGS_SQL = _TAGGED + """
, n AS (SELECT tag, COUNT(*) AS posts FROM tagged GROUP BY tag)
, shared AS (SELECT a.tag, b.tag AS related_tag, COUNT(*) AS shared_posts
             FROM tagged a JOIN tagged b ON a.ind = b.ind AND a.tag <> b.tag GROUP BY ALL)
, s AS (SELECT shared.*, shared_posts / (x.posts + y.posts - shared_posts) AS similarity
        FROM shared JOIN n x ON x.tag = shared.tag JOIN n y ON y.tag = related_tag)
SELECT tag, CAST(r AS INTEGER) AS tag_rank, related_tag, shared_posts, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY tag ORDER BY similarity DESC, related_tag) AS r FROM s) WHERE r <= 10
"""

TRENDING_TAGS_SQL = _TAGGED + """
, c AS (SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS post_month, tag, COUNT(*) AS post_count
        FROM tagged JOIN geo USING (ind) WHERE "timestamp" IS NOT NULL GROUP BY ALL)
, g AS (SELECT c.*, COALESCE(p.post_count, 0) AS previous_count
        FROM c LEFT JOIN c p ON p.tag = c.tag AND p.post_month = c.post_month - INTERVAL 1 MONTH)
SELECT post_month, CAST(r AS INTEGER) AS tag_rank, tag, post_count, previous_count FROM (
  SELECT *, row_number() OVER (PARTITION BY post_month ORDER BY post_count - previous_count DESC, tag) AS r
  FROM g WHERE post_count > previous_count) WHERE r <= 10
"""
