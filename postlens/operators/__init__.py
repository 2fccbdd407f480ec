"""DataFrame -> DataFrame building blocks."""

from postlens.operators.cleaning import clean_geo, clean_posts, clean_users, null_post_sentinels
from postlens.operators.relational import (
    approx_median,
    dedup_by_key,
    exact_lower_median,
    null_safe_join,
    offset_slice,
    top_rows_per_group,
    top_rows_with_ties,
    with_key_rank,
)

__all__ = [
    "approx_median",
    "clean_geo",
    "clean_posts",
    "clean_users",
    "dedup_by_key",
    "exact_lower_median",
    "null_post_sentinels",
    "null_safe_join",
    "offset_slice",
    "top_rows_per_group",
    "top_rows_with_ties",
    "with_key_rank",
]
