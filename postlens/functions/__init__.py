"""Column expressions shared by the batch and streaming jobs.

Every function returns a ``Column`` built from Spark built-ins, so the work
stays inside whole-stage code generation and runs the same on static and
streaming DataFrames.
"""

from postlens.functions.columns import (
    age_group,
    coordinates,
    full_name,
    null_sentinel,
    parse_decimal,
    parse_follower_count,
    parse_int,
    strip_save_location,
)
from postlens.functions.times import iso_timestamp_text, parse_iso_utc, utc_date, utc_year

__all__ = [
    "age_group",
    "coordinates",
    "full_name",
    "iso_timestamp_text",
    "null_sentinel",
    "parse_decimal",
    "parse_follower_count",
    "parse_int",
    "parse_iso_utc",
    "strip_save_location",
    "utc_date",
    "utc_year",
]
