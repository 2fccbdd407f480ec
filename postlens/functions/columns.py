"""Scalar cleaning expressions for post, geolocation and user fields."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.schemas import AGE_BANDS, SAVE_LOCATION_PREFIX, UNKNOWN_AGE_GROUP

ColumnOrName = Column | str

INT_MAX = 2_147_483_647

# Follower counts: digits, an optional decimal fraction and an optional
# thousands (k) or millions (M) suffix, after trimming surrounding spaces.
_FOLLOWER_PATTERN = r"^[0-9]+(\.[0-9]+)?[kM]?\z"
# Integer part without leading zeros (one zero is kept for "0").
_INTEGER_PART = r"^0*([0-9]+)"
_FRACTION_PART = r"\.([0-9]+)"
# An integer in text, optionally signed and padded with spaces.
_INT_PATTERN = r"^ *[+-]?[0-9]+ *\z"
# A decimal number in text, optionally signed, with an exponent and padded with spaces.
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_sentinel(c: ColumnOrName, sentinels: Iterable[str]) -> Column:
    """NULL where the whole value equals one of ``sentinels`` (case-sensitive)."""
    c = _col(c)
    values = list(sentinels)
    if not values:
        return c
    return F.when(~c.isin(values) | c.isNull(), c)


def parse_follower_count(c: ColumnOrName) -> Column:
    """Follower-count text to int: ``735`` 735, ``12k`` 12000, ``1.5k`` 1500, ``3M`` 3000000.

    The text is trimmed of surrounding spaces.  The fraction is truncated to
    the unit, using exact digit arithmetic rather than floating point.
    Anything else (other suffixes, lower/upper case mix-ups such as ``12K``,
    empty text, sentinels) or a result above 2,147,483,647 gives NULL.
    """
    t = F.trim(_col(c))
    whole = F.regexp_extract(t, _INTEGER_PART, 1)
    fraction = F.regexp_extract(t, _FRACTION_PART, 1)
    suffix = F.substring(t, -1, 1)
    # 13 or more significant digits always overflow an int, whatever the suffix.
    whole_num = F.when(F.length(whole) <= 12, whole.cast("bigint"))
    thousands = whole_num * 1000 + F.rpad(F.substring(fraction, 1, 3), 3, "0").cast("bigint")
    millions = whole_num * 1_000_000 + F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("bigint")
    value = (
        F.when(suffix == "k", thousands).when(suffix == "M", millions).otherwise(whole_num)
    )
    return F.when(t.rlike(_FOLLOWER_PATTERN) & (value <= INT_MAX), value.cast("int"))


def parse_int(c: ColumnOrName) -> Column:
    """The integer a text spells (``'34'`` 34, ``' 7 '`` 7); NULL for anything else."""
    c = _col(c)
    return F.when(c.rlike(_INT_PATTERN), F.trim(c).try_cast("int"))


def parse_decimal(c: ColumnOrName) -> Column:
    """A decimal number in text as a double; NULL when the text is not one."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL_PATTERN), F.trim(c).try_cast("double"))


def strip_save_location(c: ColumnOrName, prefix: str = SAVE_LOCATION_PREFIX) -> Column:
    """Remove every occurrence of ``prefix`` (not only a leading one)."""
    return F.replace(_col(c), F.lit(prefix), F.lit(""))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """``first + ' ' + last``, untrimmed; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def coordinates(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Two-element ``array<double>`` [latitude, longitude]; elements may be NULL."""
    return F.array(parse_decimal(latitude), parse_decimal(longitude))


def age_group(age: ColumnOrName, bands=AGE_BANDS, unknown: str = UNKNOWN_AGE_GROUP) -> Column:
    """Band label of an integer age; ``unknown`` below the first band or when NULL."""
    age = _col(age)
    expr = None
    for label, low, high in bands:
        cond = age >= low if high is None else age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(unknown)
