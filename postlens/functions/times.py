"""Timestamp parsing and rendering that do not depend on the session time zone.

Source times are ISO-8601 local times without a zone and are read as UTC.
Parsing appends an explicit ``Z`` and calendar fields are taken from the
instant's microseconds since the epoch, so results are the same whatever
``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"
_MICROS_PER_DAY = 86_400_000_000


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_iso_utc(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` with an optional 1-6 digit fraction, read as UTC.

    NULL, other layouts (``dd/mm/yyyy ...``, ``junk``) and impossible dates
    give NULL.
    """
    c = _col(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(_ISO_FORMAT))
    return F.when(c.rlike(_ISO_PATTERN), parsed)


def _utc_day_number(ts) -> Column:
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(_utc_day_number(ts).cast("int"))


def utc_year(ts) -> Column:
    """Calendar year of an instant in UTC, as int."""
    return F.year(utc_date(ts))


def iso_timestamp_text(ts) -> Column:
    """UTC ``yyyy-MM-ddTHH:mm:ss``, plus ``.ffffff`` only when microseconds are non-zero."""
    ts = _col(ts)
    micros = F.unix_micros(ts)
    of_day = micros - _utc_day_number(ts) * F.lit(_MICROS_PER_DAY)
    seconds = F.floor(of_day / 1_000_000)
    fraction = of_day - seconds * 1_000_000

    def two(v):
        return F.lpad(v.cast("string"), 2, "0")

    clock = F.concat_ws(
        ":", two(F.floor(seconds / 3600)), two(F.floor(seconds / 60) % 60), two(seconds % 60)
    )
    text = F.concat(
        utc_date(ts).cast("string"),
        F.lit("T"),
        clock,
        F.when(fraction != 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))).otherwise(
            F.lit("")
        ),
    )
    return F.when(ts.isNotNull(), text)
