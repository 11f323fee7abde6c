"""Calendar helpers that do not depend on the session time zone.

Spark's ``to_date`` and ``date_trunc`` read a timestamp in the session zone;
these helpers always use UTC, so a job gives the same days on any cluster."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))


def parse_utc_timestamp(text: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss.SSS") -> Column:
    """Parse a zone-less timestamp string as UTC; null when it does not parse."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit(fmt + "X"))
