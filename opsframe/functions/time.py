"""Calendar helpers that do not depend on the session time zone.

All operational timestamps are instants.  Days, weeks and months are taken
in UTC by going through the epoch-microsecond count, so a session set to
another zone still buckets rows the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts).cast("timestamp"))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def week_start(d) -> Column:
    """Monday on or before a date."""
    return F.trunc(_col(d), "week")


def utc_week(ts) -> Column:
    """Monday of the UTC week of a timestamp."""
    return week_start(utc_date(ts))


def utc_hour(ts) -> Column:
    """Start of the UTC hour of a timestamp."""
    micros = F.unix_micros(_col(ts).cast("timestamp"))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def hours_between(end, start) -> Column:
    """Elapsed hours from ``start`` to ``end`` as a double."""
    delta = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(_col(start).cast("timestamp"))
    return delta / F.lit(float(_MICROS_PER_HOUR))


def days_in_period(start, grain: str) -> Column:
    """Number of calendar days in the week or month that begins at ``start``."""
    start = _col(start)
    if grain == "week":
        return F.lit(7)
    if grain == "month":
        return F.datediff(F.add_months(start, 1), start)
    raise ValueError(f"unknown grain {grain!r}")


def period_start(d, grain: str) -> Column:
    """Start of the week (Monday) or month holding date ``d``."""
    if grain == "week":
        return week_start(d)
    if grain == "month":
        return F.trunc(_col(d), "month")
    raise ValueError(f"unknown grain {grain!r}")


def previous_period(start, grain: str) -> Column:
    """Start of the calendar period right before the one at ``start``."""
    start = _col(start)
    if grain == "week":
        return F.date_sub(start, 7)
    if grain == "month":
        return F.add_months(start, -1)
    raise ValueError(f"unknown grain {grain!r}")
