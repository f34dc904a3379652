"""UTC calendar arithmetic that does not depend on the session time zone.

``date_trunc`` and ``to_date`` follow ``spark.sql.session.timeZone``; the
liveboard is defined on UTC minutes, hours and days, so truncation is done on
epoch seconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` since the epoch (UTC)."""
    s = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def utc_minute(ts: Column | str) -> Column:
    return utc_floor(ts, 60)


def utc_hour(ts: Column | str) -> Column:
    return utc_floor(ts, 3600)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    s = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(s / F.lit(86400)).cast("int"))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double (microsecond precision)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    return F.unix_seconds(_col(later)) - F.unix_seconds(_col(earlier))
