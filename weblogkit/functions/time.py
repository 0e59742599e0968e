"""UTC calendar helpers that do not depend on the session time zone.

Day, hour and week boundaries are computed from epoch seconds, so a report gives the
same buckets whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of an instant; any fraction of a second is dropped."""
    return F.unix_seconds(_col(ts))


def gap_seconds(ts: Column | str, prev: Column | str) -> Column:
    """Whole-second difference of two instants; NULL if either is NULL."""
    return epoch_seconds(ts) - epoch_seconds(prev)


def gap_minutes(ts: Column | str, prev: Column | str) -> Column:
    """Whole-second difference in fractional minutes (90 s gives 1.5)."""
    return gap_seconds(ts, prev).cast("double") / 60.0


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """Instant truncated to a multiple of ``seconds`` since the epoch (UTC minute, hour, ...)."""
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / seconds) * seconds)


def utc_hour(ts: Column | str) -> Column:
    return utc_floor(ts, 3600)


def utc_minute(ts: Column | str) -> Column:
    return utc_floor(ts, 60)


def iso_week_monday(ts: Column | str) -> Column:
    """Monday (UTC date) that starts the ISO week of an instant."""
    d = utc_date(ts)
    # dayofweek: Sunday=1 .. Saturday=7; days since Monday = (dow + 5) % 7
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
