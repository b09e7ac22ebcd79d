"""Time buckets that do not depend on the session time zone.

Sighting times travel as integer epoch seconds and arrival times as
timestamps.  Windows and dates are derived arithmetically so that a day is
always a UTC day whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS = {"minute": 60, "hour": 3600, "day": 86400}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_window_start(epoch_seconds, unit: str) -> Column:
    """Start of the UTC tumbling window (minute, hour or day) holding an epoch second."""
    s = _col(epoch_seconds).cast("long")
    width = SECONDS[unit]
    return F.timestamp_seconds(s - F.pmod(s, F.lit(width)))


def epoch_bucket(epoch_seconds, unit: str) -> Column:
    """Index of the UTC window (minute, hour or day) holding an epoch second."""
    return F.floor(_col(epoch_seconds).cast("long") / F.lit(SECONDS[unit]))


def epoch_day(epoch_seconds) -> Column:
    """UTC calendar date of an epoch second."""
    return F.date_from_unix_date(epoch_bucket(epoch_seconds, "day").cast("int"))


def epoch_week(epoch_seconds) -> Column:
    """Date of the Monday on which the UTC week of an epoch second starts."""
    return F.trunc(epoch_day(epoch_seconds), "week")


def timestamp_day(ts) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def timestamp_window_start(ts, unit: str) -> Column:
    """Start of the UTC tumbling window (minute, hour or day) holding a timestamp."""
    micros = F.unix_micros(_col(ts))
    width = SECONDS[unit] * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def epoch_seconds_fraction(ts) -> Column:
    """A timestamp as epoch seconds with a fraction (microsecond precision)."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)
