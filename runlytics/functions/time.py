"""Event-time parsing and formatting.

Times travel as ISO-8601 text. Only the strict form ``yyyy-MM-ddTHH:mm:ss[.fraction]`` followed
by ``Z`` or ``+HH:MM``/``-HH:MM`` counts as a time; anything else (date-only text, bare epoch
numbers, ``dd/MM/yyyy``, impossible dates, empty text) reads as null instead of failing the job
under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted ISO-8601 shape: date, 'T', time, optional fraction, then Z or a +/-HH:MM offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

# Text formats written by the jobs: summaries keep milliseconds and print UTC as Z; points
# replayed from payloads carry whole seconds and an explicit +00:00 offset.
SUMMARY_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
POINT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'+00:00'"
FRACTION_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; any other text or null gives null."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def summary_time_text(ts: Column | str) -> Column:
    """Timestamp to ``yyyy-MM-ddTHH:mm:ss.SSSZ`` text (milliseconds truncated, UTC as Z)."""
    return F.date_format(_col(ts), SUMMARY_TIME_FORMAT)


def point_time_text(ts: Column | str) -> Column:
    """Timestamp to the producer's ``yyyy-MM-ddTHH:mm:ss+00:00`` text (UTC), with microseconds
    where the time has a fraction of a second."""
    whole = F.date_trunc("second", _col(ts)) == _col(ts)
    return F.when(whole, F.date_format(_col(ts), POINT_TIME_FORMAT)).otherwise(
        F.date_format(_col(ts), FRACTION_TIME_FORMAT)
    )


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour that holds the timestamp."""
    return F.date_trunc("hour", _col(ts))


def plus_seconds(ts: Column | str, seconds: Column | str) -> Column:
    """Timestamp plus a whole or fractional number of seconds."""
    return F.timestamp_add("SECOND", _col(seconds), _col(ts))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch as a double (microsecond precision kept)."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def day_and_hour(ts: Column | str) -> tuple[Column, Column]:
    """UTC date and hour of day of a timestamp."""
    t = _col(ts)
    return F.to_date(t), F.hour(t)
