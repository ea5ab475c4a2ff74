"""History queries over session summaries: range filters, 30-day buckets and overall means.

A summary belongs to the half-open range ``[start, end)`` by its latest event time. Buckets
are aligned to the epoch in UTC and every bucket that overlaps the range is reported, empty
or not. The bucket list is generated from the two range parameters, so its size is fixed by
them and not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlytics.functions.bands import cadence_band, heart_rate_band

HISTORY_END = "2026-02-01T00:00:00Z"
HISTORY_LOOKBACK = dt.timedelta(days=30)
BUCKET_SECONDS = 30 * 24 * 3600
SESSION_LIST_SIZE = 1000


def parse_instant(text: str | dt.datetime) -> dt.datetime:
    """A UTC instant from ISO-8601 text (``Z`` or offset) or a datetime."""
    if isinstance(text, dt.datetime):
        value = text
    else:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def history_range(end=None, start=None) -> tuple[dt.datetime, dt.datetime]:
    """Resolve the history range; the default is the 30 days before the default end."""
    end_ts = parse_instant(end or HISTORY_END)
    start_ts = parse_instant(start) if start is not None else end_ts - HISTORY_LOOKBACK
    return start_ts, end_ts


def _ts_literal(value: dt.datetime):
    return F.lit(value).cast("timestamp")


def filter_history(summaries: DataFrame, end=None, start=None, session=None) -> DataFrame:
    """Summaries whose latest event time lies in ``[start, end)``, optionally of one session.

    Expects the latest event time in ``last_ts``.
    """
    start_ts, end_ts = history_range(end, start)
    t = F.col("last_ts")
    cond = (t >= _ts_literal(start_ts)) & (t < _ts_literal(end_ts))
    if session is not None:
        cond = cond & (F.col("session_id") == F.lit(session))
    return summaries.filter(cond)


def bucket_list(spark: SparkSession, end=None, start=None) -> DataFrame:
    """Every epoch-aligned 30-day bucket that overlaps ``[start, end)``."""
    start_ts, end_ts = history_range(end, start)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    start_us = (start_ts - epoch) // dt.timedelta(microseconds=1)
    end_us = (end_ts - epoch) // dt.timedelta(microseconds=1)
    bucket_us = BUCKET_SECONDS * 1_000_000
    first = start_us // bucket_us
    # The last bucket is the one holding the final microsecond before ``end``.
    last = (end_us - 1) // bucket_us
    if end_ts <= start_ts:
        return spark.range(0).select(F.lit(None).cast("timestamp").alias("bucket_start"))
    return spark.range(first, last + 1).select(
        F.timestamp_seconds(F.col("id") * BUCKET_SECONDS).alias("bucket_start")
    )


def history_buckets(
    spark: SparkSession, summaries: DataFrame, end=None, start=None, session=None
) -> DataFrame:
    """Mean of session means per 30-day bucket, keeping empty buckets."""
    in_range = filter_history(summaries, end, start, session)
    per_bucket = in_range.groupBy(
        F.timestamp_seconds(
            F.floor(F.unix_seconds("last_ts") / BUCKET_SECONDS) * BUCKET_SECONDS
        ).alias("bucket_start")
    ).agg(F.avg("avg_hr").alias("avg_hr"), F.avg("avg_cadence").alias("avg_cadence"))
    # Both sides hold at most one row per bucket of the range.
    return bucket_list(spark, end, start).join(
        F.broadcast(per_bucket), "bucket_start", "left"
    )


def history_means(buckets: DataFrame) -> DataFrame:
    """Mean of the non-empty bucket means, rounded for display and coloured."""
    means = buckets.agg(
        F.avg("avg_hr").alias("hr_mean"), F.avg("avg_cadence").alias("cadence_mean")
    )
    return means.select(
        F.round("hr_mean", 0).alias("avg_hr"),
        F.round("cadence_mean", 1).alias("avg_cadence"),
        heart_rate_band("hr_mean").alias("hr_band"),
        cadence_band("cadence_mean").alias("cadence_band"),
    )


def list_sessions(summaries: DataFrame, end=None, start=None, size=SESSION_LIST_SIZE):
    """Distinct sessions with a summary in range, first ``size`` in code-point order."""
    return (
        filter_history(summaries, end, start)
        .select("session_id")
        .distinct()
        .orderBy("session_id")
        .limit(size)
    )


def history(scored: DataFrame, summaries: DataFrame) -> DataFrame:
    """One store for scored points and summaries, told apart by ``event_type``."""
    return scored.unionByName(summaries, allowMissingColumns=True)
