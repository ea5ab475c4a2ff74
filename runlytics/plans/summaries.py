"""Session summary and history jobs.

A summary holds, per non-null session over all of its raw points, the mean heart rate, mean
cadence, point count and latest event time. History queries read summaries by the range
``[start, end)`` of their latest event time; the defaults are the 30 days before
2026-02-01T00:00:00Z over all sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlytics.operators import history as hist
from runlytics.operators import summaries as summ
from runlytics.operators.cleaning import with_event_time
from runlytics.schemas import SUMMARY_COLUMNS
from runlytics.sources.tables import track_points


def summaries_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary documents plus their unformatted latest event time ``last_ts``."""
    points = with_event_time(track_points(spark, data_dir))
    return summ.summary_documents(summ.session_summary(points), keep_time=True)


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every session as a history document keyed by document_id."""
    return summaries_with_time(spark, data_dir).select(*SUMMARY_COLUMNS)


def summary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Colour each session summary's heart rate and cadence as the history tiles do."""
    return summ.summary_bands(session_summaries(spark, data_dir))


def recent_summaries(
    spark: SparkSession, data_dir: str, end=None, start=None, session=None
) -> DataFrame:
    """Summaries of one session, or all, whose last point falls in the history range."""
    picked = hist.filter_history(summaries_with_time(spark, data_dir), end, start, session)
    return picked.select(*SUMMARY_COLUMNS)


def history_buckets(
    spark: SparkSession, data_dir: str, end=None, start=None, session=None
) -> DataFrame:
    """Mean session heart rate and cadence per 30-day bucket, keeping empty buckets."""
    return hist.history_buckets(
        spark, summaries_with_time(spark, data_dir), end, start, session
    ).select("bucket_start", "avg_hr", "avg_cadence")


def history_means(
    spark: SparkSession, data_dir: str, end=None, start=None, session=None
) -> DataFrame:
    """Overall history figures: mean of bucket means, rounded and coloured."""
    return hist.history_means(history_buckets(spark, data_dir, end, start, session))


def list_history_sessions(spark: SparkSession, data_dir: str, end=None, start=None):
    """Distinct sessions with a summary in the history range, for the session picker."""
    return hist.list_sessions(summaries_with_time(spark, data_dir), end, start)
