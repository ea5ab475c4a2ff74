"""Per-session summaries, the history documents of each run.

Summaries read the uncleaned points: a null cadence is skipped, not zeroed, and the point
count includes rows without a heart rate or a readable time. The aggregate has a partial
stage, so a session that holds a large share of the rows is combined inside each task before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlytics.functions.bands import cadence_band, heart_rate_band
from runlytics.functions.time import summary_time_text

SUMMARY_EVENT_TYPE = "session_summary"
SUMMARY_STATUS = "running"
DOCUMENT_PREFIX = "session_summary_"


def summary_aggregates() -> list:
    return [
        F.avg("heart_rate").alias("avg_hr"),
        F.avg("cadence").alias("avg_cadence"),
        F.count(F.lit(1)).alias("points_count"),
        F.max("ts").alias("last_ts"),
    ]


def session_summary(points: DataFrame) -> DataFrame:
    """Mean heart rate, mean cadence, row count and latest event time per non-null session.

    Expects the parsed event time in ``ts``; keeps it as ``last_ts`` for range filters.
    """
    return points.filter(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        *summary_aggregates()
    )


def summary_documents(summaries: DataFrame, keep_time: bool = False) -> DataFrame:
    """Format summaries as history documents keyed by ``document_id``."""
    cols = [
        "session_id",
        "avg_hr",
        "avg_cadence",
        "points_count",
        summary_time_text("last_ts").alias("timestamp"),
        F.lit(SUMMARY_EVENT_TYPE).alias("event_type"),
        F.lit(SUMMARY_STATUS).alias("session_status"),
        F.concat(F.lit(DOCUMENT_PREFIX), F.col("session_id")).alias("document_id"),
    ]
    if keep_time:
        cols.append("last_ts")
    return summaries.select(*cols)


def summary_bands(summaries: DataFrame) -> DataFrame:
    """Colour each summary's mean heart rate and mean cadence as the history tiles do."""
    return summaries.select(
        "session_id",
        "avg_hr",
        "avg_cadence",
        heart_rate_band("avg_hr").alias("hr_band"),
        cadence_band("avg_cadence").alias("cadence_band"),
    )
