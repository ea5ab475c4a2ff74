"""Intake jobs: route and decode raw bodies, and merge the three event channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlytics.operators import intake
from runlytics.operators import summaries as summ
from runlytics.operators.cleaning import with_event_time
from runlytics.schemas import SUMMARY_COLUMNS
from runlytics.sources import tables


def route_wire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output topic of every raw intake body, chosen by its type tag."""
    return intake.route_bodies(tables.wire_events(spark, data_dir))


def ingest_wire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw intake bodies as typed, renamed, routed rows for the three topics."""
    return intake.ingest(tables.wire_events(spark, data_dir)).select(*intake.INGESTED_COLUMNS)


def intake_session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session summaries built end to end from raw intake bodies."""
    points = intake.points_from_ingested(intake.ingest(tables.wire_events(spark, data_dir)))
    summaries = summ.session_summary(with_event_time(points))
    return summ.summary_documents(summaries).select(*SUMMARY_COLUMNS)


def merge_event_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, weather readings and air readings in one tagged channel."""
    return intake.merge_channels(
        tables.track_points(spark, data_dir),
        tables.weather_events(spark, data_dir),
        tables.air_events(spark, data_dir),
    )


def intake_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake bodies that are not JSON objects, kept aside with the time they arrived."""
    return intake.quarantine(intake.decode_bodies(tables.wire_events(spark, data_dir)))
