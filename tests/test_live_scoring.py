"""Scores, alerts and intake output of the streams against their batch counterparts.

Streams are cut into several batches, stopped and started again, and one batch is delivered twice.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from runlytics.operators import intake
from runlytics.operators.cleaning import clean_points
from runlytics.plans import model
from runlytics.plans.intake import ingest_wire_events

AVAILABLE_NOW = {"availableNow": True}


def same_rows(a, b):
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_bodies_of_an_hour_are_posted_in_order(spark, tmp_path):
    from runlytics.sources.sinks import post_in_order

    frame = lambda *rows: spark.createDataFrame(rows, "session_id string, t string, body string").select(
        "session_id", F.to_timestamp("t").alias("event_time"), "body"
    )
    points = frame(("s", "2026-01-01T10:20:00Z", "p1"), ("s", "2026-01-01T11:00:00Z", "p2"), ("s", None, "p3"))
    readings = frame(("s", "2026-01-01T11:00:00Z", "r2"), ("s", "2026-01-01T10:20:00Z", "r1"))
    post_in_order(readings, points, str(tmp_path / "bodies"))
    files = sorted(path for path in (tmp_path / "bodies").iterdir() if path.name.startswith("part"))
    assert "".join(path.read_text() for path in files).split() == ["r1", "p1", "r2", "p2", "p3"]
