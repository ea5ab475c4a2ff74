"""Sustained-fatigue alerting jobs.

Flagged points come from live scoring; the alert rule counts them per session over the 15
seconds before each 10-second tick of event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlytics.operators import fatigue
from runlytics.operators.cleaning import clean_points, with_event_time
from runlytics.sources.tables import track_points

# Stand-in expectation of the exact alert-rule check: every point is expected at 130 bpm.
STAND_IN_EXPECTED_HR = 130.0


def fixed_expectation_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sustained-fatigue ticks against a fixed expected heart rate of 130 and threshold 15."""
    clean = clean_points(track_points(spark, data_dir))
    predicted = clean.withColumns(
        {
            "prediction": F.lit(STAND_IN_EXPECTED_HR),
            "fatigue_threshold": F.lit(fatigue.DEFAULT_THRESHOLD),
        }
    )
    scored = with_event_time(fatigue.score_fatigue(predicted))
    return fatigue.sustained_ticks(fatigue.flagged_points(scored))
