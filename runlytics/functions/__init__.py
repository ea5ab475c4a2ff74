"""Column expressions shared by the operators."""

from runlytics.functions.bands import (
    alert_label,
    band,
    cadence_band,
    efficiency_band,
    heart_rate_band,
)
from runlytics.functions.time import (
    ISO_INSTANT_PATTERN,
    epoch_seconds,
    event_time,
    plus_seconds,
    point_time_text,
    summary_time_text,
    utc_hour_start,
)

__all__ = [
    "ISO_INSTANT_PATTERN",
    "alert_label",
    "band",
    "cadence_band",
    "efficiency_band",
    "epoch_seconds",
    "event_time",
    "heart_rate_band",
    "plus_seconds",
    "point_time_text",
    "summary_time_text",
    "utc_hour_start",
]
