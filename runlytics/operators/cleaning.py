"""Point cleaning on the scoring path.

Only the scoring path cleans: the window and summary aggregates read the raw points, so a
missing cadence is skipped there rather than counted as zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlytics.functions.time import event_time

# A point can be scored only when it has these fields (the time text need not parse).
REQUIRED_FIELDS = ["heart_rate", "latitude", "longitude", "timestamp"]
# Optional measures that default to zero on the scoring path.
OPTIONAL_DEFAULTS = {"cadence": 0, "elevation": 0.0, "distance": 0.0}


def require_fields(points: DataFrame, fields=tuple(REQUIRED_FIELDS)) -> DataFrame:
    """Drop points lacking any required field."""
    cond = None
    for name in fields:
        c = F.col(name).isNotNull()
        cond = c if cond is None else cond & c
    return points.filter(cond)


def fill_defaults(points: DataFrame, defaults=None) -> DataFrame:
    """Replace missing optional measures with zero."""
    defaults = OPTIONAL_DEFAULTS if defaults is None else defaults
    return points.withColumns(
        {name: F.coalesce(F.col(name), F.lit(value)) for name, value in defaults.items()}
    )


def clean_points(points: DataFrame) -> DataFrame:
    """Scoreable points with optional measures filled; repeats and zero values stay."""
    return fill_defaults(require_fields(points))


def with_event_time(df: DataFrame, text_col: str = "timestamp", out: str = "ts") -> DataFrame:
    """Add the parsed UTC event time of a text column."""
    return df.withColumn(out, event_time(text_col))
