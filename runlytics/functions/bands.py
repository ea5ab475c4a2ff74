"""Colour bands and labels used by the live and history dashboards.

Lower bounds are inclusive, and a null value stays null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Efficiency factor (cadence per heartbeat): red below 0.8, amber from 0.8, green from 1.2.
EFFICIENCY_STEPS = (("red", None), ("amber", 0.8), ("green", 1.2))
# Mean heart rate: green below 140, yellow from 140, red from 165.
HEART_RATE_STEPS = (("green", None), ("yellow", 140.0), ("red", 165.0))
# Mean cadence: red below 150, yellow from 150, green from 165.
CADENCE_STEPS = (("red", None), ("yellow", 150.0), ("green", 165.0))

# Live label for the latest fatigue flag: fatigued, or OK.
FATIGUED_LABEL = "AFFATICAMENTO"
OK_LABEL = "OK"


def band(value: Column | str, steps) -> Column:
    """Map a number to the name of the highest step whose lower bound it reaches."""
    v = F.col(value) if isinstance(value, str) else value
    (base, _), *rest = steps
    expr = F.lit(base)
    for name, lower in rest:
        expr = F.when(v >= F.lit(lower), F.lit(name)).otherwise(expr)
    return F.when(v.isNotNull() & ~F.isnan(v), expr)


def efficiency_band(value: Column | str) -> Column:
    return band(value, EFFICIENCY_STEPS)


def heart_rate_band(value: Column | str) -> Column:
    return band(value, HEART_RATE_STEPS)


def cadence_band(value: Column | str) -> Column:
    return band(value, CADENCE_STEPS)


def alert_label(flag: Column | str) -> Column:
    """True gives the fatigued label, false gives OK, null stays null."""
    f = F.col(flag) if isinstance(flag, str) else flag
    return F.when(f, F.lit(FATIGUED_LABEL)).when(~f, F.lit(OK_LABEL))
