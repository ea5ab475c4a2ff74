"""Fatigue scoring and the sustained-fatigue alert rule.

A point is flagged when its heart rate exceeds the expected heart rate by more than the
threshold (strictly; equal does not fire). The alert rule is evaluated every 10 seconds of
event time: a tick fires for a session when more than 8 of its flagged points lie in the 15
seconds before the tick, half-open ``[tick - 15 s, tick)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 15.0
LOOKBACK_SECONDS = 15
TICK_SECONDS = 10
ALERT_LIMIT = 8
ALERT_SEVERITY = "critical"
FIRING = "firing"
OK = "OK"


def score_fatigue(predicted: DataFrame, threshold_col: str = "fatigue_threshold") -> DataFrame:
    """Turn a prediction into the fatigue columns; drops the model's working columns.

    Expects ``prediction`` and a threshold column. NaN predictions never fire.
    """
    thr = F.col(threshold_col)
    delta = F.col("fatigue_delta")
    scored = (
        predicted.withColumn("expected_hr", F.col("prediction").cast("double"))
        .withColumn("fatigue_delta", F.col("heart_rate") - F.col("expected_hr"))
        .withColumn("fatigue_margin", delta - thr)
        .withColumn("fatigue_alert", F.coalesce((delta > thr) & ~F.isnan(delta), F.lit(False)))
        .withColumn("fatigue_alert_value", F.when(F.col("fatigue_alert"), 1).otherwise(0))
    )
    return scored.drop("prediction", "features")


def with_threshold(points: DataFrame, calibration: DataFrame | None, default=DEFAULT_THRESHOLD):
    """Attach the calibrated threshold (a one-row ``threshold`` table), or the default.

    The table has one row by construction, so its value is read as a scalar and attached
    as a literal; the scorer calls this again for every batch.
    """
    value = None
    if calibration is not None:
        row = calibration.select(F.max("threshold")).first()
        value = row[0] if row else None
    return points.withColumn("fatigue_threshold", F.lit(float(default if value is None else value)))


def tick_window_offset(lookback_s: int = LOOKBACK_SECONDS, every_s: int = TICK_SECONDS) -> int:
    """Start offset that puts the end of each ``lookback``-long window on a tick."""
    return (every_s - lookback_s % every_s) % every_s


def tick_counts(
    flagged: DataFrame,
    keys: Sequence[str] = ("session_id",),
    time_col: str = "ts",
    lookback_s: int = LOOKBACK_SECONDS,
    every_s: int = TICK_SECONDS,
) -> DataFrame:
    """How many flagged points of a key lie in the lookback of each tick (ticks with any).

    The lookback of tick τ is a ``lookback_s``-long window ending at τ; windows slide by
    ``every_s``, so Spark expands each point into its candidate ticks and aggregates with a
    partial stage, with no per-session sort.
    """
    offset = tick_window_offset(lookback_s, every_s)
    window = F.window(
        time_col, f"{lookback_s} seconds", f"{every_s} seconds", f"{offset} seconds"
    )
    counted = flagged.groupBy(*keys, window.alias("w")).agg(
        F.count(F.lit(1)).alias("flagged_count")
    )
    return counted.select(*keys, F.col("w.end").alias("tick"), "flagged_count")


def sustained_ticks(
    flagged: DataFrame,
    keys: Sequence[str] = ("session_id",),
    time_col: str = "ts",
    lookback_s: int = LOOKBACK_SECONDS,
    every_s: int = TICK_SECONDS,
    limit: int = ALERT_LIMIT,
) -> DataFrame:
    """Ticks at which a key had more than ``limit`` flagged points in the lookback."""
    counts = tick_counts(flagged, keys, time_col, lookback_s, every_s)
    return counts.filter(F.col("flagged_count") > limit)


def notifications(ticks: DataFrame) -> DataFrame:
    """One critical notification per tick at which any session fires, naming all that do."""
    return ticks.groupBy(F.col("tick").alias("sent_at")).agg(
        F.array_sort(F.collect_set("session_id")).alias("sessions"),
        F.sum("flagged_count").alias("flagged_count"),
    ).withColumn("severity", F.lit(ALERT_SEVERITY))


def flagged_points(scored: DataFrame, time_col: str = "ts") -> DataFrame:
    """Flagged points with an event time and a session."""
    return scored.filter(
        F.col("fatigue_alert")
        & F.col(time_col).isNotNull()
        & F.col("session_id").isNotNull()
    )


def alert_episodes(
    ticks: DataFrame, keys: Sequence[str] = ("session_id",), every_s: int = TICK_SECONDS
) -> DataFrame:
    """Maximal runs of firing ticks ``every_s`` apart, per key.

    Consecutive ticks share ``tick_index - row_number``. The window is over firing ticks,
    whose number per session is bounded by the session's duration divided by the tick
    interval, not by its number of points.
    """
    idx = F.floor(F.unix_seconds("tick") / every_s)
    w = Window.partitionBy(*keys).orderBy("tick")
    runs = ticks.withColumn("run", idx - F.row_number().over(w))
    episodes = runs.groupBy(*keys, "run").agg(
        F.min("tick").alias("first_tick"),
        F.max("tick").alias("last_tick"),
        F.max("flagged_count").alias("peak_count"),
    )
    return episodes.select(
        *keys,
        "first_tick",
        "last_tick",
        (
            (F.unix_seconds("last_tick") - F.unix_seconds("first_tick")) / every_s + 1
        ).cast("bigint").alias("ticks"),
        "peak_count",
    )


def alert_status(
    scored: DataFrame,
    now,
    keys: Sequence[str] = ("session_id",),
    time_col: str = "ts",
    lookback_s: int = LOOKBACK_SECONDS,
    limit: int = ALERT_LIMIT,
) -> DataFrame:
    """The alert rule evaluated at one moment for every key of the scored rows.

    One aggregate: flagged points per key with event time in ``[now - lookback, now)``.
    A key without such points is OK with count 0.
    """
    now_col = F.lit(now).cast("timestamp")
    start = now_col - F.make_interval(secs=F.lit(lookback_s))
    t = F.col(time_col)
    in_lookback = F.col("fatigue_alert") & (t >= start) & (t < now_col)
    counted = scored.filter(F.col("session_id").isNotNull()).groupBy(*keys).agg(
        F.count_if(in_lookback).alias("flagged_count")
    )
    firing = F.col("flagged_count") > limit
    return counted.select(
        *keys,
        "flagged_count",
        F.when(firing, F.lit(FIRING)).otherwise(F.lit(OK)).alias("state"),
        F.when(firing, F.lit(ALERT_SEVERITY)).alias("severity"),
    )


def tick_candidates(
    time_col: str = "ts", lookback_s: int = LOOKBACK_SECONDS, every_s: int = TICK_SECONDS
) -> list[F.Column]:
    """The ticks whose lookback ``[tick - lookback, tick)`` may hold the time, one column
    each, null where the tick's lookback does not hold it.

    Integer microsecond arithmetic, the same rule as the sliding window used by
    ``sustained_ticks``: ticks ``base + k * every`` for ``k = 1 .. ceil(lookback / every)``
    with ``base`` the last tick at or before the time, kept when ``tick - lookback <= t``.
    """
    us = F.unix_micros(time_col)
    every_us = every_s * 1_000_000
    base = us - F.pmod(us, F.lit(every_us))
    reach = -(-lookback_s // every_s)
    ticks = [base + F.lit(k * every_us) for k in range(1, reach + 1)]
    return [F.when(t - F.lit(lookback_s * 1_000_000) <= us, t) for t in ticks]


def fatigue_report(
    scored: DataFrame,
    time_col: str = "ts",
    lookback_s: int = LOOKBACK_SECONDS,
    every_s: int = TICK_SECONDS,
    limit: int = ALERT_LIMIT,
) -> DataFrame:
    """Per session: scored and flagged points, peak delta and number of firing ticks.

    One pass over the scored rows. Every row yields one entry without a tick (it counts the
    row itself), and a flagged point with a time also yields one entry per tick whose
    lookback holds it. A first aggregate per (session, tick) gives the tick counts and the
    partial session totals, a second one per session adds them up. The expansion is a plain
    array and explode, which stays inside generated code.
    """
    flagged = F.col("fatigue_alert") & F.col(time_col).isNotNull()
    own = F.struct(F.lit(None).cast("bigint").alias("tick"), F.lit(True).alias("own"))
    per_tick = [
        F.when(flagged & t.isNotNull(), F.struct(t.alias("tick"), F.lit(False).alias("own")))
        for t in tick_candidates(time_col, lookback_s, every_s)
    ]
    expanded = (
        scored.filter(F.col("session_id").isNotNull())
        .select("session_id", "fatigue_alert", "fatigue_delta", F.explode(F.array(own, *per_tick)).alias("e"))
        .filter(F.col("e").isNotNull())
    )
    is_own = F.col("e.own")
    grouped = expanded.groupBy("session_id", F.col("e.tick").alias("tick")).agg(
        F.count_if(is_own).alias("rows"),
        F.count_if(is_own & F.col("fatigue_alert")).alias("flagged"),
        F.max(F.when(is_own, F.col("fatigue_delta"))).alias("max_delta"),
        F.count_if(~is_own).alias("in_lookback"),
    )
    return grouped.groupBy("session_id").agg(
        F.sum("rows").cast("bigint").alias("scored_points"),
        F.sum("flagged").cast("bigint").alias("flagged_points"),
        F.max("max_delta").alias("max_fatigue_delta"),
        F.count_if(F.col("tick").isNotNull() & (F.col("in_lookback") > limit))
        .cast("bigint")
        .alias("firing_ticks"),
    )
