"""Randomised checks of the time arithmetic against plain-Python brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from runlytics.functions.bands import cadence_band, heart_rate_band
from runlytics.operators import fatigue

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1)


def _times(n: int, seed: int) -> list[int]:
    rng = random.Random(seed)
    base = 1_760_000_000_000_000
    out = [base + rng.randrange(0, 86_400_000_000) for _ in range(n)]
    # Values on and next to tick and window boundaries.
    out += [base - base % 10_000_000 + k for k in (-1, 0, 1, 4_999_999, 5_000_000, 5_000_001)]
    return out


def test_tick_candidates_match_the_half_open_lookback(spark):
    us = _times(2000, 11)
    df = spark.createDataFrame([(u,) for u in us], "us bigint").withColumn("ts", F.timestamp_micros("us"))
    ticks = F.array_compact(F.array(*fatigue.tick_candidates("ts")))
    got = {r.us: sorted(r.ticks) for r in df.select("us", ticks.alias("ticks")).collect()}
    for u in us:
        want = [t for t in range(u - u % 10_000_000, u + 20_000_001, 10_000_000) if t - 15_000_000 <= u < t]
        assert got[u] == want, u


def test_bands_follow_inclusive_lower_bounds(spark):
    rng = random.Random(13)
    values = [rng.uniform(100, 200) for _ in range(500)] + [140.0, 150.0, 165.0, 139.999, 164.999]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", heart_rate_band("v").alias("h"), cadence_band("v").alias("c")).collect():
        assert r.h == ("red" if r.v >= 165 else "yellow" if r.v >= 140 else "green")
        assert r.c == ("green" if r.v >= 165 else "yellow" if r.v >= 150 else "red")
