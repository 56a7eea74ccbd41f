"""Synthetic deliveries, weekly forecasts and origin hotspots.

Hand-made inputs here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np

from tripwright.operators import forecast
from tripwright.sources import generate, tables

TRIP_SCHEMA = ("region string, datetime timestamp_ntz, datasource string, lat_origin string, long_origin string, "
               "lat_destination string, long_destination string")


def test_synthetic_lines_are_uniform_deterministic_and_from_the_lists(spark, sf0001):
    raw = tables.trip_rows(spark, sf0001)
    lists = generate.value_lists(raw)
    n = 20_000
    a = generate.synthetic_lines(spark, n, 7, lists)
    rows = a.collect()
    assert sorted(r["line_no"] for r in rows) == list(range(1, n + 1))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate.synthetic_lines(spark, n, 7, generate.value_lists(raw.repartition(5)))
        assert Counter(tuple(r) for r in rows) == Counter(tuple(r) for r in b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for f in ("region", "datasource"):
        values = {r[0] for r in raw.select(f).where(f"{f} IS NOT NULL").distinct().collect()}
        freq = Counter(r[f] for r in rows)
        assert set(freq) <= values
        m = len(values)
        if n / m >= 25:
            expected = n / m
            assert all(abs(freq.get(v, 0) - expected) <= 5 * math.sqrt(expected) for v in values), f


def test_trend_forecast_follows_a_straight_line(spark):
    monday = dt.datetime(2024, 1, 1, 8, 0, 0)
    rows = []
    for week in range(12):
        for i in range(10 + 2 * week):
            rows.append(("R", monday + dt.timedelta(days=7 * week, minutes=i), "a", "1", "2", "3", "4"))
    # A region with a gap: weeks without trips count as zero.
    rows += [("G", monday, "a", "1", "2", "3", "4"), ("G", monday + dt.timedelta(days=14), "a", "1", "2", "3", "4")]
    out = {r["region"]: r for r in forecast.weekly_count_forecast(spark.createDataFrame(rows, TRIP_SCHEMA)).collect()}
    r = out["R"]
    assert r["weeks_used"] == 12 and r["last_count"] == 32
    assert abs(r["trend_forecast"] - 34.0) < 1e-9
    assert abs(r["mean_last_4"] - (26 + 28 + 30 + 32) / 4) < 1e-9
    assert r["next_week"] == dt.date(2024, 3, 25)
    g = out["G"]
    assert g["weeks_used"] == 3 and g["last_count"] == 1 and abs(g["mean_last_4"] - 2 / 3) < 1e-9


def _lloyd(points: np.ndarray, centres: np.ndarray, rounds: int) -> np.ndarray:
    for _ in range(rounds):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        near = d.argmin(axis=1)
        centres = np.array([points[near == j].mean(axis=0) if (near == j).any() else centres[j]
                            for j in range(len(centres))])
    return centres
