"""Next-week trip counts per region from the weekly history.

Weeks are ISO weeks keyed by their Monday, so years never merge. Each
region's history up to its latest week (or its last `window` weeks, if given)
is filled with zero weeks, then two forecasts are given: the mean of the last
four weeks, and a least-squares linear trend over the history evaluated one
week ahead (never below zero). Both are aggregations per region: the
history is one row per region and week, built with `sequence`, and regression uses the built-in regr_* aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.time import week_monday


def weekly_history(trips: DataFrame, window: int | None = None) -> DataFrame:
    """region, week (Monday), t (0 for the latest week, -1 before it, ...) and trips, zero weeks included."""
    timed = trips.where(F.col("region").isNotNull() & F.col("datetime").isNotNull())
    counts = timed.groupBy("region", week_monday("datetime").alias("week")).agg(F.count(F.lit(1)).alias("trips"))
    span = counts.groupBy("region").agg(F.min("week").alias("_first"), F.max("week").alias("_last"))
    start = F.greatest("_first", F.date_sub("_last", 7 * (window - 1))) if window else F.col("_first")
    weeks = span.select("region", "_last",
                        F.explode(F.sequence(start, F.col("_last"), F.expr("INTERVAL 7 DAYS"))).alias("week"))
    filled = weeks.join(counts, ["region", "week"], "left")
    t = (F.datediff(F.col("week"), F.col("_last")) / 7).cast("int")
    return filled.select("region", "week", t.alias("t"), F.coalesce(F.col("trips"), F.lit(0)).alias("trips"))


def weekly_count_forecast(trips: DataFrame, window: int | None = None) -> DataFrame:
    """Per region: last week, next week, weeks used, last count, 4-week mean and trend forecast."""
    h = weekly_history(trips, window)
    recent = F.col("t") > -4
    agg = h.groupBy("region").agg(
        F.max("week").alias("last_week"),
        F.count(F.lit(1)).alias("weeks_used"),
        F.max_by("trips", "week").alias("last_count"),
        F.avg(F.when(recent, F.col("trips"))).alias("mean_last_4"),
        F.regr_slope("trips", "t").alias("_slope"),
        F.regr_intercept("trips", "t").alias("_icept"),
        F.avg("trips").alias("_mean"))
    trend = F.coalesce(F.col("_icept") + F.col("_slope"), F.col("_mean"))
    return agg.select("region", "last_week", F.date_add("last_week", 7).alias("next_week"), "weeks_used",
                      F.col("last_count").cast("bigint").alias("last_count"), "mean_last_4",
                      F.greatest(trend, F.lit(0.0)).alias("trend_forecast"))
