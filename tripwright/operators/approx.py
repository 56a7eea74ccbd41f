"""Approximate answers with bounded error, computed in one aggregation pass.

approx_count_distinct is HyperLogLog++ and percentile_approx is a
Greenwald-Khanna summary; both merge partial states across partitions, so a
hot region or source costs nothing extra.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.schemas import TRIP_KEY

# Relative standard deviation of the distinct-count sketch, and the accuracy
# of the quantile summary (rank error is about 1 / accuracy).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_trips_per_region(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per region: exact row count and estimated number of distinct complete trip keys."""
    named = clean.where(F.col("region").isNotNull())
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in TRIP_KEY])
    key = F.when(complete, F.xxhash64(*TRIP_KEY))
    return named.groupBy("region").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct(key, rsd).cast("double").alias("est_trips"))


def approx_lag_quantiles(lags: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per datasource: trips and estimated median and 90th percentile of lag_hours."""
    q = F.percentile_approx("lag_hours", [0.5, 0.9], accuracy)
    agg = lags.groupBy("datasource").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
    return agg.select("datasource", "trips", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
