"""Weekly trip counts per region and ISO week, and what is derived from them.

The week number has no year, as in the stored weekly table, so the same week of
two years is one row; the *_by_year variant keeps years apart using the ISO
week-based year. Rows without a region or a time are left out of every count
(the trips themselves still load).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.functions.time import iso_week, iso_week_year, week_monday
from tripwright.schemas import WEEKLY_KEY


def _counted(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("region").isNotNull() & F.col("datetime").isNotNull())


def weekly_trip_counts(trips: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Trips per region and ISO week number; `by` adds leading group columns."""
    by = [] if by is None else by
    grouped = _counted(trips).groupBy(*by, "region", iso_week("datetime").alias("weekofyear"))
    return grouped.agg(F.count(F.lit(1)).alias("count"))


def weekly_trip_counts_by_year(trips: DataFrame) -> DataFrame:
    """Trips per region, ISO week-based year and ISO week."""
    grouped = _counted(trips).groupBy("region", iso_week_year("datetime").alias("week_year"),
                                      iso_week("datetime").alias("weekofyear"))
    return grouped.agg(F.count(F.lit(1)).alias("count"))


def staged_weekly_counts(clean: DataFrame) -> DataFrame:
    """The weekly partial counts each delivery stages: per delivery, region and week."""
    return weekly_trip_counts(clean, by=["delivery_id"])


def weekly_counts_per_chunk(chunk_clean: DataFrame) -> DataFrame:
    """Weekly counts per delivery and chunk; partials are never added up."""
    return weekly_trip_counts(chunk_clean, by=["delivery_id", "chunk"])


def rebuild_weekly_counts(warehouse: DataFrame) -> DataFrame:
    """True weekly totals of warehouse trips per region and ISO week."""
    return weekly_trip_counts(warehouse).select(*WEEKLY_KEY)


def weekly_counts_reconcile(stored_weekly: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Stored partial sums against true totals per region and week.

    Both sides are aggregated before the full outer join, so the join only
    sees one row per region and week on each side.
    """
    stored = (stored_weekly.where(F.col("region").isNotNull() & F.col("weekofyear").isNotNull()
                                  & F.col("count").isNotNull())
              .groupBy("region", "weekofyear").agg(F.sum("count").alias("stored")))
    actual = rebuild_weekly_counts(warehouse).withColumnRenamed("count", "actual")
    joined = stored.join(actual, ["region", "weekofyear"], "full_outer")
    s = F.coalesce(F.col("stored"), F.lit(0)).cast("bigint")
    a = F.coalesce(F.col("actual"), F.lit(0)).cast("bigint")
    return joined.select("region", "weekofyear", s.alias("stored"), a.alias("actual"), (s - a).alias("diff"))


def _weeks_between(first, last):
    """Number of ISO weeks from the week of `first` to the week of `last`, inclusive."""
    return (F.datediff(week_monday(last), week_monday(first)) / 7 + 1).cast("bigint")


def weekly_average_by_region(warehouse: DataFrame) -> DataFrame:
    """Average trips per ISO week over each region's active period (empty weeks count)."""
    per = _counted(warehouse).groupBy("region").agg(
        F.count(F.lit(1)).alias("trips"), F.min("datetime").alias("_first"), F.max("datetime").alias("_last"))
    weeks = _weeks_between(F.col("_first"), F.col("_last"))
    return per.select("region", "trips", weeks.alias("weeks"),
                      (F.col("trips") / weeks).alias("avg_per_week"))
