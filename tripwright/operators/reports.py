"""Reports over the warehouse trips table.

Every report first aggregates to one row per region, or per region and data
source, with partial (map-side) aggregation, and only then ranks or sorts that
small result. No report joins the trip table back to an aggregate except
trips_with_region_totals, whose output is one row per trip by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.schemas import TRIP_KEY
from tripwright.session import scratch_dir


def region_trip_counts(trips: DataFrame) -> DataFrame:
    """qty per distinct region value; the NULL region row has qty 0."""
    return trips.groupBy("region").agg(F.count("region").alias("qty"))


def regions_by_volume(trips: DataFrame) -> DataFrame:
    """Regions by trip count, largest first, then region (NULL last), with pos."""
    counts = region_trip_counts(trips)
    w = Window.orderBy(F.desc("qty"), F.asc_nulls_last("region"))
    # One row per region: the window runs over a result bounded by the number
    # of regions, not over trips.
    return counts.select(F.row_number().over(w).alias("pos"), "region", "qty")


def latest_per_source(trips: DataFrame) -> DataFrame:
    """Latest non-NULL trip time and row count per (region, datasource)."""
    return trips.groupBy("region", "datasource").agg(F.max("datetime").alias("latest"),
                                                     F.count(F.lit(1)).alias("n"))


def _recency_window():
    return Window.partitionBy("region").orderBy(F.desc_nulls_first("latest"),
                                                F.asc_nulls_first("datasource"))


def rank_sources_by_recency(trips: DataFrame) -> DataFrame:
    """Rank each region's data sources by latest trip (NULL latest first)."""
    pairs = latest_per_source(trips).where(F.col("region").isNotNull())
    return pairs.select("region", "datasource", "latest",
                        F.row_number().over(_recency_window()).alias("rnk"))


def _top_sources(trips: DataFrame) -> DataFrame:
    """Per non-NULL region: its most recent source, latest time and qty."""
    return top_sources_of_pairs(latest_per_source(trips))


def top_sources_of_pairs(pairs: DataFrame) -> DataFrame:
    """top_source_per_region from the (region, datasource, latest, n) summary."""
    pairs = pairs.where(F.col("region").isNotNull())
    ranked = pairs.select("region", "datasource", "latest",
                          F.sum("n").over(Window.partitionBy("region")).alias("qty"),
                          F.row_number().over(_recency_window()).alias("_rnk"))
    return ranked.where(F.col("_rnk") == 1).drop("_rnk")


def top_source_per_region(trips: DataFrame) -> DataFrame:
    """Each region's most recently reporting source with the region's qty."""
    return _top_sources(trips)


def latest_datasource(trips: DataFrame, top_regions: int | None = None, limit: int | None = 1) -> DataFrame:
    """See latest_datasource_of_pairs; computed from the trips."""
    return latest_datasource_of_pairs(latest_per_source(trips), top_regions, limit)


def latest_datasource_of_pairs(pairs: DataFrame, top_regions: int | None = None,
                               limit: int | None = 1) -> DataFrame:
    """Region and source of the most recent trip, its time and the region's qty.

    top_regions restricts the report to the regions with the most trips (ties
    to the region that sorts first); None (the default) lets every
    region take part. The result is ordered by latest (NULL first), then
    region, and cut to `limit` rows (None keeps all).
    """
    top = top_sources_of_pairs(pairs)
    if top_regions is not None:
        w = Window.orderBy(F.desc("qty"), F.asc("region"))
        top = top.withColumn("_vol", F.row_number().over(w)).where(F.col("_vol") <= top_regions).drop("_vol")
    out = top.orderBy(F.desc_nulls_first("latest"), F.asc("region"))
    out = out.select("region", "datasource", "latest", F.col("qty").cast("bigint").alias("qty"))
    return out.limit(limit) if limit is not None else out


def sources_by_recency(trips: DataFrame) -> DataFrame:
    """All (region, datasource) pairs with a region, newest first, with pos."""
    pairs = latest_per_source(trips).where(F.col("region").isNotNull())
    w = Window.orderBy(F.desc_nulls_first("latest"), F.asc("region"), F.asc_nulls_first("datasource"))
    return pairs.select(F.row_number().over(w).alias("pos"), "region", "datasource", "latest")


def trips_with_region_totals(trips: DataFrame) -> DataFrame:
    """Each trip with a region, plus that region's trip count.

    The per-region counts are written first, so their size is known when the
    join is planned and the trips stay where they are.
    """
    path = f"{scratch_dir(trips.sparkSession, 'region-totals')}/totals"
    trips.where(F.col("region").isNotNull()).groupBy("region").agg(F.count(F.lit(1)).alias("qty")).write.parquet(path)
    counts = trips.sparkSession.read.parquet(path)
    return (trips.where(F.col("region").isNotNull())
            .join(counts, "region", "inner")
            .select("id", "region", "datasource", "datetime", "qty"))


def distinct_regions(trips: DataFrame) -> DataFrame:
    """Every distinct region value, NULL included."""
    return trips.select("region").distinct()


def regions_for_datasource(trips: DataFrame, source: str = "cheap_mobile") -> DataFrame:
    """Distinct regions of the rows whose datasource equals `source` exactly."""
    return trips.where(F.col("datasource") == F.lit(source)).select("region").distinct()


def merge_pairs(*summaries: DataFrame) -> DataFrame:
    """Combine (region, datasource, latest, n) summaries of disjoint trip sets."""
    union = summaries[0]
    for s in summaries[1:]:
        union = union.unionByName(s)
    return union.groupBy("region", "datasource").agg(F.max("latest").alias("latest"),
                                                     F.sum("n").cast("bigint").alias("n"))


def source_region_coverage(trips: DataFrame) -> DataFrame:
    """Per datasource (NULL included): sorted distinct regions, their number,
    and whether it has rows without region.

    Pairs are made distinct first, so the per-source list holds each region
    once; its length is bounded by the number of regions.
    """
    pairs = trips.select("datasource", "region").distinct()
    agg = pairs.groupBy("datasource").agg(
        F.array_sort(F.collect_list("region")).alias("regions"),
        F.max(F.col("region").isNull()).alias("has_null_region"))
    return agg.select("datasource", "regions", F.size("regions").alias("n_regions"), "has_null_region")


def source_activity_span(trips: DataFrame) -> DataFrame:
    """Per (region, datasource): first and last trip, trips and active days."""
    timed = trips.where(F.col("datetime").isNotNull())
    return timed.groupBy("region", "datasource").agg(
        F.min("datetime").alias("first"), F.max("datetime").alias("last"),
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct(F.to_date("datetime")).alias("active_days"))


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips per calendar day, region and datasource."""
    timed = trips.where(F.col("datetime").isNotNull())
    return timed.groupBy(F.to_date("datetime").alias("day"), "region", "datasource").agg(
        F.count(F.lit(1)).alias("trips"))


def hourly_trip_profile(trips: DataFrame) -> DataFrame:
    """Per region and hour of day: trips and their share of the region's trips."""
    timed = trips.where(F.col("region").isNotNull() & F.col("datetime").isNotNull())
    hourly = timed.groupBy("region", F.hour("datetime").alias("hour")).agg(F.count(F.lit(1)).alias("trips"))
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("region"))
    return hourly.select("region", "hour", "trips", share.alias("share"))


def dashboard_cube(trips: DataFrame) -> DataFrame:
    """Trips and distinct trips by month, region and source, with all subtotals.

    A flag (all_months, all_regions, all_sources) marks a column that a row
    does not group by, so a total differs from a missing value. A trip key
    belongs to one month, so distinct keys are found for the four groupings of
    region and source only, and then added up over the months.
    """
    pair = ["region", "datasource"]
    per_key = trips.groupBy(*TRIP_KEY, *pair).agg(F.count(F.lit(1)).alias("n"))
    keys = per_key.groupingSets([[*TRIP_KEY, *some] for some in (pair, pair[:1], pair[1:], [])], *TRIP_KEY, *pair).agg(
        F.grouping("region").alias("no_region"), F.grouping("datasource").alias("no_source"), F.sum("n").alias("n"))
    group = [*pair, "all_regions", "all_sources"]
    months = keys.groupBy(F.trunc("datetime", "month").alias("month"), *pair, (F.col("no_region") == 1).alias("all_regions"),
                          (F.col("no_source") == 1).alias("all_sources")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("keys"))
    return months.groupingSets([["month", *group], group], "month", *group).agg(
        (F.grouping("month") == 1).alias("all_months"), F.sum("n").alias("trips"), F.sum("keys").alias("distinct_trips")).select(
        "month", *pair, "all_months", "all_regions", "all_sources", "trips", "distinct_trips")
