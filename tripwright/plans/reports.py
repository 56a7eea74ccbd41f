"""Report jobs over the warehouse tables under `base_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import clean, geo, register, reports
from tripwright.plans.cleaning import CLEAN_TRIPS_SQL
from tripwright.sources.tables import areas, deliveries, trip_rows, warehouse_trips


def latest_datasource(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region and source of the most recent warehouse trip, with the region's trip count."""
    return reports.latest_datasource(warehouse_trips(spark, base_dir))


def latest_datasource_top_two(spark: SparkSession, base_dir: str) -> DataFrame:
    """latest_datasource restricted to the two regions with the most trips."""
    return reports.latest_datasource(warehouse_trips(spark, base_dir), top_regions=2)


def region_trip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.region_trip_counts(warehouse_trips(spark, base_dir))


def regions_by_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.regions_by_volume(warehouse_trips(spark, base_dir))


def latest_per_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.latest_per_source(warehouse_trips(spark, base_dir))


def rank_sources_by_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.rank_sources_by_recency(warehouse_trips(spark, base_dir))


def top_source_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_source_per_region(warehouse_trips(spark, base_dir))


def sources_by_recency(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.sources_by_recency(warehouse_trips(spark, base_dir))


def trips_with_region_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.trips_with_region_totals(warehouse_trips(spark, base_dir))


def distinct_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.distinct_regions(warehouse_trips(spark, base_dir))


def regions_for_datasource(spark: SparkSession, base_dir: str, source: str = "cheap_mobile") -> DataFrame:
    """Regions in which `source` (default 'cheap_mobile') reported trips."""
    return reports.regions_for_datasource(warehouse_trips(spark, base_dir), source)


def source_region_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.source_region_coverage(warehouse_trips(spark, base_dir))


def source_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.source_activity_span(warehouse_trips(spark, base_dir))


def daily_trip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.daily_trip_counts(warehouse_trips(spark, base_dir))


def hourly_trip_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.hourly_trip_profile(warehouse_trips(spark, base_dir))


def dashboard_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse trips by month, region and source, with all subtotals, for dashboards."""
    return reports.dashboard_cube(warehouse_trips(spark, base_dir))


def area_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many warehouse trips go from each named area to each other."""
    return geo.area_flows(warehouse_trips(spark, base_dir), areas(spark, base_dir))


def trip_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per real trip of all deliveries, with every source that reported it."""
    return register.trip_register(clean.clean_trips(trip_rows(spark, base_dir)), deliveries(spark, base_dir))


# Reference SQL (DuckDB dialect) stating what the report jobs return, over the
# tables registered as views under their names. Used as tests of the jobs.

REGION_TRIP_COUNTS_SQL = "SELECT region, count(region) AS qty FROM warehouse_trips GROUP BY region"

REGIONS_BY_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY qty DESC, region ASC NULLS LAST) AS INTEGER) AS pos, region, qty
FROM ({REGION_TRIP_COUNTS_SQL}) c
"""

LATEST_PER_SOURCE_SQL = """
SELECT region, datasource, max(datetime) AS latest, count(*) AS n
FROM warehouse_trips GROUP BY region, datasource
"""

RANK_SOURCES_BY_RECENCY_SQL = f"""
SELECT region, datasource, latest,
  CAST(row_number() OVER (PARTITION BY region ORDER BY latest DESC NULLS FIRST, datasource ASC NULLS FIRST) AS INTEGER) AS rnk
FROM ({LATEST_PER_SOURCE_SQL}) p WHERE region IS NOT NULL
"""

TOP_SOURCE_PER_REGION_SQL = f"""
SELECT r.region, r.datasource, r.latest, c.qty
FROM ({RANK_SOURCES_BY_RECENCY_SQL}) r JOIN ({REGION_TRIP_COUNTS_SQL}) c ON r.region = c.region
WHERE r.rnk = 1
"""

LATEST_DATASOURCE_SQL = f"""
SELECT region, datasource, latest, qty FROM ({TOP_SOURCE_PER_REGION_SQL}) t
ORDER BY latest DESC NULLS FIRST, region ASC LIMIT 1
"""

LATEST_DATASOURCE_TOP_TWO_SQL = f"""
SELECT t.region, t.datasource, t.latest, t.qty FROM ({TOP_SOURCE_PER_REGION_SQL}) t
WHERE t.region IN (SELECT region FROM ({REGION_TRIP_COUNTS_SQL}) c WHERE region IS NOT NULL
                   ORDER BY qty DESC, region ASC LIMIT 2)
ORDER BY t.latest DESC NULLS FIRST, t.region ASC LIMIT 1
"""

SOURCES_BY_RECENCY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY latest DESC NULLS FIRST, region ASC, datasource ASC NULLS FIRST) AS INTEGER) AS pos,
  region, datasource, latest
FROM ({LATEST_PER_SOURCE_SQL}) p WHERE region IS NOT NULL
"""

TRIPS_WITH_REGION_TOTALS_SQL = """
SELECT id, region, datasource, datetime, count(*) OVER (PARTITION BY region) AS qty
FROM warehouse_trips WHERE region IS NOT NULL
"""

DISTINCT_REGIONS_SQL = "SELECT DISTINCT region FROM warehouse_trips"

REGIONS_FOR_DATASOURCE_SQL = "SELECT DISTINCT region FROM warehouse_trips WHERE datasource = 'cheap_mobile'"

SOURCE_REGION_COVERAGE_SQL = """
SELECT datasource,
  list_sort(list(DISTINCT region) FILTER (WHERE region IS NOT NULL)) AS regions,
  CAST(count(DISTINCT region) AS INTEGER) AS n_regions,
  bool_or(region IS NULL) AS has_null_region
FROM warehouse_trips GROUP BY datasource
"""

SOURCE_ACTIVITY_SPAN_SQL = """
SELECT region, datasource, min(datetime) AS first, max(datetime) AS last, count(*) AS trips,
  count(DISTINCT CAST(datetime AS DATE)) AS active_days
FROM warehouse_trips WHERE datetime IS NOT NULL GROUP BY region, datasource
"""

DAILY_TRIP_COUNTS_SQL = """
SELECT CAST(datetime AS DATE) AS day, region, datasource, count(*) AS trips
FROM warehouse_trips WHERE datetime IS NOT NULL GROUP BY ALL
"""

HOURLY_TRIP_PROFILE_SQL = """
SELECT region, hour, trips, trips / sum(trips) OVER (PARTITION BY region) AS share FROM (
  SELECT region, CAST(hour(datetime) AS INTEGER) AS hour, count(*) AS trips
  FROM warehouse_trips WHERE region IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL) h
"""

_KEY_SQL = "datetime, lat_origin, long_origin, lat_destination, long_destination"

DASHBOARD_CUBE_SQL = f"""
SELECT month, region, datasource, grouping(month) = 1 AS all_months, grouping(region) = 1 AS all_regions,
  grouping(datasource) = 1 AS all_sources, count(*) AS trips, count(DISTINCT ({_KEY_SQL})) AS distinct_trips
FROM (SELECT *, CAST(date_trunc('month', datetime) AS DATE) AS month FROM warehouse_trips) w
GROUP BY CUBE (month, region, datasource) HAVING count(*) > 0
"""

_COORDS = ["lat_origin", "long_origin", "lat_destination", "long_destination"]
_NUMBERS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _COORDS)
_PLAIN = " AND ".join(f"regexp_full_match({c}, '-?[0-9]+([.][0-9]+)?')" for c in _COORDS)

AREA_FLOWS_SQL = f"""
WITH t AS (SELECT id, {_NUMBERS} FROM warehouse_trips WHERE {_PLAIN}),
starts AS (SELECT t.*, a.area_id AS from_area_id FROM t JOIN areas a
  ON lat_origin BETWEEN min_lon AND max_lon AND long_origin BETWEEN min_lat AND max_lat),
totals AS (SELECT from_area_id, count(*) AS n FROM starts GROUP BY 1)
SELECT from_area_id, a.area_id AS to_area_id, count(*) AS trips, count(*) / any_value(n) AS share
FROM starts JOIN totals USING (from_area_id) JOIN areas a
  ON lat_destination BETWEEN min_lon AND max_lon AND long_destination BETWEEN min_lat AND max_lat
GROUP BY 1, 2
"""

TRIP_REGISTER_SQL = f"""
SELECT arg_min(seq, pos) AS first_seq, datetime, lat_origin AS origin_lon, long_origin AS origin_lat,
  lat_destination AS destination_lon, long_destination AS destination_lat,
  first(region ORDER BY pos) AS region, count(*) AS reports,
  coalesce(list_sort(list(DISTINCT datasource) FILTER (WHERE datasource IS NOT NULL)), []) AS sources
FROM (
  SELECT seq, datetime, region, datasource, {_NUMBERS.replace(" AS DOUBLE)", " AS DOUBLE) + 0")},
    row_number() OVER (ORDER BY arrived_at ASC NULLS LAST, delivery_id, seq) AS pos
  FROM ({CLEAN_TRIPS_SQL}) c LEFT JOIN (SELECT delivery_id, arrived_at FROM deliveries) d USING (delivery_id)
  WHERE datetime IS NOT NULL AND {_PLAIN}) n
WHERE abs(lat_origin) <= 180 AND abs(long_origin) <= 90 AND abs(lat_destination) <= 180 AND abs(long_destination) <= 90
GROUP BY ALL
"""
