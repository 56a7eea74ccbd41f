"""Jobs on what reports miss, over the tables under `base_dir`, and their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import clean, coverage
from tripwright.plans.cleaning import CLEAN_TRIPS_SQL, FIRST_LINES_SQL, NORMALIZED_LINES_SQL, clean_sql, reason_sql
from tripwright.schemas import COORD_COLS, TRIP_KEY
from tripwright.session import scratch_dir
from tripwright.sources.tables import areas, deliveries, trip_rows, warehouse_trips


def repair_regions(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The trips whose region is missing, misspelt or unknown, with the one they get. All clean trips are written to `target`."""
    target = target or f"{scratch_dir(spark, 'regions')}/repaired_trips"
    coverage.repair_regions(trip_rows(spark, base_dir), areas(spark, base_dir)).write.parquet(target)
    return spark.read.parquet(target).where("method IS NOT NULL").select("seq", "region", "new_region", "method")


def week_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How complete each region's weekly count was 0, 7, 30 and 90 days after the week."""
    return coverage.week_completeness(clean.clean_trips(trip_rows(spark, base_dir)), deliveries(spark, base_dir))


def source_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trips that each two sources share, and who reports them first."""
    return coverage.source_overlap(trip_rows(spark, base_dir), deliveries(spark, base_dir))


def origin_map_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warehouse trips by the map tile that they start in, at every zoom."""
    return coverage.origin_map_tiles(warehouse_trips(spark, base_dir))


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

_PLAIN_SQL = "regexp_full_match({c}, '-?[0-9]+([.][0-9]+)?')"
_PLAIN_ORIGIN_SQL = f"{_PLAIN_SQL.format(c='lat_origin')} AND {_PLAIN_SQL.format(c='long_origin')}"
_KEY_SQL = ", ".join(TRIP_KEY)

REPAIR_REGIONS_SQL = f"""
WITH k AS (SELECT DISTINCT region FROM areas WHERE region IS NOT NULL),
c AS (SELECT * FROM ({clean_sql(FIRST_LINES_SQL, reason=reason_sql(2**31 - 1))}) s WHERE region IS NULL OR region NOT IN (SELECT region FROM k)),
spelled AS (SELECT lower(trim(region)) AS name, min(region) AS r FROM k GROUP BY 1 HAVING count(*) = 1),
located AS (SELECT seq, min(a.region) AS r FROM (SELECT * FROM c WHERE {_PLAIN_ORIGIN_SQL}) c JOIN areas a
  ON TRY_CAST(lat_origin AS DOUBLE) BETWEEN min_lon AND max_lon AND TRY_CAST(long_origin AS DOUBLE) BETWEEN min_lat AND max_lat
  WHERE a.region IS NOT NULL GROUP BY 1 HAVING count(DISTINCT a.region) = 1)
SELECT seq, region, coalesce(s.r, l.r) AS new_region,
  CASE WHEN s.r IS NOT NULL THEN 'spelling' WHEN l.r IS NOT NULL THEN 'location' ELSE 'unknown' END AS method
FROM c LEFT JOIN spelled s ON s.name = lower(trim(c.region)) LEFT JOIN located l USING (seq)
"""

WEEK_COMPLETENESS_SQL = f"""
WITH t AS (SELECT region, datetime, min(arrived_at) AT TIME ZONE 'UTC' AS seen FROM ({CLEAN_TRIPS_SQL}) c JOIN deliveries USING (delivery_id)
  WHERE region IS NOT NULL AND datetime IS NOT NULL GROUP BY region, datetime, {', '.join(COORD_COLS)}),
d AS (SELECT unnest([0, 7, 30, 90]) AS delay_days),
w AS (SELECT region, CAST(date_trunc('week', datetime) AS DATE) AS week_start, delay_days, seen,
  (date_trunc('week', datetime) + to_days(CAST(7 + delay_days AS INTEGER))) AS until FROM t, d)
SELECT region, week_start, delay_days, count(*) AS trips, count(*) FILTER (seen <= until) AS known,
  count(*) FILTER (seen <= until) / count(*) AS share, (SELECT max(arrived_at) AT TIME ZONE 'UTC' FROM deliveries) >= until AS settled
FROM w GROUP BY region, week_start, delay_days, until
"""

SOURCE_OVERLAP_SQL = f"""
WITH r AS (SELECT {_KEY_SQL}, datasource, min(row(arrived_at, delivery_id, line_no, seq)) AS seen
  FROM ({clean_sql(NORMALIZED_LINES_SQL, extra='line_no,')}) c JOIN deliveries USING (delivery_id)
  WHERE {' AND '.join(f'{c} IS NOT NULL' for c in [*TRIP_KEY, 'datasource'])} GROUP BY ALL),
n AS (SELECT datasource, count(*) AS trips FROM r GROUP BY 1)
SELECT a.datasource, b.datasource AS other_source, trips, count(*) AS shared, count(*) FILTER (a.seen < b.seen) AS first, count(*) / trips AS share
FROM r a JOIN r b USING ({_KEY_SQL}) JOIN n ON n.datasource = a.datasource WHERE a.datasource <> b.datasource GROUP BY 1, 2, 3
"""

ORIGIN_MAP_TILES_SQL = f"""
WITH p AS (SELECT datasource, TRY_CAST(lat_origin AS DOUBLE) AS lon, TRY_CAST(long_origin AS DOUBLE) AS lat FROM warehouse_trips WHERE {_PLAIN_ORIGIN_SQL}),
z AS (SELECT unnest(range(15)) AS z)
SELECT CAST(z AS INTEGER) AS z, CAST(floor((lon + 180) / 360 * 2 ** z) AS BIGINT) AS x,
  CAST(floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * 2 ** z) AS BIGINT) AS y, count(*) AS trips, count(DISTINCT datasource) AS sources
FROM p, z WHERE lon >= -180 AND lon < 180 AND lat BETWEEN -85 AND 85 GROUP BY ALL
"""
