"""Cleaning jobs over the raw delivered lines under `base_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import clean
from tripwright.schemas import NULL_TOKENS, RAW_FIELDS
from tripwright.session import scratch_dir
from tripwright.sources.tables import trip_rows


def normalize_null_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.normalize_null_tokens(trip_rows(spark, base_dir))


def dedup_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.dedup_keep_first(trip_rows(spark, base_dir))


def dedup_per_chunk(spark: SparkSession, base_dir: str, chunk_size: int = 100_000) -> DataFrame:
    return clean.dedup_per_chunk(trip_rows(spark, base_dir), chunk_size)


def parse_trip_datetime(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.parse_trip_datetime(trip_rows(spark, base_dir))


def strip_wkt_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.strip_wkt_points(trip_rows(spark, base_dir))


def split_coords(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.split_coords(trip_rows(spark, base_dir))


def split_coords_fixed_axes(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.split_coords(trip_rows(spark, base_dir), fix_axes=True)


def clean_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.clean_trips(trip_rows(spark, base_dir))


def quarantine_bad_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rejected lines to a quarantine table of their own and return what it holds."""
    table = f"{scratch_dir(spark, 'quarantine')}/quarantine"
    clean.quarantine_bad_rows(trip_rows(spark, base_dir)).write.parquet(table)
    return spark.read.parquet(table)


# Reference SQL (DuckDB dialect) stating what the cleaning jobs return, over
# the tables registered as views under their names. Used as tests of the jobs.

_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)


def _nullif_tokens(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


NORMALIZED_LINES_SQL = f"""
SELECT seq, delivery_id, line_no, {', '.join(_nullif_tokens(c) for c in RAW_FIELDS)}
FROM trip_rows
"""

FIRST_LINES_SQL = f"""
SELECT seq, delivery_id, line_no, region, origin_coord, destination_coord, datetime, datasource
FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_id, origin_coord, destination_coord, datetime
                               ORDER BY line_no) AS rn
  FROM ({NORMALIZED_LINES_SQL}) n
) d WHERE rn = 1
"""

FIRST_LINES_PER_CHUNK_SQL = f"""
SELECT seq, delivery_id, chunk, line_no, region, origin_coord, destination_coord, datetime, datasource
FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_id, chunk, origin_coord, destination_coord, datetime
                               ORDER BY line_no) AS rn
  FROM (SELECT *, CAST((line_no - 1) // 100000 AS BIGINT) AS chunk FROM ({NORMALIZED_LINES_SQL}) n0) n
) d WHERE rn = 1
"""

VALID_TIME_SQL = """(regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]{{1,6}})?')
  AND substr({c}, 1, 4) <> '0000' AND substr({c}, 12, 2) <= '23'
  AND try_cast(replace({c}, 'T', ' ') AS TIMESTAMP) IS NOT NULL)"""


def _parsed_time(c: str) -> str:
    return f"CASE WHEN {VALID_TIME_SQL.format(c=c)} THEN CAST(replace({c}, 'T', ' ') AS TIMESTAMP) END"


def reason_sql(region_limit: int = 10) -> str:
    return f"""CASE WHEN datetime IS NOT NULL AND NOT {VALID_TIME_SQL.format(c='datetime')} THEN 'bad_datetime'
  WHEN length(region) > {region_limit} THEN 'region_too_long'
  WHEN length(datasource) > 100 THEN 'datasource_too_long' END"""


REASON_SQL = reason_sql()


def _first_part(c: str) -> str:
    return f"CASE WHEN strpos({c}, ' ') > 0 THEN substr({c}, 1, strpos({c}, ' ') - 1) ELSE {c} END"


def _rest_part(c: str) -> str:
    return f"CASE WHEN strpos({c}, ' ') > 0 THEN substr({c}, strpos({c}, ' ') + 1) END"


def _stripped(c: str) -> str:
    return f"replace(replace({c}, 'POINT (', ''), ')', '')"


def clean_sql(first_lines_sql: str, extra: str = "", reason: str = REASON_SQL) -> str:
    """Clean trips of the given first-line rows (DuckDB)."""
    return f"""
SELECT seq, delivery_id, {extra} region, {_parsed_time('datetime')} AS datetime, datasource,
  {_first_part('o')} AS lat_origin, {_rest_part('o')} AS long_origin,
  {_first_part('d')} AS lat_destination, {_rest_part('d')} AS long_destination
FROM (SELECT *, {_stripped('origin_coord')} AS o, {_stripped('destination_coord')} AS d
      FROM ({first_lines_sql}) f WHERE ({reason}) IS NULL) g
"""


CLEAN_TRIPS_SQL = clean_sql(FIRST_LINES_SQL)

QUARANTINE_BAD_ROWS_SQL = f"""
SELECT seq, delivery_id, line_no, reason, region, datetime AS raw_datetime, datasource
FROM (SELECT *, {REASON_SQL} AS reason FROM ({FIRST_LINES_SQL}) f) g WHERE reason IS NOT NULL
"""

PARSE_TRIP_DATETIME_SQL = f"""
SELECT seq, datetime AS raw, {_parsed_time('datetime')} AS ts,
  CASE WHEN datetime IS NULL THEN NULL ELSE {VALID_TIME_SQL.format(c='datetime')} END AS valid
FROM ({NORMALIZED_LINES_SQL}) n
"""

STRIP_WKT_POINTS_SQL = f"""
SELECT seq, {_stripped('origin_coord')} AS origin, {_stripped('destination_coord')} AS destination
FROM ({NORMALIZED_LINES_SQL}) n
"""

SPLIT_COORDS_SQL = f"""
SELECT seq, {_first_part('o')} AS lat_origin, {_rest_part('o')} AS long_origin,
  {_first_part('d')} AS lat_destination, {_rest_part('d')} AS long_destination
FROM (SELECT seq, {_stripped('origin_coord')} AS o, {_stripped('destination_coord')} AS d
      FROM ({NORMALIZED_LINES_SQL}) n) s
"""

SPLIT_COORDS_FIXED_AXES_SQL = f"""
SELECT seq, lat_origin AS lon_origin, long_origin AS lat_origin,
  lat_destination AS lon_destination, long_destination AS lat_destination
FROM ({SPLIT_COORDS_SQL}) s
"""
