"""Data-quality, run-log and approximate-analysis jobs over the tables under `base_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import approx, clean, quality, runs
from tripwright.plans.cleaning import (CLEAN_TRIPS_SQL, FIRST_LINES_SQL, NORMALIZED_LINES_SQL,
                                       QUARANTINE_BAD_ROWS_SQL)
from tripwright.sources import tables


def delivery_duplicate_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = clean.normalize_null_tokens(tables.trip_rows(spark, base_dir))
    return quality.delivery_duplicate_rates(lines)


def replayed_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.replayed_deliveries(tables.trip_rows(spark, base_dir), tables.deliveries(spark, base_dir))


def late_trip_counts(spark: SparkSession, base_dir: str, threshold_days: float = 7) -> DataFrame:
    cleaned = clean.clean_trips(tables.trip_rows(spark, base_dir))
    return quality.late_trip_counts(cleaned, tables.deliveries(spark, base_dir), threshold_days * 24)


def repeated_trip_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.repeated_trip_keys(tables.warehouse_trips(spark, base_dir))


def null_key_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.null_key_trips(tables.warehouse_trips(spark, base_dir))


def invalid_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.invalid_coordinates(clean.clean_trips(tables.trip_rows(spark, base_dir)))


def region_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = clean.normalize_null_tokens(tables.trip_rows(spark, base_dir))
    return quality.region_name_variants(lines)


def validate_delivery_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.validate_delivery_headers(tables.deliveries(spark, base_dir))


def run_duration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.run_duration_report(tables.load_runs(spark, base_dir))


def failed_run_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.failed_run_errors(tables.load_runs(spark, base_dir))


def pending_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.pending_deliveries(tables.deliveries(spark, base_dir), tables.load_runs(spark, base_dir))


def approx_distinct_trips_per_region(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_trips_per_region(clean.clean_trips(tables.trip_rows(spark, base_dir)))


def approx_lag_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    cleaned = clean.clean_trips(tables.trip_rows(spark, base_dir))
    return approx.approx_lag_quantiles(quality.lag_hours(cleaned, tables.deliveries(spark, base_dir)))



def quarantine_reason_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file and reason: how many deduplicated lines the cleaning rejects, and their share."""
    return quality.quarantine_reason_counts(clean.dedup_keep_first(tables.trip_rows(spark, base_dir)))

# Reference SQL (DuckDB dialect) stating what the quality and run-log jobs
# return, over the tables registered as views under their names.

_FIELDS = ["region", "origin_coord", "destination_coord", "datetime", "datasource"]

VALIDATE_DELIVERY_HEADERS_SQL = """
SELECT delivery_id, ok AS header_ok,
  CASE WHEN header IS NULL OR header = '' THEN 'missing_header' WHEN NOT ok THEN 'bad_columns' END AS reason,
  CAST(CASE WHEN header IS NULL THEN 0 ELSE len(string_split(header, ',')) END AS INTEGER) AS n_columns
FROM (
  SELECT delivery_id, header,
    coalesce(len(list_filter(string_split(header, ','), lambda x: x = 'region')) = 1
      AND len(list_filter(string_split(header, ','), lambda x: x = 'origin_coord')) = 1
      AND len(list_filter(string_split(header, ','), lambda x: x = 'destination_coord')) = 1
      AND len(list_filter(string_split(header, ','), lambda x: x = 'datetime')) = 1
      AND len(list_filter(string_split(header, ','), lambda x: x = 'datasource')) = 1
      AND len(list_filter(string_split(header, ','),
              lambda x: x NOT IN ('region', 'origin_coord', 'destination_coord', 'datetime', 'datasource') AND x <> '')) = 0,
      false) AS ok
  FROM deliveries) h
"""

DELIVERY_DUPLICATE_RATES_SQL = f"""
SELECT delivery_id, count(*) AS lines,
  count(DISTINCT ({', '.join(_FIELDS)})) AS distinct_lines,
  count(DISTINCT (origin_coord, destination_coord, datetime)) AS distinct_keys,
  1 - count(DISTINCT (origin_coord, destination_coord, datetime)) / count(*) AS dup_rate
FROM ({NORMALIZED_LINES_SQL}) n GROUP BY delivery_id
"""

REPLAYED_DELIVERIES_SQL = f"""
WITH d AS (
  SELECT delivery_id, file_name, row_number() OVER (ORDER BY arrived_at, delivery_id) AS pos FROM deliveries
), n AS (SELECT delivery_id, count(*) AS lines FROM trip_rows GROUP BY delivery_id),
dl AS (SELECT d.*, coalesce(n.lines, 0) AS lines FROM d LEFT JOIN n USING (delivery_id)),
pairs AS (
  SELECT a.delivery_id, b.delivery_id AS original_id, a.lines, b.pos AS opos, a.file_name = b.file_name AS same_name
  FROM dl a JOIN dl b ON a.lines = b.lines AND b.pos < a.pos
), bad AS (
  SELECT p.delivery_id, p.original_id FROM pairs p JOIN trip_rows x ON x.delivery_id = p.delivery_id
  LEFT JOIN trip_rows y ON y.delivery_id = p.original_id AND y.line_no = x.line_no
  WHERE y.line_no IS NULL OR {' OR '.join(f'x.{c} IS DISTINCT FROM y.{c}' for c in _FIELDS)}
  GROUP BY ALL
), eq AS (
  SELECT p.* FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM bad b WHERE b.delivery_id = p.delivery_id
                                           AND b.original_id = p.original_id)
)
SELECT delivery_id, arg_min(original_id, opos) AS original_id, any_value(lines) AS lines,
  arg_min(same_name, opos) AS same_name
FROM eq GROUP BY delivery_id
"""

LATE_TRIP_COUNTS_SQL = f"""
SELECT c.delivery_id, count(*) AS trips,
  count(*) FILTER (WHERE epoch_us(d.arrived_at) - epoch_us(c.datetime) > 7 * 24 * 3600 * 1000000::BIGINT) AS late,
  count(*) FILTER (WHERE epoch_us(d.arrived_at) - epoch_us(c.datetime) < 0) AS future,
  max(epoch_us(d.arrived_at) - epoch_us(c.datetime)) / 3600000000.0 AS max_lag_hours
FROM ({CLEAN_TRIPS_SQL}) c JOIN deliveries d USING (delivery_id)
WHERE c.datetime IS NOT NULL GROUP BY c.delivery_id
"""

REPEATED_TRIP_KEYS_SQL = """
SELECT datetime, lat_origin, long_origin, lat_destination, long_destination, count(*) AS rows,
  count(DISTINCT datasource) AS sources
FROM warehouse_trips
WHERE datetime IS NOT NULL AND lat_origin IS NOT NULL AND long_origin IS NOT NULL
  AND lat_destination IS NOT NULL AND long_destination IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""

NULL_KEY_TRIPS_SQL = """
SELECT region, datetime, datasource, lat_origin, long_origin, lat_destination, long_destination, count(*) AS copies
FROM warehouse_trips
WHERE datetime IS NULL OR lat_origin IS NULL OR long_origin IS NULL OR lat_destination IS NULL
  OR long_destination IS NULL
GROUP BY ALL
"""

_PLAIN = "'-?[0-9]+([.][0-9]+)?'"

INVALID_COORDINATES_SQL = f"""
SELECT * FROM (
  SELECT seq, field, CASE WHEN value IS NULL THEN 'null'
    WHEN NOT regexp_full_match(value, {_PLAIN}) THEN 'not_number'
    WHEN abs(CAST(value AS DOUBLE)) > bound THEN 'out_of_range' END AS problem, value
  FROM (
    SELECT seq, 'lat_origin' AS field, lat_origin AS value, 180.0 AS bound FROM ({CLEAN_TRIPS_SQL}) c
    UNION ALL SELECT seq, 'long_origin', long_origin, 90.0 FROM ({CLEAN_TRIPS_SQL}) c
    UNION ALL SELECT seq, 'lat_destination', lat_destination, 180.0 FROM ({CLEAN_TRIPS_SQL}) c
    UNION ALL SELECT seq, 'long_destination', long_destination, 90.0 FROM ({CLEAN_TRIPS_SQL}) c) f
) p WHERE problem IS NOT NULL
"""

RUN_DURATION_REPORT_SQL = """
SELECT delivery_id, count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failures,
  min(started_at) AS first_start, max(finished_at) AS last_end,
  CAST(floor(sum(epoch_us(finished_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS run_seconds,
  coalesce(bool_or(status = 'success'), false) AS committed, coalesce(bool_or(status = 'running'), false) AS open
FROM load_runs GROUP BY delivery_id
"""

FAILED_RUN_ERRORS_SQL = """
SELECT CASE WHEN strpos(message, chr(10)) > 0 THEN substr(message, 1, strpos(message, chr(10)) - 1)
            ELSE message END AS headline,
  count(*) AS runs, count(DISTINCT delivery_id) AS deliveries, list_sort(list(DISTINCT stage)) AS stages,
  max(started_at) AS last_seen
FROM load_runs WHERE status = 'failed' GROUP BY 1
"""

PENDING_DELIVERIES_SQL = """
WITH last AS (
  SELECT delivery_id, status, stage, count(*) OVER (PARTITION BY delivery_id) AS attempts,
    row_number() OVER (PARTITION BY delivery_id ORDER BY attempt DESC, started_at DESC, run_id DESC) AS rn,
    bool_or(status = 'success') OVER (PARTITION BY delivery_id) AS ok
  FROM load_runs
)
SELECT d.delivery_id, d.file_name, d.arrived_at, l.status AS last_status, l.stage AS last_stage,
  coalesce(l.attempts, 0) AS attempts,
  CAST(row_number() OVER (ORDER BY d.arrived_at, d.delivery_id) AS INTEGER) AS queue_pos
FROM deliveries d LEFT JOIN (SELECT * FROM last WHERE rn = 1) l USING (delivery_id)
WHERE NOT coalesce(l.ok, false)
"""

# Outer white space as the Spark job trims it (Unicode white space), spelled
# out for DuckDB's trim.
_WHITE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(8232) || chr(8233)"

REGION_NAME_VARIANTS_SQL = f"""
SELECT lower(trim(region, {_WHITE})) AS norm, list_sort(list(DISTINCT region)) AS variants, count(*) AS lines
FROM ({NORMALIZED_LINES_SQL}) n WHERE region IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT region) >= 2
"""

QUARANTINE_REASON_COUNTS_SQL = f"""
SELECT q.delivery_id, q.reason, count(*) AS lines, count(*) / any_value(t.n) AS share
FROM ({QUARANTINE_BAD_ROWS_SQL}) q
JOIN (SELECT delivery_id, count(*) AS n FROM ({FIRST_LINES_SQL}) f GROUP BY 1) t USING (delivery_id)
GROUP BY q.delivery_id, q.reason
"""
