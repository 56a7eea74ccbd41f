"""Access to the trip tables stored as Parquet under one base folder.

Each table is one Parquet dataset named `<name>.parquet`. Readers select only
the columns a job needs, so Spark prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("trip_rows", "deliveries", "warehouse_trips", "weekly_area_counts", "load_runs", "areas")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table `name` from `base_dir`."""
    return spark.read.parquet(table_path(base_dir, name))


def trip_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw delivered lines: seq, delivery_id, line_no and the five raw text fields."""
    return read_table(spark, base_dir, "trip_rows")


def deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "deliveries")


def warehouse_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "warehouse_trips")


def weekly_area_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weekly_area_counts")


def load_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "load_runs")


def areas(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "areas")
