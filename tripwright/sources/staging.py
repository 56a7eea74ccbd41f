"""Parquet staging outputs of a load: dated, size-bounded, replaced per run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwright.schemas import CLEAN_TRIP_SCHEMA, TRIP_COLS, WEEKLY_SCHEMA


def load_date_stamp(run_date: dt.date) -> str:
    """Run date as used in staging folder names, 'MM_dd_yyyy'."""
    return run_date.strftime("%m_%d_%Y")


def write_staging(trips: DataFrame, weekly: DataFrame, staging_dir: str, run_date: dt.date,
                  max_rows: int = 100_000) -> None:
    """Replace the staging trips and weekly counts with this run's rows.

    Files are partitioned by load_date and hold at most `max_rows` rows each,
    so a large delivery becomes many bounded files written in parallel.
    """
    stamp = load_date_stamp(run_date)
    (trips.select(F.lit(stamp).alias("load_date"), *TRIP_COLS)
     .write.mode("overwrite").option("maxRecordsPerFile", max_rows)
     .partitionBy("load_date").parquet(f"{staging_dir}/trips"))
    (weekly.select(F.lit(stamp).alias("load_date"), "region", "weekofyear", "count")
     .write.mode("overwrite").option("maxRecordsPerFile", max_rows)
     .partitionBy("load_date").parquet(f"{staging_dir}/weekly"))


def read_staging_trips(spark: SparkSession, staging_dir: str) -> DataFrame:
    schema = T.StructType([*CLEAN_TRIP_SCHEMA.fields, T.StructField("load_date", T.StringType())])
    df = spark.read.schema(schema).option("basePath", f"{staging_dir}/trips").parquet(f"{staging_dir}/trips")
    return df.select("load_date", *TRIP_COLS)


def read_staging_weekly(spark: SparkSession, staging_dir: str) -> DataFrame:
    schema = T.StructType([*WEEKLY_SCHEMA.fields, T.StructField("load_date", T.StringType())])
    return spark.read.schema(schema).parquet(f"{staging_dir}/weekly").select("load_date", "region", "weekofyear", "count")
