"""The warehouse as catalog tables that SQL users read by name."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.plans.warehouse import Warehouse
from tripwright.schemas import COORD_COLS, REGION_MAX_LEN, TEXT_MAX_LEN
from tripwright.session import scratch_dir
from tripwright.sources import tables

#: Characters that each text column takes, at most.
LIMITS = {"region": REGION_MAX_LEN, **dict.fromkeys(["datasource", *COORD_COLS], TEXT_MAX_LEN)}


def fits(rows: DataFrame) -> F.Column:
    """Whether no text of a row is over its limit."""
    return reduce(lambda a, b: a & b, [F.coalesce(F.length(c) <= n, F.lit(True)) for c, n in LIMITS.items() if c in rows.columns], F.lit(True))


def create_table(spark: SparkSession, name: str, rows: DataFrame, location: str) -> None:
    """Create the catalog table `name` at `location`, holding those of `rows` that fit, unless it exists.

    Rows with a text over its limit go to `<location>-refused`. The table refuses
    such rows itself whenever more are inserted.
    """
    if spark.catalog.tableExists(name):
        return
    types = [(f.name, f"VARCHAR({LIMITS[f.name]})" if f.name in LIMITS else f.dataType.simpleString()) for f in rows.schema.fields]
    rows.where(~fits(rows)).write.parquet(f"{location}-refused")
    columns = ", ".join(f"`{c}` {t}" for c, t in types)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")
    rows.where(fits(rows)).write.insertInto(name)


def add_run(spark: SparkSession, wh: Warehouse, run: str, database: str) -> None:
    """Show the rows that a committed load run appended in the catalog tables as well."""
    for name, rows in (("trips_ldw", wh.appended_trips(spark, run)), ("trips_by_area_ldw", wh.appended_weekly(spark, run))):
        rows.select(*spark.table(f"{database}.{name}").columns).write.insertInto(f"{database}.{name}")


def describe_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Per column of a catalog table: its position, limit, and the table's rows and how many have a value."""
    types = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE {database}.{name}").collect()}
    columns = spark.table(f"{database}.{name}").columns
    limits = [int(types[c][8:-1]) if types[c].startswith("varchar(") else None for c in columns]
    rows = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                              F.lit(limit).cast("int").alias("max_chars"), F.count(F.lit(1)).alias("rows"), F.count(c).alias("filled"))
                     for i, (c, limit) in enumerate(zip(columns, limits), 1)])
    return spark.table(f"{database}.{name}").agg(rows.alias("found")).select(F.inline("found"))


def warehouse_catalog(spark: SparkSession, base_dir: str, database: str | None = None) -> DataFrame:
    """Create the tables of the warehouse under `base_dir` if absent, and describe them as another session reads them.

    database: default one of its own for each `base_dir`.
    """
    database = database or f"trips_{hashlib.sha256(base_dir.encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    readers = {"trips_ldw": tables.warehouse_trips, "trips_by_area_ldw": tables.weekly_area_counts}
    for name, read in readers.items():
        create_table(spark, f"{database}.{name}", read(spark, base_dir), f"{scratch_dir(spark, 'catalog')}/{name}")
    other = spark.newSession()
    return reduce(DataFrame.unionAll, [describe_table(other, database, name) for name in readers])


# Reference SQL (DuckDB dialect) over the tables registered as views under their names.

def _described_sql(name: str, table: str, columns: list[str]) -> str:
    rows = f"(SELECT * FROM {table} WHERE {' AND '.join(f'coalesce(length({c}) <= {LIMITS[c]}, true)' for c in columns if c in LIMITS)})"
    return " UNION ALL ".join(f"SELECT '{name}' AS table_name, '{c}' AS column_name, {i} AS position, {LIMITS.get(c, 'NULL')} AS max_chars, "
                              f"count(*) AS rows, count({c}) AS filled FROM {rows} r" for i, c in enumerate(columns, 1))


WAREHOUSE_CATALOG_SQL = " UNION ALL ".join([
    _described_sql("trips_ldw", "warehouse_trips", ["id", "region", "datetime", "datasource", *COORD_COLS]),
    _described_sql("trips_by_area_ldw", "weekly_area_counts", ["id", "region", "weekofyear", "count"])])
