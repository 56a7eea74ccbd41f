"""Warehouse tables in a relational database, through Spark's JDBC source.

Connection settings (URL, user, password, driver) always come from the
caller. Rows are appended by column name: the DataFrame's columns are
selected in the table's order first, because JDBC inserts bind by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.schemas import TRIP_COLS

# Column types used when the append creates the trips table.
TRIP_TABLE_TYPES = ("region VARCHAR(10), datasource VARCHAR(100), lat_origin VARCHAR(100), "
                    "long_origin VARCHAR(100), lat_destination VARCHAR(100), long_destination VARCHAR(100)")


def append_trips(trips: DataFrame, url: str, table: str, properties: dict[str, str],
                 batch_size: int = 10_000, writers: int | None = None) -> None:
    """Append clean trips to `table`; the database enforces the column lengths.

    writers caps the number of parallel connections (None keeps the
    DataFrame's partitioning).
    """
    out = trips.select(*TRIP_COLS)
    if writers is not None:
        out = out.coalesce(writers)
    (out.write.mode("append").option("batchsize", batch_size)
     .option("createTableColumnTypes", TRIP_TABLE_TYPES)
     .jdbc(url, table, properties=properties))


def read_trips(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read the trips table back, with times as TIMESTAMP_NTZ."""
    props = {**properties, "preferTimestampNTZ": "true"}
    return spark.read.jdbc(url, table, properties=props).select(*TRIP_COLS)


def append_and_read_back(spark: SparkSession, trips: DataFrame, url: str, table: str,
                         properties: dict[str, str]) -> DataFrame:
    """Append clean trips by column name, then return the whole table as it now stands."""
    append_trips(trips, url, table, properties)
    return read_trips(spark, url, table, properties)
