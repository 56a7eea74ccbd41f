"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.session import scratch_dir

#: Stands in for a null id while documents are compared: a null id sorts last.
LAST_ID = 2**63 - 1


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the shared scratch folder and read it back.

    Everything built on the result reads the same stored rows, also after an
    executor is lost, and nothing before it is computed again.
    """
    path = f"{scratch_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores in front until no column of `df` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def known_id(name: str = "doc_id") -> Column:
    """The id as a bigint, with nulls last."""
    return F.coalesce(F.col(name).cast("bigint"), F.lit(LAST_ID))


def original_id(column: Column) -> Column:
    """Undo `known_id`."""
    return F.when(column != LAST_ID, column)


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
