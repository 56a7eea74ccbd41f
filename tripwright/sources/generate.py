"""Synthetic raw trip lines for volume tests of the ingest job.

Each field of each line is drawn independently and uniformly from its value
list: a 64-bit hash of (seed, field name, line number) taken modulo the list
length picks the list position. The lists are DataFrames indexed 1..m and
joined on the drawn position, so a list may be as large as the data itself
(every coordinate text ever delivered) without passing through the driver
or being broadcast blindly. The same parameters give the same lines on any
cluster and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.ids import with_surrogate_ids
from tripwright.schemas import RAW_FIELDS
from tripwright.session import scratch_dir


def value_lists(lines: DataFrame) -> dict[str, DataFrame]:
    """Per raw field: its distinct non-NULL values as (pos, value), pos 1..m in value order."""
    out = {}
    for f in RAW_FIELDS:
        values = lines.select(F.col(f).alias("value")).where(F.col("value").isNotNull()).distinct()
        path = f"{scratch_dir(lines.sparkSession, 'values')}/{f}"
        with_surrogate_ids(values, 0, order=["value"], id_col="pos", ordered=True).write.parquet(path)
        out[f] = lines.sparkSession.read.parquet(path)  # of known size: small lists are broadcast
    return out


def synthetic_lines(spark: SparkSession, n: int, seed: int, lists: dict[str, DataFrame]) -> DataFrame:
    """n lines (line_no 1..n) with each field drawn uniformly from its list."""
    sizes = {f: lists[f].count() for f in RAW_FIELDS}
    empty = [f for f, m in sizes.items() if m == 0]
    if empty:
        raise ValueError(f"empty value lists: {empty}")
    out = spark.range(1, n + 1).withColumnRenamed("id", "line_no")
    for f in RAW_FIELDS:
        draw = F.pmod(F.xxhash64(F.lit(seed), F.lit(f), F.col("line_no")), F.lit(sizes[f])) + F.lit(1)
        out = out.withColumn(f"_pos_{f}", draw.cast("bigint"))
    for f in RAW_FIELDS:
        picked = lists[f].select(F.col("pos").alias(f"_pos_{f}"), F.col("value").alias(f))
        out = out.join(picked, f"_pos_{f}")
    return out.select("line_no", *RAW_FIELDS)


def write_deliveries(lines: DataFrame, path: str, lines_per_file: int = 50_000) -> None:
    """Write synthetic lines as headed CSV files of at most `lines_per_file` lines, in order of line_no.

    Each delivery is a single file in a folder of its own, `path`/delivery_id=<number>.
    One task writes one delivery after another, and many tasks write at the same time.
    """
    delivery = F.ceil(F.col("line_no") / lines_per_file).alias("delivery_id")
    (lines.select(delivery, "line_no", *RAW_FIELDS).repartition("delivery_id").sortWithinPartitions("delivery_id", "line_no")
     .drop("line_no").write.mode("overwrite").partitionBy("delivery_id").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("escape", '"').option("emptyValue", '""').csv(path))
