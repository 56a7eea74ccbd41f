"""Surrogate ids without a global single-partition window.

Each row's position inside its partition is taken after a deterministic sort
within the partition; the per-partition row counts (one row per partition, so
their size is bounded by the partition count) are turned into offsets and
broadcast back. The ids are exactly start+1 .. start+n, each used once.

Partition number and position are physical facts of one execution: two
executions of the same plan may partition differently (adaptive coalescing,
range bounds sampled from differently ordered input). So the tagged rows are
checkpointed once, to the session's checkpoint folder, and both the counts
and the rows are read from that one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Columns that with_places adds.
PLACES = ["_pid", "_mid"]
_POS_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_surrogate_ids(df: DataFrame, start: int, order: list[str] | None = None,
                       id_col: str = "id", ordered: bool = False) -> DataFrame:
    """Add `id_col` numbering the rows start+1 .. start+n.

    order: columns giving the within-partition order (default: all columns).
    ordered=True range-partitions on `order` first, so ids follow that order
    globally (one extra shuffle); otherwise ids follow the existing
    partitioning, which costs no shuffle.
    """
    from tripwright.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return number_places(with_places(df, order, ordered).checkpoint(eager=True), start, id_col)


def with_places(df: DataFrame, order: list[str] | None = None, ordered: bool = False, one_task: bool = False) -> DataFrame:
    """Add the partition of each row and its position there. Write the result before it is numbered.

    one_task=True puts few rows in order in one partition, which takes no sample of them.
    """
    order = list(df.columns) if order is None else order
    base = df.repartition(1) if one_task else df.repartitionByRange(*order) if ordered else df
    return (base.sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id()))


def number_places(tagged: DataFrame, start: int, id_col: str = "id", one_task: bool = False) -> DataFrame:
    """Number the rows of a written copy of with_places start+1 .. start+n."""
    if one_task:
        return tagged.select((F.lit(start).cast("bigint") + F.col("_mid") + F.lit(1)).alias(id_col), *[c for c in tagged.columns if c not in PLACES])
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _POS_BITS)
    new_id = F.lit(start).cast("bigint") + F.col("_off") + pos + F.lit(1)
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(id_col, new_id)
    return out.select(id_col, *[c for c in tagged.columns if c not in PLACES])


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest id of a table, 0 when it is empty (one scalar to the driver)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0
