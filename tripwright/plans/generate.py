"""Synthetic deliveries for volume tests, drawn from the values of delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.sources import generate, tables


def synthetic_trips(spark: SparkSession, base_dir: str, n: int | None = None, seed: int = 42,
                    target: str | None = None) -> DataFrame:
    """n raw lines (default: as many as trip_rows holds) drawn from trip_rows' distinct field values.

    With `target`, the lines are also written there as headed CSV deliveries of at most 50,000 lines.
    """
    lines = tables.trip_rows(spark, base_dir)
    count = lines.count() if n is None else n
    out = generate.synthetic_lines(spark, count, seed, generate.value_lists(lines))
    if target is not None:
        generate.write_deliveries(out, target)
    return out
