"""Invariants and physical-plan checks: what must hold whatever the data volume."""

from __future__ import annotations

from tests.compare import spark_rows
from tripwright.operators import clean, merge
from tripwright.plans import cleaning, loads
from tripwright.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_does_not_depend_on_partitioning(spark, sf001):
    base = spark_rows(cleaning.clean_trips(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        shuffled = clean.clean_trips(tables.trip_rows(spark, sf001).repartition(7, "region"))
        assert spark_rows(shuffled) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_rebuilt_weekly_counts_sum_to_timed_trips_with_a_region(spark, sf001):
    from pyspark.sql import functions as F
    total = loads.rebuild_weekly_counts(spark, sf001).agg(F.sum("count")).first()[0]
    trips = tables.warehouse_trips(spark, sf001).where("region IS NOT NULL AND datetime IS NOT NULL").count()
    assert total == trips


def test_merge_is_an_anti_join(spark, sf001):
    assert "LeftAnti" in plan_of(loads.new_trips_anti_join(spark, sf001))


def test_first_line_rule_is_limited_before_the_shuffle(spark, sf001):
    plan = plan_of(cleaning.dedup_keep_first(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_cleaning_never_gathers_all_lines_in_one_partition(spark, sf001):
    assert "SinglePartition" not in plan_of(cleaning.clean_trips(spark, sf001))


def test_null_key_rows_bypass_the_anti_join(spark, sf001):
    cleaned = clean.clean_trips(tables.trip_rows(spark, sf001))
    plan = plan_of(merge.new_trips_anti_join(cleaned, tables.warehouse_trips(spark, sf001)))
    assert "Union" in plan


def test_a_load_reads_only_the_months_it_touches(spark, sf001):
    from tripwright.plans.ingest import load_deliveries
    from tripwright.session import scratch_dir
    wh = loads.warehouse_for(spark, sf001, scratch_dir(spark, "months"))
    load_deliveries(spark, tables.trip_rows(spark, sf001), tables.deliveries(spark, sf001), wh)
    df = wh.trips(spark, months=["2025-02"])
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    files = [f for f in df.inputFiles() if "load_run=" in f]
    assert files and all("trip_month=2025-02" in f for f in files)
    assert "GreaterThanOrEqual(datetime,2025-02-01T00:00)" in plan
