"""Loads that stop or run side by side, merged files and catalog tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tripwright.plans import catalog, loads
from tripwright.plans.ingest import load_deliveries
from tripwright.plans.warehouse import DELIVERED_TRIPS, Warehouse
from tripwright.schemas import TRIP_COLS, TRIP_KEY
from tripwright.session import scratch_dir
from tripwright.sources import tables


@pytest.mark.parametrize("stage", ["stage", "merge_trips", "merge_weekly"])
def test_a_load_that_stops_shows_nothing(spark, sf0001, stage):
    wh = loads.warehouse_for(spark, sf0001, scratch_dir(spark, "stopped"))
    lines, deliveries = tables.trip_rows(spark, sf0001), tables.deliveries(spark, sf0001)

    def stop(reached: str) -> None:
        if reached == stage:
            raise InterruptedError(stage)

    with pytest.raises(InterruptedError):
        load_deliveries(spark, lines, deliveries, wh, on_stage=stop)
    assert wh.trips(spark).count() == tables.warehouse_trips(spark, sf0001).count()
    assert wh.weekly(spark).count() == tables.weekly_area_counts(spark, sf0001).count()
    assert wh.audit(spark).count() == wh.quarantine(spark).count() == 0


def test_parallel_loads_append_each_key_once(spark, sf0001):
    found = loads.parallel_inbox_loads(spark, sf0001)
    assert_same(found, sf0001, loads.PARALLEL_KEYS_SQL, TRIP_KEY)
    assert found.dropna(subset=TRIP_KEY).where("deliveries <> 1").count() == 0
    assert found.select("first_id").distinct().count() == found.count()


def test_an_overtaken_load_writes_its_trips_once(spark, sf0001, monkeypatch):
    wh = loads.warehouse_for(spark, sf0001, scratch_dir(spark, "overtaken"))
    lines, deliveries = tables.trip_rows(spark, sf0001), tables.deliveries(spark, sf0001)
    first = deliveries.agg(F.min("delivery_id")).first()[0]
    written, write = [], Warehouse.write_trips
    monkeypatch.setattr(Warehouse, "write_trips", lambda self, rows, run: (written.append(run), write(self, rows, run)))

    def overtake(reached: str) -> None:
        if reached == "stage":
            load_deliveries(spark, lines.where(F.col("delivery_id") == first), deliveries.where(F.col("delivery_id") == first), wh,
                            run="other", staging="staging/other")

    load_deliveries(spark, lines, deliveries.where(F.col("delivery_id") != first), wh, run="own", on_stage=overtake)
    assert written == ["other", "own"]
    trips = wh.appended_trips(spark)
    assert trips.select("id").distinct().count() == trips.count() > 0
    assert trips.dropna(subset=TRIP_KEY).groupBy(*TRIP_KEY).agg(F.count_distinct("delivery_id").alias("n")).where("n > 1").count() == 0


def test_compaction_keeps_every_row_in_few_files(spark, sf0001):
    root = scratch_dir(spark, "compact")
    found = loads.compact_warehouse(spark, sf0001, 50, root)
    assert_same(found, sf0001, loads.COMPACT_WAREHOUSE_SQL, ["month", "trips", "deliveries"])
    assert all(r["files"] <= 1 + 2 * r["trips"] / 50 for r in found.collect())
    wh = loads.warehouse_for(spark, sf0001, root)
    before, version = spark_rows(wh.all_trips(spark)), wh.snapshot(spark).version
    assert wh.compact(spark, "again", 50) and wh.snapshot(spark).version == version
    assert spark_rows(wh.all_trips(spark)) == before


def test_catalog_tables_keep_their_rows_and_refuse_long_texts(spark, sf0001):
    for _ in range(2):
        assert_same(catalog.warehouse_catalog(spark, sf0001, "catalog_test"), sf0001, catalog.WAREHOUSE_CATALOG_SQL)
    with pytest.raises(Exception, match="(?i)exceed.*length"):
        spark.sql("INSERT INTO catalog_test.trips_by_area_ldw VALUES (1, 'a region of more than ten letters', 1, 1)")


def test_a_load_reads_only_folders_that_may_hold_its_trips(spark, sf0001):
    """The trips of earlier runs are made up for the test, but for one run that holds trips of the delivery."""
    deliveries = tables.deliveries(spark, sf0001)
    lines = tables.trip_rows(spark, sf0001)
    first = load_deliveries(spark, lines, deliveries, Warehouse(scratch_dir(spark, "all"))).appended_trips
    month = first.where("datetime IS NOT NULL").groupBy(F.date_format("datetime", "yyyy-MM").alias("m")).count().orderBy(F.desc("count")).first()["m"]
    known = first.where(F.date_format("datetime", "yyyy-MM") == month).dropna(subset=TRIP_KEY).limit(3).collect()

    wh = Warehouse(scratch_dir(spark, "indexed"))
    wh.begin(spark)
    start = dt.datetime.strptime(month, "%Y-%m")
    for run in range(4):
        rows = [(None, run * 10 + i, "Nowhere", start + dt.timedelta(seconds=i), f"{run}.5", "1", "2", "3", "made up") for i in range(5)]
        made = spark.createDataFrame(rows, "delivery_id bigint, id bigint, region string, datetime timestamp_ntz, "
                                           "lat_origin string, long_origin string, lat_destination string, long_destination string, datasource string")
        wh.write_trips(made.select(*DELIVERED_TRIPS.names), f"made{run}")
        assert wh.commit(spark, f"made{run}")
    wh.write_trips(spark.createDataFrame(known, first.schema), "known")
    assert wh.commit(spark, "known")

    result = load_deliveries(spark, lines, deliveries, wh)
    assert result.compared == (3, 23)
    keys = {tuple(r[c] for c in TRIP_KEY) for r in known}
    expected = {row: n for row, n in spark_rows(first.select(*TRIP_COLS)).items()
                if tuple(row[TRIP_COLS.index(c)] for c in TRIP_KEY) not in keys}
    assert spark_rows(result.appended_trips.select(*TRIP_COLS)) == expected

    assert wh.compact(spark, "merged", 50)
    at = wh.snapshot(spark)
    assert at.of("trip_keys").keys() == at.of("source_pairs").keys() == at.of("trips").keys()
