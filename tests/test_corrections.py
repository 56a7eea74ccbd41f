"""Verification, quarantine reload and retraction: reference SQL, and the state they leave behind."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, spark_rows
from tripwright.plans import corrections, loads, reports
from tripwright.schemas import TRIP_COLS, WEEKLY_KEY
from tripwright.session import scratch_dir
from tripwright.sources import tables

CASES = [(corrections.verify_committed_loads, corrections.VERIFY_COMMITTED_LOADS_SQL),
         (corrections.reload_quarantined_trips, corrections.RELOAD_QUARANTINED_TRIPS_SQL),
         (corrections.retract_delivery, corrections.RETRACT_DELIVERY_SQL),
         (reports.dashboard_cube, reports.DASHBOARD_CUBE_SQL),
         (reports.area_flows, reports.AREA_FLOWS_SQL),
         (reports.trip_register, reports.TRIP_REGISTER_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base_dir = request.getfixturevalue(folder)
    assert_same(job(spark, base_dir), base_dir, sql)


def test_lost_trips_are_set_aside(spark, sf001):
    root = scratch_dir(spark, "verify")
    lost = sum(r["lost"] for r in corrections.verify_committed_loads(spark, sf001, root).collect())
    aside = spark.read.parquet(f"{root}/lost_trips")
    assert lost == aside.select("delivery_id", *TRIP_COLS[1:2], *TRIP_COLS[3:]).distinct().count()


def test_recovered_lines_leave_the_quarantine_and_load_once(spark, sf001):
    root = scratch_dir(spark, "reload")
    assert corrections.reload_quarantined_trips(spark, sf001, region_limit=10, root=root).count() == 0
    wh = loads.warehouse_for(spark, sf001, root)
    before, stored, weeks = wh.quarantine(spark).count(), wh.trips(spark).count(), wh.weekly(spark).count()
    appended = corrections.reload_quarantined_trips(spark, sf001, root=root).count()
    left = wh.quarantine(spark).collect()
    assert appended > 0 and wh.trips(spark).count() == stored + appended and wh.weekly(spark).count() > weeks
    assert 0 < len(left) < before
    assert all(r["reason"] != "region_too_long" or len(r["region"]) > 100 or len(r["datasource"] or "") > 100 for r in left)
    assert corrections.reload_quarantined_trips(spark, sf001, root=root).count() == 0


def test_a_retracted_delivery_leaves_no_trace(spark, sf001):
    root = scratch_dir(spark, "retract")
    changed = corrections.retract_delivery(spark, sf001, root=root)
    wrong = changed.where("change = 'removed'").first()["delivery_id"]
    wh = loads.warehouse_for(spark, sf001, root)
    without = loads.warehouse_for(spark, sf001)
    from tripwright.plans.ingest import load_deliveries
    load_deliveries(spark, tables.trip_rows(spark, sf001), tables.deliveries(spark, sf001).where(f"delivery_id <> {wrong}"), without)
    assert spark_rows(wh.trips(spark), TRIP_COLS) == spark_rows(without.trips(spark), TRIP_COLS)
    ids = wh.trips(spark).select("id")
    assert ids.count() == ids.distinct().count()
    weeks = wh.weekly(spark)
    from tripwright.operators.weekly import rebuild_weekly_counts
    assert spark_rows(weeks, WEEKLY_KEY) == spark_rows(rebuild_weekly_counts(without.trips(spark)), WEEKLY_KEY)
    assert spark_rows(wh.source_pairs(spark)) == spark_rows(without.source_pairs(spark))


def test_only_lines_with_the_trips_keys_are_looked_at(spark):
    from tripwright.plans.corrections import lines_with

    at = "2025-01-01 10:00:00"
    raw = [(1, 1, 1, "A", "POINT (1 2)", "POINT (3 4)", at, "x"), (2, 1, 2, "far too long a name", "POINT (1 2)", "POINT (3 4)", at, "x"),
           (3, 1, 3, "A", "POINT (1 9)", "POINT (3 4)", at, "x"), (4, 2, 1, "A", "POINT (1 2)", "POINT (3 4)", "NA", "x")]
    lines = spark.createDataFrame(raw, "seq bigint, delivery_id bigint, line_no bigint, region string, origin_coord string, "
                                       "destination_coord string, datetime string, datasource string")
    trips = spark.sql(f"SELECT timestamp_ntz'{at}' AS datetime, '1' AS lat_origin, '2' AS long_origin, '3' AS lat_destination, '4' AS long_destination")
    assert sorted(r["seq"] for r in lines_with(lines, trips).collect()) == [1, 2]
