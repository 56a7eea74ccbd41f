"""Load jobs: reference SQL, a brute-force sequential load, replays and reruns."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same, duck, spark_rows
from tripwright.plans import cleaning, ingest, loads, quality
from tripwright.sources import tables

CASES = [
    (loads.merge_trips, loads.MERGE_TRIPS_SQL),
    (loads.merge_trips_null_safe, loads.MERGE_TRIPS_NULL_SAFE_SQL),
    (loads.new_trips_anti_join, loads.NEW_TRIPS_ANTI_JOIN_SQL),
    (loads.distinct_staged_trips, loads.DISTINCT_STAGED_TRIPS_SQL),
    (loads.merge_weekly, loads.MERGE_WEEKLY_SQL),
    (loads.assign_trip_ids, loads.ASSIGN_TRIP_IDS_SQL),
    (loads.union_deliveries, loads.UNION_DELIVERIES_SQL),
    (loads.export_clean_trips_csv, loads.EXPORT_CLEAN_TRIPS_CSV_SQL),
    (loads.backfill_deliveries, loads.BACKFILL_DELIVERIES_SQL),
    (loads.resume_after_stop, loads.RESUME_AFTER_STOP_SQL),
    (loads.ingest_delivery, loads.INGEST_DELIVERY_SQL),
    (loads.ingest_audit, loads.INGEST_AUDIT_SQL),
    (loads.stage_delivery_files, loads.STAGE_DELIVERY_FILES_SQL),
    (loads.rebuild_weekly_counts, loads.REBUILT_WEEKLY_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[:4] + CASES[8:10], ids=[c[0].__name__ for c in CASES[:4] + CASES[8:10]])
def test_matches_reference_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _sequential_loads(base_dir: str):
    """Brute force: load the accepted deliveries one at a time, each against the warehouse so far."""
    con = duck(base_dir)
    order = con.execute(f"""
        SELECT d.delivery_id FROM deliveries d JOIN ({quality.VALIDATE_DELIVERY_HEADERS_SQL}) h USING (delivery_id)
        WHERE h.header_ok ORDER BY d.arrived_at, d.delivery_id""").fetchall()
    cols = "region, datetime, datasource, lat_origin, long_origin, lat_destination, long_destination"
    con.execute(f"CREATE TABLE wh AS SELECT {cols} FROM warehouse_trips")
    con.execute(f"CREATE TABLE clean AS {cleaning.CLEAN_TRIPS_SQL}")
    appended = []
    for (d,) in order:
        rows = con.execute(f"""
            SELECT DISTINCT {cols} FROM clean s WHERE delivery_id = {d} AND NOT EXISTS (
              SELECT 1 FROM wh w WHERE w.datetime = s.datetime AND w.lat_origin = s.lat_origin
                AND w.long_origin = s.long_origin AND w.lat_destination = s.lat_destination
                AND w.long_destination = s.long_destination)""").fetchall()
        con.executemany(f"INSERT INTO wh VALUES ({', '.join('?' * 7)})", rows)
        appended += [(d, *r) for r in rows]
    return appended


def test_backfill_equals_one_file_at_a_time(spark, sf001):
    from collections import Counter

    from tests.compare import norm
    got = spark_rows(loads.backfill_deliveries(spark, sf001).drop("id"))
    want = Counter(tuple(norm(v) for v in r) for r in _sequential_loads(sf001))
    assert got == want


def test_backfill_ids_are_new_and_unique(spark, sf001):
    out = loads.backfill_deliveries(spark, sf001)
    top = tables.warehouse_trips(spark, sf001).agg({"id": "max"}).first()[0]
    ids = [r["id"] for r in out.select("id").collect()]
    assert sorted(ids) == list(range(top + 1, top + 1 + len(ids)))


def test_rerun_appends_only_null_key_rows(spark, sf001):
    from tripwright.session import scratch_dir
    root = scratch_dir(spark, "rerun")
    lines, dels = tables.trip_rows(spark, sf001), tables.deliveries(spark, sf001)
    first = ingest.load_deliveries(spark, lines, dels, loads.warehouse_for(spark, sf001, root))
    assert first.appended_trips.count() > 0
    again = ingest.load_deliveries(spark, lines, dels, loads.warehouse_for(spark, sf001, root))
    keys = ["datetime", "lat_origin", "long_origin", "lat_destination", "long_destination"]
    complete = again.appended_trips.dropna(subset=keys)
    assert complete.count() == 0
    assert again.appended_weekly.count() == 0


def test_replayed_run_replaces_its_own_rows(spark, sf001):
    from tripwright.session import scratch_dir
    root = scratch_dir(spark, "replay")
    lines, dels = tables.trip_rows(spark, sf001), tables.deliveries(spark, sf001)
    wh = loads.warehouse_for(spark, sf001, root)
    first = spark_rows(ingest.load_deliveries(spark, lines, dels, wh, run="run-1").appended_trips)
    replay = spark_rows(ingest.load_deliveries(spark, lines, dels, wh, run="run-1").appended_trips)
    assert first == replay
    assert wh.trips(spark).count() == tables.warehouse_trips(spark, sf001).count() + sum(first.values())


def test_staging_files_are_bounded_and_dated(spark, sf001, tmp_path):
    import datetime as dt
    import glob

    import pyarrow.parquet as pq
    target = str(tmp_path / "staging")
    out = loads.stage_delivery_files(spark, sf001, run_date=dt.date(2025, 3, 7), max_rows=500, staging_dir=target)
    files = glob.glob(f"{target}/trips/load_date=03_07_2025/*.parquet")
    assert files and all(pq.ParquetFile(f).metadata.num_rows <= 500 for f in files)
    assert {r["load_date"] for r in out.select("load_date").distinct().collect()} == {"03_07_2025"}
    d = loads.next_pending_delivery(spark, sf001)
    sql = f"SELECT '03_07_2025' AS load_date, * EXCLUDE (seq, delivery_id) FROM ({cleaning.CLEAN_TRIPS_SQL}) c " \
          f"WHERE delivery_id = {d}"
    assert_same(out, sf001, sql)


def test_reserved_ids_continue_the_stored_ones(spark, sf001):
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql import functions as F

    from tripwright.session import scratch_dir
    wh = loads.warehouse_for(spark, sf001, scratch_dir(spark, "ids"))
    top = tables.warehouse_trips(spark, sf001).agg(F.max("id")).first()[0]
    with ThreadPoolExecutor(4) as pool:  # writers at the same time
        firsts = list(pool.map(lambda _: wh.reserve_ids(spark, "trips", 10), range(8)))
    assert sorted(firsts) == [top + 10 * i for i in range(8)]


def test_warehouse_tables_can_be_queried_with_sql(spark, sf001):
    from tripwright.session import scratch_dir
    wh = loads.warehouse_for(spark, sf001, scratch_dir(spark, "views"))
    ingest.load_deliveries(spark, tables.trip_rows(spark, sf001), tables.deliveries(spark, sf001), wh)
    wh.register_views(spark)
    total = spark.sql("SELECT count(*) FROM trips_ldw").first()[0]
    assert total == wh.trips(spark).count()
    staged = spark.sql("SELECT count(*) FROM trips_stg").first()[0]
    assert staged == spark.sql("SELECT sum(staged) FROM load_audit").first()[0]


def test_a_second_resume_appends_only_null_key_rows(spark, sf001):
    from tripwright.session import scratch_dir
    root = scratch_dir(spark, "resume")
    first = loads.resume_after_stop(spark, sf001, root)
    assert first.count() > 0
    again = loads.resume_after_stop(spark, sf001, root)
    keys = ["datetime", "lat_origin", "long_origin", "lat_destination", "long_destination"]
    assert again.dropna(subset=keys).count() == 0
    assert again.count() <= first.count() - first.dropna(subset=keys).count()


def test_a_load_deals_the_staged_trips_out_once(spark):
    """Each exchange of all staged trips is disk and network for the whole load."""
    from tripwright.plans.ingest import trips_in_arrival_order
    from tripwright.schemas import TRIP_COLS, WAREHOUSE_TRIP_SCHEMA

    trip = "region string, datetime timestamp_ntz, datasource string, lat_origin string, long_origin string, lat_destination string, long_destination string"
    at = dt.datetime(2025, 1, 1)
    rows = [(1, 1, 1, "A", at, "x", "1", "2", "3", "4"), (2, 2, 2, "A", at, "y", "1", "2", "3", "4"),
            (3, 2, 2, "A", at, "x", None, "2", "3", "4"), (4, 1, 1, "A", at, "x", None, "2", "3", "4"), (5, 1, 1, "A", at, "z", "1", "2", "3", "4")]
    staged = spark.createDataFrame(rows, f"seq bigint, delivery_id bigint, arrival_pos bigint, {trip}")
    new = trips_in_arrival_order(staged, spark.createDataFrame([], WAREHOUSE_TRIP_SCHEMA))
    assert sorted(r["first_seq"] for r in new.select("first_seq", *TRIP_COLS).collect()) == [1, 3, 4, 5]
    plan = new._jdf.queryExecution().sparkPlan().toString()
    dealt = spark._jvm.org.apache.spark.sql.execution.QueryExecution.prepareExecutedPlan(spark._jsparkSession, new._jdf.queryExecution().logical()).toString()
    assert plan.count("Join") == 1 and dealt.count("Exchange hashpartitioning") <= 3  # trips, stored keys, trips with a NULL in their key
