"""Delivered files as senders write them, loaded in one run and as a stream. All trips are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from tripwright.plans import loads
from tripwright.plans.ingest import load_deliveries, load_inbox
from tripwright.plans.warehouse import RUNS_SCHEMA, Warehouse, in_months
from tripwright.schemas import RAW_FIELDS

HEADER = ",".join(RAW_FIELDS)
NOW = 1_750_000_000


def trip(region: str, day: int, source: str = "app") -> str:
    return f"{region},POINT (1.5 2.5),POINT (3.5 4.5),2025-03-{day:02d} 10:00:00,{source}"


def deliver(inbox, delivery_id: int, text: str, at: int = NOW, name: str = "trips.csv") -> None:
    folder = os.path.join(inbox, f"delivery_id={delivery_id}")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    os.utime(path, (at, at))


def test_stray_quotes_lose_no_lines(spark, tmp_path):
    inbox, wh = str(tmp_path / "inbox"), Warehouse(str(tmp_path / "warehouse"))
    deliver(inbox, 1, "\n".join([HEADER, trip("A", 1), trip('T5" x', 2), trip("B", 3), trip("C", 4, '"a"b')]))
    deliver(inbox, 2, HEADER + "\n" + trip("D", 5) + '\n"E,' + trip("F", 6), NOW + 1)
    load_inbox(spark, inbox, wh)
    assert {r["region"]: r["datasource"] for r in wh.trips(spark).collect()} == {"A": "app", 'T5" x': "app", "B": "app", "C": "ab"}
    assert {r["delivery_id"]: r["status"] for r in wh.audit(spark).collect()} == {1: "loaded", 2: "rejected"}


def test_two_files_in_one_folder_are_an_error(spark, tmp_path):
    inbox = str(tmp_path / "inbox")
    deliver(inbox, 1, HEADER + "\n" + trip("A", 1), name="a.csv")
    deliver(inbox, 1, HEADER + "\n" + trip("A", 2), name="b.csv")
    with pytest.raises(ValueError, match="more than one file"):
        load_inbox(spark, inbox, Warehouse(str(tmp_path / "warehouse")))


def test_a_batch_load_archives_its_files_and_reports_empty_ones(spark, tmp_path):
    inbox, archive = str(tmp_path / "inbox"), str(tmp_path / "archive")
    deliver(inbox, 1, HEADER + "\n" + trip("A", 1))
    deliver(inbox, 2, "")
    wh = Warehouse(str(tmp_path / "warehouse"))
    load_inbox(spark, inbox, wh, archive_dir=archive)
    assert {r["delivery_id"]: r["status"] for r in wh.audit(spark).collect()} == {1: "loaded", 2: "rejected"}
    assert sorted(os.listdir(archive)) == ["delivery_id=1", "delivery_id=2"]
    assert load_inbox(spark, inbox, wh, archive_dir=archive).audit.count() == 0
    assert wh.trips(spark).count() == 1 and os.listdir(tmp_path / "warehouse" / "work") == []


def test_trips_of_thousands_of_months_load(spark, tmp_path):
    months = [f"{1500 + m // 12}-{m % 12 + 1:02d}" for m in range(5000)]
    rows = [(i, 1, i, "A", "POINT (1 2)", "POINT (3 4)", f"{m}-03 00:00:00", "app") for i, m in enumerate(months, 1)]
    lines = spark.createDataFrame(rows, "seq bigint, delivery_id bigint, line_no bigint, " + ", ".join(f"{f} string" for f in RAW_FIELDS))
    times = lines.selectExpr("to_timestamp_ntz(datetime) AS datetime")
    assert times.where(in_months(months[::2])).count() == 2500
    plan = times.where(in_months([*months, None]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(" OR ") <= 2


def test_a_month_gets_few_files(spark, tmp_path):
    rows = [(i, 1, i, "A", f"POINT ({i} 2)", "POINT (3 4)", f"2025-{i % 6 + 1:02d}-03 00:00:00", "app") for i in range(1, 3001)]
    lines = spark.createDataFrame(rows, "seq bigint, delivery_id bigint, line_no bigint, " + ", ".join(f"{f} string" for f in RAW_FIELDS))
    deliveries = spark.createDataFrame([(1, "a.csv", HEADER, dt.datetime(2025, 7, 1))], "delivery_id bigint, file_name string, header string, arrived_at timestamp")
    wh = Warehouse(str(tmp_path / "warehouse"))
    assert load_deliveries(spark, lines.repartition(8), deliveries, wh).appended_trips.count() == 3000
    for folder, _, names in os.walk(wh.trips_dir):
        assert len([n for n in names if n.startswith("part-")]) <= 1, folder


def test_a_failed_resume_is_logged_and_tried_again(spark, sf0001, tmp_path, monkeypatch):
    root = str(tmp_path / "warehouse")
    with monkeypatch.context() as patch:
        patch.setattr(loads, "load_deliveries", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.resume_after_stop(spark, sf0001, root)
    log = {r["delivery_id"]: r for r in Warehouse(root).runs(spark).collect()}
    assert log and all(r["status"] == "failed" and "division" in r["message"] and r["finished_at"] >= r["started_at"] for r in log.values())
    loads.resume_after_stop(spark, sf0001, root)
    again = [r for r in Warehouse(root).runs(spark).collect() if r["attempt"] > log[r["delivery_id"]]["attempt"]]
    assert {r["delivery_id"]: r["attempt"] for r in again} == {d: r["attempt"] + 1 for d, r in log.items()}
    assert {(r["status"], r["message"]) for r in again} == {("success", None), ("failed", "bad_columns")}


def test_outstanding_files_load_once_and_failed_ones_stay(spark, tmp_path):
    inbox, archive, wh = str(tmp_path / "inbox"), str(tmp_path / "archive"), Warehouse(str(tmp_path / "warehouse"))
    deliver(inbox, 1, HEADER + "\n" + trip("A", 1) + "\n" + ",,,,app\n", NOW)
    deliver(inbox, 2, "a,b\n1,2\n", NOW + 1)
    deliver(inbox, 3, HEADER + "\n" + trip("A", 1) + "\n" + trip("B", 2) + "\n", NOW + 2)
    start = dt.datetime(2025, 1, 1)
    log = str(tmp_path / "log")
    spark.createDataFrame([(7, 3, 4, None, "stage", "running", start, None, None)], RUNS_SCHEMA).write.parquet(log)

    def attempts():
        rows = loads.load_outstanding(spark, inbox, wh, archive, [log]).collect()
        assert all(r["finished_at"] >= r["started_at"] for r in rows)
        return sorted(tuple(r)[:5] for r in rows)

    assert attempts() == [(1, 1, "success", None, 2), (2, 1, "failed", "bad_columns", 0), (3, 5, "success", None, 1)]
    assert os.path.exists(f"{archive}/delivery_id=1/trips.csv") and os.path.exists(f"{archive}/delivery_id=3/trips.csv")
    assert os.path.exists(f"{inbox}/delivery_id=2/trips.csv") and not os.path.exists(f"{inbox}/delivery_id=1/trips.csv")
    assert attempts() == [(2, 2, "failed", "bad_columns", 0)]
    assert wh.trips(spark).count() == 3
    assert {r["run_id"]: r["status"] for r in wh.runs(spark, [log]).collect()}[7] == "failed"
