"""Reports and checks on a few made-up rows, with the expected result written out."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.test_edge_cases import lines, trips, ts
from tripwright.operators import clean, geo, register, reports, weekly

HEADER = "region,origin_coord,destination_coord,datetime,datasource"
DELIVERIES = "delivery_id bigint, file_name string, header string, arrived_at timestamp"
RUNS = ("run_id bigint, delivery_id bigint, attempt int, stage string, status string, started_at timestamp, "
        "finished_at timestamp, message string")
AREAS = "area_id bigint, area_name string, min_lon double, min_lat double, max_lon double, max_lat double"
TEN = "2018-05-01 10:00:00"


def utc(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def deliveries(spark, *rows):
    return spark.createDataFrame([(i, name, header, utc(at)) for i, name, header, at in rows], DELIVERIES)


def result(df, *columns):
    """The rows as tuples, in any order."""
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def same(df, expected, *columns):
    assert result(df, *columns) == sorted(expected, key=repr)


def test_weekly_totals_and_averages(spark):
    stored = trips(spark, [("T", ts("2018-01-01 10:00:00"), "a", "1", "2", "3", "4"), ("T", ts("2018-01-21 10:00:00"), "a", "1", "2", "3", "5"),
                           (None, ts("2018-01-01 10:00:00"), "a", "9", "9", "3", "6"), ("P", None, "a", "1", "2", "3", "7")])
    partial = spark.createDataFrame([(1, "T", 1, 2), (2, "T", 1, 1), (3, "X", 9, 4)], "id bigint, region string, weekofyear int, count bigint")
    same(weekly.weekly_counts_reconcile(partial, stored), [("T", 1, 3, 1, 2), ("T", 3, 0, 1, -1), ("X", 9, 4, 0, 4)])
    same(weekly.weekly_average_by_region(stored), [("T", 2, 3, 2 / 3)])
    areas = spark.createDataFrame([(1, "edge", 1.0, 2.0, 5.0, 6.0), (2, "empty", 50.0, 50.0, 51.0, 51.0)], AREAS)
    same(geo.weekly_average_in_area(stored, areas), [(1, "edge", 2, 3, 2 / 3), (2, "empty", 0, 0, None)])


def test_similar_trips_share_cells_and_hour(spark):
    stored = trips(spark, [("T", ts("2018-01-01 10:00:00"), "a", "1.001", "-0.001", "3", "4"), ("T", ts("2019-01-01 10:59:59"), "b", "1.009", "-0.009", "3", "4"),
                           ("T", ts("2018-01-01 11:00:00"), None, "1.001", "-0.001", "3", "4"), ("T", ts(TEN), "a", "x", "1", "3", "4")])
    same(geo.similar_trip_groups(stored), [(100, -1, 300, 400, 10, 2, 2), (100, -1, 300, 400, 11, 1, 0)])


def test_source_and_time_profiles(spark):
    stored = trips(spark, [("T", ts("2018-01-01 10:00:00"), "a", "1", "2", "3", "4"), ("T", ts("2018-01-01 23:00:00"), "a", "1", "2", "3", "4"),
                           ("P", ts("2018-01-03 10:00:00"), "a", "1", "2", "3", "4"), (None, None, "a", "1", "2", "3", "4"), ("T", None, None, "1", "2", "3", "4")])
    same(reports.source_region_coverage(stored), [("a", ["P", "T"], 2, True), (None, ["T"], 1, False)])
    same(reports.source_activity_span(stored), [("T", "a", ts("2018-01-01 10:00:00"), ts("2018-01-01 23:00:00"), 2, 1),
                                                ("P", "a", ts("2018-01-03 10:00:00"), ts("2018-01-03 10:00:00"), 1, 1)])
    same(reports.daily_trip_counts(stored), [(dt.date(2018, 1, 1), "T", "a", 2), (dt.date(2018, 1, 3), "P", "a", 1)])
    same(reports.hourly_trip_profile(stored), [("T", 10, 1, 0.5), ("T", 23, 1, 0.5), ("P", 10, 1, 1.0)])


def test_cube_tells_totals_from_missing_values(spark):
    stored = trips(spark, [("T", ts(TEN), "a", "1", "2", "3", "4"), ("T", ts(TEN), "b", "1", "2", "3", "4"), (None, None, "a", "1", "2", "3", None)])
    may, cube = dt.date(2018, 5, 1), result(reports.dashboard_cube(stored))
    assert (None, None, None, True, True, True, 3, 2) in cube
    assert (may, "T", None, False, False, True, 2, 1) in cube
    assert (None, None, "a", False, False, False, 1, 1) in cube
    assert (None, None, "a", True, True, False, 2, 2) in cube
    assert len(cube) == 3 + 2 + 3 + 3 + 2 + 2 + 2 + 1


def test_flows_between_overlapping_areas(spark):
    areas = spark.createDataFrame([(1, "west", 0.0, 0.0, 10.0, 10.0), (2, "east", 10.0, 0.0, 20.0, 10.0)], AREAS)
    stored = trips(spark, [("T", None, "a", "5", "5", "10", "5"), ("T", None, "a", "5", "5", "50", "5"), ("T", None, "a", "5", "x", "10", "5")])
    same(geo.area_flows(stored, areas), [(1, 1, 1, 0.5), (1, 2, 1, 0.5)])


def test_register_compares_numbers_and_keeps_the_first_report(spark):
    raw = lines(spark, [(1, 1, "T", "POINT (7.50 -0)", "POINT (1 2)", TEN, "b"), (2, 1, None, "POINT (7.5 0)", "POINT (1 2.0)", TEN, "a"),
                        (2, 2, "T", "POINT (7.5 0)", "POINT (1 95)", TEN, "a"), (3, 1, "P", "POINT (7.5 0)", "POINT (1 2)", TEN, None)])
    arrived = deliveries(spark, (1, "a", HEADER, "2024-01-02"), (2, "b", HEADER, "2024-01-01"))
    same(register.trip_register(clean.clean_trips(raw), arrived), [(2, ts(TEN), 7.5, 0.0, 1.0, 2.0, None, 3, ["a", "b"])])
