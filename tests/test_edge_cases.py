"""Hand-made lines for the awkward cases of cleaning, merging and reporting.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from tripwright.operators import clean, merge, reports, weekly

LINE_SCHEMA = ("seq bigint, delivery_id bigint, line_no bigint, region string, origin_coord string, "
               "destination_coord string, datetime string, datasource string")
TRIP_SCHEMA = ("region string, datetime timestamp_ntz, datasource string, lat_origin string, long_origin string, "
               "lat_destination string, long_destination string")


def lines(spark, rows):
    full = [(i + 1, d, n, *rest) for i, (d, n, *rest) in enumerate(rows)]
    return spark.createDataFrame(full, LINE_SCHEMA)


def trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_first_number_is_labelled_latitude_and_fix_axes_swaps(spark):
    raw = lines(spark, [(1, 1, "Turin", "POINT (14.5 50.1)", "POINT (7.5 45.0)", "2018-05-01 10:00:00", "a")])
    row = clean.clean_trips(raw).first()
    assert (row["lat_origin"], row["long_origin"]) == ("14.5", "50.1")
    fixed = clean.split_coords(raw, fix_axes=True).first()
    assert (fixed["lon_origin"], fixed["lat_origin"]) == ("14.5", "50.1")


def test_coordinates_stay_text(spark):
    raw = lines(spark, [(1, 1, "Turin", "POINT (7.5 45)", "POINT (1 2)", "2018-05-01 10:00:00", "a"),
                        (1, 2, "Turin", "POINT (7.50 45)", "POINT (1 2)", "2018-05-01 10:00:00", "a")])
    assert sorted(r["lat_origin"] for r in clean.clean_trips(raw).collect()) == ["7.5", "7.50"]


def test_first_line_per_key_wins_within_a_file_but_not_across_chunks(spark):
    raw = lines(spark, [(1, 1, "Turin", "POINT (1 2)", "POINT (3 4)", "2018-05-01 10:00:00", "a"),
                        (1, 2, "Prague", "POINT (1 2)", "POINT (3 4)", "2018-05-01 10:00:00", "b"),
                        (2, 1, "Turin", "POINT (1 2)", "POINT (3 4)", "2018-05-01 10:00:00", "c")])
    kept = {(r["delivery_id"], r["datasource"]) for r in clean.dedup_keep_first(raw).collect()}
    assert kept == {(1, "a"), (2, "c")}
    per_chunk = {r["datasource"] for r in clean.dedup_per_chunk(raw, chunk_size=1).collect()}
    assert per_chunk == {"a", "b", "c"}


def test_null_equals_null_in_the_raw_key(spark):
    raw = lines(spark, [(1, 1, "Turin", None, "POINT (3 4)", "NA", "a"),
                        (1, 2, "Turin", "", "POINT (3 4)", None, "b")])
    assert [r["datasource"] for r in clean.dedup_keep_first(raw).collect()] == ["a"]


def test_null_tokens_are_exact(spark):
    raw = lines(spark, [(1, 1, "NA", "POINT (1 2)", "POINT (3 4)", "2018-05-01 10:00:00", " NA"),
                        (1, 2, "na", "POINT (1 3)", "POINT (3 4)", "2018-05-01 10:00:00", "N/A")])
    got = {r["line_no"]: (r["region"], r["datasource"]) for r in clean.normalize_null_tokens(raw).collect()}
    assert got == {1: (None, " NA"), 2: ("na", None)}


@pytest.mark.parametrize("text,expected", [
    ("2024-02-29 23:59:59", ts("2024-02-29 23:59:59")),
    ("2024-02-29T01:02:03.5", ts("2024-02-29 01:02:03.500000")),
    ("2024-03-01 00:00:00.123456", ts("2024-03-01 00:00:00.123456")),
    ("2025-02-30 10:00:00", None), ("2024-13-01 10:00:00", None), ("0000-00-00 00:00:00", None),
    ("01/02/2024 10:00", None), ("junk", None), (" 2024-03-01 00:00:00", None),
    ("2024-03-01 24:00:00", None), ("2024-03-01 00:00:00.1234567", None),
])
def test_time_parsing(spark, text, expected):
    raw = lines(spark, [(1, 1, "Turin", "POINT (1 2)", "POINT (3 4)", text, "a")])
    row = clean.parse_trip_datetime(raw).first()
    assert row["ts"] == expected
    assert row["valid"] is (expected is not None)


def test_points_split_at_the_first_space_only(spark):
    raw = lines(spark, [(1, 1, "T", "POINT (1)", "POINT (1 2 3)", "2018-05-01 10:00:00", "a"),
                        (1, 2, "T", "POINT(1 2)", "point (5 6)", "2018-05-01 10:00:01", "a")])
    got = {r["seq"]: r for r in clean.split_coords(raw).collect()}
    assert (got[1]["lat_origin"], got[1]["long_origin"]) == ("1", None)
    assert (got[1]["lat_destination"], got[1]["long_destination"]) == ("1", "2 3")
    assert (got[2]["lat_origin"], got[2]["long_origin"]) == ("POINT(1", "2")
    assert (got[2]["lat_destination"], got[2]["long_destination"]) == ("point", "(5 6")


def test_bad_lines_are_quarantined_with_the_first_reason(spark):
    raw = lines(spark, [(1, 1, "Amsterdam-Noord", "POINT (1 2)", "POINT (3 4)", "junk", "a"),
                        (1, 2, "Amsterdam-Noord", "POINT (1 3)", "POINT (3 4)", "2018-05-01 10:00:00", "a"),
                        (1, 3, "Turin", "POINT (1 4)", "POINT (3 4)", "2018-05-01 10:00:00", "x" * 101),
                        (1, 4, "Turin", "POINT (1 5)", "POINT (3 4)", None, "a")])
    bad = {r["line_no"]: r["reason"] for r in clean.quarantine_bad_rows(raw).collect()}
    assert bad == {1: "bad_datetime", 2: "region_too_long", 3: "datasource_too_long"}
    assert [r["seq"] for r in clean.clean_trips(raw).collect()] == [4]
    with pytest.raises(Exception):
        clean.clean_trips(raw, on_error="fail").collect()


def test_null_key_rows_never_match_unless_null_safe(spark):
    stored = trips(spark, [("T", ts("2018-05-01 10:00:00"), "a", "1", "2", None, None)])
    staged = trips(spark, [("T", ts("2018-05-01 10:00:00"), "a", "1", "2", None, None)])
    assert merge.trips_to_append(staged, stored).count() == 1
    assert merge.trips_to_append(staged, stored, null_safe=True).count() == 0


def test_all_sources_of_a_new_key_are_appended_and_later_ones_blocked(spark):
    first = trips(spark, [("T", ts("2018-05-01 10:00:00"), "a", "1", "2", "3", "4"),
                          ("T", ts("2018-05-01 10:00:00"), "b", "1", "2", "3", "4")])
    empty = trips(spark, [])
    assert merge.trips_to_append(first, empty).count() == 2
    later = trips(spark, [("T", ts("2018-05-01 10:00:00"), "c", "1", "2", "3", "4")])
    assert merge.trips_to_append(later, first).count() == 0
    ids = [r["id"] for r in merge.merge_trips(first, empty, 41).collect()]
    assert sorted(ids) == [42, 43]


def test_weekly_rows_match_on_the_count_too(spark):
    staged = spark.createDataFrame([("Turin", 18, 5), ("Turin", 18, 5), ("Turin", 18, 6)],
                                   "region string, weekofyear int, count bigint")
    stored = spark.createDataFrame([], "id bigint, region string, weekofyear int, count bigint")
    got = sorted(r["count"] for r in merge.merge_weekly(staged, stored, 0).collect())
    assert got == [5, 6]


def test_iso_weeks_merge_years_unless_asked(spark):
    t = trips(spark, [("T", ts("2018-01-01 10:00:00"), "a", "1", "2", "3", "4"),
                      ("T", ts("2018-12-31 10:00:00"), "a", "1", "2", "3", "5"),
                      (None, ts("2018-12-31 10:00:00"), "a", "1", "2", "3", "6"),
                      ("T", None, "a", "1", "2", "3", "7")])
    assert [tuple(r) for r in weekly.weekly_trip_counts(t).collect()] == [("T", 1, 2)]
    by_year = sorted(tuple(r) for r in weekly.weekly_trip_counts_by_year(t).collect())
    assert by_year == [("T", 2018, 1, 1), ("T", 2019, 1, 1)]


def test_recency_ranks_null_first_and_ties_by_name(spark):
    t = trips(spark, [("T", None, "z", "1", "2", "3", "4"),
                      ("T", ts("2018-05-01 10:00:00"), "b", "1", "2", "3", "4"),
                      ("T", ts("2018-05-01 10:00:00"), "a", "1", "2", "3", "4"),
                      ("P", ts("2018-05-02 10:00:00"), "a", "1", "2", "3", "4"),
                      ("P", ts("2018-05-01 10:00:00"), "a", "1", "2", "3", "4")])
    ranks = {(r["region"], r["datasource"]): r["rnk"] for r in reports.rank_sources_by_recency(t).collect()}
    assert ranks == {("T", "z"): 1, ("T", "a"): 2, ("T", "b"): 3, ("P", "a"): 1}
    top = reports.latest_datasource(t).collect()
    assert [tuple(r) for r in top] == [("T", "z", None, 3)]


def test_latest_datasource_can_come_from_the_smallest_region(spark):
    rows = [("Big", ts("2018-05-01 10:00:00"), "a", "1", "2", "3", str(i)) for i in range(5)]
    rows += [("Small", ts("2018-05-09 10:00:00"), "b", "1", "2", "3", "x")]
    t = trips(spark, rows)
    assert reports.latest_datasource(t).first()["region"] == "Small"
    assert reports.latest_datasource(t, top_regions=1).first()["region"] == "Big"


def test_header_only_delivery_loads_nothing(spark, tmp_path):
    from tripwright.plans.ingest import load_deliveries
    from tripwright.plans.warehouse import Warehouse
    empty = spark.createDataFrame([], LINE_SCHEMA)
    dels = spark.createDataFrame([Row(delivery_id=1, file_name="x.csv",
                                      header="region,origin_coord,destination_coord,datetime,datasource",
                                      arrived_at=dt.datetime(2024, 1, 1))])
    result = load_deliveries(spark, empty, dels, Warehouse(str(tmp_path / "wh")))
    assert result.appended_trips.count() == 0
    assert [(r["status"], r["lines_read"]) for r in result.audit.collect()] == [("loaded", 0)]
