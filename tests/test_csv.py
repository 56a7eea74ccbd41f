"""Delivered CSV files read by header name. The files here are made up for the tests."""

from __future__ import annotations

from tripwright.sources.csv import read_delivery_csv


def test_fields_bind_by_header_name_and_lines_are_numbered(spark, tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "a.csv").write_text(
        ",region,origin_coord,destination_coord,datasource,datetime\n"
        '0,Turin,POINT (1 2),POINT (3 4),cheap_mobile,2018-05-01 10:00:00\n'
        '1, NA ,"POINT (5, 6)",POINT (7 8),,2018-05-01 11:00:00\n')
    (folder / "b.csv").write_text(
        "region,origin_coord,destination_coord,datetime,datasource\n"
        "Prague,POINT (9 9),POINT (8 8),2018-05-02 10:00:00,funny_car\n")
    rows = {(r["_file"].rsplit("/", 1)[-1], r["line_no"]): r for r in read_delivery_csv(spark, str(folder)).collect()}
    assert set(rows) == {("a.csv", 1), ("a.csv", 2), ("b.csv", 1)}
    first = rows[("a.csv", 1)]
    assert (first["region"], first["datasource"], first["datetime"]) == ("Turin", "cheap_mobile", "2018-05-01 10:00:00")
    second = rows[("a.csv", 2)]
    assert (second["region"], second["origin_coord"], second["datasource"]) == (" NA ", "POINT (5, 6)", None)
    third = rows[("b.csv", 1)]
    assert (third["region"], third["origin_coord"], third["datetime"], third["datasource"]) == (
        "Prague", "POINT (9 9)", "2018-05-02 10:00:00", "funny_car")


def test_round_trip_keeps_quotes_and_line_breaks(spark, tmp_path):
    """The values are made up to break naive readers."""
    from tripwright.schemas import TRIP_COLS
    from tripwright.sources.csv import csv_round_trip
    values = ['two\nlines', 'say "x", y', "back\\slash", '"', "", None, " edge "]
    rows = [(v, v, "1", "2", "3", "4") for v in values]
    trips = spark.createDataFrame(rows, "region string, datasource string, lat_origin string, long_origin string, "
                                        "lat_destination string, long_destination string").selectExpr("*", "timestamp_ntz'2025-01-02 03:04:05' AS datetime")
    back = csv_round_trip(spark, trips, str(tmp_path / "out")).select(*TRIP_COLS).collect()
    assert sorted(map(repr, (r["region"] for r in back))) == sorted(map(repr, values))


def test_texts_with_a_line_feed_at_the_end_are_not_times_or_numbers(spark):
    from tripwright.functions.text import is_plain_decimal
    from tripwright.functions.time import parse_trip_time
    row = spark.createDataFrame([("2025-01-02 03:04:05\n", "7.5\n")], "t string, n string").select(
        parse_trip_time("t").alias("t"), is_plain_decimal("n").alias("n")).first()
    assert row["t"] is None and row["n"] is False


def test_each_synthetic_delivery_is_one_file(spark, tmp_path):
    from tripwright.schemas import RAW_FIELDS
    from tripwright.sources.generate import write_deliveries
    lines = spark.range(1, 101).selectExpr("id AS line_no", *[f"string(id) AS {f}" for f in RAW_FIELDS]).repartition(7)
    write_deliveries(lines, str(tmp_path / "inbox"), lines_per_file=30)
    found = {p.parent.name: p.read_text().splitlines() for p in (tmp_path / "inbox").glob("*/part-*")}
    assert len(list((tmp_path / "inbox").glob("*/part-*"))) == 4
    for delivery in range(4):
        numbers = range(delivery * 30 + 1, min(delivery * 30 + 30, 100) + 1)
        assert found[f"delivery_id={delivery + 1}"] == [",".join(RAW_FIELDS), *[",".join([str(n)] * 5) for n in numbers]]
