"""Cleaning jobs against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tripwright.plans import cleaning

CASES = [
    (cleaning.normalize_null_tokens, cleaning.NORMALIZED_LINES_SQL),
    (cleaning.dedup_keep_first, cleaning.FIRST_LINES_SQL),
    (cleaning.dedup_per_chunk, cleaning.FIRST_LINES_PER_CHUNK_SQL),
    (cleaning.parse_trip_datetime, cleaning.PARSE_TRIP_DATETIME_SQL),
    (cleaning.strip_wkt_points, cleaning.STRIP_WKT_POINTS_SQL),
    (cleaning.split_coords, cleaning.SPLIT_COORDS_SQL),
    (cleaning.split_coords_fixed_axes, cleaning.SPLIT_COORDS_FIXED_AXES_SQL),
    (cleaning.clean_trips, cleaning.CLEAN_TRIPS_SQL),
    (cleaning.quarantine_bad_rows, cleaning.QUARANTINE_BAD_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
