"""Data-quality and run-log jobs against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tripwright.plans import quality

CASES = [
    (quality.validate_delivery_headers, quality.VALIDATE_DELIVERY_HEADERS_SQL),
    (quality.delivery_duplicate_rates, quality.DELIVERY_DUPLICATE_RATES_SQL),
    (quality.replayed_deliveries, quality.REPLAYED_DELIVERIES_SQL),
    (quality.late_trip_counts, quality.LATE_TRIP_COUNTS_SQL),
    (quality.repeated_trip_keys, quality.REPEATED_TRIP_KEYS_SQL),
    (quality.null_key_trips, quality.NULL_KEY_TRIPS_SQL),
    (quality.invalid_coordinates, quality.INVALID_COORDINATES_SQL),
    (quality.run_duration_report, quality.RUN_DURATION_REPORT_SQL),
    (quality.failed_run_errors, quality.FAILED_RUN_ERRORS_SQL),
    (quality.pending_deliveries, quality.PENDING_DELIVERIES_SQL),
    (quality.region_name_variants, quality.REGION_NAME_VARIANTS_SQL),
    (quality.quarantine_reason_counts, quality.QUARANTINE_REASON_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_region_name_variants_group_case_and_outer_space(spark, sf001):
    from tests.compare import duck
    out = {r["norm"]: (r["variants"], r["lines"]) for r in quality.region_name_variants(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute("""
        SELECT lower(trim(region, ' ' || chr(9) || chr(10) || chr(13))) AS norm,
               list_sort(list(DISTINCT region)) AS variants, count(*) AS lines
        FROM (SELECT CASE WHEN region IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None',
                                          '<NA>', '#N/A') THEN NULL ELSE region END AS region FROM trip_rows) t
        WHERE region IS NOT NULL GROUP BY 1 HAVING count(DISTINCT region) >= 2""").fetchall()
    assert {n: (list(v), c) for n, v, c in rows} == out


def test_approximate_distinct_trips_within_bound(spark, sf001):
    from tests.compare import duck
    from tripwright.plans.cleaning import CLEAN_TRIPS_SQL
    est = {r["region"]: (r["exact_rows"], r["est_trips"])
           for r in quality.approx_distinct_trips_per_region(spark, sf001).collect()}
    exact = duck(sf001).execute(f"""
        SELECT region, count(*), count(DISTINCT (datetime, lat_origin, long_origin, lat_destination, long_destination))
          FILTER (WHERE datetime IS NOT NULL AND lat_origin IS NOT NULL AND long_origin IS NOT NULL
                  AND lat_destination IS NOT NULL AND long_destination IS NOT NULL)
        FROM ({CLEAN_TRIPS_SQL}) c WHERE region IS NOT NULL GROUP BY region""").fetchall()
    assert len(exact) == len(est)
    for region, rows, distinct in exact:
        got_rows, got = est[region]
        assert got_rows == rows
        assert abs(got - distinct) <= (3 if distinct < 60 else 0.05 * distinct), region
