"""Report jobs against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tripwright.plans import reports

CASES = [
    (reports.region_trip_counts, reports.REGION_TRIP_COUNTS_SQL),
    (reports.regions_by_volume, reports.REGIONS_BY_VOLUME_SQL),
    (reports.latest_per_source, reports.LATEST_PER_SOURCE_SQL),
    (reports.rank_sources_by_recency, reports.RANK_SOURCES_BY_RECENCY_SQL),
    (reports.top_source_per_region, reports.TOP_SOURCE_PER_REGION_SQL),
    (reports.latest_datasource, reports.LATEST_DATASOURCE_SQL),
    (reports.latest_datasource_top_two, reports.LATEST_DATASOURCE_TOP_TWO_SQL),
    (reports.sources_by_recency, reports.SOURCES_BY_RECENCY_SQL),
    (reports.trips_with_region_totals, reports.TRIPS_WITH_REGION_TOTALS_SQL),
    (reports.distinct_regions, reports.DISTINCT_REGIONS_SQL),
    (reports.regions_for_datasource, reports.REGIONS_FOR_DATASOURCE_SQL),
    (reports.source_region_coverage, reports.SOURCE_REGION_COVERAGE_SQL),
    (reports.source_activity_span, reports.SOURCE_ACTIVITY_SPAN_SQL),
    (reports.daily_trip_counts, reports.DAILY_TRIP_COUNTS_SQL),
    (reports.hourly_trip_profile, reports.HOURLY_TRIP_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
