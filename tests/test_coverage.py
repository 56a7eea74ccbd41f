"""Region repair, week completeness, source overlap and map tiles against reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tripwright.plans import coverage

CASES = [(coverage.repair_regions, coverage.REPAIR_REGIONS_SQL), (coverage.week_completeness, coverage.WEEK_COMPLETENESS_SQL),
         (coverage.source_overlap, coverage.SOURCE_OVERLAP_SQL), (coverage.origin_map_tiles, coverage.ORIGIN_MAP_TILES_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    base_dir = request.getfixturevalue(folder)
    found = job(spark, base_dir)
    assert found.count() > 0
    assert_same(found, base_dir, sql)
