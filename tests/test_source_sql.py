"""Source queries against DuckDB formulations, on the sf0.01 and the dirtier sf0.1 tables."""

import pytest

from tests.compare import assert_same
from velotrace import jobs
from velotrace.sources import reference_sql as src_sql

CASES = {
    "snapshot_scan": src_sql.SNAPSHOT_SCAN,
    "skip_bad_snapshots": src_sql.SKIP_BAD_SNAPSHOTS,
    "snapshot_flatten": src_sql.SNAPSHOT_FLATTEN,
    "normalize_fields": src_sql.NORMALIZE_FIELDS,
    "ingest_snapshots": src_sql.INGEST_SNAPSHOTS,
    "feed_health": src_sql.FEED_HEALTH,
    "weather_scan": src_sql.WEATHER_SCAN,
    "route_details": src_sql.ROUTE_DETAILS,
    "route_track_points": src_sql.ROUTE_TRACK_POINTS,
}


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, name, sf):
    tables = f"{data_root}/{sf}"
    assert_same(getattr(jobs, name)(spark, tables), CASES[name], tables)
