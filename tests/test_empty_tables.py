"""Jobs on input tables without rows, and what stays when stages have nothing to count."""

import pytest

from velotrace import jobs
from velotrace.session import fresh_dir

TABLES = ("observations", "rotating_observations", "feed_files", "route_responses", "zone_features", "weather_daily")
COUNTS = {"stage_row_counts": 7, "report_suite": 5, "provider_run": 9}


@pytest.fixture(scope="module")
def empty_tables(spark, data_root):
    folder = fresh_dir(spark, "no-rows")
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", [
    "stage_row_counts", "report_suite", "provider_run", "all_providers_run", "clean_trips", "csv_export", "geojson_export",
    "ingest_snapshots", "merge_observations", "upsert_trips", "rebuild_trip_partitions", "routing_pass", "local_day_report",
    "vehicles_by_neighborhood", "id_rotation_linking"])
def test_jobs_without_input(spark, empty_tables, name):
    rows = getattr(jobs, name)(spark, empty_tables).collect()
    assert len(rows) == COUNTS.get(name, 0)
    assert not any(r["rows"] for r in rows)
