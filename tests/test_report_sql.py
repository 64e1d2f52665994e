"""Reports and route joins against DuckDB formulations over the sf0.01 tables."""

import pytest

from tests.compare import assert_same
from velotrace import jobs
from velotrace.plans import reference_sql as plan_sql

CASES = {
    "bike_trip_counts": plan_sql.BIKE_TRIP_COUNTS,
    "bike_activity_span": plan_sql.BIKE_ACTIVITY_SPAN,
    "bike_details": plan_sql.BIKE_DETAILS,
    "daily_trips": plan_sql.DAILY_TRIPS,
    "daily_trips_by_type": plan_sql.DAILY_TRIPS_BY_TYPE,
    "daily_trips_weather": plan_sql.DAILY_TRIPS_WEATHER,
    "neighborhood_od": plan_sql.NEIGHBORHOOD_OD,
    "ward_od": plan_sql.WARD_OD,
    "join_route_details": plan_sql.JOIN_ROUTE_DETAILS,
    "route_lines": plan_sql.ROUTE_LINES,
    "route_requests": plan_sql.ROUTE_REQUESTS,
    "incremental_reports": plan_sql.INCREMENTAL_REPORTS,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, data_root, name):
    tables = f"{data_root}/sf0.01"
    assert_same(getattr(jobs, name)(spark, tables), CASES[name], tables)


def test_date_key(spark, data_root):
    tables = f"{data_root}/sf0.01"
    assert_same(jobs.date_key(spark, tables), plan_sql.DATE_KEY, tables)


def test_filter_trip_type(spark, data_root):
    tables = f"{data_root}/sf0.01"
    assert_same(jobs.filter_trip_type(spark, tables).select("provider", "trip_id", "type"),
                plan_sql.FILTER_TRIP_TYPE_CORE, tables)


def test_small_blocks(spark, data_root):
    tables = f"{data_root}/sf0.001"
    obs = spark.read.parquet(f"{tables}/observations.parquet")
    ordered = [(r.provider, r.bike_id, r.epoch_s) for r in jobs.order_observations(spark, tables).collect()]
    assert len(ordered) > 0
    for (p1, b1, t1), (p2, b2, t2) in zip(ordered, ordered[1:]):
        assert p1 < p2 or (p1 == p2 and (b1 > b2 or (b1 == b2 and t1 < t2)))
    pts = jobs.make_points(spark, tables)
    assert pts.count() == obs.count()
    assert pts.filter("point IS NULL").count() == obs.filter("lat IS NULL OR lon IS NULL").count()
    assert jobs.prune_columns(spark, tables).columns == ["provider", "bike_id", "epoch_s", "lat", "lon", "battery"]
