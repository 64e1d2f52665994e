"""Composed runs checked against the standalone queries they are built from (sf0.001)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from velotrace import jobs
from velotrace.operators import reference_sql as ops_sql
from velotrace.plans import reference_sql as plan_sql
from velotrace.sources import reference_sql as src_sql


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_web_mercator(spark, tables):
    assert_same(jobs.web_mercator(spark, tables), ops_sql.WEB_MERCATOR, tables, rel=1e-9, abs_=1e-6)


def test_sample_snapshots(spark, tables):
    assert_same(jobs.sample_snapshots(spark, tables), src_sql.SAMPLE_SNAPSHOTS, tables)


def test_merge_observations(spark, tables):
    assert_same(jobs.merge_observations(spark, tables), plan_sql.MERGE_OBSERVATIONS, tables)


def test_rebuild_matches_full_run(spark, tables):
    cols = ["provider", "bike_id", "timestamp_start", "timestamp_end", "neighborhood_start", "neighborhood_end",
            "type", "duration_s", "distance", "speed_mph"]
    full = jobs.clean_trips(spark, tables).filter(
        F.to_date("timestamp_start").between(F.lit(dt.date(2026, 3, 5)), F.lit(dt.date(2026, 3, 7)))).select(*cols)
    part = jobs.rebuild_trip_partitions(spark, tables).select(*cols)
    assert full.count() > 0
    _same(full, part)


def test_upsert_matches_full_run(spark, tables):
    cols = ["provider", "bike_id", "timestamp_start", "timestamp_end", "type", "duration_s", "distance", "speed_mph"]
    _same(jobs.clean_trips(spark, tables).select(*cols), jobs.upsert_trips(spark, tables).select(*cols))


def test_stage_row_counts(spark, tables):
    got = {r.stage: r.rows for r in jobs.stage_row_counts(spark, tables).collect()}
    assert got["observations"] == spark.read.parquet(f"{tables}/observations.parquet").count()
    assert got["deduped"] == jobs.dedupe_polls(spark, tables).count()
    assert got["endpoints"] == jobs.trip_endpoints(spark, tables).count()
    assert got["trips"] == jobs.infer_trips(spark, tables).count()
    assert got["in_area"] == got["clean"] == jobs.clean_trips(spark, tables).count()
    assert got["routed"] == jobs.join_route_details(spark, tables).filter("distance_m IS NOT NULL").count()


def test_report_suite_counts(spark, tables):
    got = {r.report: r.rows for r in jobs.report_suite(spark, tables).collect()}
    assert got == {
        "bike_details": jobs.bike_details(spark, tables).count(),
        "daily_trips_weather": jobs.daily_trips_weather(spark, tables).count(),
        "neighborhood_od": jobs.neighborhood_od(spark, tables).count(),
        "ward_od": jobs.ward_od(spark, tables).count(),
        "straight_lines": jobs.clean_trips(spark, tables).count(),
    }


def test_csv_and_geojson_exports(spark, tables):
    csv = jobs.csv_export(spark, tables).collect()
    per = {(r.provider, r.output): r.rows for r in csv}
    trips = {r.provider: r["count"] for r in jobs.clean_trips(spark, tables).groupBy("provider").count().collect()}
    assert {p: n for (p, o), n in per.items() if o == "clean_trips"} == trips
    header = next(r.header for r in csv if r.output == "neighborhood_od")
    assert header == "neighborhood_start,neighborhood_end,count,percent"
    geo = {(r.provider, r.output): r.features for r in jobs.geojson_export(spark, tables).collect()}
    lines = {r.provider: r["count"] for r in jobs.route_lines(spark, tables).groupBy("provider").count().collect()}
    assert {p: n for (p, o), n in geo.items() if o == "route_lines"} == lines
    assert {p: n for (p, o), n in geo.items() if o == "straight_lines"} == trips


def test_provider_run_counts(spark, tables):
    got = {r.output: r.rows for r in jobs.provider_run(spark, tables).collect()}
    new_rows = jobs.ingest_snapshots(spark, tables).filter(F.col("provider") == "lkv-zipp-scooters").count()
    assert got["observations"] == new_rows
    assert got["clean_trips"] > 0 and len(got) == 9
    again = {r.output: r.rows for r in jobs.provider_run(spark, tables).collect()}
    assert again == got


def test_all_providers_run_matches_provider_run(spark, tables):
    allp = {(r.provider, r.output): r.rows for r in jobs.all_providers_run(spark, tables).collect()}
    one = {r.output: r.rows for r in jobs.provider_run(spark, tables).collect()}
    assert {o: n for (p, o), n in allp.items() if p == "lkv-zipp-scooters"} == one


def test_routing_pass(spark, tables):
    rp = jobs.routing_pass(spark, tables)
    clean = jobs.clean_trips(spark, tables)
    assert rp.count() == clean.count()
    lines = jobs.route_lines(spark, tables)
    assert rp.filter("line_points IS NOT NULL").count() == lines.count()


def test_weather_model_recovers_a_known_fit(spark):
    # Made-up daily counts following count = 10 - 2*wind + 3*rain + 0.5*temp exactly.
    rows = [("p", dt.date(2026, 3, d), 10 - 2 * w + 3 * r + 0.5 * t, float(w), float(r), float(t))
            for d, (w, r, t) in enumerate([(1, 0, 30), (2, 1, 35), (5, 0, 40), (3, 2, 20), (4, 1, 50), (6, 3, 45)], 1)]
    df = spark.createDataFrame(rows, "provider string, date date, count double, avg_wind double, "
                                     "precipitation double, max_temp double")
    from velotrace.operators.model import weather_demand_model
    got = {r.term: r.coefficient for r in weather_demand_model(df).collect()}
    assert got["intercept"] == pytest.approx(10) and got["avg_wind"] == pytest.approx(-2)
    assert got["precipitation"] == pytest.approx(3) and got["max_temp"] == pytest.approx(0.5)
    assert got["n_days"] == 6
    few = df.limit(4)
    assert weather_demand_model(few).count() == 0


def test_approximate_aggregates_within_bounds(spark, tables):
    exact = {(r.provider, r.date): r.vehicles for r in jobs.daily_active_vehicles(spark, tables).collect()}
    approx = {(r.provider, r.date): r.vehicles for r in jobs.approx_daily_active_vehicles(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    clean = jobs.clean_trips(spark, tables)
    q = jobs.approx_trip_duration_quantiles(spark, tables).collect()
    for r in q:
        values = sorted(x.duration_s for x in clean.filter((F.col("provider") == r.provider) & (F.col("type") == r.type))
                        .select("duration_s").collect())
        n = len(values)
        assert r.trips == n
        for qq, v in ((0.5, r.p50_s), (0.9, r.p90_s)):
            import math
            target, slack = math.ceil(qq * n), math.ceil(0.01 * n)
            assert any(abs((i + 1) - target) <= slack for i, x in enumerate(values) if x == v)


def test_provider_run_rerun_in_same_folder(spark, tables):
    from velotrace.plans.runs import provider_run
    from velotrace.session import fresh_dir
    from velotrace.sources import zones
    from velotrace.sources.weather import weather_scan
    from velotrace.tables import load

    out = fresh_dir(spark, "rerun")
    args = (spark, "lkv-zipp-scooters", load(spark, tables, "observations"), load(spark, tables, "feed_files"),
            zones.polygon_scan(load(spark, tables, "zone_features")), load(spark, tables, "route_responses"),
            weather_scan(load(spark, tables, "weather_daily")), out)
    first = {r.output: r.rows for r in provider_run(*args).collect()}
    second = {r.output: r.rows for r in provider_run(*args).collect()}
    assert first == second and first["observations"] > 0
