"""Inputs at the edge of what is accepted, made up for the tests."""

import os
import time

from pyspark.sql import functions as F

from velotrace.functions.battery import battery_fraction
from velotrace.functions.text import is_one_element, json_document
from velotrace.operators.enrich import charged
from velotrace.operators.model import weather_demand_model
from velotrace.operators.spatial import ZoneLayer
from velotrace.plans import export
from velotrace.session import fresh_dir
from velotrace.sources import feeds, routes, weather, zones
from velotrace.streaming import ingest


def test_only_whole_json_texts_are_json(spark):
    cases = {'{"a":1}': True, ' {"a":[1,2]}\n': True, "[]": True, "null": True, '{"a":1} x': False, '{"a":1}{"b":2}': False,
             '{"a":1},{"b":2}': False, "{'a':1}": False, '{"a":NaN}': False, '{"a":1': False, "": False, " ": False}
    rows = spark.createDataFrame([(k,) for k in cases], "body string").select("body", json_document("body").isNotNull().alias("ok")).collect()
    assert {r.body: r.ok for r in rows} == cases


def test_only_one_root_element_is_xml(spark):
    cases = {"<g><a/></g>": True, '<?xml version="1.0"?>\n<g x="1">\n<a></a></g >\n<!-- end -->\n': True, "<g></g> text": False, "<g></g><h></h>": False,
             "<g></g><g></g>": False, "text <g></g>": False, "<g><a></a>": False, "": False}
    rows = spark.createDataFrame([(k,) for k in cases], "body string").select("body", is_one_element("body").alias("ok")).collect()
    assert {r.body: r.ok for r in rows} == cases


def feed_file(spark, *bodies):
    return spark.createDataFrame([(f"p/scooters/{i}.json", "p", b, None) for i, b in enumerate(bodies)],
                                 "file_name string, provider string, body string, modified_at timestamp_ntz")


def test_an_odd_element_spoils_only_itself(spark):
    elements = ['{"bike_id": 1.2E7, "lat": "45.5", "lon": "1.5d", "fw": 3}', '{"bike_id": "1.2E7", "lat": "NaN", "lon": 2e1, "is_reserved": 1}', "5",
                '"text"', "null", '[{"bike_id": 1}]', '{"bikeId": 12345678901234567, "lat": [1], "lon": null, "Bike_id": "x", "isDisabled": false}', "{}"]
    files = feed_file(spark, '{"last_updated": 1773000000, "data": {"bikes": [%s]}}' % ",".join(elements))
    rows = feeds.normalize_fields(feeds.snapshot_flatten(feeds.parse_snapshots(files)), extra=("fw",)).orderBy("pos").collect()
    assert [r.bike_id for r in rows] == ["12000000", "1.2E7", None, None, None, None, "12345678901234567", None]
    assert [(r.lat, r.lon) for r in rows[:2]] == [(45.5, None), (None, 20.0)] and rows[0].fw == "3"
    assert rows[1].is_reserved is True and rows[6].is_disabled is False and not any(r.lat for r in rows[2:])


def test_reasons_for_rejecting_a_file(spark):
    cases = ['{"lastUpdated": 1773000000123, "ttl": 60, "data": {"bikes": []}}', '{"last_updated": "1773000000", "data": {"bikes": []}}',
             '{"last_updated": 1, "data": {"bikes": {"bike_id": 1}}}', '{"last_updated": 1, "data": {"bikes": null}}', '{"last_updated": 1, "data": 5}',
             "[]", "7", '{"last_updated": 1} x', '{"last_updated": "x", "lastUpdated": 17.9, "data": {"bikes": [1]}}']
    rows = feeds.parse_snapshots(feed_file(spark, *cases)).orderBy("file_name").collect()
    assert [r.reason for r in rows] == [None, "no_time", "no_bikes", "no_bikes", "no_bikes", "no_time", "no_time", "unparseable", None]
    assert (rows[0].epoch_s, rows[0].ttl, rows[0].n_bikes, rows[8].epoch_s, rows[8].n_bikes) == (1773000000, 60, 0, 17, 1)


def test_battery_text_and_exact_charges(spark):
    rows = spark.createDataFrame([("6.1%", "16.1%"), ("6.1%", "16.2%"), ("85%\n", "99%")], "battery_start string, battery_end string")
    got = rows.select(charged().alias("charged"), battery_fraction("battery_start").alias("level")).collect()
    assert [r.charged for r in got] == [False, True, False]
    assert got[2].level is None


def test_weather_reads_plain_numbers_only(spark):
    row = [("3/1/2026", "NaN", "5d", "61.5")]
    got = weather.weather_scan(spark.createDataFrame(row, "obs_date string, awnd string, prcp string, tmax string")).first()
    assert (got.avg_wind, got.precipitation, got.max_temp) == (None, None, 61.5)


def test_track_times_do_not_depend_on_the_session_zone(spark):
    body = '<gpx><trk><trkseg><trkpt lat="1" lon="2"><time>2026-03-08T02:30:00Z</time></trkpt></trkseg></trk></gpx>'
    key = "lat_start double, lon_start double, lat_end double, lon_end double, vehicle string, format string, status int, "
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, "car", "gpx", 200, body, 1, 1)], key + "body string, received_at long, request_id long")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = routes.route_track_points(routes.route_tracks(df)).select(F.col("time").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == "2026-03-08 02:30:00"


def test_far_off_points_are_outside(spark, data_root):
    layer = ZoneLayer(zones.service_area(zones.polygon_scan(spark.read.parquet(f"{data_root}/sf0.001/zone_features.parquet"))))
    points = spark.createDataFrame([(x, y) for x in (41780000.0, float("inf"), float("nan"), -1e300) for y in (0.0, x)], "x double, y double")
    assert not any(r.hit for r in layer.contains(points, "x", "y", "hit").collect())


def test_csv_keeps_text_as_it_is_and_empty_tables_count_no_rows(spark):
    text = '  a "quoted", label\nwith two lines '
    df = spark.createDataFrame([(text, "p")], "label string, provider string")
    path = fresh_dir(spark, "csv")
    assert export.write_csv(df, path, ["o", "p"]) == {"p": 1}
    back = spark.read.options(header="true", multiLine="true", escape='"').csv(path)
    assert back.first().label == text and back.count() == 1
    for providers in ([], ["p"]):
        assert export.write_csv(df.limit(0), fresh_dir(spark, "csv"), providers) == {}
        lines = df.select("provider", F.col("label").alias("value"))
        assert export.write_geojson(lines.limit(0), fresh_dir(spark, "lines"), providers) == {}
        assert export.write_geojson(lines, fresh_dir(spark, "lines"), providers) == dict.fromkeys(providers, 1)


def test_scaling_a_predictor_only_scales_its_coefficient(spark):
    days = [("p", float(i % 5), (i * i % 7) / 10.0, 50.0 + i * 3 % 11, 20 + 3 * (i % 5) - (i * i % 7) + i * 3 % 11) for i in range(20)]
    df = spark.createDataFrame(days, "provider string, avg_wind double, precipitation double, max_temp double, count long")
    fit = lambda d: {r.term: r.coefficient for r in weather_demand_model(d).collect()}
    one, small = fit(df), fit(df.withColumn("precipitation", F.col("precipitation") / 1e6))
    assert abs(one["precipitation"] + 10) < 1e-6 and abs(small["precipitation"] / 1e6 + 10) < 1e-6
    assert abs(one["avg_wind"] - small["avg_wind"]) < 1e-6
    assert fit(df.withColumn("max_temp", F.col("avg_wind") * 2)) == {}


def test_files_with_old_modification_times_are_ingested(spark):
    landing = fresh_dir(spark, "landing").removeprefix("file:")
    body = '{"last_updated": 1773000000, "ttl": 60, "data": {"bikes": [{"bike_id": "%s", "lat": 1.5, "lon": 2.5}]}}'
    os.makedirs(f"{landing}/one-scooters/scooters")
    for name, age_days in (("a", 0), ("b", 10), ("c", 900)):
        path = f"{landing}/one-scooters/scooters/scooters_{name}.json"
        with open(path, "w", encoding="utf-8") as out:
            out.write(body % name)
        os.utime(path, (time.time() - 86400 * age_days,) * 2)
    out, checkpoint = fresh_dir(spark, "ingest"), fresh_dir(spark, "ingest-log")
    for _ in range(2):
        ingest.run_ingest(spark, landing, out, checkpoint, max_files_per_trigger=1)
    assert sorted(r.bike_id for r in ingest.ingested_observations(spark, out).collect()) == ["a", "b", "c"]


def test_days_without_trips_leave_the_table(spark):
    """A rebuild drops a stored day that the new run has no trips for."""
    import datetime as dt
    from types import SimpleNamespace

    from velotrace.plans import runs

    observed = spark.createDataFrame([("a b/c", "v", 1772460000)], "provider string, bike_id string, epoch_s long")
    trips = spark.createDataFrame([("a b/c", "v", dt.datetime(2026, 3, d, 12), 1) for d in (3, 4, 9)],
                                  "provider string, bike_id string, timestamp_start timestamp_ntz, trip_id long")
    original = runs.TripJob
    path = fresh_dir(spark, "trips")
    try:
        for kept in ((3, 4, 9), (3,)):
            table = trips.where(F.dayofmonth("timestamp_start").isin(*kept))
            runs.TripJob = lambda *_, table=table: SimpleNamespace(clean=table)
            job = SimpleNamespace(observations=observed, polygons=None, responses=None)
            rebuilt = runs.rebuild_trip_partitions(spark, path, job, dt.date(2026, 3, 1), dt.date(2026, 3, 9 if len(kept) == 3 else 5))
            assert rebuilt.count() == len(kept)
    finally:
        runs.TripJob = original
    assert sorted(r.date.day for r in runs.stored_trips(spark, path, spark.read.parquet(path).schema).collect()) == [3, 9]
