"""Round trips through real files in fresh temporary folders (all contents are made up)."""

import json
import os
import tempfile

from velotrace.sources import feeds, weather, zones


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_feed_folder_ingest(spark):
    root = tempfile.mkdtemp(prefix="feeds-")
    # Made-up feed files in three dialects, plus a truncated file, a partial download and a bad key.
    _write(f"{root}/zz-a-scooters/scooters/scooters_1_00.json", json.dumps(
        {"last_updated": 1700000000, "ttl": 0, "data": {"bikes": [
            {"bike_id": 17, "lat": 45.0, "lon": -69.6, "is_reserved": 0, "is_disabled": 1, "vehicle_type": "scooter"}]}}))
    _write(f"{root}/zz-b-scooters/scooters/scooters_2_00.json", json.dumps(
        {"lastUpdated": 1700000300123, "ttl": 0, "data": {"bikes": [
            {"bikeId": "b-1", "lat": "45.1", "lon": -69.5, "isReserved": 1, "isDisabled": 0}]}}))
    _write(f"{root}/zz-c-bikes/bikes/bikes_3_00.json", json.dumps(
        {"last_updated": 1700000600, "ttl": 60, "data": {"bikes": [
            {"bike_id": "c-1", "lat": 45.2, "lon": -69.4, "jump_vehicle_type": "electric_bike",
             "jump_ebike_battery_level": "85%", "is_reserved": 0, "is_disabled": 0}]}}))
    _write(f"{root}/zz-c-bikes/bikes/bikes_4_00.json", '{"last_updated": 1700000900, "data": {"bikes": [{"bike_id"')
    _write(f"{root}/zz-c-bikes/bikes/bikes_5_00.json.part", '{"last_updated": 1700001200, "data": {"bikes": []}}')
    _write(f"{root}/zz-c-bikes/bikes/bikes_6_00.json", '{"updated": 1700001500, "data": {"bikes": []}}')
    _write(f"{root}/zz-c-bikes/bikes/bikes_7_00.json", '{"last_updated": 1700001800, "data": {"bikes": []}}')

    files = feeds.read_feed_folder(spark, root)
    assert {r.provider for r in files.collect()} == {"zz-a-scooters", "zz-b-scooters", "zz-c-bikes"}
    rows = {r.bike_id: r for r in feeds.ingest_snapshots(files).collect()}
    assert set(rows) == {"17", "b-1", "c-1"}
    assert rows["17"].is_disabled is True and rows["17"].vehicle_type == "scooter"
    assert rows["b-1"].epoch_s == 1700000300 and rows["b-1"].lat == 45.1 and rows["b-1"].is_reserved is True
    assert rows["c-1"].battery == "85%" and rows["c-1"].vehicle_type == "electric_bike"
    rejected = {r.file_name.split("/")[-1]: r.reason
                for r in feeds.rejected_snapshots(feeds.parse_snapshots(files)).collect()}
    assert rejected == {"bikes_4_00.json": "unparseable", "bikes_6_00.json": "no_time"}


def test_geojson_file(spark):
    root = tempfile.mkdtemp(prefix="zones-")
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"lname": "Côte d'Or"},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}},
        {"type": "Feature", "properties": {"lname": "Isles"},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[2, 2], [3, 2], [3, 3], [2, 2]]],
                                                              [[[5, 5], [6, 5], [6, 6], [5, 5]]]]}}]}
    _write(f"{root}/neighborhoods.geojson", json.dumps(doc, ensure_ascii=False))
    feats = zones.read_geojson_features(spark, f"{root}/neighborhoods.geojson", "neighborhoods")
    polys = sorted((r.label, r.part, r.min_lon, r.max_lat) for r in zones.polygon_scan(feats).collect())
    assert polys == [("Côte d'Or", 0, 0.0, 1.0), ("Isles", 0, 2.0, 3.0), ("Isles", 1, 5.0, 6.0)]


def test_weather_csv(spark):
    root = tempfile.mkdtemp(prefix="weather-")
    # A made-up station export: quoted name with a comma, a repeated day, a blank field, a blank row.
    _write(f"{root}/daily_weather.csv", "\n".join([
        'STATION,NAME,DATE,AWND,PRCP,TMAX',
        'X1,"TOWN, ST US",3/1/2026,5.5,0.1,40',
        'X1,"TOWN, ST US",03/02/2026,,0,41',
        'X1,"TOWN, ST US",03/02/2026,,0,41',
        ',,,,,',
    ]) + "\n")
    w = weather.weather_scan(weather.read_weather_csv(spark, f"{root}/daily_weather.csv"))
    got = sorted((str(r.date), r.avg_wind, r.precipitation, r.max_temp) for r in w.collect())
    assert got == [("2026-03-01", 5.5, 0.1, 40.0), ("2026-03-02", None, 0.0, 41.0)]
