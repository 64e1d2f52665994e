"""Reports on small made-up trips and routes, against brute-force versions."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from velotrace import jobs
from velotrace.operators import reports
from velotrace.operators.chains import trip_chains
from velotrace.operators.heatmap import route_heatmap
from velotrace.plans.runs import ingest_new_files
from velotrace.session import fresh_dir
from velotrace.tables import load

DAY = 86400 * 20000
R = 6378137.0


def test_chains_break_at_stops_and_at_midnight(spark):
    at = lambda a, b, x, y: ("p", "v", DAY + a, DAY + b, x, 1.0, y, 1.0)
    trips = [at(0, 300, 1.0, 2.0), at(300, 600, 2.0, 1.0), at(900, 1200, 1.0, None), at(1200, 1500, None, 5.0),
             at(86100, 86400, 5.0, 6.0), at(86400, 86700, 6.0, 7.0)]
    df = spark.createDataFrame(trips, "provider string, bike_id string, epoch_start long, epoch_end long, "
                                      "lat_start double, lon_start double, lat_end double, lon_end double")
    rows = trip_chains(df).orderBy("epoch_start").collect()
    assert [(r.epoch_start - DAY, r.epoch_end - DAY, r.trips, r.places, r.lat_start, r.lat_end) for r in rows] == [
        (0, 600, 2, 2, 1.0, 1.0), (900, 1500, 2, 2, 1.0, 5.0), (86100, 86400, 1, 2, 5.0, 6.0), (86400, 86700, 1, 2, 6.0, 7.0)]
    assert trip_chains(df.limit(0)).count() == 0


def _crosses(x0, y0, x1, y1, cx, cy):
    """Whether a segment runs through the inside of a unit square."""
    low, high = 0.0, 1.0
    for start, step, edge in ((x0, x1 - x0, cx), (y0, y1 - y0, cy)):
        if step == 0:
            if not edge <= start < edge + 1:
                return False
            continue
        a, b = sorted(((edge - start) / step, (edge + 1 - start) / step))
        low, high = max(low, a), min(high, b)
    return low < high


def test_heatmap_equals_clipping_every_square(spark):
    draw = random.Random(5)
    lines = [[[draw.uniform(-0.02, 0.02), draw.uniform(-0.02, 0.02)] for _ in range(draw.randint(2, 5))] for _ in range(12)]
    lines += [[[0.0101, -0.01], [0.0101, 0.012]], lines[0][::-1]]
    expected = {}
    for line in lines:
        p = [(R * math.radians(x) / 100, R * math.log(math.tan(math.pi / 4 + math.radians(y) / 2)) / 100) for x, y in line]
        for cell in {(cx, cy) for a, b in zip(p, p[1:]) for cx in range(-24, 24) for cy in range(-24, 24) if _crosses(*a, *b, cx, cy)}:
            expected[cell] = expected.get(cell, 0) + 1
    bad = [[[0.0, 0.0], [None, 0.001]], [[0.0, 89.0], [0.0, 0.0]], [[0.0, float("nan")], [0.0, 0.0]], [], None]
    df = spark.createDataFrame([("p", i, x) for i, x in enumerate(lines + bad)], "provider string, trip_id long, line array<array<double>>")
    assert {(r.cell_x, r.cell_y): r.trips for r in route_heatmap(df).collect()} == expected


def test_a_line_without_length_has_one_square(spark):
    side = math.degrees(100 / R)
    df = spark.createDataFrame([("p", 1, [[0.5 * side, 0.0], [0.5 * side, 0.0]])], "provider string, trip_id long, line array<array<double>>")
    assert [tuple(r) for r in route_heatmap(df).collect()] == [("p", 0, 0, 1)]


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
def test_local_days_and_unrouted_trips(spark, session_zone):
    second = lambda text: int(dt.datetime.fromisoformat(text + "+00:00").timestamp())
    trips = spark.createDataFrame([
        ("p", second("2026-03-08T04:59:59"), "trip", 100.0, 90.0),  # still the 7th in New York
        ("p", second("2026-03-08T05:00:00"), "trip", 0.0, 80.0),
        ("p", second("2026-03-09T03:59:59"), "trip", None, 70.0),  # the 8th has 23 hours
        ("p", second("2026-03-09T04:00:00"), "trip", 10.0, 5.0),
        ("p", second("2026-03-08T12:00:00"), "charge", 10.0, 5.0),
    ], "provider string, epoch_start long, type string, distance_m double, geodesic_m double")
    weather = spark.createDataFrame([(dt.date(2026, 3, 7), 1.0, None, 3.0), (dt.date(2026, 3, 8), None, 0.0, 4.0)],
                                    "date date, avg_wind double, precipitation double, max_temp double")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        rows = reports.local_day_report(trips, weather, "America/New_York").orderBy("date").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(r.date.day, r["count"], r.routed, r.avg_wind) for r in rows] == [(7, 1, 1, 1.0), (8, 2, 0, None)]
    assert [r.distance for r in rows] == pytest.approx([328.08, 150 * 3.2808])


def test_supply_and_demand_adds_up(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = jobs.supply_and_demand(spark, tables).collect()
    begun = jobs.join_neighborhood(spark, tables).join(jobs.trip_type(spark, tables), ["provider", "trip_id"])
    assert sum(r.departures for r in rows) == begun.where("type = 'trip' and neighborhood_start is not null").count()
    assert all((r.trips_per_hour is None) == (r.vehicle_hours == 0) for r in rows)
    assert len({(r.provider, r.date, r.neighborhood) for r in rows}) == len(rows)


def test_reports_read_no_routes_they_do_not_show(spark, data_root):
    for job in (jobs.bike_trip_counts, jobs.daily_trips, jobs.daily_trips_by_type, jobs.date_key):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert "from_json" not in plan and "Join" not in plan


def test_a_stopped_ingest_is_taken_again(spark, data_root, monkeypatch):
    files = load(spark, f"{data_root}/sf0.001", "feed_files")
    expected = ingest_new_files(spark, files, fresh_dir(spark, "whole"))[0]
    archive, writer = fresh_dir(spark, "stopped"), type(files.write)
    write = writer.parquet

    def stops(self, path, *args, **options):
        if path.endswith("_files"):
            raise RuntimeError("stopped")
        write(self, path, *args, **options)

    monkeypatch.setattr(writer, "parquet", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest_new_files(spark, files, archive)
    monkeypatch.setattr(writer, "parquet", write)
    for _ in range(2):
        rows = ingest_new_files(spark, files, archive)[0]
        assert rows.count() == expected.count() > 0
        assert rows.exceptAll(expected).isEmpty()
