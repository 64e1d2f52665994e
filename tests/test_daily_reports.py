"""Reports added day by day, and the odometer, on made-up trips."""

import datetime as dt

from pyspark.sql import functions as F

from velotrace import jobs
from velotrace.plans import daily_reports
from velotrace.plans.runs import build_reports
from velotrace.session import fresh_dir

SCHEMA = ("provider string, bike_id string, type string, timestamp_start timestamp_ntz, neighborhood_start string, "
          "neighborhood_end string, ward_start string, ward_end string")


def trips(spark):
    zones = ("A", "B", None)
    rows = [(f"p{i % 2}", f"v{i % 5}", ("trip", "charge", "trip", "long_trip")[i % 4], dt.datetime(2026, 3, 1 + i % 4, i % 24),
             zones[i % 3], zones[i % 2], str(i % 3), zones[i // 3 % 3]) for i in range(60)]
    # Charged on the first day, ridden on the last.
    rows += [("p0", "late", kind, dt.datetime(2026, 3, day, 5), "A", "A", "1", "1") for kind, day in (("charge", 1), ("trip", 4))]
    return spark.createDataFrame(rows, SCHEMA)


def same(a, b):
    b = b.select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_any_split_of_days_gives_the_full_reports(spark):
    clean, day = trips(spark), F.dayofmonth("timestamp_start")
    weather = spark.createDataFrame([(dt.date(2026, 3, d), 1.0, 0.5, 40.0) for d in (1, 2, 4)],
                                    "date date, avg_wind double, precipitation double, max_temp double")
    store = fresh_dir(spark, "daily-results")
    daily_reports.add_days(spark, store, clean.where(day.isin(2, 3)).unionByName(clean.where(day == 2)))  # a run that saw a day twice
    for days in ([4], [2], [1, 3], [2]):
        daily_reports.add_days(spark, store, clean.where(day.isin(days)))
    for name, want in build_reports(clean, weather).items():
        same(want, daily_reports.current_reports(spark, store, weather)[name])
    # A later run finds no trips on the third day any more.
    daily_reports.add_days(spark, store, clean.where(day == 2), dt.date(2026, 3, 2), dt.date(2026, 3, 3))
    for name, want in build_reports(clean.where(day != 3), weather).items():
        same(want, daily_reports.current_reports(spark, store, weather)[name])


def test_odometer_adds_up_every_trip(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = jobs.vehicle_odometer(spark, tables).collect()
    clean = {(r.provider, r.trip_id): r for r in jobs.clean_trips(spark, tables).collect()}
    straight = {(r.provider, r.trip_id): r.geodesic_m for r in jobs.geodesic_distance(spark, tables).collect()}
    assert {(r.provider, r.trip_id) for r in rows} == set(clean) and {r.routed for r in rows} == {True, False}
    total = {}
    for r in sorted(rows, key=lambda r: r.timestamp_start):
        routed = clean[r.provider, r.trip_id].distance
        want = routed if r.routed else 3.2808 * straight[r.provider, r.trip_id]
        total[r.provider, r.bike_id] = total.get((r.provider, r.bike_id), 0.0) + want
        assert abs(r.distance - want) < 1e-6 and abs(r.odometer - total[r.provider, r.bike_id]) < 1e-3
