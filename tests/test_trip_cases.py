"""Hand-made cases for trip inference, classes and measures (positions and times are invented)."""

import pytest
from pyspark.sql import functions as F

from velotrace.functions import geo
from velotrace.functions.battery import battery_fraction
from velotrace.operators import enrich
from velotrace.operators.dedupe import dedupe_polls
from velotrace.operators.movement import infer_trips, movement_flags, trip_endpoints
from velotrace.operators.trip_ids import assign_trip_ids

A, B, C = (45.0, -69.6), (45.01, -69.61), (45.02, -69.62)
SCHEMA = ("provider string, bike_id string, epoch_s bigint, lat double, lon double, battery string, "
          "is_reserved boolean, is_disabled boolean")


def obs(spark, rows):
    return spark.createDataFrame(
        [("p", bike, t, pos[0] if pos else None, pos[1] if pos else None, bat, False, False)
         for bike, t, pos, bat in rows], SCHEMA)


def trips(spark, rows):
    return infer_trips(dedupe_polls(obs(spark, rows))).orderBy("bike_id", "epoch_start").collect()


def test_parked_or_seen_once_gives_no_trip(spark):
    assert trips(spark, [("a", 0, A, None), ("a", 300, A, None), ("b", 0, A, None)]) == []


def test_start_is_last_sighting_at_old_position(spark):
    (t,) = trips(spark, [("a", 0, A, None), ("a", 300, A, None), ("a", 600, B, None)])
    assert (t.epoch_start, t.epoch_end, t.lat_end) == (300, 600, B[0])


def test_chained_moves_share_the_middle_poll(spark):
    got = trips(spark, [("a", 0, A, None), ("a", 300, B, None), ("a", 1200, C, None)])
    assert [(t.epoch_start, t.epoch_end) for t in got] == [(0, 300), (300, 1200)]


def test_repeated_poll_counts_once(spark):
    got = trips(spark, [("a", 0, A, None), ("a", 300, B, None), ("a", 300, B, None)])
    assert len(got) == 1


def test_conflicting_repeat_keeps_smallest_position(spark):
    rows = dedupe_polls(obs(spark, [("a", 0, B, "5%"), ("a", 0, A, "9%"), ("a", 0, None, "1%")])).collect()
    assert len(rows) == 1 and (rows[0].lat, rows[0].battery) == (A[0], "9%")


def test_missing_position_counts_as_movement(spark):
    got = trips(spark, [("a", 0, A, None), ("a", 300, None, None), ("a", 600, B, None)])
    assert len(got) == 2


def test_vanish_and_reappear_at_same_position_is_no_trip(spark):
    assert trips(spark, [("a", 0, A, None), ("a", 9000, A, None)]) == []


def test_flags_and_endpoints(spark):
    d = dedupe_polls(obs(spark, [("a", 0, A, None), ("a", 300, B, None), ("a", 600, C, None)]))
    flags = {r.epoch_s: (r.is_start, r.is_end) for r in movement_flags(d).collect()}
    assert flags == {0: (True, False), 300: (True, True), 600: (False, True)}
    assert trip_endpoints(d).count() == 4


def test_trip_ids_vehicles_descending(spark):
    rows = [("a", 0, A, None), ("a", 300, B, None), ("a", 600, A, None),
            ("b", 0, A, None), ("b", 300, B, None), ("b", 600, A, None)]
    numbered = assign_trip_ids(infer_trips(dedupe_polls(obs(spark, rows)))).collect()
    ids = sorted((r.bike_id, r.epoch_start, r.trip_id) for r in numbered)
    assert ids == [("a", 0, 3), ("a", 300, 4), ("b", 0, 1), ("b", 300, 2)]


@pytest.mark.parametrize("seconds,expected", [(599, "short_trip"), (600, "trip"), (7200, "trip"), (7201, "long_trip")])
def test_class_bounds(spark, seconds, expected):
    df = spark.createDataFrame([(seconds,)], "d bigint")
    assert df.select(enrich.trip_type(F.col("d"), F.lit(False))).first()[0] == expected


@pytest.mark.parametrize("seconds,minutes", [(30, 0), (90, 2), (150, 2), (210, 4)])
def test_minutes_round_half_to_even(spark, seconds, minutes):
    df = spark.createDataFrame([(seconds,)], "d bigint")
    assert df.select(enrich.duration_min(F.col("d"))).first()[0] == minutes


@pytest.mark.parametrize("start,end,charged", [("50%", "61%", True), ("50%", "60%", False), ("70%", "80%", False),
                                                ("20%", "30%", False), ("", "90%", False), (None, "90%", False)])
def test_charge_needs_more_than_ten_points(spark, start, end, charged):
    df = spark.createDataFrame([(start, end)], "battery_start string, battery_end string")
    assert df.select(enrich.charged()).first()[0] is charged


@pytest.mark.parametrize("text,value", [("85%", 0.85), ("100%", 1.0), ("0%", 0.0), ("", None), (" 85%", None),
                                         ("8 5%", None), ("85%%", 0.85), ("abc", None), ("7.5%", 0.075)])
def test_battery_fraction(spark, text, value):
    df = spark.createDataFrame([(text,)], "b string")
    got = df.select(battery_fraction("b")).first()[0]
    assert got == pytest.approx(value) if value is not None else got is None


def test_distance_fallback_and_speed(spark):
    df = spark.createDataFrame([(1000.0, 500.0, 10), (0.0, 500.0, 10), (None, 500.0, 10), (1609.344, 1.0, 0)],
                               "d double, g double, m bigint")
    out = df.select(enrich.distance_ft(F.col("d"), F.col("g")).alias("ft")).withColumn(
        "mph", enrich.speed_mph(F.col("ft"), F.lit(10))).collect()
    assert out[0].ft == pytest.approx(3280.8) and out[1].ft == pytest.approx(500 * 3.2808) and out[2].ft is None
    speed = spark.createDataFrame([(5280.0, 10), (100.0, 0)], "ft double, m bigint").select(
        enrich.speed_mph(F.col("ft"), F.col("m"))).collect()
    assert speed[0][0] == pytest.approx(6.0) and speed[1][0] is None


def test_geodesic_and_mercator(spark):
    df = spark.createDataFrame([(41.80, -71.42, 41.81, -71.42), (41.80, -71.42, 41.80, -71.41),
                                (41.80, -71.42, 41.80, -71.42)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geo.geodesic_m("a", "b", "c", "d")).collect()]
    # Distances from an independent Vincenty solution on WGS-84.
    assert got[0] == pytest.approx(1110.695, abs=1e-3) and got[1] == pytest.approx(831.097, abs=1e-3)
    assert got[2] == 0.0
    m = spark.createDataFrame([(-71.4, 41.8), (0.0, 0.0)], "lon double, lat double").select(
        geo.mercator_x("lon"), geo.mercator_y("lat")).collect()
    assert m[0][0] == pytest.approx(-7948211.643, abs=1e-3) and m[0][1] == pytest.approx(5131067.336, abs=1e-3)
    assert (m[1][0], m[1][1]) == (0.0, 0.0)
