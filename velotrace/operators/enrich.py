"""Per-trip measures: charging, duration, class, distance and speed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrace.functions import geo
from velotrace.functions.battery import battery_fraction, battery_percent

# Duration classes, in seconds: shorter is a short trip, longer a long trip (both strict).
SHORT_TRIP_S = 600
LONG_TRIP_S = 7200
# A charge is a battery rise of more than this many percentage points.
CHARGE_RISE_POINTS = 10
# Feet per metre, and feet per minute in one mile per hour.
FEET_PER_METRE = 3.2808
FEET_PER_MINUTE_PER_MPH = 88


def charged(battery_start: str = "battery_start", battery_end: str = "battery_end") -> Column:
    """The battery rose by more than ten percentage points; false when either level is unreadable."""
    # Levels are decimal text: rounding takes off what their binary difference adds to exactly ten.
    rise = F.round(battery_percent(battery_end) - battery_percent(battery_start), 6)
    return F.coalesce(rise > CHARGE_RISE_POINTS, F.lit(False))


def duration_s() -> Column:
    return F.col("epoch_end") - F.col("epoch_start")


def duration_min(seconds: Column) -> Column:
    """Whole minutes, exact halves to the even number (90 s is 2, 150 s is 2)."""
    return F.bround(seconds.cast("double") / 60, 0).cast("bigint")


def trip_type(seconds: Column, is_charge: Column) -> Column:
    """``short_trip`` under 600 s, ``long_trip`` over 7200 s, else ``charge`` or ``trip``."""
    return (
        F.when(seconds < SHORT_TRIP_S, F.lit("short_trip"))
        .when(seconds > LONG_TRIP_S, F.lit("long_trip"))
        .when(is_charge, F.lit("charge"))
        .otherwise(F.lit("trip"))
    )


def with_geodesic(trips: DataFrame, out: str = "geodesic_m") -> DataFrame:
    """Add the straight-line length of each trip in metres along the WGS-84 ellipsoid."""
    return geo.with_geodesic_m(trips, "lat_start", "lon_start", "lat_end", "lon_end", out)


def distance_ft(distance_m: Column, geodesic: Column) -> Column:
    """Routed metres in feet; a routed length of exactly 0 falls back to the straight-line length."""
    return F.when(distance_m == 0, geodesic * FEET_PER_METRE).otherwise(distance_m * FEET_PER_METRE)


def speed_mph(feet: Column, minutes: Column) -> Column:
    """Feet per rounded minute in miles per hour; null for zero minutes or unknown distance."""
    return F.try_divide(F.try_divide(feet, minutes.cast("double")), F.lit(float(FEET_PER_MINUTE_PER_MPH)))


def classify(trips: DataFrame) -> DataFrame:
    """Add ``charged, duration_s, duration_min, type`` to trips."""
    return (
        trips.withColumn("charged", charged())
        .withColumn("duration_s", duration_s())
        .withColumn("duration_min", duration_min(F.col("duration_s")))
        .withColumn("type", trip_type(F.col("duration_s"), F.col("charged")))
    )


def with_battery_fractions(trips: DataFrame) -> DataFrame:
    return trips.withColumn("battery_fraction_start", battery_fraction("battery_start")).withColumn(
        "battery_fraction_end", battery_fraction("battery_end"))
