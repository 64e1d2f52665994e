"""Trip inference: one ordered pass over each vehicle's polls.

A vehicle *moved* between two consecutive polls when its latitude or longitude
differs (a missing coordinate on either side counts as a change). Each move is one
trip, from the last sighting at the old position to the first at the new one. There
is no distance tolerance, no time limit and no merging of consecutive moves.

Everything below uses a single window, partitioned by vehicle and ordered by poll
time, so the whole inference is one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VEHICLE = ("provider", "bike_id")
TRIP_COLUMNS = ("provider", "bike_id", "epoch_start", "epoch_end", "lat_start", "lon_start",
                "lat_end", "lon_end", "battery_start", "battery_end")


def vehicle_window():
    return Window.partitionBy(*VEHICLE).orderBy("epoch_s")


def _changed(a: Column, b: Column) -> Column:
    return F.coalesce(a != b, F.lit(True))


def with_moves(deduped: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ``prev`` (the vehicle's previous poll) and ``is_end`` (moved since it)."""
    w = vehicle_window()
    prev = F.lag(F.struct("epoch_s", "lat", "lon", "battery", *extra)).over(w)
    df = deduped.withColumn("prev", prev)
    moved = F.col("prev").isNotNull() & (
        _changed(F.col("lat"), F.col("prev.lat")) | _changed(F.col("lon"), F.col("prev.lon")))
    return df.withColumn("is_end", moved)


def movement_flags(deduped: DataFrame) -> DataFrame:
    """``is_end``: moved since the previous poll; ``is_start``: the next poll is an end."""
    w = vehicle_window()
    df = with_moves(deduped)
    return df.select(*VEHICLE, "epoch_s", F.coalesce(F.lead("is_end").over(w), F.lit(False)).alias("is_start"),
                     "is_end")


def trip_endpoints(deduped: DataFrame) -> DataFrame:
    """Labelled end points: a poll that ends one move and starts the next appears twice."""
    w = vehicle_window()
    df = with_moves(deduped).withColumn("is_start", F.coalesce(F.lead("is_end").over(w), F.lit(False)))
    roles = F.array_compact(F.array(F.when(F.col("is_start"), F.lit("start")), F.when(F.col("is_end"), F.lit("end"))))
    return df.select(*VEHICLE, "epoch_s", F.explode(roles).alias("role"), "lat", "lon", "battery")


def infer_trips(deduped: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Trips as start/end pairs, plus ``seq``: the trip's number within its vehicle (from 1).

    Each column in ``extra`` is carried to both ends, as ``<name>_start`` and ``<name>_end``.
    """
    w = vehicle_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = with_moves(deduped, extra).withColumn("seq", F.sum(F.col("is_end").cast("long")).over(w))
    return df.filter("is_end").select(
        *VEHICLE,
        F.col("prev.epoch_s").alias("epoch_start"), F.col("epoch_s").alias("epoch_end"),
        F.col("prev.lat").alias("lat_start"), F.col("prev.lon").alias("lon_start"),
        F.col("lat").alias("lat_end"), F.col("lon").alias("lon_end"),
        F.col("prev.battery").alias("battery_start"), F.col("battery").alias("battery_end"),
        *[c for n in extra for c in (F.col(f"prev.{n}").alias(f"{n}_start"), F.col(n).alias(f"{n}_end"))],
        "seq",
    )


def vehicle_idle_time(trips: DataFrame) -> DataFrame:
    """Seconds each vehicle stood between the end of a trip and the start of its next one."""
    w = Window.partitionBy(*VEHICLE).orderBy("epoch_start")
    return trips.select(*VEHICLE, "epoch_start",
                        (F.lead("epoch_start").over(w) - F.col("epoch_end")).alias("idle_s"))
