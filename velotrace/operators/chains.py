"""Runs of trips that a vehicle made without a stop in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrace.functions.time import epoch_date
from velotrace.operators.movement import VEHICLE


def trip_chains(trips: DataFrame) -> DataFrame:
    """One row per run of trips, a single trip included.

    A trip continues its vehicle's run when it starts at the poll that ended the previous
    trip, on the same UTC date. Riders stop; vans that move vehicles about and drifting
    positions make long runs. ``places`` counts the distinct positions of a run.
    """
    earlier = Window.partitionBy(*VEHICLE).orderBy("epoch_start")
    before = F.lag(F.struct("epoch_start", "epoch_end")).over(earlier)
    goes_on = (F.col("before.epoch_end") == F.col("epoch_start")) & (
        epoch_date("before.epoch_start") == epoch_date("epoch_start"))
    marked = trips.withColumn("before", before).withColumn("first", ~F.coalesce(goes_on, F.lit(False)))
    runs = marked.withColumn("run", F.count_if("first").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))

    def place(end: str):
        lat, lon = F.col(f"lat_{end}"), F.col(f"lon_{end}")
        return F.collect_set(F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("lat"), lon.alias("lon"))))

    return runs.groupBy(*VEHICLE, "run").agg(
        F.min("epoch_start").alias("epoch_start"), F.max("epoch_end").alias("epoch_end"),
        F.min_by(F.struct("lat_start", "lon_start"), "epoch_start").alias("a"),
        F.max_by(F.struct("lat_end", "lon_end"), "epoch_start").alias("b"),
        F.count("*").alias("trips"), F.size(F.array_union(place("start"), place("end"))).cast("long").alias("places"),
    ).select(*VEHICLE, epoch_date("epoch_start").alias("date"), "epoch_start", "epoch_end", "a.*", "b.*", "trips", "places")
