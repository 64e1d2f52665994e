"""Aggregated reports over observations and clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrace.functions.time import epoch_date, epoch_hour, epoch_to_ntz, ntz_to_epoch
from velotrace.operators.enrich import FEET_PER_METRE

ORDINARY = "trip"
CHARGE = "charge"
# Rows arriving more than this many seconds after their poll count as late.
LATE_AFTER_S = 3600


def bike_trip_counts(clean: DataFrame) -> DataFrame:
    """Per vehicle with any clean trip: ordinary trips and charge trips."""
    return clean.groupBy("provider", "bike_id").agg(
        F.count_if(F.col("type") == ORDINARY).alias("trips_count"),
        F.count_if(F.col("type") == CHARGE).alias("charges_count"),
    )


def bike_activity_span(clean: DataFrame) -> DataFrame:
    """Per vehicle with ordinary trips: first and last start time and calendar days between."""
    return (
        clean.filter(F.col("type") == ORDINARY)
        .groupBy("provider", "bike_id")
        .agg(F.min("timestamp_start").alias("min_date"), F.max("timestamp_start").alias("max_date"))
        .withColumn("date_diff", F.datediff(F.to_date("max_date"), F.to_date("min_date")))
    )


def bike_details(clean: DataFrame) -> DataFrame:
    """Vehicle report: one aggregate over the clean trips, vehicles with ordinary trips only.

    ``charges_count`` is null rather than 0 for vehicles without charges.
    """
    ordinary = F.col("type") == ORDINARY
    return (
        clean.groupBy("provider", "bike_id")
        .agg(
            F.count_if(ordinary).alias("trips_count"),
            F.count_if(F.col("type") == CHARGE).alias("charges_count"),
            F.min(F.when(ordinary, F.col("timestamp_start"))).alias("min_date"),
            F.max(F.when(ordinary, F.col("timestamp_start"))).alias("max_date"),
        )
        .filter(F.col("trips_count") > 0)
        .select("provider", "bike_id", "trips_count",
                F.nullif(F.col("charges_count"), F.lit(0)).alias("charges_count"),
                "min_date", "max_date",
                F.datediff(F.to_date("max_date"), F.to_date("min_date")).alias("date_diff"))
    )


def daily_trips(clean: DataFrame) -> DataFrame:
    """Ordinary trips per provider and UTC start date."""
    return (
        clean.filter(F.col("type") == ORDINARY)
        .groupBy("provider", F.to_date("timestamp_start").alias("date"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def daily_trips_weather(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily counts beside that day's weather; days missing on either side are dropped.

    The weather side has one row per calendar day; adaptive execution broadcasts it
    when its measured size is small and joins by shuffle otherwise.
    """
    return daily.join(weather, "date").select(
        "provider", "date", "count", "avg_wind", "precipitation", "max_temp")


def daily_trips_by_type(clean: DataFrame) -> DataFrame:
    """Clean trips per provider, UTC start date and trip type."""
    return clean.groupBy("provider", F.to_date("timestamp_start").alias("date"), "type").agg(
        F.count(F.lit(1)).alias("trips"))


def origin_destination(clean: DataFrame, start: str, end: str) -> DataFrame:
    """Trips per (origin, destination) zone pair and each pair's share of its origin's trips."""
    pairs = (
        clean.filter(F.col(start).isNotNull() & F.col(end).isNotNull())
        .groupBy("provider", start, end)
        .agg(F.count(F.lit(1)).alias("count"))
    )
    origin = Window.partitionBy("provider", start)
    return pairs.withColumn("percent", F.col("count") / F.sum("count").over(origin))


def vehicle_odometer(measured: DataFrame) -> DataFrame:
    """Each trip's distance in feet, whether a router measured it, and the vehicle's total up to and including it."""
    so_far = Window.partitionBy("provider", "bike_id").orderBy("epoch_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return measured.select(
        "provider", "trip_id", "bike_id", epoch_to_ntz("epoch_start").alias("timestamp_start"), "distance",
        (F.coalesce("distance_m", F.lit(0.0)) != 0).alias("routed"), "speed_mph", F.sum("distance").over(so_far).alias("odometer"))


def daily_active_vehicles(observations: DataFrame) -> DataFrame:
    """Distinct vehicle ids per provider and UTC day."""
    return observations.groupBy("provider", epoch_date("epoch_s").alias("date")).agg(
        F.count_distinct("bike_id").alias("vehicles"))


def approx_daily_active_vehicles(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct vehicle ids per provider and UTC day."""
    return observations.groupBy("provider", epoch_date("epoch_s").alias("date")).agg(
        F.approx_count_distinct("bike_id", rsd).alias("vehicles"))


def approx_trip_duration_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of ``duration_s`` per provider and trip type."""
    q = F.percentile_approx("duration_s", [0.5, 0.9], accuracy)
    return clean.groupBy("provider", "type").agg(F.count(F.lit(1)).alias("trips"), q.alias("q")).select(
        "provider", "type", "trips", F.col("q")[0].cast("bigint").alias("p50_s"),
        F.col("q")[1].cast("bigint").alias("p90_s"))


def fleet_availability(deduped: DataFrame) -> DataFrame:
    """Per provider and poll: vehicles listed, reserved, disabled and available."""
    return deduped.groupBy("provider", "epoch_s").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.col("is_reserved")).alias("reserved"),
        F.count_if(F.col("is_disabled")).alias("disabled"),
        F.count_if(~F.coalesce(F.col("is_reserved"), F.lit(False)) & ~F.coalesce(F.col("is_disabled"), F.lit(False)))
        .alias("available"),
    )


def arrival_latency(observations: DataFrame) -> DataFrame:
    """Per provider and UTC poll date: rows, rows arriving over an hour late, longest delay."""
    delay = ntz_to_epoch("received_at") - F.col("epoch_s")
    return (
        observations.withColumn("_delay", delay)
        .groupBy("provider", epoch_date("epoch_s").alias("date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_delay") > LATE_AFTER_S).alias("late_rows"),
             F.max("_delay").alias("max_delay_s"))
    )


def vehicles_by_zone(deduped: DataFrame, layer, out: str = "neighborhood") -> DataFrame:
    """Distinct vehicles seen per provider, UTC hour and zone (``layer`` is a ``ZoneLayer``)."""

    located = deduped.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    located = layer.label(located, "lon", "lat", out)
    return (
        located.filter(F.col(out).isNotNull())
        .groupBy("provider", epoch_hour("epoch_s").alias("hour"), out)
        .agg(F.count_distinct("bike_id").alias("vehicles"))
    )


def supply_and_demand(deduped: DataFrame, trips: DataFrame, layer, polls_per_hour: int = 12) -> DataFrame:
    """Per provider, UTC date and neighborhood: hours that vehicles stood available, and ordinary trips begun.

    ``trips`` has in-area trips with their ``type``. A vehicle counts once for each poll that
    lists it as neither reserved nor disabled.
    """
    free = deduped.filter(~F.coalesce("is_reserved", F.lit(False)) & ~F.coalesce("is_disabled", F.lit(False)))
    begun = trips.filter(F.col("type") == ORDINARY)
    columns = lambda df, at, lon, lat, polls: df.select(
        "provider", epoch_date(at).alias("date"), F.col(lon).alias("lon"), F.col(lat).alias("lat"),
        F.lit(polls).alias("polls"), F.lit(1 - polls).alias("departures"))
    both = columns(free, "epoch_s", "lon", "lat", 1).unionByName(columns(begun, "epoch_start", "lon_start", "lat_start", 0))
    placed = layer.label(both.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()), "lon", "lat", "neighborhood")
    counts = placed.filter(F.col("neighborhood").isNotNull()).groupBy("provider", "date", "neighborhood").agg(
        (F.sum("polls") / polls_per_hour).alias("vehicle_hours"), F.sum("departures").alias("departures"))
    return counts.withColumn("trips_per_hour", F.try_divide(F.col("departures").cast("double"), F.col("vehicle_hours")))


def local_day_report(trips: DataFrame, weather: DataFrame, time_zone: str) -> DataFrame:
    """Ordinary trips and feet ridden per provider and calendar day of ``time_zone``, beside that day's weather.

    ``trips`` has in-area trips with their ``type``, the router's ``distance_m`` and ``geodesic_m``; a
    trip that the router didn't answer, or answered with 0 m, counts with its straight line.
    """
    local = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), epoch_to_ntz("epoch_start"))
    routed = F.coalesce(F.col("distance_m") != 0, F.lit(False))
    days = trips.filter(F.col("type") == ORDINARY).groupBy("provider", F.to_date(local).alias("date")).agg(
        F.count("*").alias("count"), F.count_if(routed).alias("routed"),
        F.sum(FEET_PER_METRE * F.when(routed, F.col("distance_m")).otherwise(F.col("geodesic_m"))).alias("distance"))
    return days.join(weather, "date").select(
        "provider", "date", "count", "routed", "distance", "avg_wind", "precipitation", "max_temp")
