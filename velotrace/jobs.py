"""Runnable jobs over a folder of input tables, one function per query.

Each function takes ``(spark, tables_dir)``, reads the Parquet tables it needs from
``tables_dir`` (``observations``, ``feed_files``, ``route_responses``,
``zone_features``, ``weather_daily``, ``rotating_observations``) and returns the result as a DataFrame.
Jobs that write files put them in a fresh folder under the session's shared
working folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace.functions import geo
from velotrace.functions.battery import battery_fraction as battery_fraction_col
from velotrace.functions.time import epoch_to_ntz
from velotrace.operators import enrich, reports
from velotrace.operators.dedupe import DEDUPED_COLUMNS
from velotrace.operators.dedupe import dedupe_polls as dedupe
from velotrace.operators import movement
from velotrace.plans.trips import CLEAN_TRIP_COLUMNS, TripJob
from velotrace.sources import feeds, routes, weather, zones
from velotrace.tables import load, stored_rows

DEFAULT_PROVIDER = "lkv-zipp-scooters"


def _materialized(df: DataFrame) -> DataFrame:
    """The result computed once (checkpointed in the shared folder) for writing and returning."""
    from velotrace.session import work_dir
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    from velotrace.session import fresh_dir
    return out_dir or fresh_dir(spark, name)


def _csv_report(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write a report as CSV with a header per provider and return it."""
    from velotrace.plans import export
    result = _materialized(df)
    export.write_csv(result, _out(df.sparkSession, out_dir, name))
    return result


def _job(spark: SparkSession, tables_dir: str, audit: bool = False) -> TripJob:
    return TripJob(load(spark, tables_dir, "observations"),
                   zones.polygon_scan(load(spark, tables_dir, "zone_features")),
                   load(spark, tables_dir, "route_responses"), audit=audit)


def _all_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The polls of stable feeds and of those that give their vehicles new ids from time to time."""
    return load(spark, tables_dir, "observations").select(*DEDUPED_COLUMNS).unionByName(
        load(spark, tables_dir, "rotating_observations").select(*DEDUPED_COLUMNS))


def _feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "feed_files")


# -- sources --------------------------------------------------------------------------------------

def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.snapshot_scan(_feeds(spark, tables_dir))


def snapshot_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = feeds.snapshot_flatten(feeds.parse_snapshots(_feeds(spark, tables_dir)))
    return feeds.normalize_fields(flat).select("file_name", F.col("pos").cast("int"), "epoch_s", "bike_id")


def normalize_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = feeds.snapshot_flatten(feeds.parse_snapshots(_feeds(spark, tables_dir)))
    return feeds.normalize_fields(flat).select(
        "file_name", F.col("pos").cast("int"), "is_reserved", "is_disabled", "vehicle_type", "battery")


def skip_bad_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.rejected_snapshots(feeds.parse_snapshots(_feeds(spark, tables_dir)))


def ingest_snapshots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Observation rows of the accepted feed files, written as Parquet by provider and UTC date.

    Rejected files are written beside them with their reason (``<out>/rejected``).
    """
    from velotrace.functions.time import epoch_date
    out = _out(spark, out_dir, "ingest")
    parsed = _materialized(feeds.parse_snapshots(_feeds(spark, tables_dir)))
    feeds.rejected_snapshots(parsed).write.mode("overwrite").parquet(f"{out}/rejected")
    rows = feeds.normalize_fields(feeds.snapshot_flatten(parsed)).select(*feeds.OBSERVATION_COLUMNS, "file_name")
    dated = rows.withColumn("date", epoch_date("epoch_s")).hint("rebalance", "provider", "date")
    dated.write.mode("overwrite").partitionBy("provider", "date").parquet(f"{out}/observations")
    return stored_rows(spark, f"{out}/observations", dated.schema).select(*rows.columns)


def sample_snapshots(spark: SparkSession, tables_dir: str, provider: str = DEFAULT_PROVIDER,
                     n: int = 2000) -> DataFrame:
    return feeds.ingest_snapshots(feeds.first_files(_feeds(spark, tables_dir), provider, n))


def feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.feed_health(feeds.parse_snapshots(_feeds(spark, tables_dir)))


def weather_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_scan(load(spark, tables_dir, "weather_daily"))


def polygon_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zones.polygon_scan(load(spark, tables_dir, "zone_features"))


# -- observations ---------------------------------------------------------------------------------

def id_generation_filter(spark: SparkSession, tables_dir: str, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    obs = load(spark, tables_dir, "observations")
    old_generation = (F.col("provider") == provider) & F.col("bike_id").rlike(r"^[0-9]+\z")
    return obs.filter(~old_generation)


def dedupe_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe(load(spark, tables_dir, "observations"))


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = load(spark, tables_dir, "observations").select("provider", "epoch_s").distinct()
    return obs.withColumn("ts", epoch_to_ntz("epoch_s"))


def battery_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = load(spark, tables_dir, "observations")
    return obs.select("battery").filter(F.col("battery").isNotNull()).distinct().withColumn(
        "fraction", battery_fraction_col("battery"))


def web_mercator(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = load(spark, tables_dir, "observations")
    pos = obs.select("lon", "lat").filter(F.col("lon").isNotNull() & F.col("lat").isNotNull()).distinct()
    return pos.select("lon", "lat", geo.mercator_x("lon").alias("x"), geo.mercator_y("lat").alias("y"))


def fleet_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fleet_availability(dedupe(load(spark, tables_dir, "observations")))


def arrival_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.arrival_latency(load(spark, tables_dir, "observations"))


def daily_active_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_active_vehicles(load(spark, tables_dir, "observations"))


def approx_daily_active_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_daily_active_vehicles(load(spark, tables_dir, "observations"))


# -- inference ------------------------------------------------------------------------------------

def movement_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.movement_flags(dedupe(load(spark, tables_dir, "observations")))


def trip_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.trip_endpoints(dedupe(load(spark, tables_dir, "observations")))


def infer_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = movement.infer_trips(dedupe(load(spark, tables_dir, "observations")))
    return trips.select(*movement.TRIP_COLUMNS)


def vehicle_idle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movement.vehicle_idle_time(movement.infer_trips(dedupe(load(spark, tables_dir, "observations"))))


def trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).numbered.select("provider", "trip_id", "bike_id", "epoch_start", "epoch_end")


def service_area_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).in_area.select("provider", "trip_id", "bike_id", "epoch_start", "epoch_end")


def join_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _job(spark, tables_dir)
    return job.between(job.neighborhoods, "neighborhood").select("provider", "trip_id", "neighborhood_start", "neighborhood_end")


def join_ward(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _job(spark, tables_dir)
    return job.between(job.wards, "ward").select("provider", "trip_id", "ward_start", "ward_end")


def charge_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).in_area.select("provider", "trip_id", enrich.charged().alias("charged"))


def trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = enrich.classify(_job(spark, tables_dir).in_area)
    return df.select("provider", "trip_id", "duration_s", "duration_min")


def trip_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.classify(_job(spark, tables_dir).in_area).select("provider", "trip_id", "type")


def geodesic_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.with_geodesic(_job(spark, tables_dir).in_area).select("provider", "trip_id", "geodesic_m")


# -- routes ---------------------------------------------------------------------------------------

def route_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_details(load(spark, tables_dir, "route_responses"))


def route_track_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routes.route_track_points(routes.route_tracks(load(spark, tables_dir, "route_responses")))


def join_route_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _job(spark, tables_dir).routed.select("provider", "trip_id", "distance_m", "time_ms")


def distance_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = enrich.with_geodesic(_job(spark, tables_dir).routed)
    return df.select("provider", "trip_id",
                     enrich.distance_ft(F.col("distance_m"), F.col("geodesic_m")).alias("distance_ft"))


def trip_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = enrich.with_geodesic(enrich.classify(_job(spark, tables_dir).routed))
    feet = enrich.distance_ft(F.col("distance_m"), F.col("geodesic_m"))
    return df.select("provider", "trip_id", enrich.speed_mph(feet, F.col("duration_min")).alias("speed_mph"))


def route_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Routed car lines per in-area trip; also written as GeoJSON features with ``trip_id``."""
    from velotrace.plans import export
    lines = _materialized(_job(spark, tables_dir).route_lines)
    export.write_geojson(export.route_line_features(lines), _out(spark, out_dir, "route_lines"))
    return lines


def route_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    from velotrace.plans.routing import route_requests as requests
    return requests(_job(spark, tables_dir))


# -- clean trips and reports ----------------------------------------------------------------------

def clean_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean trips; also writes them as CSV per provider, the route lines as GeoJSON and
    the rows seen by each stage (``stage_row_counts``), all from one pass over the data."""
    from velotrace.plans import export
    out = _out(spark, out_dir, "trips")
    job = _job(spark, tables_dir, audit=True)
    clean = _materialized(job.clean.select(*CLEAN_TRIP_COLUMNS))
    counts = job.stage_counts()
    spark.createDataFrame(list(counts.items()), "stage string, rows bigint").write.mode("overwrite").parquet(
        f"{out}/stage_row_counts")
    export.write_csv(clean, f"{out}/clean_trips")
    export.write_geojson(export.route_line_features(job.route_lines), f"{out}/route_lines")
    return clean


def straight_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two-point Web Mercator lines per clean trip; also written as GeoJSON with the trip columns."""
    from velotrace.plans import export
    clean = _materialized(_job(spark, tables_dir).clean.select(*CLEAN_TRIP_COLUMNS))
    export.write_geojson(export.straight_line_features(clean), _out(spark, out_dir, "straight_lines"))
    return export.straight_line_geometry(clean).select("provider", "trip_id", "geometry")


def bike_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bike_trip_counts(_job(spark, tables_dir).timed)


def bike_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bike_activity_span(_job(spark, tables_dir).timed)


def bike_details(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Also written as CSV with a header, one folder per provider."""
    return _csv_report(reports.bike_details(_job(spark, tables_dir).timed), out_dir, "bike_details")


def daily_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_trips(_job(spark, tables_dir).timed)


def daily_trips_weather(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Also written as CSV with a header, one folder per provider."""
    w = weather.weather_scan(load(spark, tables_dir, "weather_daily"))
    df = reports.daily_trips_weather(reports.daily_trips(_job(spark, tables_dir).timed), w)
    return _csv_report(df, out_dir, "daily_trips_weather")


def daily_trips_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_trips_by_type(_job(spark, tables_dir).timed)


def neighborhood_od(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Also written as CSV with a header, one folder per provider."""
    job = _job(spark, tables_dir)
    trips = job.between(job.neighborhoods, "neighborhood")
    return _csv_report(reports.origin_destination(trips, "neighborhood_start", "neighborhood_end"), out_dir, "neighborhood_od")


def ward_od(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Also written as CSV with a header, one folder per provider."""
    job = _job(spark, tables_dir)
    trips = job.between(job.wards, "ward")
    return _csv_report(reports.origin_destination(trips, "ward_start", "ward_end"), out_dir, "ward_od")


def approx_trip_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_trip_duration_quantiles(_job(spark, tables_dir).timed)


def vehicles_by_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = _job(spark, tables_dir)
    return reports.vehicles_by_zone(dedupe(job.observations), job.neighborhoods, "neighborhood")


def supply_and_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where vehicles are short: trips begun against the hours that vehicles stood available."""
    job = _job(spark, tables_dir)
    return reports.supply_and_demand(job.deduped, job.timed, job.neighborhoods)


def trip_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of trips without a stop, over all feeds, those with rotating vehicle ids included."""
    from velotrace.operators.chains import trip_chains as chains
    return chains(movement.infer_trips(dedupe(_all_polls(spark, tables_dir))))


def route_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose routes pass through each square of 100 projected metres."""
    from velotrace.operators.heatmap import route_heatmap as heatmap
    return heatmap(_job(spark, tables_dir).route_lines)


def local_day_report(spark: SparkSession, tables_dir: str, time_zone: str = "America/New_York", profile: str = "bike",
                     out_dir: str | None = None) -> DataFrame:
    """Trips and distance by the city's own calendar days, routed by ``profile``.

    Written as CSV with a header per provider, beside the requests that an external router
    still has to answer for that profile.
    """
    from velotrace.plans.routing import route_requests as requests
    out = _out(spark, out_dir, "local_days")
    job = TripJob(load(spark, tables_dir, "observations"), zones.polygon_scan(load(spark, tables_dir, "zone_features")),
                  load(spark, tables_dir, "route_responses"), profile=profile)
    requests(job).write.mode("overwrite").parquet(f"{out}/route_requests")
    trips = enrich.with_geodesic(enrich.classify(job.routed))
    return _csv_report(reports.local_day_report(trips, _weather(spark, tables_dir), time_zone), f"{out}/report", "local_days")


# -- composed runs --------------------------------------------------------------------------------

def _weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_scan(load(spark, tables_dir, "weather_daily"))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from velotrace.plans.runs import stage_row_counts as counts
    return counts(_job(spark, tables_dir, audit=True))


def report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    from velotrace.plans.runs import report_suite as suite
    from velotrace.session import fresh_dir
    return suite(_job(spark, tables_dir), _weather(spark, tables_dir), fresh_dir(spark, "reports"))


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    from velotrace.plans.runs import csv_export as export_csv
    from velotrace.session import fresh_dir
    return export_csv(_job(spark, tables_dir), _weather(spark, tables_dir), fresh_dir(spark, "csv"))


def geojson_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    from velotrace.plans.runs import geojson_export as export_geojson
    from velotrace.session import fresh_dir
    return export_geojson(_job(spark, tables_dir), fresh_dir(spark, "geojson"))


def routing_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    from velotrace.plans import export
    from velotrace.plans.routing import route_requests as requests, routing_pass as routed
    from velotrace.session import fresh_dir
    job = _job(spark, tables_dir)
    out = fresh_dir(spark, "routing")
    requests(job).write.mode("overwrite").partitionBy("format").parquet(f"{out}/requests")
    export.write_geojson(export.route_line_features(job.route_lines), f"{out}/route_lines")
    return routed(job)


def validate_observations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Failing rows with their reason, also written to a quarantine table (``split_valid``
    passes the other rows on unchanged)."""
    from velotrace.operators.quality import split_valid
    _, bad = split_valid(load(spark, tables_dir, "observations"))
    path = _out(spark, out_dir, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("provider", "bike_id", "epoch_s", "reason")


def weather_demand_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from velotrace.operators.model import weather_demand_model as fit
    daily = reports.daily_trips(_job(spark, tables_dir).timed)
    return fit(reports.daily_trips_weather(daily, _weather(spark, tables_dir)))


def merge_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from velotrace.plans.runs import merge_observations as merge
    from velotrace.session import fresh_dir
    archive = fresh_dir(spark, "archive")
    merge(spark, archive, load(spark, tables_dir, "observations"))
    return merge(spark, archive, feeds.ingest_snapshots(_feeds(spark, tables_dir)))


def upsert_trips(spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-09 00:00:00") -> DataFrame:
    from velotrace.plans.runs import upsert_trips as upsert
    from velotrace.session import fresh_dir
    table = fresh_dir(spark, "trips")
    polygons = zones.polygon_scan(load(spark, tables_dir, "zone_features"))
    responses = load(spark, tables_dir, "route_responses")
    obs = load(spark, tables_dir, "observations")
    early = obs.filter(F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz"))
    upsert(spark, table, TripJob(early, polygons, responses).clean)
    result = upsert(spark, table, TripJob(obs, polygons, responses).clean)
    return result.select("provider", "bike_id", "timestamp_start", "timestamp_end", "type", "duration_s",
                         "distance", "speed_mph")


def rebuild_trip_partitions(spark: SparkSession, tables_dir: str, d1: str = "2026-03-05",
                            d2: str = "2026-03-07") -> DataFrame:
    import datetime as dt
    from velotrace.plans.runs import rebuild_trip_partitions as rebuild
    from velotrace.session import fresh_dir
    rows = rebuild(spark, fresh_dir(spark, "trips"), _job(spark, tables_dir),
                   dt.date.fromisoformat(d1), dt.date.fromisoformat(d2))
    return rows.select("provider", "bike_id", "timestamp_start", "timestamp_end", "neighborhood_start",
                       "neighborhood_end", "type", "duration_s", "distance", "speed_mph")


def provider_run(spark: SparkSession, tables_dir: str, provider: str = DEFAULT_PROVIDER) -> DataFrame:
    from velotrace.plans.runs import provider_run as run
    from velotrace.session import fresh_dir
    return run(spark, provider, load(spark, tables_dir, "observations"), _feeds(spark, tables_dir),
               zones.polygon_scan(load(spark, tables_dir, "zone_features")),
               load(spark, tables_dir, "route_responses"), _weather(spark, tables_dir), fresh_dir(spark, "run"))


def all_providers_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    from velotrace.plans.runs import all_providers_run as run
    from velotrace.session import fresh_dir
    return run(spark, load(spark, tables_dir, "observations"), _feeds(spark, tables_dir),
               zones.polygon_scan(load(spark, tables_dir, "zone_features")),
               load(spark, tables_dir, "route_responses"), _weather(spark, tables_dir), fresh_dir(spark, "runs"))


def incremental_reports(spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-09") -> DataFrame:
    """The four tabular reports after two runs, each of which adds its own days of trips only.

    Also written as CSV with headers, one folder per provider.
    """
    from velotrace.plans import daily_reports, export
    store, out = _out(spark, None, "daily-results"), _out(spark, None, "reports")
    clean = _materialized(_job(spark, tables_dir).clean)
    early = F.to_date("timestamp_start") < F.lit(cutoff).cast("date")
    for days in (early, ~early):
        daily_reports.add_days(spark, store, clean.where(days))
    current = daily_reports.current_reports(spark, store, _weather(spark, tables_dir))
    for name, report in current.items():
        export.write_csv(report, f"{out}/{name}")
    return daily_reports.one_table(current)


def vehicle_odometer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every clean trip with a distance, and what its vehicle has covered so far; also written as CSV per provider."""
    job = TripJob(load(spark, tables_dir, "observations"), zones.polygon_scan(load(spark, tables_dir, "zone_features")),
                  load(spark, tables_dir, "route_responses"), fill_unrouted=True)
    return _csv_report(reports.vehicle_odometer(job.measured), out_dir, "odometer")


def id_rotation_linking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old and new ids of the same vehicle, over all feeds, those with rotating vehicle ids included."""
    from velotrace.operators.linking import link_rotated_ids
    return link_rotated_ids(dedupe(_all_polls(spark, tables_dir)))


# -- small building blocks of the trip job, as queries of their own ----------------------------------

def order_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated polls in trip-numbering order: provider, vehicle id descending, poll time.

    A range-partitioned global sort, meant for exports; the trip job itself only sorts
    within each vehicle's window.
    """
    return dedupe(load(spark, tables_dir, "observations")).orderBy(
        "provider", F.col("bike_id").desc(), "epoch_s")


def make_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each observation's position as a WGS-84 point ``[lon, lat]`` (null when a coordinate is missing)."""
    obs = load(spark, tables_dir, "observations")
    lon, lat = F.col("lon").try_cast("double"), F.col("lat").try_cast("double")
    point = F.when(lon.isNotNull() & lat.isNotNull(), F.array(lon, lat))
    return obs.select("provider", "bike_id", "epoch_s", point.alias("point"))


def prune_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation columns the trip job reads; status flags, vehicle type and names are dropped."""
    return load(spark, tables_dir, "observations").select("provider", "bike_id", "epoch_s", "lat", "lon", "battery")


def filter_trip_type(spark: SparkSession, tables_dir: str, types: tuple[str, ...] = ("trip",)) -> DataFrame:
    """Clean trips of the given types (ordinary trips by default), as the reports select them."""
    return _job(spark, tables_dir).clean.select(*CLEAN_TRIP_COLUMNS).filter(F.col("type").isin(*types))


def date_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean trip's UTC start date, as a date and as unpadded ``M/D/YYYY`` text (the weather file's form)."""
    day = F.to_date("timestamp_start")
    return _job(spark, tables_dir).timed.select("provider", "trip_id", day.alias("date"), F.date_format(day, "M/d/yyyy").alias("date_text"))
