"""End-to-end runs: reports, exports, provider runs, archive merges and table upkeep."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotrace.functions.time import epoch_date
from velotrace.operators import reports
from velotrace.operators.dedupe import DEDUPED_COLUMNS, dedupe_polls
from velotrace.plans import export
from velotrace.plans.trips import CLEAN_TRIP_COLUMNS, STAGES, TripJob
from velotrace.session import work_dir
from velotrace.sources import feeds, zones
from velotrace.sources import weather as stations
from velotrace.tables import overwrite_days, stored_rows

TABULAR_REPORTS = ("bike_details", "daily_trips_weather", "neighborhood_od", "ward_od")
REPORTS = TABULAR_REPORTS + ("straight_lines",)
CSV_OUTPUTS = ("clean_trips",) + TABULAR_REPORTS
STABLE_TRIP_KEY = ("provider", "bike_id", "timestamp_start")

_log = logging.getLogger(__name__)


def build_reports(clean: DataFrame, weather: DataFrame) -> dict[str, DataFrame]:
    """The four tabular reports from one clean-trips table."""
    return {
        "bike_details": reports.bike_details(clean),
        "daily_trips_weather": reports.daily_trips_weather(reports.daily_trips(clean), weather),
        "neighborhood_od": reports.origin_destination(clean, "neighborhood_start", "neighborhood_end"),
        "ward_od": reports.origin_destination(clean, "ward_start", "ward_end"),
    }


def materialized_clean(job: TripJob) -> DataFrame:
    """The clean trips, computed once and checkpointed for the several outputs built on them."""
    work_dir(job.spark)
    return job.clean.select(*CLEAN_TRIP_COLUMNS).checkpoint(eager=True)


def write_outputs(job: TripJob, weather: DataFrame, out_dir: str, clean: DataFrame | None = None) -> list[tuple[str, str, int]]:
    """Write trips, straight lines, the four reports and, with router answers, route lines.

    Returns provider, output and rows, for each provider that has any.
    """
    clean = clean if clean is not None else materialized_clean(job)
    providers = export.providers_of(clean)
    written = {name: export.write_csv(df, f"{out_dir}/{name}", providers)
               for name, df in {"clean_trips": clean, **build_reports(clean, weather)}.items()}
    written["straight_lines"] = export.write_geojson(
        export.straight_line_features(clean.select(*CLEAN_TRIP_COLUMNS)), f"{out_dir}/straight_lines", providers)
    if job.responses is not None:
        written["route_lines"] = export.write_geojson(
            export.route_line_features(job.route_lines), f"{out_dir}/route_lines", providers)
    return [(p, name, n) for name, rows in written.items() for p, n in rows.items()]


def report_suite(job: TripJob, weather: DataFrame, out_dir: str) -> DataFrame:
    """Compute clean trips once, write the five reports, return ``report, rows``."""
    clean = materialized_clean(job)
    providers = export.providers_of(clean)
    rows = {name: export.write_csv(df, f"{out_dir}/{name}", providers) for name, df in build_reports(clean, weather).items()}
    rows["straight_lines"] = export.write_geojson(export.straight_line_features(clean), f"{out_dir}/straight_lines", providers)
    return job.spark.createDataFrame([(r, sum(rows[r].values())) for r in REPORTS], "report string, rows bigint")


def csv_export(job: TripJob, weather: DataFrame, out_dir: str) -> DataFrame:
    """Write trips and the four tabular reports as CSV; return ``provider, output, header, rows``."""
    clean = materialized_clean(job)
    providers = export.providers_of(clean)
    out = []
    for name, df in {"clean_trips": clean, **build_reports(clean, weather)}.items():
        header = ",".join(c for c in df.columns if c != "provider")
        out += [(p, name, header, n) for p, n in export.write_csv(df, f"{out_dir}/{name}", providers).items()]
    return job.spark.createDataFrame(out, "provider string, output string, header string, rows bigint")


def geojson_export(job: TripJob, out_dir: str) -> DataFrame:
    """Write route lines and straight lines as GeoJSON; return ``provider, output, features``."""
    clean = materialized_clean(job)
    providers = export.providers_of(clean)
    out = []
    for name, features in (("route_lines", export.route_line_features(job.route_lines)),
                           ("straight_lines", export.straight_line_features(clean))):
        out += [(p, name, n) for p, n in export.write_geojson(features, f"{out_dir}/{name}", providers).items()]
    return job.spark.createDataFrame(out, "provider string, output string, features bigint")


def stage_row_counts(job: TripJob) -> DataFrame:
    """Run the trip job once (output discarded) and return the rows seen by each stage."""
    if not job.audit:
        raise ValueError("build the TripJob with audit=True")
    job.clean.write.format("noop").mode("overwrite").save()
    counts = job.stage_counts()
    return job.spark.createDataFrame([(s, counts[s]) for s in STAGES], "stage string, rows bigint")


# -- archive of observations --------------------------------------------------------------------

def archive_rows(df: DataFrame) -> DataFrame:
    """Observation rows with the ``date`` partition column of the archive."""
    return df.withColumn("date", epoch_date("epoch_s"))


def merge_observations(spark: SparkSession, archive_path: str, new_rows: DataFrame) -> DataFrame:
    """Merge rows into the archive so each (provider, bike_id, epoch_s) is stored once.

    Only the (provider, date) partitions touched by ``new_rows`` are read, merged by
    the poll dedupe rule and overwritten; a rerun with the same rows changes nothing.
    """
    work_dir(spark)
    incoming = archive_rows(new_rows.select(*DEDUPED_COLUMNS))
    touched = incoming.select("provider", "date").distinct()
    days = [r.date for r in touched.select("date").distinct().collect()]  # at most one row for each calendar day
    stored = stored_rows(spark, archive_path, incoming.schema).filter(F.col("date").isin(days))
    combined = stored.join(touched, ["provider", "date"], "left_semi").unionByName(incoming)
    merged = archive_rows(dedupe_polls(combined)).checkpoint(eager=True)
    overwrite_days(merged, archive_path)
    return stored_rows(spark, archive_path, merged.schema).select(*DEDUPED_COLUMNS)


# -- stored trips table ---------------------------------------------------------------------------

def _trip_partitioned(clean: DataFrame) -> DataFrame:
    return clean.withColumn("date", F.to_date("timestamp_start"))


def _fingerprint(cols: list[str]) -> F.Column:
    """Order-independent digest of a partition's rows: count, bounded hash sum and hash xor."""
    h = F.xxhash64(*cols)
    return F.struct(F.count(F.lit(1)).alias("n"), F.sum(F.pmod(h, F.lit(1 << 40))).alias("s"),
                    F.bit_xor(h).alias("x"))


def upsert_trips(spark: SparkSession, table_path: str, run_trips: DataFrame) -> DataFrame:
    """Merge one run's clean trips into the stored table on (provider, bike_id, timestamp_start).

    The run is the complete result for the data it saw, so matched trips are
    replaced, new ones inserted and stored ones it no longer produces deleted. Only
    the (provider, date) partitions whose content differs are rewritten; merging the
    same run again rewrites nothing.
    """
    work_dir(spark)
    cols = [c for c in run_trips.columns if c != "trip_id"]
    incoming = _trip_partitioned(run_trips.select(*cols)).checkpoint(eager=True)
    new_parts = incoming.groupBy("provider", "date").agg(_fingerprint(cols).alias("f"))
    old_parts = stored_trips(spark, table_path, incoming.schema).groupBy("provider", "date").agg(_fingerprint(cols).alias("g"))
    diff = new_parts.join(old_parts, ["provider", "date"], "full_outer")
    changed = diff.filter(F.col("f").isNull() | F.col("g").isNull() | (F.col("f") != F.col("g")))
    changed = changed.select("provider", "date").checkpoint(eager=True)
    overwrite_days(incoming.join(changed, ["provider", "date"], "left_semi"), table_path, changed)
    return stored_trips(spark, table_path, incoming.schema)


def stored_trips(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """The rows of a stored trips table; a day whose trips are all gone has only a row without a vehicle."""
    return stored_rows(spark, table_path, schema).where(F.col("bike_id").isNotNull())


def trips_for_dates(job_observations: DataFrame, d1: dt.date, d2: dt.date) -> DataFrame:
    """Observations needed to recompute exactly the trips starting on UTC dates d1..d2.

    A trip starts at an observation in the range and ends at the vehicle's next
    poll, which may lie after the range, so the first poll after the range is kept
    for each vehicle as well. Earlier polls are not needed.
    """
    start = int(dt.datetime(d1.year, d1.month, d1.day, tzinfo=dt.timezone.utc).timestamp())
    stop = int(dt.datetime(d2.year, d2.month, d2.day, tzinfo=dt.timezone.utc).timestamp()) + 86400
    obs = job_observations
    inside = obs.filter((F.col("epoch_s") >= start) & (F.col("epoch_s") < stop))
    after = obs.filter(F.col("epoch_s") >= stop)
    first_after = after.groupBy("provider", "bike_id").agg(F.min("epoch_s").alias("epoch_s"))
    edge = after.join(first_after, ["provider", "bike_id", "epoch_s"], "left_semi")
    return inside.unionByName(edge)


def rebuild_trip_partitions(spark: SparkSession, table_path: str, job: TripJob, d1: dt.date, d2: dt.date) -> DataFrame:
    """Recompute the clean trips starting on d1..d2 and overwrite only those date partitions.

    Returns the recomputed rows (without ``trip_id``, which depends on all trips).
    """
    work_dir(spark)
    sub = TripJob(trips_for_dates(job.observations, d1, d2), job.polygons, job.responses)
    rows = sub.clean.filter(F.to_date("timestamp_start").between(F.lit(d1), F.lit(d2)))
    rows = _trip_partitioned(rows.drop("trip_id")).checkpoint(eager=True)
    in_range = F.col("date").between(F.lit(d1), F.lit(d2))
    stored = stored_trips(spark, table_path, rows.schema).filter(in_range).select("provider", "date").distinct().checkpoint(eager=True)
    overwrite_days(rows, table_path, stored)
    return stored_trips(spark, table_path, rows.schema).filter(in_range).drop("date")


# -- provider runs ------------------------------------------------------------------------------

def ingest_new_files(spark: SparkSession, feed_files: DataFrame, archive_path: str) -> tuple[DataFrame, DataFrame]:
    """Ingest feed files not listed in the archive's ledger; append rows and list rejects.

    Returns (every observation row ingested into the archive so far, every rejected
    file). The ledger ``_files`` records each file name handled and the run that did, so a
    rerun reads no file twice. It is written last: the rows of a run that stopped before
    are never returned, and the next run takes its files again.
    """
    work_dir(spark)
    ledger_path, run = f"{archive_path}/_files", uuid.uuid4().hex
    ledger = StructType().add("file_name", "string").add("run", "string")
    todo = feeds.json_files(feed_files).join(stored_rows(spark, ledger_path, ledger), "file_name", "left_anti")
    parsed = feeds.parse_snapshots(todo).checkpoint(eager=True)
    rows = feeds.normalize_fields(feeds.snapshot_flatten(parsed)).select(*feeds.OBSERVATION_COLUMNS, "file_name")
    rejected = feeds.rejected_snapshots(parsed)
    handled = parsed.select("file_name", F.lit(run).alias("run"))

    def added(df: DataFrame, name: str, *by: str) -> DataFrame:
        df = df.withColumn("run", F.lit(run)).hint("rebalance", *by)
        df.write.mode("append").partitionBy("run", *by).parquet(f"{archive_path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{archive_path}/{name}")

    archived = added(archive_rows(rows), "observations", "provider", "date")
    refused = added(rejected, "rejected")
    handled.write.mode("append").parquet(ledger_path)
    finished = stored_rows(spark, ledger_path, ledger).select("run").distinct()
    return (archived.join(finished, "run", "left_semi").select(*feeds.OBSERVATION_COLUMNS),
            refused.join(finished, "run", "left_semi").select(*rejected.columns))


def provider_outputs(spark: SparkSession, observations: DataFrame, feed_files: DataFrame, polygons: DataFrame,
                     responses: DataFrame, weather: DataFrame, out_dir: str) -> DataFrame:
    """Ingest new feed files, extend the observations, compute and write every output.

    Returns ``provider, output, rows``; ``observations`` counts the rows ingested from the
    feed files into the archive.
    """
    new_rows, rejected = ingest_new_files(spark, feed_files, f"{out_dir}/archive")
    base = observations.select(*feeds.OBSERVATION_COLUMNS)
    job = TripJob(base.unionByName(new_rows), polygons, responses)
    written = write_outputs(job, weather, out_dir)
    ingested = (new_rows.select("provider", F.lit("observations").alias("output"))
                .unionByName(rejected.select("provider", F.lit("rejected_files").alias("output")))
                .groupBy("provider", "output").agg(F.count("*").alias("rows")))
    return spark.createDataFrame(written, ingested.schema).unionByName(ingested)


def provider_run(spark: SparkSession, provider: str, observations: DataFrame, feed_files: DataFrame,
                 polygons: DataFrame, responses: DataFrame, weather: DataFrame, out_dir: str) -> DataFrame:
    """One provider's run; returns ``output, rows`` with every output listed (0 when empty)."""
    own = F.col("provider") == provider
    result = provider_outputs(spark, observations.filter(own), feed_files.filter(own), polygons, responses,
                              weather, out_dir)
    names = ("observations", "rejected_files", "clean_trips", "route_lines", "bike_details",
             "daily_trips_weather", "neighborhood_od", "ward_od", "straight_lines")
    got = {r["output"]: r["rows"] for r in result.filter(own).select("output", "rows").collect()}
    return spark.createDataFrame([(n, int(got.get(n, 0))) for n in names], "output string, rows bigint")


OUTPUTS = ("observations", "rejected_files", "clean_trips", "route_lines", "bike_details",
           "daily_trips_weather", "neighborhood_od", "ward_od", "straight_lines")


def all_providers_run(spark: SparkSession, observations: DataFrame, feed_files: DataFrame, polygons: DataFrame,
                      responses: DataFrame, weather: DataFrame, out_dir: str) -> DataFrame:
    """Every provider's run in one job, outputs partitioned by provider.

    Trip ids restart for each provider since numbering is per provider. If the joint
    job fails, providers are rerun one by one so that one bad feed does not stop
    the others; a provider that still fails is reported with output ``failed``.
    """
    providers = [r[0] for r in observations.select("provider").union(feed_files.select("provider"))
                 .distinct().orderBy("provider").collect()]
    try:
        result = provider_outputs(spark, observations, feed_files, polygons, responses, weather, out_dir)
        got = {(r["provider"], r["output"]): r["rows"] for r in result.collect()}
        failed: list[str] = []
    except Exception:
        _log.exception("the joint run failed; running providers one by one")
        got, failed = {}, []
        for p in providers:
            try:
                own = F.col("provider") == p
                res = provider_outputs(spark, observations.filter(own), feed_files.filter(own), polygons,
                                       responses, weather, f"{out_dir}/by_provider/{p}")
                got.update({(r["provider"], r["output"]): r["rows"] for r in res.collect()})
            except Exception:
                _log.exception("the run of provider %s failed", p)
                failed.append(p)
    rows = [(p, o, int(got.get((p, o), 0))) for p in providers if p not in failed for o in OUTPUTS]
    rows += [(p, "failed", 0) for p in failed]
    return spark.createDataFrame(rows, "provider string, output string, rows bigint")


# -- runs from raw files --------------------------------------------------------------------------

ZONE_LAYERS = ("service_area", "neighborhoods", "wards")


def raw_files_run(spark: SparkSession, feeds_dir: str, zones_dir: str, weather_csv: str, out_dir: str,
                  extra: tuple[str, ...] = ("fw",)) -> DataFrame:
    """The whole job for all providers from raw files alone, for a city without a router.

    ``feeds_dir`` holds feed files as ``<provider>/<kind>/<name>.json``, ``zones_dir`` a GeoJSON file
    ``<layer>.geojson`` for each of ``ZONE_LAYERS``. Every trip's distance is that of the straight
    line. ``extra`` names vehicle fields of single providers to carry to both ends of a
    trip, null for the others. Writes the clean trips and the four reports as CSV, straight lines as
    GeoJSON and rejected feed files with their reason; returns the clean trips.
    """
    work_dir(spark)
    parsed = feeds.parse_snapshots(feeds.read_feed_folder(spark, feeds_dir)).checkpoint(eager=True)
    feeds.rejected_snapshots(parsed).write.mode("overwrite").option("header", True).csv(f"{out_dir}/rejected_files")
    polls = feeds.normalize_fields(feeds.snapshot_flatten(parsed), extra).where(F.col("bike_id").isNotNull())
    features = [zones.read_geojson_features(spark, f"{zones_dir}/{layer}.geojson", layer) for layer in ZONE_LAYERS]
    job = TripJob(polls, zones.polygon_scan(reduce(DataFrame.unionByName, features)), extra=extra, fill_unrouted=True)
    clean = job.clean.checkpoint(eager=True)
    write_outputs(job, stations.weather_scan(stations.read_weather_csv(spark, weather_csv)), out_dir, clean)
    return clean.drop("time")
