"""Feed snapshots: listing, parsing, flattening and ingesting GBFS vehicle files.

A feed file holds one poll of one provider: ``{time key, ttl, data: {bikes: [...]}}``.
Dialects differ in the time key (``last_updated`` in seconds or ``lastUpdated`` in
milliseconds) and in field spellings; all are mapped onto one observation schema.
A file that is not valid JSON, has no numeric time or no vehicle array is rejected
whole, with a reason, and the run continues.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace.functions.battery import plain_number
from velotrace.functions.text import json_document, json_number, json_text
from velotrace.functions.time import epoch_to_ntz

# Poll times at or above this value are milliseconds.
MILLIS_THRESHOLD = 1e11


def read_feed_folder(spark: SparkSession, root: str) -> DataFrame:
    """List raw feed files under ``root/<provider>/<kind>/`` as ``file_name, provider, body, modified_at``.

    Each file becomes one row with its whole text; ``file_name`` is the path below ``root``.
    """
    root = root.rstrip("/")
    raw = (
        spark.read.option("recursiveFileLookup", True).text(root, wholetext=True)
        .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_modification_time").alias("mtime"))
    )
    return feed_rows_from_files(raw, root)


def relative_path(path: Column, root: str) -> Column:
    """A file's path below ``root``, from the URI-encoded path Spark reports (``_metadata.file_path``)."""
    decoded = F.url_decode(F.regexp_replace(path, r"\+", "%2B"))
    anchor = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*", "", root).strip("/") + "/"
    at = F.locate(anchor, decoded)
    return F.when(at > 0, F.substr(decoded, at + F.lit(len(anchor))))


def feed_rows_from_files(raw: DataFrame, root: str) -> DataFrame:
    """Shape file-source rows (``body, path, mtime``) as feed file rows."""
    rel = relative_path(F.col("path"), root)
    return raw.select(
        rel.alias("file_name"),
        F.split(rel, "/")[0].alias("provider"),
        F.col("body"),
        F.col("mtime").cast("timestamp_ntz").alias("modified_at"),
    )


def json_files(feed_files: DataFrame) -> DataFrame:
    """Feed files whose name ends in ``.json`` (partial downloads such as ``.json.part`` are skipped)."""
    return feed_files.filter(F.col("file_name").endswith(".json"))


def vehicle_kind(provider: Column) -> Column:
    """``scooters`` for providers whose name contains "scooter", else ``bikes``."""
    return F.when(provider.contains("scooter"), F.lit("scooters")).otherwise(F.lit("bikes"))


def _poll_seconds(raw: Column) -> Column:
    return F.when(raw >= MILLIS_THRESHOLD, F.floor(raw / 1000)).otherwise(F.floor(raw)).cast("bigint")


def parse_snapshots(feed_files: DataFrame) -> DataFrame:
    """Parse each ``.json`` feed file once.

    Adds ``parsed`` (valid JSON), ``epoch_s``, ``ttl``, ``bikes`` (the elements of the vehicle array as
    they are, or null), ``n_bikes`` and ``reason`` (null for accepted files). What a single element
    holds never decides about the file.
    """
    doc = json_files(feed_files).select("file_name", "provider", "modified_at", json_document("body").alias("_doc"))
    time_raw = F.coalesce(json_number(F.col("_doc"), "$[0].last_updated"), json_number(F.col("_doc"), "$[0].lastUpdated"))
    out = doc.select(
        "file_name", "provider", "modified_at",
        F.col("_doc").isNotNull().alias("parsed"),
        _poll_seconds(time_raw).alias("epoch_s"),
        json_number(F.col("_doc"), "$[0].ttl").try_cast("int").alias("ttl"),
        F.try_variant_get("_doc", "$[0].data.bikes", "array<variant>").alias("bikes"),
    )
    reason = (
        F.when(~F.col("parsed"), F.lit("unparseable"))
        .when(F.col("epoch_s").isNull(), F.lit("no_time"))
        .when(F.col("bikes").isNull(), F.lit("no_bikes"))
    )
    return out.withColumn("n_bikes", F.size("bikes")).withColumn("reason", reason)


def snapshot_scan(feed_files: DataFrame) -> DataFrame:
    """Envelope of every ``.json`` feed file: provider, vehicle kind, poll time, ttl, vehicle count."""
    p = parse_snapshots(feed_files)
    return p.select(
        "file_name", "provider", vehicle_kind(F.col("provider")).alias("vehicle_kind"), "parsed", "epoch_s",
        "ttl", F.when(F.col("bikes").isNotNull(), F.col("n_bikes")).cast("int").alias("n_bikes"))


def rejected_snapshots(parsed: DataFrame) -> DataFrame:
    """Files the ingest rejects whole, with the first failing reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "provider", "reason")


def accepted_snapshots(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def snapshot_flatten(parsed: DataFrame) -> DataFrame:
    """One row per vehicle element of each accepted file: ``file_name, provider, pos, epoch_s, v``."""
    return accepted_snapshots(parsed).select(
        "file_name", "provider", "epoch_s", F.posexplode("bikes").alias("pos", "v"))


def _flag(text: Column) -> Column:
    return F.when(text.isin("1", "true"), F.lit(True)).when(text.isin("0", "false"), F.lit(False))


def _either(*fields: str) -> Column:
    """The first of these vehicle fields that is there, as text."""
    return F.coalesce(*[json_text(F.col("v"), f"$.{name}") for name in fields])


def normalize_fields(flat: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Map each dialect's vehicle fields onto snake-case columns.

    ``extra`` names further fields that only some providers send; they are kept as text. An
    element that is no object has none of the fields.
    """
    return flat.select(
        "file_name", "provider", "pos", "epoch_s",
        _either("bike_id", "bikeId").alias("bike_id"),
        plain_number(_either("lat")).alias("lat"),
        plain_number(_either("lon")).alias("lon"),
        _either("jump_ebike_battery_level").alias("battery"),
        _either("vehicle_type", "jump_vehicle_type").alias("vehicle_type"),
        _flag(_either("is_reserved", "isReserved")).alias("is_reserved"),
        _flag(_either("is_disabled", "isDisabled")).alias("is_disabled"),
        *[_either(name).alias(name) for name in extra],
    )


OBSERVATION_COLUMNS = ("provider", "bike_id", "epoch_s", "lat", "lon", "battery", "vehicle_type",
                       "is_reserved", "is_disabled")


def ingest_snapshots(feed_files: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Observation rows of every accepted feed file, with the source ``file_name``."""
    rows = normalize_fields(snapshot_flatten(parse_snapshots(feed_files)), extra)
    return rows.select(*OBSERVATION_COLUMNS, *extra, "file_name")


def first_files(feed_files: DataFrame, provider: str, n: int = 2000) -> DataFrame:
    """A provider's first ``n`` ``.json`` feed files by file name (for smoke runs)."""
    own = json_files(feed_files).filter(F.col("provider") == provider)
    names = own.select("file_name").orderBy("file_name").limit(n)
    return own.join(names, "file_name", "left_semi")


def feed_health(parsed: DataFrame) -> DataFrame:
    """Per provider and UTC day of arrival: files, rejected files, vehicle entries, late files."""
    late = F.col("modified_at") > F.timestamp_add("HOUR", F.lit(1), epoch_to_ntz("epoch_s"))
    return (
        parsed.groupBy("provider", F.to_date("modified_at").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("n_bikes"))), F.lit(0)).cast("bigint").alias("entries"),
            F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        )
    )
