"""Stored street-router answers: summaries (JSON) and tracks (GPX).

Answers are keyed by the requested end points and routing profile,
``(lat_start, lon_start, lat_end, lon_end, vehicle)``, which stay fixed when more
data arrives, unlike trip numbers. When a key was asked more than once, the
latest usable answer counts (ties to the larger request number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotrace import schemas
from velotrace.functions.text import is_one_element, json_document, json_number

ROUTE_KEY = ("lat_start", "lon_start", "lat_end", "lon_end", "vehicle")
END_POINTS = ("lat_start", "lon_start", "lat_end", "lon_end")


def _latest(df: DataFrame, payload: str) -> DataFrame:
    order = F.struct("received_at", "request_id")
    return df.groupBy(*ROUTE_KEY).agg(F.max_by(F.col(payload), order).alias(payload))


def _parsed(value: Column) -> Column:
    """A row's parsed answer. As a generated column, a later filter on it does not parse the text again."""
    return F.explode_outer(F.array(value))


def route_details(responses: DataFrame) -> DataFrame:
    """Routed ``distance_m`` and ``time_ms`` per end-point pair and profile.

    Usable answers are status-200 JSON whose first path has numeric distance and time.
    """
    docs = responses.filter((F.col("format") == "json") & (F.col("status") == 200)).select(
        *ROUTE_KEY, "received_at", "request_id", json_document("body").alias("_doc"))
    numbers = [json_number(F.col("_doc"), f"$[0].paths[0].{name}").alias(name) for name in ("distance", "time")]
    usable = docs.select(*ROUTE_KEY, "received_at", "request_id", _parsed(F.struct(*numbers)).alias("p")).filter(
        F.col("p.distance").isNotNull() & F.col("p.time").isNotNull())
    latest = _latest(usable, "p")
    return latest.select(*ROUTE_KEY, F.col("p.distance").alias("distance_m"), F.col("p.time").cast("bigint").alias("time_ms"))


def route_tracks(responses: DataFrame) -> DataFrame:
    """Latest usable GPX track per key: ``points`` is the first segment of the first track."""
    track = F.from_xml("body", schemas.ROUTE_TRACK)
    points = F.get(F.get(track["trk"], 0)["trkseg"], 0)["trkpt"]
    usable = (
        responses.filter((F.col("format") == "gpx") & (F.col("status") == 200) & is_one_element("body"))
        .select(*ROUTE_KEY, "received_at", "request_id", _parsed(points).alias("points"))
        .filter(F.size("points") >= 1)
    )
    return _latest(usable, "points")


def route_track_points(tracks: DataFrame) -> DataFrame:
    """One row per track point, in document order: ``pos, lat, lon, time`` (UTC, no zone)."""
    exploded = tracks.select(*ROUTE_KEY, F.posexplode("points").alias("pos", "p"))
    t = F.regexp_replace(F.col("p.time"), "Z$", "")
    # Read without a zone: the session's own zone has hours that don't exist.
    time = F.when(t.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?\z"), t.try_cast("timestamp_ntz"))
    return exploded.select(*ROUTE_KEY, F.col("pos").cast("int"), F.col("p._lat").alias("lat"),
                           F.col("p._lon").alias("lon"), time.alias("time"))


def track_lines(tracks: DataFrame, vehicle: str = "car") -> DataFrame:
    """Tracks of one profile with two or more points as ``[lon, lat]`` lines, keyed by end points."""
    return (
        tracks.filter((F.col("vehicle") == vehicle) & (F.size("points") >= 2))
        .select(*END_POINTS, F.transform("points", lambda p: F.array(p["_lon"], p["_lat"])).alias("line"))
    )
