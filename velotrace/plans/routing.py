"""Route enrichment round trip: requests still needed, stored answers, routed trips.

No router runs inside Spark. The job lists the requests that still lack a usable
stored answer (for an external router to fetch), and joins the stored answers
back onto the trips by their exact end points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrace.functions.text import plain_decimal
from velotrace.plans.trips import ROUTING_PROFILE, TripJob
from velotrace.sources.routes import END_POINTS, track_lines

FORMATS = ("json", "gpx")


def request_url(fmt: F.Column, vehicle: str = ROUTING_PROFILE) -> F.Column:
    """``route?point=LAT1%2CLON1&point=LAT2%2CLON2&type=FORMAT&instructions=false&vehicle=V``."""
    return F.concat(
        F.lit("route?point="), plain_decimal("lat_start"), F.lit("%2C"), plain_decimal("lon_start"),
        F.lit("&point="), plain_decimal("lat_end"), F.lit("%2C"), plain_decimal("lon_end"),
        F.lit("&type="), fmt, F.lit(f"&instructions=false&vehicle={vehicle}"),
    )


def route_requests(job: TripJob) -> DataFrame:
    """Distinct in-area end-point pairs, per answer format, that have no usable stored answer."""
    candidates = (
        job.in_area.select(*END_POINTS).distinct()
        .withColumn("format", F.explode(F.array(*[F.lit(f) for f in FORMATS])))
    )
    have_json = (job.route_details.filter(F.col("vehicle") == job.profile)
                 .select(*END_POINTS).withColumn("format", F.lit("json")))
    have_gpx = track_lines(job.route_tracks, job.profile).select(*END_POINTS).withColumn("format", F.lit("gpx"))
    answered = have_json.unionByName(have_gpx)
    missing = candidates.join(answered, [*END_POINTS, "format"], "left_anti")
    return missing.withColumn("url", request_url(F.col("format"), job.profile))


def routing_pass(job: TripJob) -> DataFrame:
    """Per clean trip: routed distance and time, and the number of points of its routed line."""
    lines = job.route_lines.select("provider", "trip_id", F.size("line").cast("int").alias("line_points"))
    return (
        job.routed.select("provider", "trip_id", "distance_m", "time_ms")
        .join(lines, ["provider", "trip_id"], "left")
    )
