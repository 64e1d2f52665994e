"""The trip job: observations to clean, enriched trips.

Stages, each a DataFrame built on the previous one:

1. ``deduped``   one observation per vehicle and poll (aggregate keyed by poll)
2. ``trips``     inferred moves with their number within the vehicle (one window),
                 checkpointed so that later stages never recompute the window
3. ``numbered``  provider-wide consecutive trip ids
4. ``in_area``   both ends strictly inside the operating area (checkpointed)
5. ``enriched``  zones, battery, duration class, routed distance and time, speed

With ``audit=True`` each stage's row count is recorded by the same jobs that compute
it (``DataFrame.observe``), so the audit costs no extra pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from velotrace.functions import geo
from velotrace.functions.battery import battery_fraction
from velotrace.functions.time import epoch_to_ntz
from velotrace.operators import enrich
from velotrace.operators.dedupe import dedupe_polls
from velotrace.operators.movement import TRIP_COLUMNS, infer_trips
from velotrace.operators.spatial import ZoneLayer
from velotrace.operators.trip_ids import assign_trip_ids
from velotrace.session import work_dir
from velotrace.sources import routes as route_src
from velotrace.sources.zones import service_area
from velotrace.tables import observed

CLEAN_TRIP_COLUMNS = (
    "provider", "trip_id", "bike_id", "timestamp_start", "timestamp_end", "lat_start", "lon_start",
    "lat_end", "lon_end", "battery_start", "battery_end", "neighborhood_start", "neighborhood_end",
    "ward_start", "ward_end", "type", "duration_s", "duration_min", "distance", "time", "speed_mph",
)
STAGES = ("observations", "deduped", "endpoints", "trips", "in_area", "routed", "clean")
ROUTING_PROFILE = "car"


class TripJob:
    """Lazily built stages of the trip job over one set of inputs.

    ``observations`` has the observation columns; ``polygons`` is the output of
    ``polygon_scan``; ``responses`` holds stored router answers (may be None), of which
    those for ``profile`` (car, bike or foot) count. ``extra`` names further observation
    columns, such as fields of a single provider, to carry to both ends of a trip. With
    ``fill_unrouted``, trips without a routed distance get the straight line's.
    """

    def __init__(self, observations: DataFrame, polygons: DataFrame, responses: DataFrame | None = None,
                 audit: bool = False, profile: str = ROUTING_PROFILE, extra: tuple[str, ...] = (),
                 fill_unrouted: bool = False):
        self.spark = observations.sparkSession
        self.observations = observations
        self.polygons = polygons
        self.responses = responses
        self.audit = audit
        self.profile = profile
        self.extra = extra
        self.fill_unrouted = fill_unrouted
        self.observed: dict[str, Observation] = {}

    def _observe(self, name: str, df: DataFrame, metric=None) -> DataFrame:
        if not self.audit:
            return df
        obs = Observation(f"velotrace_{name}")
        self.observed[name] = obs
        return df.observe(obs, (metric if metric is not None else F.count(F.lit(1))).alias("rows"))

    # -- inference -------------------------------------------------------------------------
    @cached_property
    def deduped(self) -> DataFrame:
        obs = self._observe("observations", self.observations)
        return self._observe("deduped", dedupe_polls(obs, self.extra))

    @cached_property
    def trips(self) -> DataFrame:
        """Inferred trips with ``seq``, materialized once in the shared checkpoint folder."""
        inferred = infer_trips(self.deduped, self.extra)
        if self.audit:
            inferred = self._observe("trips", inferred)
        work_dir(self.spark)
        return inferred.checkpoint(eager=True)

    @cached_property
    def numbered(self) -> DataFrame:
        return assign_trip_ids(self.trips)

    # -- zones -------------------------------------------------------------------------------
    @cached_property
    def area(self) -> ZoneLayer:
        return ZoneLayer(service_area(self.polygons))

    @cached_property
    def neighborhoods(self) -> ZoneLayer:
        return ZoneLayer(self.polygons.filter(F.col("layer") == "neighborhoods"))

    @cached_property
    def wards(self) -> ZoneLayer:
        return ZoneLayer(self.polygons.filter(F.col("layer") == "wards"))

    @cached_property
    def in_area(self) -> DataFrame:
        df = self.area.contains(self.numbered, "lon_start", "lat_start", "_in_start")
        df = self.area.contains(df, "lon_end", "lat_end", "_in_end")
        df = df.filter(F.col("_in_start") & F.col("_in_end")).drop("_in_start", "_in_end")
        # Materialized once: the clean trips, route lines and route requests all start here.
        return self._observe("in_area", df).checkpoint(eager=True)

    @cached_property
    def timed(self) -> DataFrame:
        """In-area trips with their class and times, for reports that need no zones or routes."""
        return enrich.classify(self.in_area).withColumns({
            "timestamp_start": epoch_to_ntz("epoch_start"), "timestamp_end": epoch_to_ntz("epoch_end")})

    def between(self, layer: ZoneLayer, name: str) -> DataFrame:
        """In-area trips with the zone of one layer at both ends, ``<name>_start`` and ``<name>_end``."""
        return layer.label(layer.label(self.in_area, "lon_start", "lat_start", f"{name}_start"), "lon_end", "lat_end", f"{name}_end")

    def with_zones(self, df: DataFrame) -> DataFrame:
        df = self.neighborhoods.label(df, "lon_start", "lat_start", "neighborhood_start")
        df = self.neighborhoods.label(df, "lon_end", "lat_end", "neighborhood_end")
        df = self.wards.label(df, "lon_start", "lat_start", "ward_start")
        return self.wards.label(df, "lon_end", "lat_end", "ward_end")

    # -- routes ------------------------------------------------------------------------------
    @cached_property
    def route_details(self) -> DataFrame:
        return self._answers(route_src.route_details)

    @cached_property
    def route_tracks(self) -> DataFrame:
        return self._answers(route_src.route_tracks)

    def _answers(self, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The profile's router answers, parsed once for requests, lines and trips."""
        if self.responses is None:
            raise ValueError("this stage needs stored router answers")
        work_dir(self.spark)
        return parse(self.responses.filter(F.col("vehicle") == self.profile)).checkpoint(eager=True)

    def with_routes(self, df: DataFrame) -> DataFrame:
        """Left-join the profile's routed ``distance_m, time_ms`` on the exact end points; null without stored answers."""
        if self.responses is None:
            return df.withColumns({"distance_m": F.lit(None).cast("double"), "time_ms": F.lit(None).cast("bigint")})
        details = (self.route_details.filter(F.col("vehicle") == self.profile)
                   .select(*route_src.END_POINTS, "distance_m", "time_ms"))
        return df.join(details, list(route_src.END_POINTS), "left")

    @cached_property
    def routed(self) -> DataFrame:
        df = self.with_routes(self.in_area)
        return self._observe("routed", df, F.count(F.col("distance_m")))

    @cached_property
    def route_lines(self) -> DataFrame:
        """``provider, trip_id, line``: the stored track of each in-area trip, as [lon, lat] pairs."""
        lines = route_src.track_lines(self.route_tracks, self.profile)
        return self.in_area.join(lines, list(route_src.END_POINTS)).select("provider", "trip_id", "line")

    # -- the clean table -----------------------------------------------------------------------
    @cached_property
    def measured(self) -> DataFrame:
        """In-area trips with their class, routed times, distance in feet and speed."""
        df = enrich.classify(self.routed)
        # The straight-line length is only evaluated where the router answered 0 m, or nothing if such trips are filled.
        metres = F.coalesce("distance_m", F.lit(0.0)) if self.fill_unrouted else F.col("distance_m")
        feet = enrich.distance_ft(metres, geo.geodesic_m("lat_start", "lon_start", "lat_end", "lon_end"))
        return (
            df.withColumn("distance", feet)
            .withColumn("speed_mph", enrich.speed_mph(F.col("distance"), F.col("duration_min")))
        )

    @cached_property
    def enriched(self) -> DataFrame:
        return self.with_zones(self.measured)

    @cached_property
    def clean(self) -> DataFrame:
        df = self.enriched.select(
            "provider", "trip_id", "bike_id",
            epoch_to_ntz("epoch_start").alias("timestamp_start"),
            epoch_to_ntz("epoch_end").alias("timestamp_end"),
            "lat_start", "lon_start", "lat_end", "lon_end",
            battery_fraction("battery_start").alias("battery_start"),
            battery_fraction("battery_end").alias("battery_end"),
            "neighborhood_start", "neighborhood_end", "ward_start", "ward_end",
            "type", "duration_s", "duration_min", "distance",
            F.col("time_ms").alias("time"), "speed_mph", *[f"{n}_{end}" for n in self.extra for end in ("start", "end")],
        )
        return self._observe("clean", df)

    def stage_counts(self) -> dict[str, int]:
        """Row counts per stage, read from the observations after the job has run."""
        counts = {name: int(observed(counted).get("rows", 0)) for name, counted in self.observed.items()}
        counts["endpoints"] = 2 * counts["trips"]
        return {stage: counts[stage] for stage in STAGES}


def clean_trips(observations: DataFrame, polygons: DataFrame, responses: DataFrame) -> DataFrame:
    """Clean trips of every provider (see ``TripJob``)."""
    return TripJob(observations, polygons, responses).clean


__all__ = ["TripJob", "clean_trips", "CLEAN_TRIP_COLUMNS", "STAGES", "TRIP_COLUMNS"]
