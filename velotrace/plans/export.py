"""File outputs: CSV tables and GeoJSON lines, one folder per provider.

Writers overwrite their output folder, so a rerun over the same input leaves the
same files. Rows are first brought together by provider, in as many parts as their size
asks for, so that each folder gets few files; they are counted while they are written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from velotrace.functions import geo
from velotrace.tables import observed

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def providers_of(df: DataFrame) -> list[str]:
    """The providers in a table, a name for each feed."""
    return [r.provider for r in df.select("provider").distinct().orderBy("provider").collect()]


def _write(df: DataFrame, providers: Sequence[str], save: Callable[[DataFrame], None]) -> dict[str, int]:
    df = df.hint("rebalance", "provider")
    if not providers:
        save(df)
        return {}
    counts = Observation()
    save(df.observe(counts, *[F.count_if(F.col("provider").eqNullSafe(p)).alias(str(i)) for i, p in enumerate(providers)]))
    rows = observed(counts)
    return {p: rows[str(i)] for i, p in enumerate(providers) if rows.get(str(i))}


def write_csv(df: DataFrame, path: str, providers: Sequence[str] = ()) -> dict[str, int]:
    """Write a table as CSV with a header, one ``provider=<name>`` folder per provider.

    Returns the rows written for each of ``providers`` that has any.
    """
    return _write(df, providers, lambda x: x.write.mode("overwrite").options(**CSV_OPTIONS).partitionBy("provider").csv(path))


def straight_line_geometry(clean: DataFrame) -> DataFrame:
    """Add ``geometry``: the two trip ends in Web Mercator metres, start first."""
    start = F.array(geo.mercator_x("lon_start"), geo.mercator_y("lat_start"))
    end = F.array(geo.mercator_x("lon_end"), geo.mercator_y("lat_end"))
    return clean.withColumn("geometry", F.array(start, end))


def geojson_features(df: DataFrame, geometry: str, properties: list[str]) -> DataFrame:
    """``provider, value``: one GeoJSON LineString Feature per row as JSON text; nulls kept as null."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"), F.col(geometry).alias("coordinates")).alias("geometry"),
        F.struct(*[F.col(c) for c in properties]).alias("properties"),
    )
    return df.select("provider", F.to_json(feature, {"ignoreNullFields": "false"}).alias("value"))


def write_geojson(features: DataFrame, path: str, providers: Sequence[str] = ()) -> dict[str, int]:
    """Write one Feature per line of text, one ``provider=<name>`` folder per provider; returns their numbers as ``write_csv``."""
    return _write(features, providers, lambda x: x.write.mode("overwrite").partitionBy("provider").text(path))


def straight_line_features(clean: DataFrame) -> DataFrame:
    """Straight-line features with every clean-trip column as a property (times and durations as text)."""
    df = straight_line_geometry(clean)
    props = [c for c in clean.columns]
    df = df.withColumn("timestamp_start", F.date_format("timestamp_start", "yyyy-MM-dd HH:mm:ss")).withColumn(
        "duration_s", F.col("duration_s").cast("string"))
    return geojson_features(df, "geometry", props)


def route_line_features(lines: DataFrame) -> DataFrame:
    return geojson_features(lines, "line", ["trip_id"])
