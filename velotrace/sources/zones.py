"""Zone polygons from GeoJSON features (service area, neighborhoods, wards)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FEATURE = T.StructType([
    T.StructField("properties", T.StructType([
        T.StructField("lname", T.StringType()),
        T.StructField("ward", T.StringType()),
    ])),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])
_RINGS = T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))
_PARTS = T.ArrayType(_RINGS)

# The property holding each layer's label.
LABEL_PROPERTY = {"neighborhoods": "lname", "wards": "ward"}


def read_geojson_features(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """One row per Feature of a GeoJSON FeatureCollection file: ``layer, feature_no, feature``."""
    doc = spark.read.option("multiLine", True).text(path, wholetext=True)
    features = doc.select(
        F.posexplode(F.from_json("value", "struct<features: array<string>>")["features"]).alias("feature_no", "feature"))
    return features.select(F.lit(layer).alias("layer"), F.col("feature_no").cast("int"), "feature")


def polygon_scan(zone_features: DataFrame) -> DataFrame:
    """Labelled polygons: one row per Polygon, or per member of a MultiPolygon.

    Columns ``layer, feature_no, part, label, rings, min_lon, min_lat, max_lon, max_lat``;
    rings are lists of [lon, lat] positions as given, outer ring first, and the
    bounding box is that of the outer ring.
    """
    parsed = (
        zone_features.dropDuplicates(["layer", "feature_no"])
        .select("layer", "feature_no", F.from_json("feature", _FEATURE).alias("f"))
    )
    gtype = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    parts = F.when(gtype == "Polygon", F.array(F.from_json(coords, _RINGS))).when(
        gtype == "MultiPolygon", F.from_json(coords, _PARTS))
    label = (
        F.when(F.col("layer") == "neighborhoods", F.col("f.properties.lname"))
        .when(F.col("layer") == "wards", F.col("f.properties.ward"))
    )
    exploded = parsed.select(
        "layer", "feature_no", label.alias("label"), F.posexplode(parts).alias("part", "rings"))
    outer = F.col("rings")[0]
    return exploded.select(
        "layer", "feature_no", F.col("part").cast("int"), "label", "rings",
        F.array_min(F.transform(outer, lambda p: p[0])).alias("min_lon"),
        F.array_min(F.transform(outer, lambda p: p[1])).alias("min_lat"),
        F.array_max(F.transform(outer, lambda p: p[0])).alias("max_lon"),
        F.array_max(F.transform(outer, lambda p: p[1])).alias("max_lat"),
    )


def service_area(polygons: DataFrame, layer: str = "service_area") -> DataFrame:
    """The operating area: the polygons of the layer's feature with the smallest number."""
    first = polygons.filter(F.col("layer") == layer).agg(F.min("feature_no").alias("feature_no"))
    return polygons.filter(F.col("layer") == layer).join(first, "feature_no", "left_semi")
