"""Declared schemas of stored tables and router tracks; nothing is read with schema inference."""

from __future__ import annotations

from pyspark.sql import types as T

# Feed files as stored: the file's path below the feed root, its provider, text and arrival time.
FEED_FILE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])

# Flat observation rows: one vehicle seen in one poll.
OBSERVATION = T.StructType([
    T.StructField("provider", T.StringType()),
    T.StructField("bike_id", T.StringType()),
    T.StructField("epoch_s", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("battery", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("is_reserved", T.BooleanType()),
    T.StructField("is_disabled", T.BooleanType()),
])

# Router track answer (GPX): tracks of segments of points with lat/lon attributes.
TRACK_POINT = T.StructType([
    T.StructField("_lat", T.DoubleType()),
    T.StructField("_lon", T.DoubleType()),
    T.StructField("time", T.StringType()),
])
ROUTE_TRACK = T.StructType([
    T.StructField("trk", T.ArrayType(T.StructType([
        T.StructField("trkseg", T.ArrayType(T.StructType([
            T.StructField("trkpt", T.ArrayType(TRACK_POINT)),
        ]))),
    ]))),
])
