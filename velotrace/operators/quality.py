"""Observation checks: rows that cannot be placed or read are set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Battery text accepted as valid: one to three digits and a percent sign, at most 100.
_BATTERY_OK = r"^[0-9]{1,3}%\z"


def failure_reason() -> F.Column:
    """The first failing check of an observation row, or null when it passes all of them."""
    lat, lon, battery = F.col("lat"), F.col("lon"), F.col("battery")
    battery_ok = battery.rlike(_BATTERY_OK) & (F.regexp_extract(battery, r"^([0-9]+)", 1).cast("int") <= 100)
    return (
        F.when(lat.isNull() | lon.isNull(), F.lit("missing_position"))
        .when((lat == 0) & (lon == 0), F.lit("null_island"))
        .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range"))
        .when(battery.isNotNull() & ~battery_ok, F.lit("bad_battery"))
    )


def split_valid(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, failing rows with ``reason``)."""
    tagged = observations.withColumn("_reason", failure_reason())
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad
