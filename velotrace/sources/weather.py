"""Daily weather station export (NOAA-style CSV with every field as text)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrace.functions.battery import NUMBER


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV export with its header; column names are lower-cased and ``DATE`` becomes ``obs_date``."""
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    for name in df.columns:
        df = df.withColumnRenamed(name, "obs_date" if name.upper() == "DATE" else name.lower())
    return df


def _measure(text: Column) -> Column:
    number = F.trim(text)
    return F.when(number.rlike(NUMBER), number.try_cast("double"))


def weather_scan(weather: DataFrame) -> DataFrame:
    """One typed row per date: ``date, avg_wind, precipitation, max_temp``.

    Dates are ``M/D/YYYY`` with or without leading zeros; rows without a readable
    date are dropped; repeated dates collapse, each measure keeping its largest value.
    """
    date = F.try_to_date(F.trim(F.col("obs_date")), "M/d/yyyy")
    return (
        weather.select(date.alias("date"), _measure(F.col("awnd")).alias("avg_wind"),
                       _measure(F.col("prcp")).alias("precipitation"), _measure(F.col("tmax")).alias("max_temp"))
        .filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.max("avg_wind").alias("avg_wind"), F.max("precipitation").alias("precipitation"),
             F.max("max_temp").alias("max_temp"))
    )
