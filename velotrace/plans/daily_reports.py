"""The four tabular reports kept current as days of trips are added.

Each provider and start date has a partition of partial results: counts and first and last
times, which merge by adding and comparing. Adding a day touches its own partitions only, and the
reports are made from the partial results, which are far fewer than the trips.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velotrace.operators.reports import CHARGE, ORDINARY, daily_trips_weather
from velotrace.session import work_dir
from velotrace.tables import overwrite_days, stored_rows

#: ``part`` is the report, ``name`` and ``to_name`` what a row of it counts.
PARTIAL = T.StructType([
    T.StructField("part", T.StringType()), T.StructField("name", T.StringType()), T.StructField("to_name", T.StringType()),
    T.StructField("trips", T.LongType()), T.StructField("charges", T.LongType()),
    T.StructField("min_date", T.TimestampNTZType()), T.StructField("max_date", T.TimestampNTZType()),
    T.StructField("provider", T.StringType()), T.StructField("date", T.DateType()),
])
_MERGED = (F.sum, "trips"), (F.sum, "charges"), (F.min, "min_date"), (F.max, "max_date")


def partial_results(clean: DataFrame) -> DataFrame:
    """Partial results of clean trips, one group for each report, provider, start date and name; one shuffle for all."""
    ordinary = F.col("type") == ORDINARY

    def part(name: str, key: Column, to: Column, counted: Column) -> Column:
        return F.when(counted, F.struct(F.lit(name).alias("part"), key.alias("name"), to.alias("to_name")))

    nothing = F.lit(None).cast("string")
    parts = [part("bike_details", F.col("bike_id"), nothing, ordinary | (F.col("type") == CHARGE)),
             part("daily_trips_weather", nothing, nothing, ordinary)]
    for zone in ("neighborhood", "ward"):
        start, end = F.col(f"{zone}_start"), F.col(f"{zone}_end")
        parts.append(part(f"{zone}_od", start, end, start.isNotNull() & end.isNotNull()))
    rows = clean.select("provider", F.to_date("timestamp_start").alias("date"), "timestamp_start", "type",
                        F.explode(F.array_compact(F.array(*parts))).alias("p"))
    # Zone reports count trips of every type, the others ordinary ones.
    counts = F.col("p.part").endswith("_od") | ordinary
    start = F.when(ordinary, F.col("timestamp_start"))
    return (
        rows.groupBy("provider", "date", "p.part", "p.name", "p.to_name")
        .agg(F.count_if(counts).alias("trips"), F.count_if(F.col("type") == CHARGE).alias("charges"),
             F.min(start).alias("min_date"), F.max(start).alias("max_date"))
        .select(*PARTIAL.names)
    )


def add_days(spark: SparkSession, store: str, clean: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Store the partial results of the days in ``clean``, in place of those that an earlier run stored for them.

    ``clean`` holds all trips of its days, and no trips of other days are read. Name the range of
    days (``first`` to ``last``) that was run to also drop stored days that have no trips any more.
    """
    work_dir(spark)
    new, stored = partial_results(clean).checkpoint(eager=True), None
    if first is not None and last is not None:
        days = stored_rows(spark, store, PARTIAL).where(F.col("date").between(F.lit(first), F.lit(last)))
        stored = days.select("provider", "date").distinct().checkpoint(eager=True)
    overwrite_days(new, store, stored)


def current_reports(spark: SparkSession, store: str, weather: DataFrame) -> dict[str, DataFrame]:
    """The four reports over all stored days, as ``build_reports`` makes them from the trips."""
    stored = stored_rows(spark, store, PARTIAL)

    def merged(part: str, *by: str) -> DataFrame:
        return stored.where(F.col("part") == part).groupBy("provider", *by).agg(*[f(c).alias(c) for f, c in _MERGED])

    details = merged("bike_details", "name").where("trips > 0").select(
        "provider", F.col("name").alias("bike_id"), F.col("trips").alias("trips_count"),
        F.nullif("charges", F.lit(0)).alias("charges_count"), "min_date", "max_date",
        F.datediff(F.to_date("max_date"), F.to_date("min_date")).alias("date_diff"))
    daily = merged("daily_trips_weather", "date").select("provider", "date", F.col("trips").alias("count"))
    reports = {"bike_details": details, "daily_trips_weather": daily_trips_weather(daily, weather)}
    for zone in ("neighborhood", "ward"):
        pairs = merged(f"{zone}_od", "name", "to_name")
        origins = pairs.groupBy("provider", "name").agg(F.sum("trips").alias("all"))
        reports[f"{zone}_od"] = pairs.join(origins, ["provider", "name"]).select(
            "provider", F.col("name").alias(f"{zone}_start"), F.col("to_name").alias(f"{zone}_end"),
            F.col("trips").alias("count"), (F.col("trips") / F.col("all")).alias("percent"))
    return reports


def one_table(reports: dict[str, DataFrame]) -> DataFrame:
    """The four reports under each other, with a name for what each row counts."""
    names = {"bike_details": ("bike_id", None, "trips_count"), "daily_trips_weather": ("date", None, "count"),
             "neighborhood_od": ("neighborhood_start", "neighborhood_end", "count"), "ward_od": ("ward_start", "ward_end", "count")}
    kinds = {"percent": "double", "charges_count": "bigint", "min_date": "timestamp_ntz", "max_date": "timestamp_ntz"}

    def rows(report: str) -> DataFrame:
        name, to, n = names[report]
        df = reports[report]
        rest = [(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
        return df.select(F.lit(report).alias("report"), "provider", F.col(name).cast("string").alias("name"),
                         (F.col(to) if to else F.lit(None).cast("string")).alias("to_name"), F.col(n).alias("count"), *rest)

    return reduce(DataFrame.unionByName, map(rows, names))
