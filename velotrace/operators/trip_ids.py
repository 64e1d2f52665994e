"""Consecutive trip numbers per provider: vehicles by id descending, then by start time.

A single ``row_number()`` over a provider would pull every trip of that provider
into one task. Instead the per-vehicle trip counts (one small row per vehicle) are
range-partitioned by (provider, bike_id descending) into balanced blocks, block
totals give each block's offset, a running sum inside each block gives each
vehicle's offset, and a trip's id is its vehicle's offset plus its number within
the vehicle. The block table is checkpointed so that a recomputed task sees the
same blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrace.session import work_dir


def vehicle_offsets(trips: DataFrame, blocks: int | None = None) -> DataFrame:
    """``provider, bike_id, offset``: the number of the provider's trips numbered before this vehicle."""
    spark = trips.sparkSession
    work_dir(spark)
    if blocks is None:
        blocks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    counts = trips.groupBy("provider", "bike_id").agg(F.count(F.lit(1)).alias("n"))
    ranged = (
        counts.repartitionByRange(blocks, "provider", F.col("bike_id").desc())
        .withColumn("block", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("provider", "block").agg(F.sum("n").alias("block_n"))
    before_block = Window.partitionBy("provider").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    block_offsets = totals.select("provider", "block",
                                  F.coalesce(F.sum("block_n").over(before_block), F.lit(0)).alias("block_offset"))
    before_vehicle = (Window.partitionBy("provider", "block").orderBy(F.col("bike_id").desc())
                      .rowsBetween(Window.unboundedPreceding, -1))
    inner = ranged.select("provider", "block", "bike_id",
                          F.coalesce(F.sum("n").over(before_vehicle), F.lit(0)).alias("inner_offset"))
    return inner.join(F.broadcast(block_offsets), ["provider", "block"]).select(
        "provider", "bike_id", (F.col("block_offset") + F.col("inner_offset")).alias("offset"))


def assign_trip_ids(trips: DataFrame) -> DataFrame:
    """Add ``trip_id`` to trips carrying ``seq`` (their number within the vehicle, from 1)."""
    offsets = vehicle_offsets(trips)
    return trips.join(offsets, ["provider", "bike_id"]).withColumn(
        "trip_id", (F.col("offset") + F.col("seq")).cast("bigint")).drop("offset")
