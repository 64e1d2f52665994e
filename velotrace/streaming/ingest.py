"""Incremental feed ingest: each landed feed file is ingested once.

The file source records which files each micro-batch took in the checkpoint's
offset log before the batch runs, and every batch writes its rows to partitions
tagged with the batch number, replacing them if the batch is replayed after a
failure. A restart therefore neither loses nor repeats rows, and files already
ingested are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotrace.functions.time import epoch_date
from velotrace.schemas import OBSERVATION
from velotrace.sources import feeds
from velotrace.tables import stored_rows

#: Feed text taken at once unless a number of files is asked for: most runs need one batch, a long backlog several.
BATCH_BYTES = 512 << 20


def feed_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of feed files landing under ``landing_dir/<provider>/<kind>/`` (oldest first)."""
    reader = (spark.readStream.format("text").option("wholetext", True)
              .option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
              # A sync may keep old modification times; no file is too old to be taken.
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    raw = reader.load(landing_dir).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("mtime"))
    return feeds.feed_rows_from_files(raw, landing_dir)


def write_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Parse one micro-batch of feed files and write its observations and rejected files."""
    parsed = feeds.parse_snapshots(batch).persist()
    try:
        rows = feeds.normalize_fields(feeds.snapshot_flatten(parsed)).select(
            *feeds.OBSERVATION_COLUMNS, "file_name")
        (rows.withColumn("date", epoch_date("epoch_s")).hint("rebalance", "provider", "date").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("provider", "date", "batch_id").parquet(f"{out_dir}/observations"))
        (feeds.rejected_snapshots(parsed).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{out_dir}/rejected"))
    finally:
        parsed.unpersist()


def run_ingest(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
               max_files_per_trigger: int | None = None) -> None:
    """Ingest every file not yet seen, then stop (``availableNow``); safe to rerun at any time."""
    query = (
        feed_file_stream(spark, landing_dir, max_files_per_trigger).writeStream
        .foreachBatch(lambda df, bid: write_batch(df, bid, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingested_observations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The observation rows written so far, with their source file."""
    columns = [*feeds.OBSERVATION_COLUMNS, "file_name"]
    return stored_rows(spark, f"{out_dir}/observations", StructType([*OBSERVATION.fields]).add("file_name", "string")).select(*columns)
