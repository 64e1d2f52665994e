"""Loading the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TABLES = ("observations", "feed_files", "route_responses", "zone_features", "weather_daily")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored Parquet table; without rows if nothing, or nothing but an empty table, was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)  # without other partition columns
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def overwrite_days(rows: DataFrame, path: str, emptied: DataFrame | None = None) -> None:
    """Replace those (provider, date) partitions of a stored table that ``rows`` reach into, with few files each.

    Nothing is deleted by hand: a partition in ``emptied`` that has no rows any more gets one row of nulls
    instead, in the same write. Readers leave out rows without a value in a column that always has one.
    """
    if emptied is not None:
        gone = emptied.select("provider", "date").distinct().join(
            rows.select("provider", "date").distinct(), ["provider", "date"], "left_anti")
        blanks = [F.col(f.name) if f.name in gone.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema]
        rows = rows.unionByName(gone.select(*blanks))
    (rows.hint("rebalance", "provider", "date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("provider", "date").parquet(path))


def observed(counts: Observation) -> dict[str, int]:
    """What was counted while a job ran; nothing if its plan came down to an empty table."""
    try:
        return counts.get
    except Exception as err:
        if "assertion failed" not in str(err):
            raise
        return {}
