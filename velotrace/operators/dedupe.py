"""One observation per vehicle and poll."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POLL_KEY = ("provider", "bike_id", "epoch_s")
DEDUPED_COLUMNS = ("provider", "bike_id", "epoch_s", "lat", "lon", "battery", "is_reserved", "is_disabled")


def _nulls_last(name: str) -> list:
    return [F.col(name).isNull().alias(f"{name}_null"), F.col(name).alias(name)]


def dedupe_polls(observations: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Keep one row per ``(provider, bike_id, epoch_s)``.

    The kept row is the smallest by (lat, lon, battery) with nulls after values,
    then by any ``extra`` columns to keep, then by the status flags with false before true, so exact repeats collapse and
    conflicting repeats resolve the same way on every run. The aggregate is keyed
    on the poll time too, so a placeholder id shared by many vehicles is spread over
    all polls, and repeats are combined before the shuffle.
    """
    order = F.struct(*[c for name in ("lat", "lon", "battery", *extra, "is_reserved", "is_disabled")
                       for c in _nulls_last(name)])
    best = observations.groupBy(*POLL_KEY).agg(F.min(order).alias("_best"))
    return best.select(*POLL_KEY, *[F.col(f"_best.{c}").alias(c) for c in (*DEDUPED_COLUMNS[3:], *extra)])
