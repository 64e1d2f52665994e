"""Epoch seconds and UTC wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_to_ntz(epoch_s: Column | str) -> Column:
    """Epoch seconds to a timestamp without time zone holding the UTC wall-clock time."""
    col = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return F.timestamp_add("SECOND", col.cast("bigint"), F.expr(_EPOCH))


def ntz_to_epoch(ts: Column | str) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a timestamp without time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", F.expr(_EPOCH), col)


def epoch_date(epoch_s: Column | str) -> Column:
    """UTC calendar date of an epoch second."""
    return F.to_date(epoch_to_ntz(epoch_s))


def epoch_hour(epoch_s: Column | str) -> Column:
    """UTC hour (a timestamp without time zone truncated to the hour) of an epoch second."""
    col = F.col(epoch_s) if isinstance(epoch_s, str) else epoch_s
    return epoch_to_ntz(col - F.pmod(col, F.lit(3600)))
