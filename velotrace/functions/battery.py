"""Battery level text such as ``"85%"``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def plain_number(text: Column) -> Column:
    """Text that is a plain decimal number as a double; null for other text, such as NaN or a number with a suffix."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def battery_percent(battery: Column | str) -> Column:
    """The number before any trailing ``%`` signs, in percentage points; null if unreadable."""
    col = F.col(battery) if isinstance(battery, str) else battery
    return plain_number(F.regexp_replace(col, r"%+\z", ""))


def battery_fraction(battery: Column | str) -> Column:
    """Battery text as a fraction from 0 to 1 (``"85%"`` gives 0.85)."""
    return battery_percent(battery) / F.lit(100.0)
