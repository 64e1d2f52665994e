"""Fixed-size bitmaps of hashes, built by Spark and small enough for every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrace.llm.hashing import Bitmap


def bitmap_of(df: DataFrame, column: str, bits: int = 1 << 24) -> Bitmap:
    """The low bits of a column of 64-bit hashes as a set of ``bits`` positions.

    At most ``bits / 64`` words reach the driver (2 MB for the default), whatever the
    number of rows. ``bits`` is a power of two.
    """
    bit = F.col(column).bitwiseAND(F.lit(bits - 1))
    words = (df.where(F.col(column).isNotNull())
             .groupBy(F.shiftright(bit, 6).cast("int").alias("at"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{column}` & 63 as int))")).alias("word")).toArrow())
    out = np.zeros(bits // 64, np.int64)
    out[words["at"].to_numpy()] = words["word"].to_numpy()
    return Bitmap(out.view(np.uint64))
