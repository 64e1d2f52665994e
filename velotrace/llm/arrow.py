"""Small helpers for functions that Spark calls with Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)


_TYPES = {"int": IntegerType(), "long": LongType(), "double": DoubleType(), "string": StringType(), "binary": BinaryType(),
          "boolean": BooleanType(), "array<long>": ArrayType(LongType()), "array<double>": ArrayType(DoubleType())}


def schema_of(text: str) -> StructType:
    """A schema from text such as ``"doc_id long, text string"``; it needs no session."""
    return StructType([StructField(name, _TYPES[kind]) for name, kind in map(str.split, text.split(","))])


def with_columns(batch: pa.RecordBatch, schema: StructType, rows: Sequence[tuple]) -> pa.RecordBatch:
    """``batch`` with further columns, given as one tuple for each of its rows."""
    arrow = to_arrow_schema(schema)
    columns = zip(*rows, strict=True) if rows else [()] * len(arrow)
    added = [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)]
    return pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *arrow.names])


def table_of(schema: StructType, rows: Sequence[tuple]) -> pa.RecordBatch:
    """Rows, each a tuple in the order of ``schema``, as one batch."""
    arrow = to_arrow_schema(schema)
    columns = zip(*rows, strict=True) if rows else [()] * len(arrow)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], arrow.names)


def slices(batches: Iterable[pa.RecordBatch], text: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of all batches again, in batches of about ``limit`` bytes of text at most.

    A single longer text makes a batch of its own, so memory follows the longest text only.
    """
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(sizes):
            done = sizes[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(sizes, done + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def keyed(docs: DataFrame, text: str = "text") -> DataFrame:
    """``_key`` and ``_text``: a row's doc_id, or without one a hash of its text, and its text."""
    return docs.select(F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs[text])).alias("_key"),
                       docs[text].alias("_text"))
