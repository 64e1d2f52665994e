"""Packing of documents into sequences of fixed length, exact fills first.

Only the number of pieces of each length decides the plan, so it is made from a table with
at most ``capacity`` rows, whatever the size of the corpus. For the longest pieces first, the
plan looks up which single, pair or triple of other lengths sums to the exact gap and uses
up such combinations as often as the pieces at hand allow. What remains is packed best-fit.
Spark then numbers the pieces of each length and puts every piece where the plan has its place.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from velotrace.llm.arrow import schema_of, table_of
from velotrace.llm.encoding import by_bytes, share_tokenizer, shared_encoder
from velotrace.llm.storage import stored

#: ``part`` and ``nth``: a piece's writing task, and its number among that task's pieces of the same length.
PIECES = "piece int, start long, length int, ids binary, ids_crc32 long, part int, nth long"
_RANKS = 1 << 44


def plan_sequences(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many such sequences there are.

    ``counts[n]`` is the number of pieces of length n, for n from 0 to ``capacity``.
    """
    left = np.array(counts, np.int64)
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(lengths: tuple[int, ...]) -> None:
        times = min(int(left[x]) // n for x, n in Counter(lengths).items())
        if times:
            for x in lengths:
                left[x] -= times
            plan.append((lengths, times))

    def pairs(total: int) -> np.ndarray:
        """The longer parts of all pairs of lengths at hand with this sum, longest first."""
        if total < 2:
            return np.zeros(0, np.int64)
        longer = np.arange((total + 1) // 2, total)
        return longer[(left[longer] > 0) & (left[total - longer] > 0)][::-1]

    use((capacity,))
    for longest in range(capacity - 1, 0, -1):
        gap = capacity - longest
        use((longest, gap))
        for a in pairs(gap).tolist() if left[longest] else ():
            use((longest, a, gap - a))
            if not left[longest]:
                break
        for a in np.flatnonzero(left[: max(gap - 1, 0)])[::-1].tolist() if left[longest] else ():
            for b in pairs(gap - a).tolist() if 3 * a >= gap else ():
                if b <= a:
                    use((longest, a, b, gap - a - b))
                if not left[longest] or not left[a]:
                    break
            if not left[longest]:
                break

    open_at: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # by free space
    gaps: list[int] = []

    def put(lengths: tuple[int, ...], times: int) -> None:
        free = capacity - sum(lengths)
        if free not in open_at:
            open_at[free] = []
            bisect.insort(gaps, free)
        open_at[free].append((lengths, times))

    for length in range(capacity - 1, 0, -1):
        while left[length]:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                free = gaps[at]
                lengths, times = open_at[free].pop()
                if not open_at[free]:
                    del open_at[free], gaps[at]
                used = min(times, int(left[length]))
                if times > used:
                    put(lengths, times - used)
                put((*lengths, length), used)
                left[length] -= used
            else:
                each = min(capacity // length, int(left[length]))
                times = int(left[length]) // each
                put((length,) * each, times)
                left[length] -= each * times
    return plan + [x for group in open_at.values() for x in group]


class Places:
    """Where the n-th piece of a length goes, looked up in the plan."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]) -> None:
        taken: Counter[int] = Counter()
        rows, sequence = [], 0
        for lengths, times in plan:
            offset = 0
            for length, each in sorted(Counter(lengths).items(), reverse=True):
                rows.append((length * _RANKS + taken[length], each, sequence, offset))
                taken[length] += each * times
                offset += each * length
            sequence += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 4)
        self._key, self._each, self._sequence, self._offset = table.T

    def of(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length * _RANKS + nth
        row = np.searchsorted(self._key, key, "right") - 1
        i = key - self._key[row]
        return self._sequence[row] + i // self._each[row], self._offset[row] + i % self._each[row] * length


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, text: str) -> DataFrame:
    """Every document's ids and its end id, cut into pieces of at most ``capacity`` ids."""
    name = share_tokenizer(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()
    picked = docs.select("doc_id", docs[text].alias("_text"))
    schema = StructType(picked.schema.fields[:1] + schema_of(PIECES).fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from zlib import crc32

        encoder, part = shared_encoder(name), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            keys = iter(batch.column("doc_id").to_pylist())
            for texts in by_bytes(x.as_py() for x in batch.column("_text")):
                rows = []
                for ids in encoder.encode(texts):
                    key, ids = next(keys), ids + end
                    for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                        piece = ids[at : at + 4 * capacity]
                        length = len(piece) // 4
                        rows.append((key, number, at // 4, length, piece, crc32(piece), part, seen[length]))
                        seen[length] += 1
                yield table_of(schema, rows)
        encoder.shrink()

    return picked.mapInArrow(cut, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   text: str = "text") -> DataFrame:
    """One row per piece of a document, with the sequence it is packed into and its place there.

    Columns: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit numbers) with their checksum
    ``ids_crc32``, ``sequence_id`` and ``offset``. Each sequence is gapless from offset 0 and
    holds at most ``capacity`` ids. Only documents longer than that are cut.

    A null or empty text is one piece with its end id alone; repeated rows are packed each;
    an empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity, end_id, text), "pieces")
    by_task = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity` rows
        counts[row.length] = row.n
    places = Places(plan_sequences(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        sequence, offset = places.of(length.to_numpy(np.int64), nth.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return (pieces.join(before, ["part", "length"])
            .withColumn("_place", place("length", F.col("nth") + F.col("_before")))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32",
                    "_place.sequence_id", "_place.offset"))
