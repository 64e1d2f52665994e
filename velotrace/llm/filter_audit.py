"""Filter interaction audit: what each filter removes, in every order of filters.

A document is described by the set of filters it fails, so a part of the corpus comes down to
at most 2^n cells with their counts. All subsets of active filters are then walked in Gray-code
order, which switches one filter at a time: each cell keeps the number of active filters that it
fails, and leaves or joins the survivors when that number leaves or reaches zero. The survivors
of every subset are stored, and each step of an order of filters is the difference of two.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotrace.llm.arrow import schema_of, slices, table_of, with_columns
from velotrace.llm.storage import stored

MAX_FILTERS = 8
STEP = schema_of("part string,filter_order string,step int,kept long,removed long,redundant long,unique_fails long,"
                 "good_lost long,toxic_lost long,shapley long")
CHECKED = schema_of("A boolean,B boolean,C boolean,D boolean,digest binary")
_CAPITALS, _MARKS = bytes(range(0x41, 0x5B)), re.compile(rb"[#$%&*|]")


def survivors(cells: np.ndarray, n_filters: int) -> np.ndarray:
    """What is left of ``cells`` for every subset of active filters, by the subset's bits.

    ``cells[mask]`` holds the amounts of the documents that fail exactly the filters in ``mask``.
    """
    masks = np.arange(len(cells))
    failing = np.zeros(len(cells), np.int64)
    left = cells.sum(axis=0)
    states = np.zeros((1 << n_filters, cells.shape[1]), np.int64)
    active = 0
    states[0] = left
    for step in range(1, 1 << n_filters):
        bit = step & -step  # the one bit in which neighbouring Gray codes differ
        active ^= bit
        hit = (masks & bit) != 0
        if active & bit:
            left = left - cells[hit & (failing == 0)].sum(axis=0)
            failing[hit] += 1
        else:
            failing[hit] -= 1
            left = left + cells[hit & (failing == 0)].sum(axis=0)
        states[active] = left
    return states


def order_steps(part: str, cells: np.ndarray, filters: str) -> Iterator[tuple]:
    """A row of ``STEP`` for each step of each order of the filters."""
    n = len(filters)
    states = survivors(cells, n)
    masks = np.arange(len(cells))
    fails = [int(cells[(masks >> i) & 1 == 1, 0].sum()) for i in range(n)]
    shapley = []
    for i in range(n):  # as many orders put exactly this subset before filter i
        before = [s for s in range(1 << n) if not s >> i & 1]
        shapley.append(sum(factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * int(states[s, 0] - states[s | 1 << i, 0])
                           for s in before))
    for order in permutations(range(n)):
        name, active = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            lost = states[active] - states[active | 1 << i]
            active |= 1 << i
            removed, good, toxic = map(int, lost)
            yield (part, name, step, int(states[active, 0]), removed, fails[i] - removed, int(cells[1 << i, 0]), good, toxic, shapley[i])


def audit_filters(failing: DataFrame, filters: str, part: str = "part", good: str = "good", toxic: str = "toxic") -> DataFrame:
    """For each part, order of filters and step: what that step removes and what is left.

    ``failing`` has a boolean column for each letter of ``filters`` (at most eight) that is true where
    the document fails it; null counts as false, as it does for ``good`` and ``toxic``. A null
    part is the empty string. ``redundant`` counts documents that fail the step's filter but are
    gone already, ``unique_fails`` those that fail no other, and ``shapley`` adds up what the
    filter removes over all orders. An empty table gives no rows.
    """
    if not 0 < len(filters) <= MAX_FILTERS or len(set(filters)) < len(filters):
        raise ValueError(f"filters are 1 to {MAX_FILTERS} different letters")
    mask = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    cells = failing.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.cast("int").alias("mask")).agg(
        F.count("*").alias("n"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic"))

    def walk(table: pa.Table) -> pa.Table:
        amounts = np.zeros((1 << len(filters), 3), np.int64)
        amounts[table["mask"].to_numpy()] = np.column_stack([table[x].to_numpy() for x in ("n", "good", "toxic")])
        return pa.Table.from_batches([table_of(STEP, list(order_steps(table["part"][0].as_py(), amounts, filters)))])

    return cells.groupBy("part").applyInArrow(walk, STEP)


def text_failures(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), least_words: int = 100,
                  least_distinct: int = 80, most_capitals: int = 10) -> DataFrame:
    """``docs`` with the filters that each whole text fails, as booleans ``A`` to ``D``, and a ``digest`` of the text.

    ``A``: under ``least_words`` words; ``B``: under ``least_distinct`` per cent of the words are distinct; ``C``: over
    ``most_capitals`` per cent of the characters are A-Z; ``D``: any of ``#$%&*|``. Words are what white space parts. A null
    text is empty, and an empty one fails ``A`` alone.
    """
    picked = docs.select(*keep, docs[text].alias("_text"))

    def check(text: str) -> tuple:
        data = text.encode()
        words = data.split()
        capitals = len(data) - len(data.translate(None, _CAPITALS))
        return (len(words) < least_words, 100 * len(set(words)) < least_distinct * len(words),
                100 * capitals > most_capitals * len(text), _MARKS.search(data) is not None, blake2b(data, digest_size=16).digest())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            yield with_columns(batch.select(keep), CHECKED, [check(x.as_py() or "") for x in batch.column("_text")])

    return picked.mapInArrow(rows, StructType(picked.schema.fields[:-1] + CHECKED.fields))


def with_repeats(checked: DataFrame, name: str = "E") -> DataFrame:
    """``checked`` with a boolean that is true where a row with a smaller doc_id has the same text.

    A row without a doc_id repeats nothing. However many copies a text has, they are never brought
    together: only the smallest doc_id of each text is, and it meets its own row again.
    """
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("_first", F.lit(True))
    return checked.join(first, ["digest", "doc_id"], "left").withColumn(
        name, F.col("_first").isNull() & F.col("doc_id").isNotNull()).drop("_first")


def audit_corpus(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Audit five common filters, those of ``text_failures`` and repeated texts (``E``), for each value of ``part``.

    ``labels`` marks documents as good (``quality`` 1) and ``toxic`` (1); a document with several
    rows there counts by any of them, one without a row as neither.
    """
    checked = with_repeats(stored(text_failures(docs, keep=("doc_id", part)), "failures"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    flags = checked.withColumnRenamed(part, "part").select("doc_id", "part", *"ABCDE")
    return audit_filters(flags.join(marks, "doc_id", "left"), "ABCDE")
