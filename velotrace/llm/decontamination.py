"""Benchmark decontamination: documents that hold benchmark text, a few words changed or not.

Seeds are hashes of nine words of which a fixed mask leaves some out, so a changed word
under a gap of the mask doesn't matter. Seeds of documents and benchmark meet in a
join; around the hits the words of both sides are compared one by one. Of hits in a row with
the same alignment some are enough, as their surroundings overlap. An overlap counts
if some ``WINDOW`` words in a row around the seed agree in at least ``AGREE`` places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotrace.llm.arrow import keyed, schema_of, slices
from velotrace.llm.bitmaps import bitmap_of
from velotrace.llm.hashing import ALNUM, Bitmap, mix, word_hashes
from velotrace.llm.storage import stored

MASKS = ("110110101", "101011011", "111001110")
SPAN = len(MASKS[0])
WINDOW, AGREE = 13, 11
_AT_ONCE = 10_000
_U = np.uint64
SEEDS = schema_of("_key long, seed long, place long")
AROUND = schema_of("_key long, place long, around binary")


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash at each word of the words that the mask keeps from there on."""
    total = np.zeros(max(0, len(words) - SPAN + 1), _U)
    for j in (j for j, kept in enumerate(mask) if kept == "1"):
        total = total * _U(0xC2B2AE3D27D4EB4F) + words[j : j + len(total)]
    return mix(total + _U(int(mask, 2)))


def seed_rows(source: DataFrame, known: Bitmap | None = None) -> DataFrame:
    """Seeds of keyed texts and their places; only those that ``known`` may hold."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            words, at = word_hashes(batch.column("_text"), ALNUM)
            keys = batch.column("_key").to_numpy()
            for found in (seeds(words, m) for m in MASKS):
                place = np.arange(len(found)) if known is None else np.flatnonzero(known.holds(found))
                text = np.searchsorted(at, place, "right") - 1
                inside = place + SPAN <= at[text + 1]
                place, text = place[inside], text[inside]
                yield pa.RecordBatch.from_arrays([pa.array(keys[text]), pa.array(found[place].view(np.int64)),
                                                  pa.array(place - at[text])], SEEDS.names)

    return source.mapInArrow(find, SEEDS)


def words_around(source: DataFrame, own: int) -> DataFrame:
    """The words around each of the ``_places`` of keyed texts.

    ``own`` marks words beyond a text's ends; it differs by side, so that they never agree.
    """
    near = np.arange(1 - WINDOW, SPAN + WINDOW - 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            words, at = word_hashes(batch.column("_text"), ALNUM)
            for key, places, a, b in zip(batch.column("_key"), batch.column("_places"), at[:-1], at[1:], strict=True):
                places = places.values.to_numpy()
                for some in np.split(places, range(_AT_ONCE, len(places), _AT_ONCE)):
                    reach = some[:, None] + near
                    around = np.full(reach.shape, own, _U)
                    inside = (reach >= 0) & (reach < b - a)
                    around[inside] = words[a:b][reach[inside]]
                    yield pa.RecordBatch.from_arrays([pa.array([key.as_py()] * len(some), pa.int64()), pa.array(some),
                                                      pa.array([x.tobytes() for x in around], pa.binary())], AROUND.names)

    return source.mapInArrow(find, AROUND)


def thinned(hits: DataFrame) -> DataFrame:
    """Of hits in a row of one document, item and alignment, both ends and every fourth place.

    Any window that holds one of the hits left out also holds one that stays.
    """
    row = Window.partitionBy("_key", "item_id", F.col("place") - F.col("item_place")).orderBy("place")
    alone = lambda other, step: F.coalesce(other != F.col("place") + step, F.lit(True))
    return (hits.withColumn("_ends", alone(F.lag("place").over(row), -1) | alone(F.lead("place").over(row), 1))
            .where(F.col("_ends") | (F.col("place") % (WINDOW - SPAN) == 0)).drop("_ends"))


def _agreeing(a: pd.Series, b: pd.Series) -> np.ndarray:
    """The most words that agree in any window around the seed."""
    if not len(a):
        return np.zeros(0, np.int64)
    rows = [np.frombuffer(b"".join(x), _U).reshape(len(x), -1) for x in (a, b)]
    sums = np.cumsum(np.pad(rows[0] == rows[1], ((0, 0), (1, 0))), axis=1)
    return (sums[:, WINDOW:] - sums[:, :-WINDOW]).max(axis=1)


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """One row per document and benchmark item with a verified overlap.

    Columns: ``_key`` (the doc_id, or a hash of the text of a row without one), ``item_id``,
    ``first_word`` and ``last_word`` (word numbers of the outermost seeds in the document) and
    ``agreeing``, the most equal words in a window. Items with the same text count as the one
    with the smallest ``item_id``. Texts of fewer words than ``WINDOW`` and null texts overlap
    with nothing; repeated rows give one row; clashing extra columns play no part.
    """
    items = (benchmark.where("item_id is not null").groupBy(F.col("text").alias("_text"))
             .agg(F.min("item_id").cast("long").alias("_key")).select("_key", "_text"))
    wanted = stored(seed_rows(items).select(F.col("_key").alias("item_id"), "seed", F.col("place").alias("item_place")),
                    "benchmark-seeds")
    source = keyed(docs, text)
    hits = seed_rows(source, bitmap_of(wanted, "seed", 1 << 25)).join(wanted, "seed")
    hits = stored(thinned(hits.select("_key", "item_id", "place", "item_place").distinct()), "benchmark-hits")

    def surroundings(texts: DataFrame, key: str, place: str, own: int, name: str) -> DataFrame:
        places = hits.groupBy(F.col(key).alias("_key")).agg(F.collect_set(place).alias("_places"))
        # Stored, so that no task has a Python worker for this and another one for the comparison.
        return stored(words_around(texts.join(places, "_key"), own).toDF(key, place, name), f"words-around{name}")

    agreeing = F.pandas_udf(lambda a, b: pd.Series(_agreeing(a, b)), "long")
    return (hits.join(surroundings(source, "_key", "place", 2, "_doc"), ["_key", "place"])
            .join(surroundings(items, "item_id", "item_place", 1, "_item"), ["item_id", "item_place"])
            .withColumn("agreeing", agreeing("_doc", "_item")).where(F.col("agreeing") >= AGREE)
            .groupBy("_key", "item_id")
            .agg(F.min("place").alias("first_word"), (F.max("place") + SPAN - 1).alias("last_word"),
                 F.max("agreeing").alias("agreeing")))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that overlap with no benchmark item, with all their columns."""
    found = stored(find_overlaps(docs, benchmark, text).select("_key").distinct(), "contaminated")
    key = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs[text]))
    return docs.withColumn("_key", key).join(found, "_key", "left_anti").drop("_key")
