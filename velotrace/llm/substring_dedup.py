"""Removal of passages that several documents share, by runs of consecutive words.

Texts are cut into pieces: sentences and lines, and parts of sentences of more than half of
``min_words`` words. Where such parts begin depends only on the words nearby, so equal
passages are cut alike wherever they stand. Runs of ``min_words`` words are hashed from each piece
on, and up to each end of a sentence or line; so every shared passage of twice that length
holds a run, and one of whole sentences is covered by runs. A join of all runs finds those that occur more
than once. Their first occurrence, in the document with the smallest doc_id, stays; pieces
that later ones cover go.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotrace.llm.arrow import keyed, schema_of, slices
from velotrace.llm.bitmaps import bitmap_of
from velotrace.llm.hashing import SPACED, mix, run_hashes, text_buffer, word_places
from velotrace.llm.storage import stored

_END = re.compile(r"[.!?]\s+|\n\s*")
RUNS = schema_of("run long, _key long")


def sentences(text: str | None) -> list[str]:
    """The sentences and lines of a text with the space after them; joined, they are the text."""
    text = text or ""
    ends = [m.end() for m in _END.finditer(text)]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return [text[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]


def _sliding(pick: np.ufunc, x: np.ndarray, size: int) -> np.ndarray:
    """The smallest or largest of each ``size`` values in a row."""
    width = 1
    while width < size:
        step = min(width, size - width)
        x = pick(x[:-step], x[step:])
        width += step
    return x


def part_starts(words: np.ndarray, sentence: np.ndarray, size: int) -> np.ndarray:
    """The words with the smallest hash of any ``size`` words in a row of one sentence."""
    if len(words) < size:
        return np.zeros(0, np.int64)
    least = np.where(sentence[: len(words) - size + 1] == sentence[size - 1 :], _sliding(np.minimum, words, size), np.uint64(0))
    edge = np.zeros(size - 1, np.uint64)
    return np.flatnonzero((words == _sliding(np.maximum, np.concatenate([edge, least, edge]), size)) & (words > 0))


@dataclass(frozen=True)
class Runs:
    """Runs of words in several texts: each run's text, first word and hash; and the texts' pieces.

    ``pieces`` are the first words of all pieces, ``places`` the first byte of every word and ``edges`` each
    text's first word. Words are numbered across all texts.
    """

    text: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    pieces: np.ndarray
    places: np.ndarray
    edges: np.ndarray


def word_runs(texts: pa.Array, min_words: int) -> Runs:
    """All runs of ``min_words`` words that begin with a piece or end with a sentence or line.

    Words are compared in lower case. A character of a script written without spaces counts as a word.
    """
    parts = [sentences(x) for x in texts.to_pylist()]
    lines = pa.array([s for t in parts for s in t], pa.large_string())
    words, places, ends, at = word_places(lines, SPACED, split=True)
    edges = at[np.cumsum([0, *map(len, parts)])]
    stops = np.isin(text_buffer(lines)[0][ends], list(b".!?"))
    begins = np.zeros(len(words) + 1, np.int64)
    begins[1:] = stops
    begins[edges] = 1
    inner = part_starts(words, np.cumsum(begins)[:-1], min_words // 2 + 1)
    pieces = np.unique(np.concatenate([at, inner]))
    text = lambda word: np.searchsorted(edges, word, "right") - 1
    ahead = pieces[pieces < len(words)]
    ahead = ahead[ahead + min_words <= edges[text(ahead) + 1]]
    back = np.unique(at[1:]) - min_words
    back = back[back >= 0]
    back = back[back >= edges[text(back + min_words - 1)]]
    first = np.unique(np.concatenate([ahead, back]))
    return Runs(text(first), first, run_hashes(words, first, first + min_words), pieces, places, edges)


def remove_repeated_passages(docs: DataFrame, min_words: int = 25, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with repeated passages cut out of ``text``.

    Adds ``n_removed``, the number of pieces cut: sentences, lines and parts of long ones. A null text stays null; a text of which
    nothing is left becomes empty. Within one document, too, only the first occurrence of a
    run stays. Rows that share a doc_id count as one document; a row without one goes by its
    text, and so do its copies. An empty table stays empty.
    """
    docs = docs.drop("n_removed")
    columns = docs.columns
    source = keyed(docs, text)

    def runs(batches: Iterator[pa.RecordBatch], known=None) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            here = word_runs(batch.column("_text"), min_words)
            found, keys = here.hashes, batch.column("_key").to_numpy()[here.text]
            if known is not None:
                held = known.holds(found)
                found, keys = found[held], keys[held]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(keys)], RUNS.names)

    repeated = stored(source.mapInArrow(runs, RUNS).groupBy("run")
                      .agg(F.min("_key").alias("_first"), F.max("_key").alias("_last"))
                      .where("_first < _last").select("run", "_first"), "repeated-runs")
    known = bitmap_of(repeated, "run", 1 << 25)
    later = (source.mapInArrow(lambda b: runs(b, known), RUNS).distinct().join(repeated, "run")
             .where("_key > _first").groupBy("_key").agg(F.collect_list("run").alias("_runs")))

    schema = StructType(docs.schema.fields).add("n_removed", "long")
    place = columns.index(text)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            old = batch.column(text)
            here = word_runs(old, min_words)
            listed = batch.column("_runs")
            own = lambda row, run: mix(run ^ mix(row.astype(np.uint64)))
            runs = own(here.text, here.hashes)
            _, before, same = np.unique(runs, return_index=True, return_inverse=True)
            later = np.isin(runs, own(pc.list_parent_indices(listed).to_numpy(), pc.list_flatten(listed).to_numpy().view(np.uint64)))
            later |= here.first >= here.first[before][same] + min_words
            covered = np.zeros(len(here.places) + 1, np.int64)
            np.add.at(covered, here.first[later], 1)
            np.add.at(covered, here.first[later] + min_words, -1)
            left = np.concatenate([[0], np.cumsum(np.cumsum(covered)[:-1] == 0)])
            gone = left[here.pieces[1:]] == left[here.pieces[:-1]]
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[np.searchsorted(here.pieces, here.edges)])
            data, offsets = text_buffer(old)
            new = old.to_pylist()
            for i in np.flatnonzero(removed):
                a, b = np.searchsorted(here.pieces, here.edges[i : i + 2])
                starts = [offsets[i], *here.places[here.pieces[a + 1 : b]], offsets[i + 1]]
                new[i] = b"".join(data[x:y].tobytes() for x, y, g in zip(starts[:-1], starts[1:], gone[a:b], strict=True) if not g).decode()
            values = batch.select(columns).columns
            values[place] = pa.array(new, old.type)
            yield pa.RecordBatch.from_arrays([*values, pa.array(removed)], [*columns, "n_removed"])

    key = F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs[text]))
    return docs.withColumn("_key", key).join(later, "_key", "left").drop("_key").mapInArrow(rewrite, schema)
