"""Quality classifier: documents ranked by Bradley-Terry from pairs of a good and a bad one.

A document's strength is linear in features of its text alone. The chance that the good
document of a pair wins is the logistic function of the difference in strength, so the
weights come from logistic loss on the feature differences of all such pairs. The threshold is the quantile of
the labelled documents' strengths that parts off as many as are labelled bad.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotrace.llm.arrow import schema_of, slices
from velotrace.llm.hashing import text_buffer, word_hashes
from velotrace.llm.storage import stored

#: Bytes counted together, each set as a share of a text's bytes.
_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".", b",;:", b"!?", b"#$%&*+=~^@", b"|<>{}[]\\/_", b"\n", b" \t")
FEATURES = 2 * len(_GROUPS) + 8


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` numbers for each text: shares of characters and of repeated words."""
    data, at = text_buffer(texts)
    size = np.maximum(np.diff(at), 1)
    columns = []
    for group in _GROUPS:
        table = np.zeros(256, bool)
        table[list(group)] = True
        sums = np.concatenate([[0], np.cumsum(table[data])])
        share = (sums[at[1:]] - sums[at[:-1]]) / size
        columns += [share, np.log1p(200 * share)]
    words, first = word_hashes(texts)
    n = np.diff(first)
    again = np.concatenate([[0, 0], np.cumsum(words[1:] == words[:-1])])[: len(words) + 1] if len(words) else np.zeros(1)
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)])
    pairs = words[1:] * np.uint64(0xC2B2AE3D27D4EB4F) + words[:-1] if len(words) else words
    new_pairs = np.array([len(np.unique(pairs[a : max(a, b - 1)])) for a, b in zip(first[:-1], first[1:], strict=True)])
    repeated = (again[first[1:]] - again[np.minimum(first[:-1] + 1, first[1:])]) / np.maximum(n, 1)
    old_pairs = 1 - new_pairs / np.maximum(n - 1, 1)
    columns += [repeated, np.log1p(200 * repeated), old_pairs, np.log1p(200 * old_pairs), distinct / np.maximum(n, 1),
                np.log1p(n), size / np.maximum(n, 1) / 10, n == 0]
    return np.stack(columns, axis=1).astype(float)


def add_features(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and an array of ``features`` of each whole text; a null text counts as empty."""
    picked = docs.select(*keep, docs[text].alias("_text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text", 1 << 20):
            found = pa.array(text_features(batch.column("_text")).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.select(keep).columns, found], [*keep, "features"])

    return picked.mapInArrow(measure, StructType(picked.schema.fields[:-1] + schema_of("features array<double>").fields))


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the strength below which documents are rejected."""

    weights: np.ndarray
    threshold: float

    def score(self, features: str = "features") -> F.Column:
        """Between 0 and 1; 0.5 and more is kept."""
        weights = F.array(*map(F.lit, self.weights.tolist()))
        strength = F.aggregate(F.zip_with(F.col(features), weights, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
        return 1 / (1 + F.exp(self.threshold - strength))


#: Documents of one kind whose strengths lie in the same 32nd share their mean when they are paired; so do those beyond the reach.
_STEPS, _REACH = 32, 40


def _weights(moments: np.ndarray, grouped: Callable[[np.ndarray], np.ndarray], penalty: float = 1e-3) -> np.ndarray:
    """Minimize the mean logistic loss over every pair of a good and a bad document.

    ``moments`` holds, for bad and good documents, the sum of the outer products of (1, features) with themselves.
    ``grouped`` takes weights and returns a row (good, number of documents, sums of features) for each group of
    documents of one kind and about the same strength. The slope comes from these groups; the scatter within them
    only shapes the steps, so its mean does.
    """
    total = moments.sum(axis=0) / moments[:, 0, 0].sum()
    centre = total[0, 1:]
    spread = np.sqrt(np.maximum(np.diag(total)[1:] - centre**2, 0)) + 1e-6
    w = np.zeros(len(spread))
    for _ in range(30):
        rows = grouped(w / spread)
        kinds = []
        for kind in (0, 1):
            n, sums = rows[rows[:, 0] == kind, 1], rows[rows[:, 0] == kind, 2:]
            mean = (sums / n[:, None] - centre) / spread
            second = moments[kind, 1:, 1:] / n.sum() - np.outer(centre, sums.sum(axis=0) / n.sum())
            second = (second - np.outer(sums.sum(axis=0) / n.sum() - centre, centre)) / np.outer(spread, spread)
            share = n / n.sum()
            kinds.append((share, mean, second - (mean * share[:, None]).T @ mean))
        (bad, worse, scatter_bad), (good, better, scatter_good) = kinds
        lost = 1 / (1 + np.exp(np.clip((better @ w)[:, None] - worse @ w, -30, 30)))
        pairs = good[:, None] * bad
        pull, bend = pairs * lost, pairs * lost * (1 - lost)
        slope = pull.sum(axis=1) @ better - pull.sum(axis=0) @ worse - penalty * w
        cross = better.T @ bend @ worse
        curve = ((better * bend.sum(axis=1)[:, None]).T @ better + (worse * bend.sum(axis=0)[:, None]).T @ worse - cross - cross.T
                 + bend.sum() * (scatter_bad + scatter_good) + penalty * np.eye(len(w)))
        step = np.linalg.solve(curve, slope)
        w += step
        if np.abs(step).max() < 1e-3:
            break
    return w / spread


def fit_ranking(features: np.ndarray, good: np.ndarray) -> Ranking:
    """Learn from rows of features in memory and whether each is good; ``train_ranking`` does the same on tables.

    Without rows of both kinds there are no pairs: nothing can be learnt and all score 0.5.
    """
    if good.all() or not good.any():
        return Ranking(np.zeros(FEATURES), 0.0)
    ones = np.column_stack([np.ones(len(good)), features])
    moments = np.stack([ones[good == kind].T @ ones[good == kind] for kind in (False, True)])
    middle = features.mean(axis=0)

    def grouped(weights: np.ndarray) -> np.ndarray:
        step = np.floor(np.clip((features - middle) @ weights, -_REACH, _REACH) * _STEPS)
        keys, group = np.unique(np.column_stack([good, step]), axis=0, return_inverse=True)
        sums = np.zeros((len(keys), ones.shape[1]))
        np.add.at(sums, group.ravel(), ones)
        return np.column_stack([keys[:, 0], sums])

    weights = _weights(moments, grouped)
    return Ranking(weights, float(np.sort(features @ weights)[(~good).sum() - 1 :][:2].mean()))


def train_ranking(features: DataFrame, labels: DataFrame) -> Ranking:
    """Fit on all labelled rows of ``add_features``; only sums over them reach the driver.

    ``labels`` has ``doc_id`` and ``quality`` (1: good, 0: bad); rows with a null in either are skipped.
    """
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = stored(features.join(labels, "doc_id").select((F.col("quality") == 1).cast("int").alias("good"), "features"), "labelled")
    x = [F.lit(1.0), *[F.col("features")[i] for i in range(FEATURES)]]
    upper = np.triu_indices(len(x))
    sums = rows.groupBy("good").agg(*[F.sum(x[i] * x[j]).alias(f"s{i}_{j}") for i, j in zip(*upper, strict=True)]).collect()
    if len(sums) < 2:
        return Ranking(np.zeros(FEATURES), 0.0)
    moments = np.zeros((2, len(x), len(x)))
    for kind, *values in sums:
        moments[kind][upper] = values
        moments[kind].T[upper] = values
    n, n_bad = moments[:, 0, 0].sum(), moments[0, 0, 0]
    middle = moments[:, 0, 1:].sum(axis=0) / n

    def strength(weights: np.ndarray) -> F.Column:
        return sum((column * float(weight) for column, weight in zip(x[1:], weights, strict=True)), F.lit(0.0))

    def grouped(weights: np.ndarray) -> np.ndarray:
        near = F.greatest(F.lit(-_REACH), F.least(F.lit(_REACH), strength(weights) - float(middle @ weights)))
        found = rows.groupBy("good", F.floor(near * _STEPS).alias("step")).agg(*[F.sum(c).alias(f"s{i}") for i, c in enumerate(x)])
        return np.array(found.drop("step").collect(), float)

    weights = _weights(moments, grouped)
    ends = F.percentile_approx(strength(weights), [float((n_bad - 0.5) / n), float((n_bad + 0.5) / n)], 1_000_000)
    return Ranking(weights, float(np.mean(rows.select(ends).first()[0])))
