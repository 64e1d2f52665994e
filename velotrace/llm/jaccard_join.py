"""Exact similarity join of documents on five-word shingles, by partitioning their universe.

Two sets with a Jaccard similarity of 4/5 or more differ in at most (|a| + |b|) / 9 shingles.
All shingles are dealt by hash into segments, more than that number. So two such sets have
segments in which they hold exactly the same shingles: the hash of a segment's subset is a
signature on which they meet. Numbers of segments depend on the size, by band; a set also
writes signatures for the band of the smallest sets it may link with.

Which segments a set uses follows their cost. Very common shingles would make too many sets
meet, so at first only the others, the rare ones, are dealt. A set writes one signature more
than the differences allowed, from its first segments with a rare shingle. A set with too few
of those writes all it has, and each rare shingle by itself; and where two such sets could be
alike without sharing a rare shingle, they meet on segments of their common ones.
Bands that allow one difference only use a single segment with its one-deletion neighbourhood:
the whole set, and the set without each one of its shingles.

Documents with the same set form a class. The classes that share a signature are first compared
with two of them, then, if they aren't all connected, with random ones of the largest part, and
only what is still apart then is compared in full. So large groups of near copies take few
comparisons for each member, and no link that could join two components is left out. In that last
comparison, sets that share many signatures meet on one of them, and parities, more of them for
larger sets, rule out most pairs as they meet: where a bit differs, the sets differ in a shingle. Any pair is then judged by its
outlines, the numbers of shingles by a few bits of their hashes: what those have in common bounds
what the sets have. The pairs that remain are compared on their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrace.llm.arrow import schema_of, slices, table_of
from velotrace.llm.bitmaps import bitmap_of
from velotrace.llm.components import components
from velotrace.llm.hashing import Bitmap, distinct_shingles, mix
from velotrace.llm.storage import stored

_U = np.uint64
_TINY = 7  # the largest set for which a partner may differ in one shingle only
_CARRIED = 16  # signatures that a class carries to meet others once
SCANNED = schema_of("doc_id long, key long, n_shingles long, class long, outline binary, parity array<long>, fine array<long>, common long, n_docs long")
SIGNATURES = schema_of("signature long, class long, pairs boolean")
SETS = schema_of("class long, shingles array<long>")


def class_of(shingles: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    total = np.add.reduce(mix(shingles)) + np.add.reduce(mix(shingles ^ _U(0x5851F42D4C957F2D))) * _U(3)
    return int(mix(np.array([total + _U(len(shingles))], _U)).view(np.int64)[0])


def outline_of(shingles: np.ndarray) -> bytes:
    """How many shingles there are for each value of the lowest bits, about two to four for each value."""
    buckets = 1 << (len(shingles) // 4).bit_length()
    return np.bincount((shingles & _U(buckets - 1)).astype(np.int64), minlength=buckets).astype("<u4").tobytes()


def parity_of(shingles: np.ndarray, values: int = 512) -> np.ndarray:
    """For each value of some bits of a hash, whether an odd number of shingles has it, in 64-bit words."""
    odd = np.bincount((shingles >> _U(30) & _U(values - 1)).astype(np.int64), minlength=values) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def fine_parity_of(shingles: np.ndarray) -> np.ndarray | None:
    """For sets beyond 512 shingles, parities of as many values as there are shingles, or up to twice as many."""
    return parity_of(shingles, 1 << (len(shingles) - 1).bit_length()) if len(shingles) > 512 else None


def _differing(x: str, y: str) -> str:
    """SQL for the number of differing bits of two fine parities; the longer one is folded to the length of the other."""
    n = f"least(size({x}), size({y}))"
    word = lambda p: f"{p}[i] ^ if(size({p}) > {n}, {p}[i + {n}], 0L)"
    return f"aggregate(sequence(0, {n} - 1), 0, (sum, i) -> sum + bit_count({word(x)} ^ {word(y)}))"


def may_link(a: bytes, b: bytes) -> bool:
    """Whether two sets with these outlines can have a similarity of 4/5 or more."""
    x, y = sorted((np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")), key=len)
    y = y.reshape(-1, len(x)).sum(axis=0)
    return 9 * int(np.minimum(x, y).sum()) >= 4 * int(x.sum() + y.sum())


def band_of(size: int) -> int:
    """0 for up to 7 shingles, then one band for each doubling."""
    return max(0, ((size - 1) // _TINY).bit_length())


def _subsets(shingles: np.ndarray, segments: int, name: int) -> np.ndarray:
    """A hash of what falls into each segment, without the empty ones, in order of the segments."""
    segment = shingles % _U(segments)
    order = np.argsort(segment, kind="stable")
    segment = segment[order]
    first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1])[: len(segment)])
    return mix(np.add.reduceat(mix(shingles[order]), first) + mix(segment[first] + _U(name << 40))) if len(first) else shingles


def signatures(shingles: np.ndarray, common: Bitmap) -> tuple[np.ndarray, np.ndarray]:
    """The signatures of one set, sorted distinct hashes; sets that may link share one at least.

    The second array tells for each signature whether this set may link on it with any other;
    if not, then only with sets that may.
    """
    n, found, free = len(shingles), [shingles[:0]], [np.zeros(0, bool)]

    def add(values: np.ndarray, any_other: bool = True) -> None:
        found.append(values)
        free.append(np.full(len(values), any_other))

    for band in {band_of(n), band_of(-(-4 * n // 5))} if n else ():
        if not band:
            total = np.add.reduce(mix(shingles), keepdims=True)
            add(mix(total if n < 4 else np.concatenate([total, total - mix(shingles)])))
            continue
        largest = _TINY << band  # of the band
        most = (n + (5 * n // 4 if n <= largest else largest)) // 9
        segments = 24 + largest * 2 // 5
        often = common.holds(shingles)
        rare = shingles[~often]
        own = _subsets(rare, segments, band)
        add(own[: most + 1])
        if len(own) <= most:
            add(mix(rare ^ _U(band)))
            if len(rare) <= most:  # of two sets that share none, one has at most half as many as may differ
                rest = _subsets(shingles[often], segments, band + 64)
                add(rest, 2 * len(rare) <= most)
                if len(rest) <= most:  # perhaps only empty segments are the same in both
                    add(mix(np.array([band], _U)), 2 * len(rare) <= most)
    return np.concatenate(found), np.concatenate(free)


def _scan(docs: DataFrame) -> DataFrame:
    """Each text's number of shingles, class and outline; besides, shingles that a task has met several times."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def common() -> pa.RecordBatch:
            values, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            several = n >= 4
            return table_of(SCANNED, [(None,) * 7 + x for x in zip(values[several].view(np.int64).tolist(), n[several].tolist(), strict=True)])

        for batch in slices(batches, "_text"):
            sets = list(distinct_shingles(batch.column("_text")))
            yield table_of(SCANNED, [
                (doc_id, key, len(s), *((class_of(s), outline_of(s), parity_of(s), fine_parity_of(s)) if len(s) else (None,) * 4), None, None) for doc_id, key, s in
                zip(batch.column("doc_id").to_pylist(), batch.column("_key").to_pylist(), sets, strict=True)])
            held += sets
            if sum(map(len, held)) > 2_000_000:
                yield common()
        if held:
            yield common()

    return docs.mapInArrow(scan, SCANNED)


def _sets(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The whole sets of ``classes``, each from the text of its smallest key."""
    wanted = bitmap_of(classes, "key")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            held = wanted.holds(batch.column("_key").to_numpy().view(_U))
            sets = [s for s in distinct_shingles(batch.column("_text").filter(pa.array(held))) if len(s)]
            yield table_of(SETS, [(class_of(s), s.view(np.int64)) for s in sets])

    found = docs.mapInArrow(whole, SETS).join(classes.select("class"), "class", "left_semi")
    return stored(found.dropDuplicates(["class"]), "shingle-sets")


def _links(docs: DataFrame, classes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs of classes ``a`` and ``b`` whose sets have a similarity of 4/5 or more."""
    possible = F.pandas_udf(lambda x, y: pd.Series([may_link(p, q) for p, q in zip(x, y, strict=True)], dtype=bool), "boolean")
    side = lambda name, kept: classes.select(F.col("class").alias(name), F.col(kept).alias(f"of_{name}"), F.col("n_shingles").alias(f"n_{name}"))
    near = pairs.where("a <> b").distinct().join(side("a", "outline"), "a").join(side("b", "outline"), "b")
    near = near.where("5 * least(n_a, n_b) >= 4 * greatest(n_a, n_b)").where(possible("of_a", "of_b"))
    near = stored(near.select("a", "b"), "possible-links")
    ends = near.select(F.col("a").alias("class")).union(near.select("b")).distinct()
    sets = _sets(docs, stored(classes.join(ends, "class").select("class", "key"), "compared-classes"))
    both = F.size(F.array_intersect("x", "y"))
    return stored(near.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
                  .where(100 * both >= 80 * (F.size("x") + F.size("y") - both)).select("a", "b"), "links")


def _apart(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of classes from different components that may link, by shared signature.

    Each class carries its smallest signatures (``first``), and the smallest on which it may link with any
    other (``free``). Where these show one on which two classes meet, they don't meet on larger ones again.
    """
    smallest = lambda x, name: F.slice(F.array_sort(F.collect_set(x)), 1, _CARRIED).alias(name)
    first = members.groupBy("class").agg(smallest("signature", "first"), smallest(F.when(F.col("pairs"), F.col("signature")), "free"))
    known = members.join(classes.select("class", "n_shingles", "parity", "fine"), "class").join(first, "class").select(
        "signature", "class", "component", "main", "pairs", "first", "free", "n_shingles", "parity", "fine")
    known = stored(known, "apart-members")
    x, y = known.where("component <> main").alias("x"), known.alias("y")
    differ = " + ".join(f"bit_count(x.parity[{i}] ^ y.parity[{i}])" for i in range(8))
    return x.join(y, F.expr(f"""
        x.signature = y.signature and x.component <> y.component and (y.component = y.main or x.class < y.class)
        and (x.pairs or y.pairs) and 5 * least(x.n_shingles, y.n_shingles) >= 4 * greatest(x.n_shingles, y.n_shingles)
        and 9 * ({differ}) <= x.n_shingles + y.n_shingles
        and coalesce(array_min(array_intersect(x.free, y.first)) >= x.signature, true)
        and coalesce(array_min(array_intersect(x.first, y.free)) >= x.signature, true)
        and (x.fine is null or y.fine is null or 9 * {_differing("x.fine", "y.fine")} <= x.n_shingles + y.n_shingles)""")).select(
            F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b"))


def link_documents(docs: DataFrame, text: str = "text", often: int = 50) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_copies``.

    Words are runs of characters other than white space, with A-Z in lower case; a shorter text's
    whole word sequence is its one shingle. Documents link at a Jaccard similarity of 0.8 or more, and
    ``component_id`` is the smallest doc_id reachable by links, the document's own included.
    ``n_copies`` counts the rows with the same shingles. A null text or one without words has
    no shingles and links with nothing. A row without a doc_id can connect others, but
    never names a component. Repeated rows each give their own row.

    ``often``: from about how many documents on a shingle counts as very common, which
    changes the cost but not the result.
    """
    picked = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs[text].alias("_text")).withColumn(
        "_key", F.coalesce("doc_id", F.xxhash64("_text")))
    scanned = stored(_scan(picked), "shingle-counts")
    rows = scanned.where("common is null")
    common = bitmap_of(scanned.where("common is not null").groupBy("common").agg(F.sum("n_docs").alias("n")).where(F.col("n") >= often), "common")
    classes = stored(rows.where("class is not null").groupBy("class")
                     .agg(F.min("doc_id").alias("smallest"), F.min("key").alias("key"), F.count("*").alias("n_copies"),
                          F.min("n_shingles").alias("n_shingles"), F.min("outline").alias("outline"), F.min("parity").alias("parity"),
                          F.min("fine").alias("fine")), "classes")

    def signed(batches: Iterator[pa.RecordBatch], known: Bitmap | None = None) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            names, found, free = [], [np.zeros(0, _U)], [np.zeros(0, bool)]
            for s in distinct_shingles(batch.column("_text")):
                own, any_other = signatures(s, common)
                if known is not None:
                    held = known.holds(own)
                    own, any_other = own[held], any_other[held]
                if len(own):
                    found.append(own)
                    free.append(any_other)
                    names += [class_of(s)] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(names, pa.int64()),
                                              pa.array(np.concatenate(free))], SIGNATURES.names)

    met = stored(picked.mapInArrow(signed, SIGNATURES).groupBy("signature")
                 .agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a < b"), "shared-signatures")
    shared = bitmap_of(met, "signature", 1 << 25)
    members = stored(picked.mapInArrow(lambda b: signed(b, shared), SIGNATURES).distinct().join(met, "signature"), "signature-members")

    linked = _links(picked, classes, members.select("a", F.col("class").alias("b")).union(members.select("class", "b")))
    joined = components(linked)
    for last in (False, True):
        placed = members.select("signature", "class", "pairs").join(joined, members["class"] == joined["node"], "left").select(
            "signature", "class", "pairs", F.coalesce("component", "class").alias("component"))
        groups = placed.groupBy("signature", "component").agg(
            F.count("*").alias("n"), F.max("pairs").alias("pairs"), F.min_by("class", F.xxhash64("signature", "class")).alias("any"))
        split = groups.groupBy("signature").agg(
            F.max_by(F.struct("component", "any"), "n").alias("main"), F.sum("n").alias("n"), F.max("pairs").alias("pairs"), F.count("*").alias("parts"))
        split = split.where("parts > 1 and n > 2 and pairs").select("signature", "main.component", "main.any", "n").toDF("signature", "main", "any", "n")
        apart = stored(placed.join(split, "signature"), "signatures-apart")
        pairs = _apart(apart, classes) if last else apart.where("component <> main").select(F.col("class").alias("a"), F.col("any").alias("b"))
        linked = linked.union(_links(picked, classes, pairs))
        joined = components(linked)

    named = classes.join(joined, classes["class"] == joined["node"], "left").select(
        "class", "smallest", "n_copies", F.coalesce("component", "class").alias("component"))
    named = named.join(named.groupBy("component").agg(F.min("smallest").alias("component_id")), "component")
    return rows.join(named.select("class", "n_copies", "component_id"), "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"))


def keep_one_of_each(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that link, directly or through others, to one with a smaller doc_id.

    All columns stay. Rows without a doc_id stay too, as nothing names them.
    """
    extra = stored(link_documents(docs, text).where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
