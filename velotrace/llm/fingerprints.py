"""Document fingerprints: one-permutation MinHash in DataFrame functions only.

Every five-word shingle is hashed once. The top bits of its hash choose one of ``BINS`` bins
and each bin keeps its smallest hash. An empty bin borrows the value of a full one, found by
probing bins in a fixed random order of its own, which keeps the estimate unbiased however
short the text. A fingerprint is the lowest four bits of all bins, as one hex digit each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from velotrace.llm.hashing import mix
from velotrace.llm.storage import stored

BINS, SHINGLE = 256, 5
_SHIFT = 55  # bits of a hash below its bin
_EMPTY = (1 << _SHIFT) - 1
_PROBES = 10


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _shingles(text: Column) -> Column:
    """Hashes, without sign, of all runs of five words in lower case; a shorter text is one run."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    run = lambda w, i: F.xxhash64(*(F.get(w, i + j) for j in range(SHINGLE))).bitwiseAND(F.lit(2**63 - 1))
    return _let(words, lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))), lambda i: run(w, i))))


def _smallest(hashes: Column) -> Column:
    """The smallest hash of each bin in order of the bins; an empty bin has its largest possible one."""
    ends = F.array(*(F.lit((b << _SHIFT) | _EMPTY) for b in range(BINS)))
    bin_of = lambda x: F.shiftright(x, _SHIFT)
    return _let(F.sort_array(F.concat(hashes, ends)), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get(s, i - 1)))))


def _filled(bins: Column) -> Column:
    """Each bin's value, or for an empty bin that of the first full one in its order of probing."""
    order = mix(np.arange(BINS * _PROBES, dtype=np.uint64)) % np.uint64(BINS)
    probes = F.array(*(F.array(*map(F.lit, row)) for row in order.reshape(BINS, _PROBES).astype(int).tolist()))
    full = lambda x: F.when(x.bitwiseAND(F.lit(_EMPTY)) != _EMPTY, x)
    rest = lambda v, i: F.array_min(F.transform(F.filter(v, lambda x: full(x).isNotNull()), lambda x: F.struct(
        F.xxhash64(i, F.shiftright(x, _SHIFT)).alias("order"), x.alias("value"))))["value"]
    return F.transform(bins, lambda x, i: F.coalesce(
        full(x), *(full(F.get(bins, F.get(F.get(probes, i), F.lit(t)))) for t in range(_PROBES)), rest(bins, i)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: ``BINS`` hex digits; empty for a text without words, or null."""
    digit = lambda x: F.substring(F.lit("0123456789abcdef"), x.bitwiseAND(F.lit(15)).cast("int") + 1, F.lit(1))
    packed = lambda h: _let(_smallest(h), lambda b: F.array_join(F.transform(_filled(b), digit), ""))
    return F.coalesce(_let(_shingles(text), lambda h: F.when(h.isNotNull(), packed(h))), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard similarity of two texts' shingles, from their fingerprints.

    One in sixteen bins agrees by chance, which is taken off. Two texts without words are
    alike (1); one without and one with words are not (0).
    """
    differing = F.lit(0)
    for at in range(1, BINS + 1, 16):
        x = F.conv(F.substring(a, at, 16), 16, -10).cast("long").bitwiseXOR(F.conv(F.substring(b, at, 16), 16, -10).cast("long"))
        for shift in (2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        differing = differing + F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    agreeing = 1 - differing / BINS
    return (F.when((a == "") | (b == ""), (a == b).cast("double"))
            .otherwise(F.greatest((agreeing - 1 / 16) / (1 - 1 / 16), F.lit(0.0))))


def add_fingerprints(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text; equal texts get equal fingerprints."""
    return docs.withColumn(into, fingerprint(F.col(text)))


def _following(docs: DataFrame) -> DataFrame:
    """For each doc_id in ascending order: the next one (after the last, the first), and the length before it."""
    ids = docs.where("doc_id is not null").groupBy("doc_id").agg(F.max("n_chars").alias("n_chars"))
    ids = stored(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "doc-order")
    last = ids.groupBy("part").agg(F.max_by(F.struct("doc_id", "n_chars"), "doc_id").alias("last"))  # a row per partition
    parts = Window.orderBy("part")
    before = last.select("part", F.coalesce(F.lag("last").over(parts), F.last("last").over(
        parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("before"))
    own = F.lag(F.struct("doc_id", "n_chars")).over(Window.partitionBy("part").orderBy("doc_id"))
    return (ids.withColumn("own", own).join(F.broadcast(before), "part")
            .select("doc_id", F.coalesce("own", "before").alias("before"))
            .select("doc_id", F.col("before.doc_id").alias("_before"), F.col("before.n_chars").alias("_before_chars")))


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How fingerprints respond to edits: each text against an edited copy and against the next text.

    The edited copy ends in the start of the next document instead of its own last quarter.
    Expects distinct doc_ids: rows without one are left out, and of the starts that rows with
    a repeated one would lend, the smallest is taken. A null text counts as empty.
    """
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    following = _following(texts.select("doc_id", F.length("text").cast("long").alias("n_chars")))
    # Both joins take the same two columns of the texts by doc_id, so that they are shuffled once.
    lent = texts.join(following, "doc_id").select(F.col("_before").alias("doc_id"), F.col("doc_id").alias("_next"), F.substring(
        "text", F.lit(1), F.floor(F.col("_before_chars") / 4).cast("int")).alias("_lent"))
    lent = lent.groupBy("doc_id").agg(F.min("_next").alias("_next"), F.min("_lent").alias("_lent"))
    edited = texts.join(lent, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    kept = F.substring("text", F.lit(1), (F.col("n_chars") - F.floor(F.col("n_chars") / 4)).cast("int"))
    edited = edited.withColumn("edited", F.concat(kept, "_lent"))
    prints = stored(edited.select("doc_id", "_next", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                                  fingerprint(F.col("text")).alias("fingerprint"),
                                  fingerprint(F.col("edited")).alias("edited_fingerprint")), "fingerprints")
    others = prints.groupBy(F.col("doc_id").alias("_next")).agg(F.min("fingerprint").alias("_other"))
    return prints.join(others, "_next").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_other")).alias("near_next"))
