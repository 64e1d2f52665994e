"""Language of web pages, from their text, their markup, their address and their host.

Bayes' rule fuses four kinds of evidence: the likelihood of the text's letter triples in
each language; the language that the markup declares; and as a prior, how often each
language occurs on the page's host. Host counts are few for small hosts, so they are smoothed
by those of the address suffix, and these by those of all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotrace.llm.arrow import schema_of, slices, table_of
from velotrace.llm.hashing import text_buffer
from velotrace.llm.storage import stored

_CELLS = 1 << 14
_UNSEEN = re.compile(r"<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;", re.S | re.I)
_DECLARED = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", re.I)
_HOST = re.compile(r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", re.I)


def triple_cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The cell of every letter triple of all texts, in lower case, and each text's first index."""
    data, at = text_buffer(texts)
    data = np.where((data >= 0x41) & (data <= 0x5A), data + 32, data).astype(np.uint32)
    cells = (data[:-2] * 7919 + data[1:-1] * 263 + data[2:] * 31) % _CELLS if len(data) > 2 else data[:0]
    return cells, at


@dataclass(frozen=True)
class TextModel:
    """Logarithms of how likely each triple is, a row for each of ``languages``."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Log-likelihood of each text in each language; that of a long text counts as 60 triples."""
        cells, at = triple_cells(texts)
        out = np.zeros((len(texts), len(self.languages)))
        for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
            if b - a > 2:
                out[i] = self.weights[:, cells[a : b - 2]].mean(axis=1) * min(b - a - 2, 60)
        return out


def train_text_model(docs: DataFrame, sample: int = 20_000) -> TextModel:
    """Count letter triples by ``lang`` in about ``sample`` texts of each language at most, chosen by a hash of the text.

    A language with fewer texts is learnt from all of them. Rows without text or language are skipped.
    """
    docs = docs.where("lang is not null and text is not null").select("lang", "text")
    shares = docs.groupBy("lang").agg((F.lit(sample) / F.count("*")).alias("share"))
    counted = schema_of("lang string, cell int, n long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text"):
            cells, at = triple_cells(batch.column("text"))
            for lang, a, b in zip(batch.column("lang").to_pylist(), at[:-1], at[1:], strict=True):
                sums[lang] = sums.get(lang, 0) + np.bincount(cells[a : max(a, b - 2)], minlength=_CELLS)
        for lang, n in sums.items():
            cell = np.flatnonzero(n)
            yield table_of(counted, list(zip([lang] * len(cell), cell.tolist(), n[cell].tolist(), strict=True)))

    chosen = (docs.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share") * 1_000_000)
              .select("lang", "text"))
    rows = chosen.mapInArrow(count, counted).groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()  # cells x languages
    languages = tuple(sorted(rows["lang"].unique()))
    sums = np.full((len(languages), _CELLS), 0.5)
    sums[[languages.index(x) for x in rows["lang"]], rows["cell"]] += rows["n"]
    return TextModel(languages, np.log(sums / sums.sum(axis=1, keepdims=True)))


def identify_languages(pages: DataFrame, model: TextModel, trust: float = 0.9, weight: float = 5.0) -> DataFrame:
    """One row per page: ``page_id``, ``lang``, its ``probability``, and the evidence.

    The evidence is ``text_lang`` (by the text alone), ``declared`` (by the markup), ``host`` and
    ``suffix``. ``trust`` is the chance that a declaration of a known language is right;
    ``weight`` is the number of pages that the next wider prior counts for. What a page
    lacks, such as text, a host or a declaration, or a null column, has no say; with no
    evidence at all the languages' overall shares decide. Ties go to the first language
    in the alphabet. Repeated rows each give their own row. A model without languages gives nulls.
    """
    languages = model.languages
    schema = StructType(pages.select("page_id").schema.fields + schema_of(
        "host string, suffix string, declared string, text_lang string, evidence array<double>").fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            pages = [x or "" for x in batch.column("html").to_pylist()]
            texts = [" ".join(_UNSEEN.sub(" ", x).split()) for x in pages]
            found = model.likelihoods(pa.array(texts, pa.string()))
            rows = []
            for key, url, html, text, own in zip(batch.column("page_id").to_pylist(), batch.column("url").to_pylist(),
                                                 pages, texts, found, strict=True):
                host = m[1].lower().rstrip(".") if (m := _HOST.match(url or "")) else ""
                declared = m[1].lower() if (m := _DECLARED.search(html)) else None
                by_text = languages[int(own.argmax())] if languages and len(text) > 2 else None
                if declared in languages:
                    right = np.array([x == declared for x in languages])
                    own = own + np.log(np.where(right, trust, (1 - trust) / max(1, len(languages) - 1)))
                rows.append((key, host, host.rpartition(".")[2], declared, by_text, own.tolist()))
            yield table_of(schema, rows)

    seen = stored(pages.select("page_id", "url", "html").mapInArrow(read, schema), "page-evidence")
    each = lambda use: F.array(*(use(i) for i in range(len(languages)))).cast("array<double>")
    top = F.array_max("evidence")
    likely = seen.select("host", "suffix", F.transform("evidence", lambda x: F.exp(x - top)).alias("p"))
    likely = likely.withColumn("sum", F.aggregate("p", F.lit(0.0), lambda a, x: a + x))
    hosts = stored(likely.groupBy("host", "suffix").agg(
        F.count("*").alias("n"), each(lambda i: F.sum(F.get("p", F.lit(i)) / F.col("sum"))).alias("by")), "host-languages")
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n_suffix"), each(lambda i: F.sum(F.get("by", F.lit(i)))).alias("by_suffix"))
    whole = hosts.agg(F.sum("n").alias("n"), each(lambda i: F.sum(F.get("by", F.lit(i)))).alias("by")).first()
    overall = F.array(*(F.lit((x or 0.0) / max(1, whole.n or 0)) for x in whole.by or ())).cast("array<double>")
    smooth = lambda by, n, wider: F.zip_with(by, wider, lambda x, w: (x + weight * w) / (F.col(n) + weight))
    priors = (hosts.join(suffixes, "suffix").withColumn("wider", smooth("by_suffix", "n_suffix", overall))
              .select("host", F.when(F.col("host") == "", overall).otherwise(smooth("by", "n", F.col("wider"))).alias("prior")))
    fused = seen.join(priors, "host").withColumn("fused", F.zip_with("evidence", "prior", lambda e, p: e + F.log(p)))
    best = F.array_max("fused")
    names = F.array(*map(F.lit, languages)).cast("array<string>")
    return fused.select(
        "page_id", F.get(names, F.array_position("fused", best).cast("int") - 1).alias("lang"),
        F.exp(-F.log(F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - best)))).alias("probability"),
        "text_lang", "declared", F.nullif("host", F.lit("")).alias("host"), F.nullif("suffix", F.lit("")).alias("suffix"))
