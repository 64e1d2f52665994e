"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the two id
lists can be cut as well; what lies between two such places is a group, and each token of a
group is linked with each of the other side. The common ends are the keys that two
dictionaries from end to index share. Links are then counted over the corpus, so that
each id's usual partner can be told from a chance neighbour.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, count
from typing import NamedTuple

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velotrace.llm.arrow import schema_of, slices, with_columns
from velotrace.llm.bpe import BytePairEncoder, vocabulary
from velotrace.llm.encoding import share_tokenizer
from velotrace.llm.storage import stored

ALIGNED = schema_of("n_a long,n_b long,n_groups long,n_links long,groups string,pairs array<long>,links array<long>")
_UNALIGNED = (0, 0, 0, 0, "", [], [])
#: No token of either side spans a single space between two visible characters.
_CUT = re.compile(r"(?<=[^ ]) (?=\S)")
_BYTE = re.compile("<0x([0-9A-F]{2})>")
_KEPT_PIECES, _KEPT_CHARS = 300_000, 64
#: Links of a group up to this number are listed, those of larger groups counted.
_LISTED_LINKS = 64
#: A pair of ids is one number: the first id above these bits, the second below.
_LOW_BITS = 32


class Piece(NamedTuple):
    """Tokens and links of a stretch of text. ``pairs`` has an entry for each link, ``more`` counts for those of large groups."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: list[int]
    more: dict[int, int]


def common_ends(ends_a: Iterable[int], ends_b: Iterable[int]) -> Iterator[tuple[int, int, int]]:
    """Bytes at which a token of each side ends, in order, with the number of tokens up to there on either side."""
    at_a, at_b = dict(zip(ends_a, count(1))), dict(zip(ends_b, count(1)))
    common = sorted(at_a.keys() & at_b.keys())
    return zip(common, map(at_a.__getitem__, common), map(at_b.__getitem__, common), strict=True)


class Aligner:
    """Aligns the tokens of whole texts, each stretch between two single spaces once.

    Stretches are remembered up to a fixed number, since most of a corpus' words were seen before.
    """

    def __init__(self, byte_pair_file: str, piece_file: str) -> None:
        from sentencepiece import SentencePieceProcessor

        tokens = vocabulary(byte_pair_file)
        self._encoder, self._sizes = BytePairEncoder(tokens, special=False), tokens.sizes
        self._pieces = SentencePieceProcessor(model_file=piece_file)
        names = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        self._bytes = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(x)) else x.replace("▁", " ").encode() for x in names]
        self._lengths = list(map(len, self._bytes))
        self._known: dict[str, Piece | None] = {}

    def _learn(self, new: list[str]) -> None:
        """Align new stretches, laid end to end; one that the second side's tokens don't spell becomes None."""
        all_a, all_b, names, ends, end = [], [], [], [], 0
        for text, b in zip(new, self._pieces.encode(new, num_threads=1), strict=True):
            spaced = f" {text}".encode()
            if b"".join(map(self._bytes.__getitem__, b)) != spaced:
                self._known[text] = None
                continue
            all_a.append(self._encoder.encode(f" {text}"))
            all_b += b
            end += len(spaced)
            names.append(text)
            ends.append(end)
        a = memoryview(b"".join(all_a)).cast("i").tolist()
        b = all_b
        places = common_ends(accumulate(map(self._sizes.__getitem__, a)), accumulate(map(self._lengths.__getitem__, b)))
        from_a = from_b = 0
        for text, last in zip(names, ends, strict=True):
            first_a, first_b, groups, pairs, more = from_a, from_b, [], [], {}
            for end, to_a, to_b in places:
                if to_a - from_a == 1 == to_b - from_b:
                    groups.append(f"{a[from_a]}|{b[from_b]}")
                    pairs.append(a[from_a] << _LOW_BITS | b[from_b])
                else:
                    one, other = a[from_a:to_a], b[from_b:to_b]
                    groups.append(f"{','.join(map(str, one))}|{','.join(map(str, other))}")
                    if len(one) * len(other) <= _LISTED_LINKS:
                        pairs += [x << _LOW_BITS | y for x in one for y in other]
                    else:
                        _count_links(one, other, more)
                from_a, from_b = to_a, to_b
                if end == last:
                    break
            self._known[text] = Piece(from_a - first_a, from_b - first_b, len(groups), ";".join(groups), pairs, more)

    def align_texts(self, texts: list[str | None]) -> list[tuple]:
        """A row of ``ALIGNED`` for each text."""
        cut = [_CUT.split(x) if x else [] for x in texts]
        if len(self._known) > _KEPT_PIECES:
            self._known.clear()
        new = list(set().union(*cut).difference(self._known))
        if new:
            self._learn(new)
        rows = [self._row(list(map(self._known.__getitem__, x))) for x in cut]
        for x in new:
            if len(x) > _KEPT_CHARS:
                del self._known[x]
        return rows

    @staticmethod
    def _row(pieces: list[Piece | None]) -> tuple:
        if not pieces or None in pieces:
            return _UNALIGNED
        n_a, n_b, n_groups, groups, pairs, more = zip(*pieces, strict=True)
        links = Counter(chain.from_iterable(pairs))
        for x in filter(None, more):
            links.update(x)
        return sum(n_a), sum(n_b), sum(n_groups), sum(links.values()), ";".join(groups), list(links), list(links.values())


def _count_links(one: list[int], other: list[int], links: dict[int, int]) -> None:
    """Add the links of a large group, without listing each."""
    others = Counter(other).items()
    for x, n in Counter(one).items():
        for y, m in others:
            links[x << _LOW_BITS | y] = links.get(x << _LOW_BITS | y, 0) + n * m


@lru_cache(maxsize=1)
def aligner(byte_pair_file: str, piece_file: str) -> Aligner:
    """The aligner of two tokenizer files, kept for all tasks of a Python worker."""
    return Aligner(byte_pair_file, piece_file)


def align_documents(docs: DataFrame, byte_pair_file: str, piece_file: str, text: str = "text",
                    keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document with its aligned tokens.

    ``a`` is a byte-level vocabulary that reads a space and the text, ``b`` a sentencepiece
    model that puts that space there itself; strings of special tokens are plain text to
    both. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count tokens, groups and linked tokens.
    ``groups`` lists the groups in order as ``a1,a2|b1;a3|b2,b3``. ``pairs`` has each linked pair
    of ids once, as ``a << 32 | b``, and ``links`` how often it is linked. A text that is null or
    empty, or that the tokens of a side don't spell byte for byte, has zeros and nothing else.
    Repeated rows each give their own row; columns not named in ``keep`` are left out.
    """
    spark = docs.sparkSession
    a, b = share_tokenizer(spark, byte_pair_file), share_tokenizer(spark, piece_file)
    picked = docs.select(*keep, docs[text].alias("_text"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = aligner(SparkFiles.get(a), SparkFiles.get(b))
        for batch in slices(batches, "_text", 1 << 20):
            yield with_columns(batch.select(keep), ALIGNED, tokens.align_texts(batch.column("_text").to_pylist()))

    return picked.mapInArrow(rows, StructType(picked.schema.fields[:-1] + ALIGNED.fields))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair, documents, best``: how many documents link a pair of ids, and whether no pair of its ``a`` id is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    # One window holds the partners of one id, so never more rows than the other vocabulary has.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", _LOW_BITS)))
    return counts.withColumn("best", F.col("documents") == most)


def weigh_links(aligned: DataFrame, frequent: int = 1 << 18) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``pairs`` and ``links``.

    A link's count is the number of documents that link its pair of ids. ``count_sum`` adds up the
    counts of a document's links; ``n_best`` counts the links whose count no other pair of the
    same ``a`` id exceeds. The ``frequent`` most common pairs, which make up nearly all links, are
    sent to every task (at most 17 bytes each); the others meet their counts in a join.
    """
    table = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = stored(pair_counts(table), "pair-counts")
    common = counts.orderBy(F.desc("documents"), "pair").limit(frequent)
    links = table.select("_row", F.explode(F.arrays_zip("pairs", "links")).alias("l")).select(
        "_row", F.col("l.pairs").alias("pair"), F.col("l.links").alias("n"))
    found = links.join(F.broadcast(common), "pair").unionByName(
        links.join(F.broadcast(common.select("pair")), "pair", "left_anti").join(counts, "pair"))
    sums = found.groupBy("_row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                                     F.sum(F.col("n") * F.col("documents")).alias("count_sum"))
    out = table.drop("pairs", "links").join(sums, "_row", "left").drop("_row")
    return out.fillna(0, ["n_best", "count_sum"])
