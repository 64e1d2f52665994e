"""Exact byte-pair encoding in linear time, and decoding by an offset table.

The usual way merges a word's pieces pair by pair. Here an Aho-Corasick automaton finds the
longest token at every place of a word in one pass, and tokens are laid one after another,
the longest first. Two neighbours are right only if merging would leave them side by side, which
a table of token pairs answers. Where no token fits, the last one is taken back and a
shorter one tried; a place that failed once is never tried again. Decoding cuts each token's
bytes out of one long byte string.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from velotrace.llm.arrow import slices
from velotrace.llm.encoding import share_tokenizer

#: How byte-level vocabularies part a text into words before any merge.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NO_TOKEN, _NEVER = -1, 1 << 62
_KEPT_WORDS, _KEPT_CHARS, _KEPT_PAIRS = 400_000, 64, 400_000
_IDS = ArrayType(IntegerType())


def byte_letters() -> str:
    """The character that stands for each byte: visible Latin-1 for itself, others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return "".join(chr(b if b in visible else next(hidden)) for b in range(0x100))


class Vocabulary:
    """The tokens of a byte-level tokenizer file: their merges, and their bytes by offset."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        ids, merges = found["model"]["vocab"], found["model"]["merges"]
        self.letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in found["added_tokens"]}
        spelled = sorted((i, t) for t, i in ids.items())
        back = {c: b for b, c in enumerate(self.letters)}
        entries = {i: bytes(map(back.__getitem__, t)) for i, t in spelled} | {i: t.encode() for t, i in self.special.items()}
        parts = [entries.get(i, b"") for i in range(max(entries) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.sizes = np.diff(self.offsets).tolist()
        self.spelled = {i: t for i, t in spelled}
        pairs = [x.split(" ") if isinstance(x, str) else x for x in merges]
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a row of ids; an id that the vocabulary lacks has none."""
        ids = ids[(ids >= 0) & (ids < len(self.sizes))]
        first, size = self.offsets[ids], self.offsets[ids + 1] - self.offsets[ids]
        ends = np.cumsum(size)
        if not len(ends):
            return b""
        return self.data[np.arange(ends[-1]) + np.repeat(first - ends + size, size)].tobytes()


class BytePairEncoder(dict):
    """Token ids of whole texts; maps each word seen to its ids, as little-endian 32-bit bytes.

    With ``special``, a special token's string inside a text becomes that token; else it is
    plain text.
    """

    def __init__(self, vocabulary: Vocabulary, special: bool = True) -> None:
        v = vocabulary
        self._special = regex.compile("(" + "|".join(map(regex.escape, v.special)) + ")") if special and v.special else None
        self._special_ids = {t: np.int32(i).tobytes() for t, i in v.special.items()}
        self._sizes, self._letters = v.sizes, v.letters
        self._rank = {(a, b): rank for rank, (a, b, _) in enumerate(v.merges)}
        self._made = {token: (rank, a, b) for rank, (a, b, token) in enumerate(v.merges)}
        # A token that merging never makes out of its own bytes must not be matched.
        lost = {token for rank, (a, b, token) in enumerate(v.merges) if not self._stay_apart(a, b, rank)}
        spelled = {text: i for i, text in v.spelled.items() if i not in lost}
        self._shorter = {i: next((spelled[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in spelled), _NO_TOKEN)
                         for t, i in spelled.items()}
        self._tokens = ahocorasick.Automaton()
        for text, i in spelled.items():
            self._tokens.add_word(text, i)
        self._tokens.make_automaton()
        self._neighbours: dict[tuple[int, int], bool] = {}

    def _stay_apart(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge before rank ``until`` joins two neighbouring tokens or parts of them.

        Their own merges are undone from the last to the first. At each step, the two parts
        that meet must not have merged before the step that was just undone. Of equal merges the
        left one comes first.
        """
        while True:
            if self._rank.get((left, right), _NEVER) < until:
                return False
            a, b = self._made.get(left), self._made.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                until, _, left = a
            else:
                until, right = b[0] + 1, b[1]

    def _fit(self, left: int, right: int) -> bool:
        pair = (left, right)
        known = self._neighbours.get(pair)
        if known is None:
            if len(self._neighbours) >= _KEPT_PAIRS:
                self._neighbours.clear()
            known = self._neighbours[pair] = self._stay_apart(left, right)
        return known

    def merged(self, word: str) -> list[int]:
        """The ids of one word."""
        text = word.encode().decode("latin-1").translate(self._letters)
        sizes, shorter, size = self._sizes, self._shorter, len(text)
        longest = [_NO_TOKEN] * (size + 1)
        for end, token in self._tokens.iter(text):  # later matches from the same place are longer
            longest[end + 1 - sizes[token]] = token
        out: list[int] = []
        closed, at, token = bytearray(size + 1), 0, longest[0]
        while at < size:
            while token != _NO_TOKEN and (closed[at + sizes[token]] or (out and not self._fit(out[-1], token))):
                token = shorter[token]
            if token == _NO_TOKEN:
                closed[at] = 1
                token = out.pop()
                at -= sizes[token]
            else:
                out.append(token)
                at += sizes[token]
                token = longest[at]
        return out

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.merged(word), "<i4").tobytes()
        if len(word) <= _KEPT_CHARS:
            if len(self) >= _KEPT_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit bytes."""
        if self._special is None or not self._special.search(text):
            return b"".join(map(self.__getitem__, WORDS.findall(text)))
        return b"".join(self._special_ids.get(x) or b"".join(map(self.__getitem__, WORDS.findall(x)))
                        for x in self._special.split(text))


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@lru_cache(maxsize=1)
def byte_pair_encoder(path: str, special: bool = True) -> BytePairEncoder:
    """The encoder of a tokenizer file, kept for all tasks of a Python worker."""
    return BytePairEncoder(vocabulary(path), special)


def _with_column(batch: pa.RecordBatch, column: pa.Array, name: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, name])


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document with ``ids``, the token ids of its whole text.

    For byte-level vocabularies. Nothing is added, cut or padded; a special token's string
    inside a text becomes that token. A null or empty text has an empty list. Repeated rows
    each give their own row; columns not named in ``keep`` are left out.
    """
    name = share_tokenizer(docs.sparkSession, tokenizer_file)
    picked = docs.select(*keep, docs[text].alias("_text"))
    arrow = to_arrow_type(_IDS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(SparkFiles.get(name))
        for batch in slices(batches, "_text", 1 << 21):
            ids = [encoder.encode(x.as_py() or "") for x in batch.column("_text")]
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield _with_column(batch.select(keep), pa.ListArray.from_arrays(offsets, values).cast(arrow), "ids")

    return picked.mapInArrow(encode, StructType(picked.schema.fields[:-1]).add("ids", _IDS))


def decode_ids(encoded: DataFrame, tokenizer_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text that its token ids spell, special tokens included.

    Bytes that aren't UTF-8 become U+FFFD. Null ids, an empty list and ids unknown to the
    vocabulary give no text. A column ``decoded`` that was there before is replaced.
    """
    name = share_tokenizer(encoded.sparkSession, tokenizer_file)
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = vocabulary(SparkFiles.get(name))
        for batch in batches:
            texts = [tokens.decode(x.values.drop_null().to_numpy()).decode("utf-8", "replace") if x.is_valid else ""
                     for x in batch.column(ids)]
            yield _with_column(batch, pa.array(texts, pa.string()), "decoded")

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields]).add("decoded", StringType()))
