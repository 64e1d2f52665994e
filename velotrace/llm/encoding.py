"""Token ids of whole texts, with every repeated piece of text encoded only once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

from pyspark import SparkFiles
from pyspark.sql import SparkSession

#: A space before a visible character never shares a token with what stands before it,
#: so texts can be cut there. Any other space belongs to a run that must stay whole.
_CUT = re.compile(r" (?=\S)")
_RUN = re.compile(r" (?=\s|\Z)")
#: Latin letters and then marks: the split patterns part the two, and nothing else.
_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?)%*#$&]*)")
_CACHED_CHARS, _CACHED_PIECES, _LASTING_PIECES = 64, 300_000, 50_000
_BATCH_CHARS = 1 << 20


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit bytes, equal to encoding each text whole.

    Made for byte-pair vocabularies whose split pattern parts letters, marks and white
    space. Texts are cut at safe boundaries, and the ids of short pieces are remembered,
    up to a fixed number of pieces, since most pieces of a corpus were seen before. A new
    plain word goes straight to the vocabulary's merges; everything else takes the whole
    way through normaliser and split pattern.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self._model = self._tokenizer.model
        self._letters = {ord(c): self._spelled(c) for c in map(chr, range(0x41, 0x100)) if _WORD.fullmatch(c)}
        self._space = self._spelled(" a")[: -len(self._letters[ord("a")])]
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._bytes = [i.to_bytes(4, "little") for i in range(self.vocabulary)]
        self._known: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._marks: dict[str, bytes] = {"": b""}

    def _spelled(self, text: str) -> str:
        """The characters that stand for a text in the vocabulary."""
        normalizer = self._tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return "".join(x for x, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _ids(self, pieces: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [b"".join([self._bytes[i] for i in x.ids]) for x in found]

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of pieces that follow a space."""
        words, marks, rest = self._words, self._marks, []
        for piece in pieces:
            plain = _WORD.fullmatch(piece)
            if not plain:
                rest.append(piece)
                continue
            word, after = plain.groups()
            ids = words.get(word)
            if ids is None:
                tokens = self._model.tokenize(self._space + word.translate(self._letters))
                ids = words[word] = b"".join([self._bytes[t.id] for t in tokens])
            if after not in marks:
                marks[after] = self._ids([after])[0]
            self._known[piece] = ids + marks[after]
        self._known.update(zip(rest, self._ids([f" {x}" for x in rest]), strict=True))

    def shrink(self, above: int = _LASTING_PIECES) -> None:
        """Of each table with more than ``above`` pieces, keep the first ones only: frequent pieces are met early."""
        for name in ("_known", "_words", "_marks"):
            kept = getattr(self, name)
            if len(kept) > above:
                setattr(self, name, dict(islice(kept.items(), _LASTING_PIECES)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text; special strings inside a text are read as the tokenizer reads them."""
        cut: list[list[str]] = []
        for text in texts:
            if self._special.search(text):
                cut.append([text])
            else:
                cut.append(_CUT.split(text) if _RUN.search(text) else text.split(" "))
        self.shrink(_CACHED_PIECES)
        heads = self._ids([x[0] for x in cut])
        pieces = set().union(*(x[1:] for x in cut))
        self._learn(pieces.difference(self._known))
        known = self._known.__getitem__
        out = [head + b"".join(map(known, x[1:])) for head, x in zip(heads, cut, strict=True)]
        for long in [x for x in pieces if len(x) > _CACHED_CHARS]:
            self._known.pop(long)
            self._words.pop(long, None)
        return out


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept for all tasks of a Python worker."""
    return Encoder(path)


def by_bytes(texts: Iterable[str | None], limit: int = _BATCH_CHARS) -> Iterator[list[str]]:
    """Texts in batches of about ``limit`` characters each; null counts as empty."""
    batch, size = [], 0
    for text in texts:
        batch.append(text or "")
        size += len(batch[-1])
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def share_tokenizer(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to every executor; returns the name for ``shared_encoder``."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def shared_encoder(name: str) -> Encoder:
    """In a task: the encoder of a file that ``share_tokenizer`` has sent."""
    return encoder(SparkFiles.get(name))
