"""Vectorised hashing of words and word shingles, straight from Arrow text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE, _STEP = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_BLOCK = 1 << 18

#: Bytes of words that only white space ends.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of digits, letters and everything beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(1, 257, dtype=_U)
_LOWER[0x41:0x5B] += 32

_powers = np.ones(1, _U)
_inverse = np.ones(1, _U)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _grow(n: int) -> None:
    global _powers, _inverse
    if len(_powers) < n:
        size = max(n, _BLOCK + 1)
        for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, _U)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=_U)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (null: empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, and each text's first index in them.

    A word is a longest run of ``word_bytes`` within one text.
    """
    hashes, _, _, at = word_places(texts, word_bytes)
    return hashes, at


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Where a character of a script written without spaces begins: Chinese, Japanese, Thai, Lao, Burmese or Khmer."""
    after = np.append(data[1:], 0)
    return (((data >= 0xE3) & (data <= 0xE9)) | ((data == 0xE0) & (after >= 0xB8) & (after <= 0xBB))
            | ((data == 0xE1) & (((after >= 0x80) & (after <= 0x82)) | (after == 0x9E) | (after == 0x9F))))


def word_places(texts: pa.Array, word_bytes: np.ndarray = SPACED,
                split: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_hashes``, with the first and the last byte of each word in ``text_buffer`` in between.

    With ``split``, each character of a script written without spaces begins a word.
    """
    data, offsets = text_buffer(texts)
    found, starts_at, ends_at = [np.zeros(0, _U)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    lo = 0
    while lo < len(data):
        hi, inside = lo, np.zeros(0, bool)
        while True:  # end the block at a gap, so that no word is cut
            hi = min(len(data), hi + _BLOCK)
            inside = word_bytes[data[lo:hi]]
            if hi == len(data):
                break
            gaps = np.flatnonzero(~inside[-_BLOCK:])
            if len(gaps):
                hi -= min(len(inside), _BLOCK) - int(gaps[-1]) - 1
                inside = inside[: hi - lo]
                break
        edges = offsets[np.searchsorted(offsets, lo, "right") : np.searchsorted(offsets, hi, "left")] - lo
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edges] = inside[edges]
        if split and data[lo:hi].max() >= 0xE0:
            begins |= inside & _unspaced(data[lo:hi])
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | begins[1:]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends)
        _grow(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, _U)
        np.cumsum(_LOWER[data[lo:hi]] * _powers[: hi - lo], out=sums[1:])
        found.append(mix((sums[last + 1] - sums[first]) * _inverse[first]))
        starts_at.append(first + lo)
        ends_at.append(last + lo)
        lo = hi
    starts = np.concatenate(starts_at)
    return np.concatenate(found), starts, np.concatenate(ends_at), np.searchsorted(starts, offsets)


def run_hashes(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of ``values[first[i]:last[i]]``, in order, for each i."""
    _grow(len(values) + 1)
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * _powers[: len(values)], out=sums[1:])
    return mix((sums[last] - sums[first]) * _inverse[first] + (last - first).astype(_U))


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hash of every run of ``size`` words of one text; a shorter text is one run; no words, none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, _U)
    for j in range(size):
        total = total * _U(_STEP) + words[j : len(words) - size + 1 + j]
    return mix(total + _U(size))


def distinct_shingles(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles."""
    words, at = word_hashes(texts)
    for a, b in zip(at[:-1], at[1:], strict=True):
        yield np.unique(shingle_hashes(words[a:b], size))


class Bitmap:
    """A set of 64-bit hashes as a fixed number of bits; it may hold more, never less."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.mask = _U(64 * len(words) - 1)

    def __contains__(self, value: int) -> bool:
        return bool(self.holds(np.array([value], _U))[0])

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes & self.mask
        return (self.words[bit >> _U(6)] >> (bit & _U(63))) & _U(1) != 0
