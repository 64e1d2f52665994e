"""Elias-Fano coding of ascending numbers, with direct access to each of them."""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<IBI")
_EVERY = 64  # the position of every 64th set bit is kept, so that a lookup reads few bytes


def encode(values: np.ndarray) -> bytes:
    """Ascending non-negative numbers in about 2 + log2(largest / count) bits each."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    span = int(values[-1]) if n else 0
    low_bits = max(0, (span // max(n, 1)).bit_length() - 1)
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
    high[ones] = 1
    samples = ones[::_EVERY].astype("<u4").tobytes()
    low_bytes = np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes()
    return _HEAD.pack(n, low_bits, len(samples)) + samples + low_bytes + np.packbits(high, bitorder="little").tobytes()


class EliasFano:
    """Reads what ``encode`` wrote: ``len``, single values by index, or all of them."""

    def __init__(self, data: bytes) -> None:
        self._n, self._low_bits, size = _HEAD.unpack_from(data)
        at = _HEAD.size
        self._samples = np.frombuffer(data, "<u4", size // 4, at)
        at += size
        size = (self._n * self._low_bits + 7) // 8
        self._low = np.frombuffer(data, np.uint8, size, at)
        self._high = np.frombuffer(data, np.uint8, offset=at + size)

    def __len__(self) -> int:
        return self._n

    def _select(self, i: int) -> int:
        """The position of the i-th set bit of the upper part."""
        bit, skip = int(self._samples[i // _EVERY]), i % _EVERY
        byte, skip = bit // 8, skip + int(self._high[bit // 8] & ((1 << bit % 8) - 1)).bit_count()
        while (ones := int(self._high[byte]).bit_count()) <= skip:
            byte, skip = byte + 1, skip - ones
        return byte * 8 + int(np.flatnonzero(np.unpackbits(self._high[byte : byte + 1], bitorder="little"))[skip])

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self._n:
            raise IndexError(i)
        first = i * self._low_bits
        window = int.from_bytes(self._low[first // 8 : (first + self._low_bits + 7) // 8].tobytes(), "little")
        low = window >> first % 8 & (1 << self._low_bits) - 1
        return (self._select(i) - i) << self._low_bits | low

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self._n].astype(np.uint64)
        high = ones - np.arange(self._n, dtype=np.uint64)
        bits = np.unpackbits(self._low, bitorder="little")[: self._n * self._low_bits].reshape(self._n, self._low_bits)
        low = (bits.astype(np.uint64) << np.arange(self._low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return high << np.uint64(self._low_bits) | low
