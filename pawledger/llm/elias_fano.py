"""Elias-Fano encoding of a non-decreasing sequence, with support for select queries.

Based on Vigna, "Quasi-succinct indices" (WSDM 2013). For n values up to u, the low log2(u / n) bits are
bit-packed verbatim. The high bits are stored in a bit vector in which value i sets bit `(value >> low_bits) + i`.
This uses at most 3 + log2(u / n) bits per value. The position of every 256th set bit is sampled, so
a lookup scans only the few bytes between two samples.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER_FORMAT = "<IB"
_SAMPLE_INTERVAL = 256


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing integers below 2**64. Layout: count, low-bit width, samples, low bits, high bits."""
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("the values must not decrease")
    count = len(values)
    width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
    low = (values[:, None] >> np.arange(width, dtype=np.uint64)).astype(np.uint8) & 1
    positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
    high = np.bincount(positions).astype(np.uint8)
    samples = positions[::_SAMPLE_INTERVAL].astype("<u4")
    parts = [
        samples,
        np.packbits(low, bitorder="little"),
        np.packbits(high, bitorder="little"),
    ]
    return struct.pack(_HEADER_FORMAT, count, width) + b"".join(
        part.tobytes() for part in parts
    )


class EliasFano:
    """A zero-copy reader for an Elias-Fano encoded sequence."""

    def __init__(self, encoded: bytes | memoryview):
        self._count, self._width = struct.unpack_from(_HEADER_FORMAT, encoded)
        body = np.frombuffer(encoded, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
        sample_bytes = 4 * -(-self._count // _SAMPLE_INTERVAL)
        low_bytes = -(-self._count * self._width // 8)
        samples, self._low, self._high = np.split(
            body, [sample_bytes, sample_bytes + low_bytes]
        )
        self._samples = samples.view("<u4")

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode the values at indexes `[start, stop)`, reading only the bits between the enclosing samples."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"no values {start} to {stop} among {self._count}")
        if start == stop:
            return np.zeros(0, np.uint64)
        sample = start // _SAMPLE_INTERVAL
        next_sample = (stop - 1) // _SAMPLE_INTERVAL + 1
        first_bit = int(self._samples[sample])
        last_bit = (
            int(self._samples[next_sample])
            if next_sample < len(self._samples)
            else 8 * len(self._high)
        )
        set_bits = first_bit + np.flatnonzero(
            _unpack_bits(self._high, first_bit, last_bit)
        )
        high = set_bits[start - sample * _SAMPLE_INTERVAL :][
            : stop - start
        ] - np.arange(start, stop)
        low = _unpack_bits(self._low, start * self._width, stop * self._width).reshape(
            stop - start, self._width
        )
        bit_weights = np.uint64(1) << np.arange(self._width, dtype=np.uint64)
        return (high.astype(np.uint64) << np.uint64(self._width)) | (low @ bit_weights)


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")[
        start % 8 :
    ][: stop - start]
