"""Elias-Fano encoding: stores n sorted integers below u in about 2 + log2(u / n) bits each, with random access."""

import struct
from dataclasses import dataclass

import numpy as np

_HEADER = struct.Struct("<QQB")
_SAMPLE_TYPE = np.dtype("<u4")
_SAMPLE_INTERVAL = 64

# Lookup table by byte value: the positions of its set bits in ascending order, followed by its unset bits.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
)


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of integers, each split into low and high bits.

    low: the ``low_bits`` least significant bits of every value, bit-packed.
    high: a bit vector in which value i sets the bit at ``i + (value >> low_bits)``.
    samples: the position of every 64th set bit of ``high``, used as starting points by ``select``.
    """

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode up to 2**30 unsigned integers in non-decreasing order. Duplicates are allowed."""
        values = np.asarray(values, np.uint64)
        if len(values) > 2**30 or np.any(values[1:] < values[:-1]):
            raise ValueError("expected at most 2**30 numbers in ascending order")
        low_bits = (
            max(0, (int(values[-1]) // len(values)).bit_length() - 1)
            if len(values)
            else 0
        )
        low = np.empty((len(values), low_bits), np.uint8)
        for bit in range(low_bits):
            low[:, bit] = values >> bit & 1
        positions = (values >> low_bits).astype(np.int64) + np.arange(len(values))
        high = np.zeros(positions.max(initial=-1) + 1, np.uint8)
        high[positions] = 1
        packed = (np.packbits(bits, bitorder="little") for bits in (low, high))
        return cls(
            len(values),
            low_bits,
            *packed,
            positions[::_SAMPLE_INTERVAL].astype(_SAMPLE_TYPE),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "EliasFano":
        count, high_bytes, low_bits = _HEADER.unpack_from(data)
        low_bytes = (count * low_bits + 7) // 8
        body = np.frombuffer(data, np.uint8)[_HEADER.size :]
        low, high, samples = np.split(body, [low_bytes, low_bytes + high_bytes])
        return cls(count, low_bits, low, high, samples.view(_SAMPLE_TYPE))

    def to_bytes(self) -> bytes:
        return b"".join(
            [
                _HEADER.pack(self.count, len(self.high), self.low_bits),
                self.low,
                self.high,
                self.samples,
            ]
        )

    def at(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at ``indexes`` without decoding the whole sequence."""
        indexes = np.asarray(indexes, np.int64)
        if np.any((indexes < 0) | (indexes >= self.count)):
            raise IndexError(f"there are {self.count} numbers")
        values = (self.select(indexes) - indexes).astype(np.uint64) << self.low_bits
        for bit in range(self.low_bits):
            bit_offsets = indexes * self.low_bits + bit
            values |= (self.low[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(
                np.uint64
            ) << bit
        return values

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions in ``high`` of the set bits with the given zero-based ranks."""
        sample_positions = self.samples[ranks // _SAMPLE_INTERVAL].astype(np.int64)
        byte_offsets = sample_positions >> 3
        to_skip = ranks % _SAMPLE_INTERVAL
        current_bytes = (
            self.high[byte_offsets] >> (sample_positions & 7) << (sample_positions & 7)
        )
        pending = np.flatnonzero(np.bitwise_count(current_bytes) <= to_skip)
        while pending.size:
            to_skip[pending] -= np.bitwise_count(current_bytes[pending])
            byte_offsets[pending] += 1
            current_bytes[pending] = self.high[byte_offsets[pending]]
            pending = pending[
                np.bitwise_count(current_bytes[pending]) <= to_skip[pending]
            ]
        return byte_offsets * 8 + _SET_BIT_POSITIONS[current_bytes, to_skip]
