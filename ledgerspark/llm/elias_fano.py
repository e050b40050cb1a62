"""Elias-Fano encoding of a non-decreasing sequence, searchable without decoding.

The low bits of each value are stored verbatim. The high bits identify a bucket, and a bit vector
stores the bucket sizes in unary: a 0 starts each bucket, followed by a 1 for each value in it.
This takes about ``2 + log2(max_value / count)`` bits per value.
"""

import numpy as np

from ledgerspark.llm.arrays import sliding_uint64_view, lengths_to_offsets

_HEADER_BYTES = 24
# The low bits must fit in a single 64-bit load at any bit offset within a byte.
_MAX_LOW_BITS = 56
# Lookup table of the set-bit positions for each byte value, in ascending order.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SET_BITS = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").ravel()


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty array of non-negative integers sorted in ascending order."""
    count, max_value = len(values), int(values[-1])
    width = min(max((max_value // count).bit_length() - 1, 0), _MAX_LOW_BITS)
    # A trailing empty bucket acts as a sentinel for all larger search targets.
    num_buckets = (max_value >> width) + 2
    upper = np.zeros(-(-(count + num_buckets + 1) // 64) * 64, bool)
    upper[(values >> width) + np.arange(1, count + 1)] = True
    value_bytes = values.astype("<i8").view(np.uint8).reshape(count, 8)
    lower = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
    header = np.array([width, num_buckets, len(upper) // 8], "<i8")
    packed = [np.packbits(bits, bitorder="little") for bits in (upper, lower)]
    return b"".join([header, *packed, bytes(8)])


class EliasFano:
    """A view over an Elias-Fano encoded buffer that supports vectorised lookups."""

    def __init__(self, encoded: np.ndarray):
        self._width, self._buckets, upper_bytes = (
            encoded[:_HEADER_BYTES].view("<i8").tolist()
        )
        self._upper = encoded[_HEADER_BYTES:][:upper_bytes].view("<u8")
        self._lower = sliding_uint64_view(encoded[_HEADER_BYTES + upper_bytes :])
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._upper))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at the given positions."""
        buckets = self._select(positions, bit=1) - positions - 1
        return buckets << self._width | self._low_bits(positions)

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first value >= each target, and a mask of exact matches."""
        buckets = np.minimum(targets >> self._width, self._buckets - 1)
        target_low_bits = targets & (1 << self._width) - 1
        positions = self._select(buckets, bit=0) - buckets
        bucket_ends = self._select(buckets + 1, bit=0) - buckets - 1
        active = np.flatnonzero(positions < bucket_ends)
        low = positions.take(active)
        high = bucket_ends.take(active)
        while len(active):
            middle = (low + high) >> 1
            is_below = self._low_bits(middle) < target_low_bits.take(active)
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
            positions[active] = low
            remaining = np.flatnonzero(low < high)
            active = active.take(remaining)
            low = low.take(remaining)
            high = high.take(remaining)
        return positions, (positions < bucket_ends) & (
            self._low_bits(positions) == target_low_bits
        )

    def _low_bits(self, positions: np.ndarray) -> np.ndarray:
        offsets = positions * self._width
        return (
            self._lower[offsets >> 3].view(np.int64) >> (offsets & 7)
            & (1 << self._width) - 1
        )

    def _select(self, ranks: np.ndarray, bit: int) -> np.ndarray:
        """Return the bit vector position of the ``rank + 1``-th occurrence of ``bit``."""
        prefix_counts = self._ones_before if bit else self._zeros_before
        word_index = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = self._upper.take(word_index) if bit else ~self._upper.take(word_index)
        ranks = (ranks - prefix_counts.take(word_index)).astype(np.uint8)
        bit_offsets = np.zeros_like(ranks)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(words.astype(half_dtype))
            in_upper_half = (ranks >= lower_popcount).view(np.uint8)
            shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
            words = (words >> shift).astype(half_dtype)
            ranks -= lower_popcount * in_upper_half
            bit_offsets += shift
        return (
            64 * word_index
            + bit_offsets
            + _SET_BITS.take(words.astype(np.intp) * 8 + ranks)
        )
