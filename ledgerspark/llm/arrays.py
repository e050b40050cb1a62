"""NumPy and Arrow helpers for ragged arrays: many short runs of values stored contiguously."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Small enough for intermediate arrays to fit in the CPU cache.
_VARINT_BATCH_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so that any subset of the output bits can be used as a hash."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of all runs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of every sliding 8-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of an Arrow string or binary array's bytes, and its value offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap the runs of a contiguous array as Arrow binary values without copying."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concat_binary_runs(parts: pa.Array, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Concatenate each run of binary values into a single value."""
    data, byte_offsets = get_bytes_and_offsets(parts)
    return as_binary(data, byte_offsets[offsets])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct rows of non-negative columns and the inverse indices."""
    first_indices, ranks = rank_rows(columns)
    return [column[first_indices] for column in columns], ranks


def rank_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`distinct_rows`, but return first-occurrence indices instead of row values.

    Uses a radix sort. Sorting a digit and row index packed into one integer is several times faster
    than an argsort, and the lower digits are recovered by tracing the indices back through passes.
    """
    row_ids = np.arange(len(columns[0]))
    row_bits = len(row_ids).bit_length()
    row_mask, digits, passes = (
        (1 << row_bits) - 1,
        list(_iter_radix_digits(columns, 63 - row_bits)),
        [],
    )
    while digits:
        keys = digits.pop(0)
        keys <<= row_bits
        keys |= row_ids
        keys.sort()
        passes.append(keys)
        digits = [digit.take(keys & row_mask) for digit in digits]
    keys = passes.pop()
    is_first = is_run_start(keys >> row_bits)
    while passes:
        keys = passes.pop().take(keys & row_mask)
        is_first |= is_run_start(keys >> row_bits)
    order = keys & row_mask
    ranks = np.empty_like(row_ids)
    ranks[order] = np.cumsum(is_first) - 1
    return order.compress(is_first), ranks


def to_varints(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Encode each run of non-negative integers as LEB128. Values below 128 take one byte."""
    lengths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= 1 << shift
    splits = range(_VARINT_BATCH_SIZE, len(values), _VARINT_BATCH_SIZE)
    batches = map(
        _encode_varint_bytes, np.split(values, splits), np.split(lengths, splits)
    )
    return as_binary(
        np.concatenate(list(batches)), lengths_to_offsets(run_sums(lengths, offsets))
    )


def from_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`to_varints` into a flat integer array and run offsets."""
    data, offsets = get_bytes_and_offsets(encoded)
    values = np.flatnonzero(data < 0x80)
    offsets = np.searchsorted(values, offsets)
    for ends in np.split(
        values, range(_VARINT_BATCH_SIZE, len(values), _VARINT_BATCH_SIZE)
    ):
        ends[:] = _decode_varint_bytes(data, ends)
    return values, offsets


def _iter_radix_digits(
    columns: Sequence[np.ndarray], digit_bits: int
) -> Iterator[np.ndarray]:
    """Yield radix digits of each row's bit-packed values, least significant first."""
    digit = np.zeros(len(columns[0]), np.int64)
    shift = 0
    for column in reversed(columns):
        width = int(column.max(initial=0)).bit_length()
        while width > (free_bits := digit_bits - shift):
            yield digit | (column & (1 << free_bits) - 1) << shift
            digit = np.zeros_like(digit)
            shift = 0
            column = column >> free_bits
            width = width - free_bits
        digit |= column << shift
        shift += width
    yield digit


def _encode_varint_bytes(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= 0x80
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        pending = np.flatnonzero(has_more)
        values = values.take(pending) >> 7
        positions = positions.take(pending) + 1
    return data


def _decode_varint_bytes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    values = data.take(ends).astype(np.int64)
    pending = np.flatnonzero(data.take(ends - 1) >= 0x80)
    lookback = 1
    while len(pending):
        positions = ends.take(pending) - lookback
        values[pending] = values.take(pending) << 7 | data.take(positions) & 0x7F
        pending = pending.compress(data.take(positions - 1) >= 0x80)
        lookback = lookback + 1
    return values
