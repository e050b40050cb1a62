"""Similarity digests built from a text's statistically improbable features.

Based on Roussev, "Data Fingerprinting with Similarity Digests" (2010). Each byte window is ranked
by the rarity of its entropy in the corpus. The locally rarest windows are selected as features and
inserted into a sequence of small Bloom filters, so texts with shared passages have overlapping bits.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from ledgerspark.llm.arrays import (
    as_binary,
    get_bytes_and_offsets,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
)
from ledgerspark.llm.tasks import blocks, map_text_batches, sanitise_text
from ledgerspark.sources.shipping import ship_package

WINDOW_BYTES = 32
# A feature must be the rarest window in at least this many runs of WINDOW_BYTES windows.
MIN_POPULARITY_SCORE = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 128
# Windows are binned by entropy, from class 0 (all bytes distinct) to the last (all bytes equal).
ENTROPY_CLASSES = 1024

_BITS_PER_FEATURE = 5
# Windows under one bit per byte, such as separator lines and padding, are rare but uninformative.
_FIRST_LOW_ENTROPY_CLASS = round(ENTROPY_CLASSES * (1 - 1 / np.log2(WINDOW_BYTES)))
# Set to over four times the chance correlation of unrelated filters, about 1 / sqrt(FILTER_BITS).
_SIMILARITY_NOISE_FLOOR = 0.1
_FILTER_PAIR_BATCH_SIZE = 1 << 14
_PADDING = 0xFF

# Entropy decreases as the sum of c log c over a window's byte counts increases. Fixed-point
# arithmetic keeps the rolling sum from drifting. The deltas give the change from c to c + 1.
_FRACTION_BITS = 8
_ENTROPY_TERMS = np.arange(WINDOW_BYTES + 1) * np.log2(
    np.arange(WINDOW_BYTES + 1).clip(1)
)
_MAX_ENTROPY_SUM = (ENTROPY_CLASSES - 1) << _FRACTION_BITS
_ENTROPY_DELTAS = np.diff(
    np.rint(_ENTROPY_TERMS / _ENTROPY_TERMS[-1] * _MAX_ENTROPY_SUM)
).astype(np.int32)


def fit_entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy classes by window frequency across the corpus, with 0 for the rarest.

    Digests are only comparable if built with the same ranks, so store the ranks alongside them.
    """
    ship_package(docs.sparkSession)

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                classes = _entropy_classes(*_pad_texts(batch["text"][block]))
                histogram += np.bincount(classes, minlength=len(histogram))
        observed = np.flatnonzero(histogram[:ENTROPY_CLASSES])
        yield pa.record_batch({"entropy": observed, "windows": histogram[observed]})

    texts = docs.select(sanitise_text("text").alias("text"))
    counts = texts.mapInArrow(count_classes, "entropy bigint, windows bigint")
    totals = dict(counts.groupBy("entropy").sum("windows").collect())
    classes = np.arange(ENTROPY_CLASSES)
    frequencies = [totals.get(entropy, 0) for entropy in classes]
    return np.argsort(np.lexsort((frequencies, classes >= _FIRST_LOW_ENTROPY_CLASS)))


def digest(text: Column | str, entropy_ranks: np.ndarray) -> Column:
    """Compute a binary digest of concatenated Bloom filters, about 256 bytes per 4 kB of text.

    Identical texts have identical digests. A text shorter than one window yields a single feature,
    and null is treated as an empty string.
    """
    ranks = np.append(entropy_ranks, ENTROPY_CLASSES).astype(np.int64)
    return map_text_batches(
        lambda texts: _compute_digests(texts, ranks), "binary", text
    )


def fingerprint_documents(docs: DataFrame, entropy_ranks: np.ndarray) -> DataFrame:
    """Return ``doc_id`` and ``digest`` for each input row. Other columns are ignored."""
    return docs.select("doc_id", digest("text", entropy_ranks).alias("digest"))


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Score two digests from 0 (unrelated texts) to 1 (identical), or null if either is null.

    Each filter in either digest is matched to the most similar filter in the other. Filter
    similarity is the bit overlap in excess of chance, normalised by its upper bound.
    """
    ship_package(SparkSession.active())

    def score_batch(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist(), strict=True)
        return pa.array(
            [_compute_similarity(*pair) if all(pair) else None for pair in pairs],
            pa.float64(),
        )

    return arrow_udf(score_batch, "double")(left, right)


def _pad_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text to at least one window and return the byte buffer and text offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    pad_lengths = np.maximum(WINDOW_BYTES - np.diff(offsets), 0)
    return np.insert(
        data, np.repeat(offsets[1:], pad_lengths), _PADDING
    ), offsets + lengths_to_offsets(pad_lengths)


def _entropy_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy class of the window ending at each byte.

    Windows that cross a text boundary get the sentinel value ``ENTROPY_CLASSES``.
    """
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        equal = (data[lag:] == data[:-lag]).view(np.uint8)
        equal_before[lag:] += equal
        equal_after[:-lag] += equal
    deltas = _ENTROPY_DELTAS.take(equal_before)
    deltas[WINDOW_BYTES:] -= _ENTROPY_DELTAS.take(equal_after[:-WINDOW_BYTES])
    classes = np.cumsum(deltas, dtype=np.int32) >> _FRACTION_BITS
    classes[offsets[:-1, None] + np.arange(WINDOW_BYTES - 1)] = ENTROPY_CLASSES
    return classes


def _select_feature_ends(ranks: np.ndarray) -> np.ndarray:
    """Return the end positions of the windows that reach ``MIN_POPULARITY_SCORE``.

    Rank ties go to the earliest window. No run contains windows from two different texts.
    """
    minima = np.pad(ranks << 32 | np.arange(len(ranks)), (0, WINDOW_BYTES - 1), "edge")
    for level in range(WINDOW_BYTES.bit_length() - 1):
        minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
    starts = np.flatnonzero(is_run_start(minima))
    return (
        minima[starts[np.diff(starts, append=len(minima)) >= MIN_POPULARITY_SCORE]]
        & 0xFFFFFFFF
    )


def _compute_digests(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    data, offsets = _pad_texts(texts)
    starts = _select_feature_ends(ranks.take(_entropy_classes(data, offsets))) - (
        WINDOW_BYTES - 1
    )
    hashes = np.zeros(len(starts), np.uint64)
    for byte_offset in range(0, WINDOW_BYTES, 8):
        hashes = mix64(hashes + sliding_uint64_view(data)[starts + byte_offset] + 1)
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_first = ~pd.Index(hashes + mix64(rows)).duplicated()
    hashes, rows = hashes[is_first], rows[is_first]

    feature_counts = np.bincount(rows, minlength=len(texts))
    filter_offsets = lengths_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    filter_ids = (
        concat_ranges(filter_offsets[:-1] * FEATURES_PER_FILTER, feature_counts)
        // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(_BITS_PER_FEATURE):
        hashes, position = np.divmod(hashes, FILTER_BITS)
        bits[filter_ids, position] = True
    return as_binary(np.packbits(bits), filter_offsets * (FILTER_BITS // 8))


def _compute_similarity(left_digest: bytes, right_digest: bytes) -> float:
    left = _unpack_filters(left_digest)
    right = _unpack_filters(right_digest)
    left_counts = _count_set_bits(left)
    right_counts = _count_set_bits(right)
    left_best = np.zeros(len(left))
    right_best = np.zeros(len(right))
    batch_size = max(1, _FILTER_PAIR_BATCH_SIZE // len(right))
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        expected = np.outer(left_counts[batch], right_counts)
        unset = np.outer(FILTER_BITS - left_counts[batch], FILTER_BITS - right_counts)
        norm = np.sqrt(expected * unset)
        correlation = (
            FILTER_BITS * _count_set_bits(left[batch, None] & right) - expected
        ) / norm
        left_best[batch] = correlation.max(axis=1)
        right_best = np.maximum(right_best, correlation.max(axis=0))
    scores = np.append(left_best, right_best)
    weights = np.append(left_counts, right_counts)
    return float(
        np.where(scores > _SIMILARITY_NOISE_FLOOR, scores, 0) @ weights / weights.sum()
    )


def _unpack_filters(digest_bytes: bytes) -> np.ndarray:
    return np.frombuffer(digest_bytes, np.uint64).reshape(-1, FILTER_BITS // 64)


def _count_set_bits(filters: np.ndarray) -> np.ndarray:
    return np.bitwise_count(filters).sum(axis=-1, dtype=np.int64)
