"""Near-duplicate detection with SimHash (Charikar, 2002).

Documents whose fingerprints are within a small Hamming distance are linked into connected
components. Exact duplicates share a fingerprint, so they enter the similarity join only once.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, struct
from xxhash import xxh64_intdigest

from ledgerspark.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from ledgerspark.llm.corpus import text_key
from ledgerspark.llm.tasks import map_text_batches
from ledgerspark.llm.trie_join import find_spanning_edges
from ledgerspark.llm.words import split_at_spaces
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.skew import join_lookup
from ledgerspark.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of ``text``: the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle is
    treated as a single shingle. Tied bits are 0, and a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return map_text_batches(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the minimum ``doc_id`` in the component, or null if all its ids are null.
    Blank texts are linked like any other. Other columns are ignored, and no text is shuffled.
    """
    members = _with_components(docs, [], shingle_words, max_distance)
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_lookup(members, component_ids, ["component"]).drop("component")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per component: the one with the lowest ``doc_id``, nulls last.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    members = _with_components(
        docs, [text_key().alias("text_key")], shingle_words, max_distance
    )
    min_key = F.min(struct(isnull("doc_id"), "doc_id", "text_key")).alias("first")
    canonical = (
        members.groupBy("component")
        .agg(min_key)
        .select("first.doc_id", "first.text_key")
    )
    key_cols = canonical.columns
    rows = docs.select(
        "doc_id", text_key().alias("text_key"), struct("*").alias("document")
    )
    # Map-side deduplication prevents hot keys in the shuffle, and the join reuses that shuffle.
    deduplicated = rows.withColumn("identity", struct(*key_cols)).dropDuplicates(
        ["identity"]
    )
    canonical_keys = canonical.select(struct(*key_cols).alias("identity"))
    return deduplicated.join(canonical_keys, "identity", "left_semi").select(
        "document.*"
    )


def _with_components(
    docs: DataFrame, extra_cols: list[Column], shingle_words: int, max_distance: int
) -> DataFrame:
    """Compute each row's ``fingerprint`` and ``component``, the minimum connected fingerprint."""
    fingerprints = docs.select(
        "doc_id", fingerprint(shingle_words).alias("fingerprint"), *extra_cols
    )
    fingerprints = materialize(fingerprints)
    edges = find_spanning_edges(
        fingerprints.select("fingerprint").distinct(), max_distance
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    with_roots = join_lookup(fingerprints, roots, ["fingerprint"], "left")
    return with_roots.withColumn("component", coalesce("root", "fingerprint")).drop(
        "root"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = split_at_spaces(texts)
    joined, starts = get_bytes_and_offsets(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    start_idx = concat_ranges(offsets[:-1], shingle_counts)
    end_idx = start_idx + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    buffer = joined.tobytes()
    spans = zip(starts[start_idx].data, (starts[end_idx] - 1).data, strict=True)
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[a:b], HASH_SEED) for a, b in spans), np.uint64
    )

    hashes_by_doc = np.split(
        hashes.view(np.uint8).reshape(-1, 8), lengths_to_offsets(shingle_counts)[1:-1]
    )
    bit_counts = np.array(
        [np.unpackbits(h, axis=1).sum(0, np.int32) for h in hashes_by_doc]
    )
    return pa.array(
        np.packbits(bit_counts > shingle_counts[:, None] // 2).view(np.int64)
    )
