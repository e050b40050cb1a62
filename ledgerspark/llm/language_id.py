"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context where it was
observed, after escaping from each longer one. The language with the shortest code length is chosen.
Escapes follow method C with full exclusion (Moffat, "Implementing the PPM Data Compression
Scheme", 1990). The models are static: scoring a text never updates the counts.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnotnull, struct

from ledgerspark.llm.arrays import (
    get_bytes_and_offsets,
    sliding_uint64_view,
    run_sums,
    to_struct_array,
)
from ledgerspark.llm.corpus import sample_texts
from ledgerspark.llm.tasks import map_text_batches

UNDETERMINED = "und"

# An n-gram packs a context and the next byte into one integer, earliest byte in the lowest bits.
_MAX_ORDER = 6
# Texts are left-padded with newlines to provide the initial context.
_LEAD_BYTE = ord("\n")
# Each distinct n-gram is scored once per block, so larger blocks reduce repeated work.
_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class _Level:
    """Statistics for one context length. Arrays end in a sentinel 0 for misses (index -1)."""

    grams: pd.Index
    counts: np.ndarray
    contexts: pd.Index
    totals: np.ndarray
    kinds: np.ndarray
    # Total count in the parent of the bytes seen in each context, to be excluded on escape.
    counts_in_parent: np.ndarray


class ContextTree:
    """PPM statistics for one language, covering all contexts of up to ``order`` bytes."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_Level] = []
        for length in range(order + 1):
            level_counts = (
                pd.Series(counts).groupby(ngrams >> 8 * (order - length)).sum()
            )
            level_ngrams = level_counts.index.to_numpy()
            stats = pd.DataFrame(
                {"total": level_counts.to_numpy(), "kinds": 1, "in_parent": 0}
            )
            if self._levels:
                parent = self._levels[-1]
                stats["in_parent"] = parent.counts[
                    parent.grams.get_indexer(level_ngrams >> 8)
                ]
            nodes = stats.groupby(_context(level_ngrams, length)).sum()
            sums = [np.append(nodes[name], 0) for name in stats]
            self._levels.append(
                _Level(
                    level_counts.index, np.append(level_counts, 0), nodes.index, *sums
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, including escapes."""
        probs = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_symbols = excluded_count = np.zeros(len(ngrams), np.int64)
        for length, level in reversed(list(enumerate(self._levels))):
            node = level.contexts.get_indexer(_context(ngrams, length))
            count = level.counts[level.grams.get_indexer(ngrams)]
            num_symbols = level.kinds[node] - excluded_symbols
            total = level.totals[node] - excluded_count + num_symbols
            escapes = count == 0
            # Escaping costs zero bits if the context is unseen or all its symbols are excluded.
            probs[pending] *= np.where(
                escapes, np.maximum(num_symbols, 1), count
            ) / np.maximum(total, 1)
            pending = pending[escapes]
            ngrams = ngrams[escapes] >> 8
            node = node[escapes]
            excluded_symbols = level.kinds[node]
            excluded_count = level.counts_in_parent[node]
        probs[pending] /= 256 - excluded_symbols
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModels:
    """Trained PPM models, with one context tree per language."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the exact code length in bits of each text (rows) in each language (columns)."""
        ngrams, offsets = _extract_byte_ngrams(texts, self.order)
        codes, unique_ngrams = pd.factorize(ngrams)
        bits = np.empty((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            bits[:, column] = run_sums(
                tree.code_lengths(unique_ngrams).take(codes), offsets
            )
        return bits


def fit_languages(
    docs: DataFrame, order: int = 4, sample_bytes: int = 8 << 20
) -> LanguageModels:
    """Train a context tree for each ``lang``, ignoring rows with no language or no text.

    Args:
        order: Maximum context length, in bytes.
        sample_bytes: Size of the labelled training sample, split equally across languages. Also
            bounds the number of entries per level in the trees, which are broadcast.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must be from 0 to {_MAX_ORDER}")

    def extract_ngrams(texts: pa.Array) -> pa.Array:
        ngrams, offsets = _extract_byte_ngrams(texts, order)
        return pa.LargeListArray.from_arrays(offsets, ngrams)

    labelled = docs.select("doc_id", "text", "lang").where(isnotnull("lang"))
    counts = (
        sample_texts(labelled, sample_bytes, col("lang"))
        .select(
            "lang", map_text_batches(extract_ngrams, "array<bigint>").alias("grams")
        )
        .select("lang", explode("grams").alias("gram"))
        .groupBy("lang", "gram")
        .count()
        .toArrow()
        .to_pandas()
    )
    trees = {
        language: ContextTree(
            group["gram"].to_numpy(), group["count"].to_numpy(), order
        )
        for language, group in counts.groupby("lang")
    }
    return LanguageModels(trees, order)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``bits_per_byte`` for each input row.

    The score is the predicted language's posterior probability under a uniform prior, with ties
    broken alphabetically. Null texts and texts without letters get ``und``, score 0 and null bits,
    as do all texts if no languages were trained. Other columns are ignored. No shuffle is needed.
    """
    return docs.select("doc_id", _predict_language(docs, models).alias("found")).select(
        "doc_id", "found.*"
    )


def keep_languages(
    docs: DataFrame,
    models: LanguageModels,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows whose text is in ``languages`` (default: all trained languages), unchanged.

    Drops texts that are ``und``, score below ``min_score``, or exceed ``max_bits_per_byte`` even
    under the best model, such as noise or text in an unknown script.
    """
    language = col("found.lang_pred")
    is_accepted = (
        (language != UNDETERMINED)
        & language.isin(*(models.trees if languages is None else languages))
        & (col("found.score") >= min_score)
        & (col("found.bits_per_byte") <= max_bits_per_byte)
    )
    scored = docs.select(
        struct("*").alias("document"), _predict_language(docs, models).alias("found")
    )
    return scored.where(is_accepted).select("document.*")


def _predict_language(docs: DataFrame, models: LanguageModels) -> Column:
    models_bc = docs.sparkSession.sparkContext.broadcast(models)
    labels = [*models.trees, UNDETERMINED]

    def predict_batch(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        scorable = has_letter & (len(labels) > 1)
        bits = (
            models_bc.value.code_lengths(texts)
            if scorable.any()
            else np.zeros((len(texts), 1))
        )
        min_bits = bits.min(axis=1)
        byte_lengths = np.maximum(pc.binary_length(texts).to_numpy(), 1)
        return to_struct_array(
            lang_pred=pa.array(labels).take(
                np.where(scorable, bits.argmin(axis=1), len(labels) - 1)
            ),
            score=scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            bits_per_byte=pa.array(min_bits / byte_lengths, mask=~scorable),
        )

    schema = "lang_pred string, score double, bits_per_byte double"
    return map_text_batches(predict_batch, schema, block_bytes=_BLOCK_BYTES)


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each byte, along with the text offsets."""
    data, offsets = get_bytes_and_offsets(texts)
    padded = np.insert(data, np.repeat(offsets[:-1], order), _LEAD_BYTE)
    is_start = np.ones(len(padded), bool)
    padded_ends = offsets[1:] + order * np.arange(1, len(texts) + 1)
    is_start[padded_ends[:, None] - np.arange(1, order + 1)] = False
    windows = sliding_uint64_view(np.pad(padded, (0, 7)))[is_start].view(np.int64)
    return _context(windows, order + 1), offsets


def _context(ngrams: np.ndarray, length: int) -> np.ndarray:
    return ngrams & ((1 << 8 * length) - 1)
