"""Detect benchmark items in documents, including variants with different numbers, names or units.

Documents and items are converted to templates, whose token windows are joined by hash. Aligned
windows are merged into passages. A passage matches if it is long enough and fills the item's slots
consistently: equal values in the item stay equal in the passage, and distinct names stay distinct.
Items with any span too dense in numbers and units for a template are also matched verbatim.

A size-bounded Bloom filter drops nearly all document windows before the shuffle. The join itself
is exact, so a benchmark that saturates the filter slows the job without changing the results.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    lag,
    lit,
    struct,
    transform,
    xxhash64,
)

from ledgerspark.llm import templates
from ledgerspark.llm.arrays import lengths_to_offsets, to_struct_array
from ledgerspark.llm.corpus import text_key
from ledgerspark.llm.tasks import map_text_batches
from ledgerspark.llm.words import Words
from ledgerspark.operators.skew import join_lookup
from ledgerspark.sources.scratch import materialize, materialize_and_measure

_WINDOW = "reading int, key bigint, position int, slots array<bigint>"
_KEY = ["reading", "key"]
_FORM = ["reading", "form"]
# Windows that occur more often than this across benchmark items are treated as skewed join keys.
_COMMON_WINDOW = 32
# The filter is capped at 32 MiB. A window's top hash bits pick four bits to set in one 64-bit word.
_MIN_FILTER_WORDS = 1 << 15
_MAX_FILTER_WORDS = 1 << 22
_BIT_CHOICES = (40, 46, 52, 58)


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching a passage to a benchmark item.

    Attributes:
        window: Number of consecutive tokens that must match. Shorter items must match in full.
        min_share, min_tokens: Minimum item coverage, as a fraction or token count. Either suffices.
        min_consistency: Minimum of one minus the fraction of conflicting slots. Number conflicts
            have half weight, since two numbers in an item are often equal by chance.
    """

    window: int = 8
    min_share: float = 0.5
    min_tokens: int = 13
    min_consistency: float = 0.85


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the best match for each input row.

    ``item_id`` is the item with the most ``matched_tokens``, with ties broken by lowest ID.
    Variants of the same item are deduplicated. ``changed_slots`` counts the numbers, names and
    units that were replaced. Clean rows, including those with null or empty text, get a null item
    and zero counts. Spans with fewer than four ordinary words per window must match verbatim, with
    each word counted as a token. Items of one to three words, including numbers, only match texts
    with no other words. Null or empty items never match.
    Other columns are ignored, and no text is shuffled.

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
    """
    doc_keys = materialize(docs.select("doc_id", text_key().alias("text_key")))
    matches = _find_contaminated_texts(docs, benchmark, rules)
    return join_lookup(doc_keys, matches, ["text_key"], "left").select(
        "doc_id",
        isnotnull("matched_tokens").alias("contaminated"),
        "item_id",
        *[
            coalesce(name, lit(0)).alias(name)
            for name in ("matched_tokens", "changed_slots")
        ],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    keyed_docs = docs.select(
        text_key().alias("text_key"), struct("*").alias("document")
    )
    contaminated_keys = _find_contaminated_texts(docs, benchmark, rules).select(
        "text_key"
    )
    return join_lookup(keyed_docs, contaminated_keys, ["text_key"], "left_anti").select(
        "document.*"
    )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    item_windows = materialize(_build_item_windows(benchmark, rules.window))
    matches = _join_windows(
        materialize(_find_candidate_windows(docs, item_windows)), item_windows
    )
    matched = col("matched_tokens")
    is_long = (matched >= rules.min_tokens) | (
        matched >= rules.min_share * col("item_tokens")
    )
    best_match = F.min(struct(-matched, "item_id", "changed_slots", matched)).alias(
        "best"
    )
    return (
        _passages(matches, rules.window)
        .filter(is_long & (col("consistency") >= rules.min_consistency))
        .groupBy("text_key")
        .agg(best_match)
        .select("text_key", "best.item_id", "best.matched_tokens", "best.changed_slots")
    )


def _build_item_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Build item windows, keeping the lowest ``item_id`` per ``form`` to avoid join fan-out."""

    def extract_windows(texts: pa.Array) -> pa.Array:
        chunks = []
        is_covered = np.zeros(len(texts), bool)
        for reading, template in enumerate(templates.extract_templates(Words(texts))):
            forms = np.array([template.form(row) for row in range(len(texts))])
            lengths = np.diff(template.offsets)
            effective_sizes = np.repeat(np.minimum(lengths, window_size), lengths)
            needs_windows = np.repeat(~is_covered, lengths)
            for size in {window_size, *effective_sizes.tolist()}:
                starts, hashes = template.windows(size)
                mask = (effective_sizes[starts] == size) & needs_windows[starts]
                rows, fields = _build_window_fields(
                    template, reading, size, starts[mask], hashes[mask]
                )
                chunks.append(
                    (
                        rows,
                        to_struct_array(
                            **fields, form=forms[rows], tokens=lengths[rows]
                        ),
                    )
                )
                if reading == templates.CASE_BLIND:
                    # Skip verbatim matching for items that retain every case-insensitive window.
                    is_covered[rows] = (
                        np.bincount(rows)[rows] == lengths[rows] - size + 1
                    )
        return _group_windows_by_text(chunks, len(texts))

    windows = map_text_batches(
        extract_windows, f"array<struct<{_WINDOW}, form bigint, tokens int>>"
    )
    return (
        benchmark.select("item_id", windows.alias("windows"))
        .select("item_id", inline("windows"))
        .groupBy("reading", "key", "form", "tokens", "position")
        .agg(F.min(struct("item_id", col("slots").alias("item_slots"))).alias("least"))
        .withColumnsRenamed({"tokens": "item_tokens", "position": "item_position"})
        .select("*", "least.*")
        .drop("least")
    )


def _find_candidate_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the windows of each distinct text that pass the Bloom filter."""
    counts = dict(
        item_windows.groupBy(struct("reading", F.size("item_slots"))).count().collect()
    )
    bloom_bc = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, sum(counts.values()))
    )

    def extract_windows(texts: pa.Array) -> pa.Array:
        chunks = []
        text_templates = templates.extract_templates(Words(texts))
        for reading, size in counts:
            template = text_templates[reading]
            starts, hashes = template.windows(size)
            hits = _probe_bloom_filter(bloom_bc.value, hashes)
            rows, fields = _build_window_fields(
                template, reading, size, starts[hits], hashes[hits]
            )
            chunks.append((rows, to_struct_array(**fields)))
        return _group_windows_by_text(chunks, len(texts))

    windows = map_text_batches(extract_windows, f"array<struct<{_WINDOW}>>")
    return (
        docs.select("text", windows.alias("windows"))
        .filter(F.size("windows") > 0)
        .select(text_key().alias("text_key"), "windows")
        .dropDuplicates(["text_key"])
        .select("text_key", inline("windows"))
    )


def _join_windows(candidates: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join candidate windows to item windows, avoiding fan-out on shared preambles.

    Items of equal length with the same common windows at the same positions are indistinguishable
    on those windows alone, so the lowest ``item_id`` represents the group. The remaining items are
    joined only to texts that contain one of their rare windows.
    """
    hot_keys = item_windows.groupBy(*_KEY).count().filter(col("count") > _COMMON_WINDOW)
    hot_keys, num_hot_keys = materialize_and_measure(hot_keys, count("*"))
    if not num_hot_keys:
        return join_lookup(candidates, item_windows, _KEY)
    common, rare = (
        join_lookup(item_windows, hot_keys, _KEY, how)
        for how in ("left_semi", "left_anti")
    )
    signature = bit_xor(xxhash64("key", "item_position", "item_slots")).alias("places")
    representative_forms = materialize(
        common.groupBy(*_FORM, "item_id", "item_tokens")
        .agg(signature)
        .groupBy("reading", "item_tokens", "places")
        .agg(F.min(struct("item_id", "form")).form.alias("form"))
    )
    representatives, remaining = (
        common.join(representative_forms, _FORM, how)
        for how in ("left_semi", "left_anti")
    )
    matches = materialize(
        join_lookup(candidates, rare.unionByName(representatives), _KEY)
    )
    probe_windows = join_lookup(
        matches.select("text_key", *_FORM).distinct(), remaining, _FORM
    )
    return matches.unionByName(probe_windows.join(candidates, ["text_key", *_KEY]))


def _passages(matches: DataFrame, window_size: int) -> DataFrame:
    """Merge matching windows with similar text-to-item offsets into passages and score them.

    Case-insensitive matching modes cannot validate names, so their passages must be contiguous.
    """
    pair_cols = ["text_key", "reading", "form", "item_id", "item_tokens"]
    offset = col("position") - col("item_position")
    by_offset = Window.partitionBy(*pair_cols).orderBy(offset, "position")
    offset_delta, position_delta = (
        c - lag(c).over(by_offset) for c in (offset, col("position"))
    )
    has_gap = (offset_delta > 0) | (position_delta > window_size)
    is_boundary = (offset_delta > window_size) | has_gap & (
        col("reading") != templates.WITH_NAMES
    )
    aligned = transform(
        "item_slots",
        lambda item_slot, i: struct(
            (col("item_position") + i).alias("at"),
            item_slot.alias("old"),
            get("slots", i).alias("new"),
        ),
    )
    passages = (
        matches.withColumn("is_far", is_boundary)
        .withColumn("passage", count_if("is_far").over(by_offset))
        .select(*pair_cols, "passage", explode(aligned).alias("token"))
        .groupBy(*pair_cols, "passage")
        .agg(collect_set("token").alias("tokens"))
    )
    conflicts = (
        _count_slot_conflicts(templates.NAME, ["old", "new"])
        + _count_slot_conflicts(templates.UNIT, ["old"])
        + _count_slot_conflicts(templates.NUMBER, ["old"]) / 2
    )
    num_slots = F.size(F.filter("tokens", lambda token: token.old != templates.LITERAL))
    return passages.select(
        *pair_cols,
        F.size(array_distinct("tokens.at")).alias("matched_tokens"),
        F.size(F.filter("tokens", lambda token: token.old != token.new)).alias(
            "changed_slots"
        ),
        (1 - conflicts / greatest(num_slots, lit(1))).alias("consistency"),
    )


def _count_slot_conflicts(kind: int, sides: Iterable[str]) -> Column:
    """Count mappings beyond the first for each value on the given sides, for one slot type."""
    slots = F.filter("tokens", lambda token: token.old.bitwiseAND(3) == kind)
    pairs = array_distinct(transform(slots, lambda token: token.dropFields("at")))
    return sum(F.size(pairs) - F.size(array_distinct(pairs[side])) for side in sides)


def _build_bloom_filter(item_windows: DataFrame, windows: int) -> np.ndarray:
    num_words = min(
        max(1 << windows.bit_length(), _MIN_FILTER_WORDS), _MAX_FILTER_WORDS
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_CHOICES
    )
    word_masks = (
        item_windows.groupBy(col("key").bitwiseAND(num_words - 1))
        .agg(bit_or(expr(mask_sql)))
        .toArrow()
    )
    bloom = np.zeros(num_words, np.int64)
    bloom[word_masks[0].to_numpy()] = word_masks[1].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    words = bloom.take(hashes.view(np.int64) & len(bloom) - 1)
    for shift in _BIT_CHOICES:
        hits = np.flatnonzero(words >> (hashes >> shift & 63) & 1)
        indices = indices[hits]
        words = words[hits]
        hashes = hashes[hits]
    return indices


def _build_window_fields(
    template: templates.Templates,
    reading: int,
    size: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
    """Return each window's source row index and its ``_WINDOW`` schema fields."""
    rows = np.searchsorted(template.offsets, starts, "right") - 1
    values = template.values[starts[:, None] + np.arange(size)].ravel()
    return rows, {
        "reading": np.full(len(starts), reading),
        "key": hashes.view(np.int64),
        "position": starts - template.offsets[rows],
        "slots": pa.LargeListArray.from_arrays(
            size * np.arange(len(starts) + 1), values
        ),
    }


def _group_windows_by_text(
    chunks: Sequence[tuple[np.ndarray, pa.Array]], num_texts: int
) -> pa.Array:
    """Group chunks of (row indices, windows) into one list of windows per text."""
    if not chunks:
        return pa.array([[]] * num_texts)
    rows = np.concatenate([rows for rows, _ in chunks])
    windows = pa.concat_arrays([windows for _, windows in chunks])
    offsets = lengths_to_offsets(np.bincount(rows, minlength=num_texts))
    return pa.LargeListArray.from_arrays(
        offsets, windows.take(np.argsort(rows, kind="stable"))
    )
