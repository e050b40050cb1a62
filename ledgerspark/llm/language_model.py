"""Score texts with a word n-gram model stored as a sharded Elias-Fano trie.

The model keeps every training n-gram, so it grows with the corpus and is never broadcast. Instead,
each block of texts sends its distinct word windows to the shards, hash-partitioned by their first
two words, and receives the stored probabilities. This limits skew: a frequent word is spread over
all shards, and a frequent n-gram costs one entry per block. When fitting and scoring the same
corpus, windows are shuffled only once: a shard counts them, builds its trie and looks them up.

Smoothing is hierarchical Dirichlet (MacKay and Peto, 1995), backing off to add-one unigrams::

    P(w | h) = (count(h w) + prior(h) * P(w | h without its first word)) / (count(h) + prior(h))

The prior weight is derived from the context count, using Heaps' law to model the growth in distinct
continuations, so each shard can smooth its n-grams independently.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, explode

from ledgerspark.llm import ngram_trie
from ledgerspark.llm.arrays import (
    as_binary,
    get_bytes_and_offsets,
    distinct_rows,
    from_varints,
    mix64,
    lengths_to_offsets,
    rank_rows,
    run_sums,
    is_run_start,
    to_varints,
)
from ledgerspark.llm.tasks import arrow_schema, blocks, deal_out, group_by_bucket
from ledgerspark.llm.vocabulary import (
    UNKNOWN_ID,
    VOCABULARY_SCHEMA,
    EncodedCorpus,
    WordCounts,
)
from ledgerspark.sources.scratch import (
    new_work_folder,
    materialize_and_release_shuffles,
)
from ledgerspark.sources.shipping import ship_package

PRIOR_SCALE, PRIOR_GROWTH = 8.0, 0.7

_MESSAGES = "shard int, block bigint, content binary"
_TRIES = "shard int, content binary"
_SCORES = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
# Message bytes that a shard decodes at a time.
_MESSAGE_BYTES = 7 << 20
# Lookup batch size, chosen to fit in the CPU cache.
_WINDOWS_AT_A_TIME = 1 << 14
# Buffer budget for three ids and a count. A shard that exceeds it is oversized and buffers nothing.
_HELD_BYTES_PER_TOKEN = 12
# Shards are processed in waves, so only some of the windows occupy shuffle space at any time.
_WAVES = 2


@dataclass(frozen=True)
class PrecomputedLookups:
    """Lookup results computed during fitting (``replies``) and the pending shards (``left``)."""

    corpus: EncodedCorpus
    replies: DataFrame
    left: list[int]


@dataclass(frozen=True)
class NgramModel:
    """A persisted model: its vocabulary and one ``tries`` row per non-empty shard."""

    vocabulary: DataFrame
    word_counts: WordCounts
    tries: DataFrame
    order: int
    shards: int
    answered: PrecomputedLookups | None = None


def fit_model(
    corpus: EncodedCorpus,
    order: int = 3,
    folder: str | None = None,
    shard_tokens: int = 1 << 20,
    *,
    answer: bool = False,
) -> NgramModel:
    """Fit a model on all n-grams of the training texts. Duplicate rows are counted too.

    Args:
        folder: A new directory to save the model to, for :func:`load_model`.
        shard_tokens: Target tokens per shard. Controls task size and does not affect scores.
        answer: Whether the same corpus will be scored. If so, its lookups are precomputed
            during fitting, and :func:`score_corpus` queries only the oversized shards again.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = corpus.blocks.sparkSession
    word_counts = WordCounts.of(corpus.vocabulary)
    counts_bc = spark.sparkContext.broadcast(word_counts)
    num_tokens = _count_tokens(corpus) if answer else word_counts.tokens
    shards = max(1, math.ceil(num_tokens / shard_tokens))
    max_buffer_bytes = _HELD_BYTES_PER_TOKEN * shard_tokens if answer else 0

    def build_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _build_shard(
            key[0].as_py(), batches, order, counts_bc.value, max_buffer_bytes
        )

    def fit_shards(shard_ids: np.ndarray, path: str | None = None) -> DataFrame:
        messages = _send_windows(
            corpus, order, shards, shard_ids, counted=True, all_texts=answer
        )
        fitted = group_by_bucket(messages, "shard", len(shard_ids)).applyInArrow(
            build_group, _MESSAGES
        )
        return materialize_and_release_shuffles(
            fitted, path or new_work_folder(spark, "tries")
        )

    if answer:
        waves = np.array_split(np.arange(shards), min(_WAVES, shards))
        fitted = reduce(DataFrame.union, map(fit_shards, waves))
        tries = fitted.filter("block IS NULL").drop("block")
        responses = fitted.filter("block IS NOT NULL")
        precomputed = PrecomputedLookups(
            corpus, responses, _find_pending_shards(responses, shards)
        )
        if folder:
            tries.write.parquet(f"{folder}/tries")
    else:
        tries = fit_shards(
            np.arange(shards), f"{folder}/tries" if folder else None
        ).drop("block")
        precomputed = None
    if folder:
        corpus.vocabulary.write.parquet(f"{folder}/vocabulary")
        layout = spark.createDataFrame([(order, shards)], "order int, shards int")
        layout.write.parquet(f"{folder}/layout")
    return NgramModel(corpus.vocabulary, word_counts, tries, order, shards, precomputed)


def load_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model saved by :func:`fit_model`."""
    vocabulary = spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{folder}/vocabulary")
    tries = spark.read.schema(_TRIES).parquet(f"{folder}/tries")
    order, shards = spark.read.parquet(f"{folder}/layout").first()
    return NgramModel(vocabulary, WordCounts.of(vocabulary), tries, order, shards)


def score_corpus(
    corpus: EncodedCorpus, model: NgramModel, waves: int = _WAVES
) -> DataFrame:
    """Score a corpus encoded with the model's vocabulary, returning one row per input row.

    The columns are ``doc_id``; ``n_tokens``, including the end token (the only token of a null or
    empty text); ``n_known``, the number of tokens seen in training; ``base_score``, the unigram
    log10 probability; and ``score``, the log10 probability under the full model. A model fitted
    on no data contains only the unknown word and scores every text 0.

    Args:
        waves: Number of passes in which the shards are queried, so that only part of the model
            and the windows occupies shuffle space at any time. Does not affect scores.
    """
    spark = corpus.blocks.sparkSession
    counts_bc = spark.sparkContext.broadcast(model.word_counts)
    order = model.order
    shards = model.shards
    schema = arrow_schema(_SCORES)

    def score_block(row: pa.Table, responses: pa.Table) -> pa.Table:
        block, word_counts = _Block(row), counts_bc.value
        codes = get_bytes_and_offsets(
            responses.sort_by("shard")["content"].combine_chunks()
        )[0]
        windows = block.windows(order)
        ranks = rank_rows([_get_shard_ids(windows, shards), *windows])[1]
        counts = word_counts.at(block.ids)
        base_probs = word_counts.probabilities(counts)
        probs = _interpolate(
            block, counts, base_probs, codes.reshape(-1, 2 * order - 3).take(ranks, 0).T
        )
        sums = [
            run_sums(v, block.offsets)
            for v in (counts > 0, np.log10(base_probs), np.log10(probs))
        ]
        return pa.table([block.doc_ids, block.lengths, *sums], schema)

    response_dfs, pending, tries = [], np.arange(shards), model.tries
    if (precomputed := model.answered) and precomputed.corpus is corpus:
        response_dfs, pending = [precomputed.replies], np.array(
            precomputed.left, np.int64
        )
        tries = tries.filter(F.col("shard").isin(precomputed.left))

    def query_shards(wave: int) -> DataFrame:
        shard_ids = pending[pending % waves == wave]
        wave_tries = tries.filter(F.col("shard") % waves == wave)
        requests = _send_windows(
            corpus, order, shards, shard_ids, counted=False, all_texts=True
        )
        responses = (
            requests.unionByName(wave_tries, allowMissingColumns=True)
            .transform(
                deal_out,
                (F.col("shard") / waves).cast("int"),
                math.ceil(shards / waves),
            )
            .sortWithinPartitions("shard", asc_nulls_first("block"))
            .mapInArrow(lambda batches: _serve_lookups(batches, order), _MESSAGES)
        )
        return materialize_and_release_shuffles(
            responses, new_work_folder(spark, "replies")
        )

    response_dfs += map(query_shards, np.unique(pending % waves).tolist())
    responses = reduce(DataFrame.union, response_dfs).groupBy("block")
    return (
        corpus.blocks.groupBy("block")
        .cogroup(responses)
        .applyInArrow(score_block, _SCORES)
    )


class _Block:
    """One row of an encoded corpus, decoded into arrays."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids = row["doc_id"][0].values
        self.lengths = row["length"][0].values.to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        self.trains = np.repeat(row["trains"][0].values.to_numpy(False), self.lengths)
        self.ids = from_varints(pa.repeat(row["ids"][0], 1))[0]

    def windows(self, order: int) -> list[np.ndarray]:
        """Return each token's window: the previous token, itself and the next ones in its text.

        A text's first token is preceded by an end token; the block's first token wraps around to one.
        """
        columns = [np.roll(self.ids, 1), self.ids]
        while len(columns) < order:
            columns.append(np.roll(columns[-1], -1))
            columns[-1][self.offsets[1:] - 1] = UNKNOWN_ID
        return columns


def _get_shard_ids(windows: Sequence[np.ndarray], shards: int) -> np.ndarray:
    return (mix64(windows[0] << 32 ^ windows[1]) % shards).view(np.int64)


def _count_tokens(corpus: EncodedCorpus) -> int:
    lengths = corpus.blocks.select(explode("length").alias("tokens"))
    return lengths.agg(F.sum("tokens")).first()[0] or 0


def _find_pending_shards(responses: DataFrame, shards: int) -> list[int]:
    all_shards = responses.sparkSession.range(shards).toDF("shard")
    pending = all_shards.join(
        responses.select("shard").distinct(), "shard", "left_anti"
    )
    return [row.shard for row in pending.collect()]


def _send_windows(
    corpus: EncodedCorpus,
    order: int,
    shards: int,
    target_shards: np.ndarray,
    *,
    counted: bool,
    all_texts: bool,
) -> DataFrame:
    """Build one message per block and target shard, containing the block's distinct windows.

    Args:
        counted: Whether to append each window's count in the training texts.
        all_texts: Whether to include windows from non-training texts.
    """
    ship_package(corpus.blocks.sparkSession)
    schema = arrow_schema(_MESSAGES)

    def build_messages(row: pa.RecordBatch) -> pa.RecordBatch:
        block = _Block(row)
        windows = block.windows(order)
        shard_ids = _get_shard_ids(windows, shards)
        selected = np.flatnonzero(
            np.isin(shard_ids, target_shards) & (block.trains | all_texts)
        )
        (shard_ids, *windows), inverse = distinct_rows(
            [col[selected] for col in (shard_ids, *windows)]
        )
        if counted:
            windows.append(
                np.bincount(inverse[block.trains[selected]], minlength=len(shard_ids))
            )
        rows = np.column_stack(windows)
        starts = np.flatnonzero(is_run_start(shard_ids))
        content = to_varints(rows.ravel(), np.append(starts, len(rows)) * rows.shape[1])
        columns = [shard_ids[starts], pa.repeat(row["block"][0], len(starts)), content]
        return pa.record_batch(columns, schema.names).cast(schema)

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_messages(batch.slice(i, 1))
            for batch in batches
            for i in range(len(batch))
        )

    return corpus.blocks.mapInArrow(emit_messages, _MESSAGES)


def _build_shard(
    shard: int,
    batches: Iterator[pa.RecordBatch],
    order: int,
    word_counts: WordCounts,
    max_buffer_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's trie, if non-empty, then its lookup results if all messages fit the buffer."""
    buffered = []

    def buffer_batches() -> Iterator[pa.RecordBatch]:
        total_bytes = 0
        for batch in batches:
            buffered.append(batch)
            if (total_bytes := total_bytes + batch.nbytes) > max_buffer_bytes:
                buffered.clear()
            yield batch

    trie_rows = _build_trie_rows(shard, buffer_batches(), order, word_counts)
    yield from trie_rows
    if buffered:
        yield from _serve_lookups([*trie_rows, *buffered], order, counted=True)


def _build_trie_rows(
    shard: int, batches: Iterator[pa.RecordBatch], order: int, word_counts: WordCounts
) -> list[pa.RecordBatch]:
    """Return the shard's trie as one row with a null block, or no rows if it has no n-grams."""
    windows, counts = _sum_counts(batches, order)
    if not len(counts):
        return []
    content = ngram_trie.serialize(_smoothed_levels(windows, counts, word_counts))
    row = {"shard": pa.array([shard], pa.int32()), "block": pa.nulls(1, pa.int64())}
    return [pa.record_batch({**row, "content": [content]})]


def _sum_counts(
    batches: Iterator[pa.RecordBatch], order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return a shard's sorted distinct training windows and their counts summed across blocks."""
    *windows, counts = np.empty((order + 1, 0), np.int64)
    for batch in batches:
        for chunk in blocks(batch["content"], _MESSAGE_BYTES):
            rows = from_varints(batch["content"][chunk])[0].reshape(-1, order + 1)
            rows = rows.compress(rows[:, -1] > 0, axis=0)
            *new_windows, new_counts = rows.T
            windows, inverse = distinct_rows(list(map(np.append, windows, new_windows)))
            counts = np.bincount(inverse, np.append(counts, new_counts))
    return windows, counts


def _prior(context_counts: np.ndarray) -> np.ndarray:
    return PRIOR_SCALE * np.maximum(context_counts, 1) ** PRIOR_GROWTH


def _backoff(context_counts: np.ndarray) -> np.ndarray:
    prior = _prior(context_counts)
    return prior / (context_counts + prior)


def _smoothed_levels(
    windows: Sequence[np.ndarray], counts: np.ndarray, word_counts: WordCounts
) -> Iterator[ngram_trie.Nodes]:
    """Yield the levels of a shard's trie with smoothed probabilities.

    Bigrams store the fully interpolated probability. Higher-order n-grams store only their own
    term, because the n-gram they back off to is in another shard.
    """
    nodes = np.zeros_like(windows[0])
    is_new = np.zeros(len(counts), bool)
    empty = np.empty(0)
    for depth, column in enumerate(windows):
        is_new |= is_run_start(column)
        has_word = column != UNKNOWN_ID
        starts = np.flatnonzero(is_new & has_word)
        parents, words = nodes[starts], column[starts]
        nodes = np.cumsum(is_new & has_word) - 1
        if depth == 0:
            totals = word_counts.at(words)
            yield ngram_trie.Nodes(parents, words, empty, empty)
            continue
        prior = _prior(totals)
        denominator = (totals + prior)[parents]
        totals = np.add.reduceat(counts * has_word, starts)
        numerator = totals
        if depth == 1:
            numerator = totals + prior[parents] * word_counts.probabilities(
                word_counts.at(words)
            )
        backoffs = _backoff(totals) if depth + 1 < len(windows) else empty
        yield ngram_trie.Nodes(
            parents, words, np.divide(numerator, denominator, out=denominator), backoffs
        )


def _serve_lookups(
    batches: Iterable[pa.RecordBatch], order: int, counted: bool = False
) -> Iterator[pa.RecordBatch]:
    """Stream lookup results for each shard's messages. Its trie row, if any, must come first."""
    trie = shard = None
    for batch in batches:
        starts = np.flatnonzero(is_run_start(batch["shard"].to_numpy())).tolist()
        for rows in (
            batch[start:end] for start, end in pairwise([*starts, len(batch)])
        ):
            if rows["shard"][0] != shard:
                trie, shard = None, rows["shard"][0]
            if not rows["block"][0].is_valid:
                trie = ngram_trie.NgramTrie(rows["content"][0].as_buffer())
                rows = rows[1:]
            for chunk in blocks(rows["content"], _MESSAGE_BYTES):
                responses = _lookup_ngram_codes(
                    trie, rows["content"][chunk], order, counted
                )
                yield rows[chunk].drop_columns("content").append_column(
                    "content", responses
                )


def _lookup_ngram_codes(
    trie: ngram_trie.NgramTrie | None, messages: pa.Array, order: int, counted: bool
) -> pa.Array:
    """Return each window's alternating probability and back-off codes, starting at the bigram."""
    words, offsets = from_varints(messages)
    width = order + 1 if counted else order
    windows, inverse = distinct_rows(words.reshape(-1, width).T[:order])
    codes = np.full((len(windows[0]), 2 * order - 3), ngram_trie.ABSENT, np.uint8)
    for start in range(0, len(codes) if trie else 0, _WINDOWS_AT_A_TIME):
        chunk = slice(start, start + _WINDOWS_AT_A_TIME)
        for depth, nodes in enumerate(trie.walk([column[chunk] for column in windows])):
            if depth > 0:
                codes[chunk, 2 * depth - 2] = trie.levels[depth].probabilities[nodes]
            if 0 < depth < order - 1:
                codes[chunk, 2 * depth - 1] = trie.levels[depth].backoffs[nodes]
    responses = as_binary(
        codes.take(inverse, axis=0).ravel(), offsets // width * codes.shape[1]
    )
    return responses.cast(messages.type)


def _interpolate(
    block: _Block, counts: np.ndarray, base_probs: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Compute each token's probability from the codes of its own and the preceding windows."""
    codebook = ngram_trie.PROBABILITIES
    has_bigram = codes[0] != ngram_trie.ABSENT
    probs = np.where(
        has_bigram, codebook[codes[0]], _backoff(np.roll(counts, 1)) * base_probs
    )
    for shift, (backoff, prob_codes) in enumerate(
        zip(codes[1::2], codes[2::2], strict=True), start=1
    ):
        backoff = np.roll(backoff, shift)
        prob_codes = np.roll(prob_codes, shift)
        backoff[block.offsets[:-1]] = ngram_trie.ABSENT
        has_context = backoff != ngram_trie.ABSENT
        probs = np.where(
            has_context, codebook[prob_codes] + codebook[backoff] * probs, probs
        )
    return probs
