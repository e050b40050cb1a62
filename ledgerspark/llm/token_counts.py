"""Exact BPE token counts for every prefix of a text, using dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is compatible, meaning
it re-encodes to the same two tokens. Of all tokens that are a suffix of a given prefix, only one is
compatible with the last token before it, and ``count[end] = count[end - len(token)] + 1``. The
resulting table gives the token count of any truncation, and the longest prefix within a budget,
without re-encoding. Slicing the full encoding would not: a longer prefix can have fewer tokens.
"""

import json
import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, transform, when

from ledgerspark.llm import pretokens
from ledgerspark.llm.arrays import (
    as_binary,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    run_sums,
    to_struct_array,
)
from ledgerspark.llm.tasks import blocks, map_text_batches

# Token ids follow merge rank: the 256 single bytes first, then one id per merge.
_BYTES = 256
_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 1 << 20


class _SuffixState:
    """Automaton state: the longest input suffix that starts a token, and the tokens ending here."""

    __slots__ = ("endings", "moves", "text")

    def __init__(self, text: bytes, endings: list[tuple[int, int, dict[int, bool]]]):
        self.text = text
        # (negated token length, token id, compatibility cache by previous token), longest first.
        self.endings = endings
        self.moves: dict[int, _SuffixState] = {}


class _Merges:
    """BPE merge rules and the dynamic program that counts tokens for each prefix of a pre-token."""

    def __init__(self, merges: list[list[bytes]]):
        self._tokens = {bytes([byte]): byte for byte in range(_BYTES)}
        self._merged: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        for token, (left, right) in enumerate(merges, start=_BYTES):
            pair = self._tokens.get(left), self._tokens.get(right)
            if None not in pair and self._stay_apart(*pair):
                self._tokens[left + right] = self._merged[pair] = token
                self._parts[token] = pair
        self._beginnings = {
            text[:end] for text in self._tokens for end in range(len(text) + 1)
        }
        self._forget()

    def prefix_counts(
        self, pieces: list[bytes], common_lengths: list[int]
    ) -> np.ndarray:
        """Return the concatenated prefix token counts of all pieces, including empty prefixes.

        Args:
            common_lengths: Length in bytes of each piece's common prefix with the previous piece.
                Table entries for that prefix are reused.
        """
        if self._remembered > _PAIR_CACHE_SIZE:
            self._forget()
        table = array("i")
        counts = [0]
        last_tokens = [_NO_TOKEN]
        states = [self._tails[b""]]
        for piece, n_common in zip(pieces, common_lengths, strict=True):
            del (
                counts[n_common + 1 :],
                last_tokens[n_common + 1 :],
                states[n_common + 1 :],
            )
            state = states[-1]
            for byte in piece[n_common:]:
                state = state.moves.get(byte) or self._move(state, byte)
                for neg_length, token, pair_cache in state.endings:
                    prev_token = last_tokens[neg_length]
                    is_compatible = pair_cache.get(prev_token)
                    if is_compatible is None:
                        is_compatible = pair_cache[prev_token] = self._stay_apart(
                            prev_token, token
                        )
                        self._remembered += 1
                    if is_compatible:
                        break
                counts.append(counts[neg_length] + 1)
                last_tokens.append(token)
                states.append(state)
            table.fromlist(counts)
        return np.asarray(table)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across the pair takes priority, by undoing merges latest first."""
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < _BYTES:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                # Equal-rank merges apply left to right, so the one across the boundary wins a tie.
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _move(self, state: _SuffixState, byte: int) -> _SuffixState:
        suffix = state.text + bytes([byte])
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        if suffix not in self._tails:
            endings = [
                (neg_length, token, self._follows.setdefault(token, {_NO_TOKEN: True}))
                for neg_length in range(-len(suffix), 0)
                if (token := self._tokens.get(suffix[neg_length:])) is not None
            ]
            self._tails[suffix] = _SuffixState(suffix, endings)
        state.moves[byte] = self._tails[suffix]
        return state.moves[byte]

    def _forget(self) -> None:
        self._tails = {b"": _SuffixState(b"", [])}
        self._follows: dict[int, dict[int, bool]] = {}
        self._remembered = 0


class PrefixCounter:
    """Counts tokens for every prefix of a text, as if each prefix were encoded separately."""

    def __init__(self, definition: str):
        self._splitter = pretokens.Splitter(definition)
        merges = json.loads(definition)["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._merges = _Merges(
            [list(map(pretokens.symbol_bytes, pair)) for pair in pairs]
        )
        self._added = pa.array(self._splitter.added_tokens, pa.large_binary())
        # A prefix is unstable if it ends inside an added token or a contraction, or right after a
        # whitespace run: it is pre-tokenized differently from the full text.
        unstable = "|".join([*map(re.escape, self._splitter.added_tokens), "'[lrv]"])
        self._unsettled = re.compile(rf"{unstable}|(?P<spaces>[^\S\x1C-\x1F]{{2,}})")
        self._may_be_unsettled = rf"{unstable}|[\s\x0B\x85\pZ]{{2}}"

    def tables(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield, for each text, the token counts of its first 0, 1, 2, ... characters."""
        data, offsets = get_bytes_and_offsets(texts)
        deltas = get_bytes_and_offsets(pretokens.map_chunks(texts, self._chunk_steps))[
            0
        ].view(np.int8)
        for start, end in zip(offsets[:-1], offsets[1:], strict=True):
            is_char_boundary = np.append(data[start:end] & 0xC0 != 0x80, True)
            yield lengths_to_offsets(deltas[start:end])[is_char_boundary]

    def _chunk_steps(self, chunks: pa.Array) -> pa.Array:
        """Return the token count delta for each byte of each chunk."""
        deltas, offsets = self._settled_steps(chunks)
        candidates = pc.indices_nonzero(
            pc.match_substring_regex(chunks, self._may_be_unsettled)
        )
        spans = [
            (offsets[row] + start, suffix, offsets[row + 1])
            for row in candidates.to_pylist()
            for start, suffix in self._recut_endings(chunks[row].as_py())
        ]
        corrected = deltas.copy()
        if spans:
            suffixes = pa.array([suffix for _, suffix, _ in spans], pa.large_string())
            counts = run_sums(*self._settled_steps(suffixes))
            for (start, suffix, chunk_end), count in zip(spans, counts, strict=True):
                if (end := start + len(suffix)) < chunk_end:
                    correction = count - deltas[start:end].sum()
                    corrected[end - 1] += correction
                    corrected[end] -= correction
        return as_binary(corrected, offsets)

    def _recut_endings(self, chunk: str) -> Iterator[tuple[int, bytes]]:
        """Yield ``(start, suffix)`` for each unstable prefix, from a stable pre-token boundary."""
        content = chunk.encode()
        starts = lengths_to_offsets(
            np.array([len(piece) for piece in self._splitter.pieces(chunk)])
        )
        char_to_byte = np.flatnonzero(
            np.frombuffer(content + b" ", np.uint8) & 0xC0 != 0x80
        )
        for match in self._unsettled.finditer(chunk):
            start = starts[
                max(np.searchsorted(starts, char_to_byte[match.start()]) - 1, 0)
            ]
            first_end = match.end() if match["spaces"] else match.start() + 1
            for end in char_to_byte[first_end : match.end() + 1]:
                yield start, content[start:end]

    def _settled_steps(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        deltas, offsets = get_bytes_and_offsets(
            self._splitter.map_pieces(chunks, self._piece_steps)
        )
        return deltas.view(np.int8), offsets

    def _piece_steps(self, pieces: pa.Array) -> pa.Array:
        order = pc.sort_indices(pieces).to_numpy()
        pieces = pieces.take(order)
        deltas = pa.concat_arrays(
            [self._sorted_steps(pieces[block]) for block in blocks(pieces)]
        )
        return deltas.take(np.argsort(order))

    def _sorted_steps(self, pieces: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(pieces)
        counts = self._merges.prefix_counts(
            pieces.to_pylist(), _common_prefix_lengths(data, offsets).tolist()
        )
        deltas = np.diff(counts)[counts[1:] > 0].astype(np.int8)
        for row in pc.indices_nonzero(pc.is_in(pieces, self._added)).to_pylist():
            deltas[offsets[row] + 1 : offsets[row + 1]] = 0
        return as_binary(deltas, offsets)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int) -> DataFrame:
    """Return each input row's size and its longest prefix within ``limit`` tokens.

    The output columns are ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``, plus
    ``fit_chars`` and ``fit_tokens`` for that prefix. Null text is treated as empty. No special
    tokens are added, and one that appears literally in the text counts as a single token. Other
    input columns are ignored, and no shuffle is needed.

    Args:
        tokenizer_path: Path to the JSON file of a byte-level BPE tokenizer without a normalizer.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")
    definition = _broadcast_tokenizer_definition(docs, tokenizer_path)

    def compute_sizes(texts: pa.Array) -> pa.Array:
        sizes = np.empty((3, len(texts)), np.int64)
        for row, counts in enumerate(
            _get_prefix_counter(definition.value).tables(texts)
        ):
            prefix_length = np.flatnonzero(counts <= limit)[-1]
            sizes[:, row] = counts[-1], prefix_length, counts[prefix_length]
        n_bytes = pc.binary_length(texts)
        n_tokens, fit_chars, fit_tokens = sizes
        return to_struct_array(
            n_bytes=n_bytes,
            n_tokens=n_tokens,
            fit_chars=fit_chars,
            fit_tokens=fit_tokens,
        )

    schema = "n_bytes bigint, n_tokens bigint, fit_chars bigint, fit_tokens bigint"
    size = map_text_batches(compute_sizes, schema, block_bytes=pretokens.BLOCK_BYTES)
    over_limit = (col("size.n_tokens") > limit).alias("over_limit")
    return docs.select("doc_id", size.alias("size")).select(
        "doc_id",
        "size.n_bytes",
        "size.n_tokens",
        over_limit,
        "size.fit_chars",
        "size.fit_tokens",
    )


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``prefix_counts``: element ``n`` is the token count of the first n characters.

    Persist the column to query it later in plain SQL. Null or empty text gives ``[0]``.
    """
    definition = _broadcast_tokenizer_definition(docs, tokenizer_path)

    def compute_counts(texts: pa.Array) -> pa.Array:
        tables = _get_prefix_counter(definition.value).tables(texts)
        return pa.array([table.astype(np.int32) for table in tables])

    counts = map_text_batches(
        compute_counts, "array<int>", block_bytes=pretokens.BLOCK_BYTES
    )
    return docs.withColumn("prefix_counts", counts)


def truncate_to_token_budget(budget: Column | int) -> Column:
    """Return the longest prefix of ``text`` within the token budget, using ``prefix_counts``."""
    lengths = transform(
        "prefix_counts", lambda count, length: when(count <= budget, length)
    )
    return F.left("text", array_max(lengths))


def _broadcast_tokenizer_definition(docs: DataFrame, path: str) -> Broadcast:
    definition = pretokens.read_definition(path)
    config = json.loads(definition)
    alters_text = config["normalizer"] or config["pre_tokenizer"]["type"] != "ByteLevel"
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if alters_text or any(map(config["model"].get, unsupported_options)):
        raise ValueError(
            f"{path} does not encode texts byte for byte by its merges alone"
        )
    return docs.sparkSession.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def _get_prefix_counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def _common_prefix_lengths(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length in bytes of each value's common prefix with the previous value."""
    lengths = np.diff(offsets)
    overlap = np.minimum(lengths[1:], lengths[:-1])
    differs = (
        data[concat_ranges(offsets[1:-1], overlap)]
        != data[concat_ranges(offsets[:-2], overlap)]
    )
    mismatches = np.flatnonzero(np.append(differs, True))
    starts = lengths_to_offsets(overlap)[:-1]
    first_mismatch = mismatches[np.searchsorted(mismatches, starts)] - starts
    return np.append(0, np.minimum(first_mismatch, overlap))
