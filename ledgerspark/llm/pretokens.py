"""Pre-tokenize a block of texts into the pieces within which byte-level BPE merges apply.

Text is repetitive, so each step processes only distinct values. Texts are split into *chunks* (a
whitespace run plus the next word), which no token crosses. Chunks that differ only in common
letters share a *shape*, and the tokenizer's own rules split each shape into *pieces* (pre-tokens).
"""

import json
import os
import re
import unicodedata
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerspark.llm.arrays import as_binary, get_bytes_and_offsets, concat_binary_runs

# Larger blocks have a smaller fraction of distinct chunks. Processing a block takes about twelve
# times its size in memory.
BLOCK_BYTES = 12 << 20

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = np.arange(256, dtype=np.uint32)
BYTE_SYMBOLS[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))
_SYMBOL_BYTES = {int(symbol): byte for byte, symbol in enumerate(BYTE_SYMBOLS)}

# The last two UTF-8 bytes of each non-ASCII whitespace character.
_WIDE_SPACE_ENDINGS = [
    int.from_bytes(character.encode()[-2:], "big")
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace()
]
# Latin, Greek and Cyrillic letters that are stable across Unicode versions.
_COMMON_LETTERS = [
    character
    for character in map(chr, range(0x500))
    if unicodedata.ucd_3_2_0.category(character) in ("Lu", "Ll")
]
_PLACEHOLDER_LETTER = ord("x")
_PROBE_TEXT = "It's  a camelCase Ünï 12345 test.\n\n\tWe'LL see (a/b)…\xa0 \r\n end  "


def read_definition(tokenizer: str) -> str:
    """Read and validate a tokenizer's JSON. Relative paths resolve against ``$TOKENIZER_DIR``.

    Raises:
        ValueError: If it is not a byte-level BPE tokenizer whose pieces stay within chunks.
    """
    definition = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer).read_text("utf-8")
    config = json.loads(definition)
    has_plain_added_tokens = not any(
        token[option] or re.search(r"\s", token["content"])
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip", "normalized")
    )
    if not (
        config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and "ByteLevel" in json.dumps(config["pre_tokenizer"])
        and has_plain_added_tokens
        and Splitter(definition).agrees_on(_PROBE_TEXT)
    ):
        raise ValueError(
            f"{tokenizer} is not a byte-level BPE tokenizer that splits at words"
        )
    return definition


def symbol_bytes(symbols: str) -> bytes:
    """Decode a byte-level token or piece to its raw bytes."""
    return symbols.translate(_SYMBOL_BYTES).encode("latin-1")


def map_chunks(texts: pa.Array, convert: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``convert`` to the distinct chunks and concatenate the binary results per text."""
    data, offsets = get_bytes_and_offsets(texts)
    is_space = (data == 0x20) | (data - np.uint8(0x09) < 5)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
    non_ascii_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    suffixes = data[non_ascii_ends - 1].astype(np.int32) << 8 | data[non_ascii_ends]
    is_boundary[non_ascii_ends[np.isin(suffixes, _WIDE_SPACE_ENDINGS)] + 1] = False
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = as_binary(data, chunk_offsets).view(pa.large_string())
    converted = _map_distinct(chunks, np.searchsorted(chunk_offsets, offsets), convert)
    # Workers are long-lived, and Arrow would otherwise retain the freed hash tables until they exit.
    pa.default_memory_pool().release_unused()
    return converted


class Splitter:
    """Applies a tokenizer's added tokens, normalizer and pre-tokenizer to batches of chunks."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        added = self.tokenizer.get_added_tokens_decoder()
        self.added_tokens = {
            token.content: token_id for token_id, token in added.items()
        }
        longest_first = sorted(self.added_tokens, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._lowers = self._normalized("A") == "a"
        case_folded = self._folded("".join(_COMMON_LETTERS).encode()).decode()
        maskable_letters = "".join(
            letter
            for letter, result in zip(_COMMON_LETTERS, case_folded, strict=True)
            if self._normalized(letter) == result
            and len(letter.encode()) == len(result.encode())
        )
        # Letters cannot be masked after an apostrophe, in an added token or next to a combining mark.
        self._irregular = "|".join(
            [
                rf"[^\x00-\x7F{maskable_letters}]",
                "'",
                *map(re.escape, self.added_tokens),
            ]
        )

    def pieces(self, text: str) -> list[bytes]:
        """Split one text into pieces. Each added token is a separate piece."""
        pieces = []
        for position, part in enumerate(self._added.split(text)):
            if position % 2:
                pieces.append(part.encode())
            else:
                pretokens = self.tokenizer.pre_tokenizer.pre_tokenize_str(
                    self._normalized(part)
                )
                pieces += [symbol_bytes(symbols) for symbols, _ in pretokens]
        return pieces

    def map_pieces(
        self, chunks: pa.Array, convert: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Apply ``convert`` to the distinct pieces and concatenate the binary results per chunk."""
        data, offsets = get_bytes_and_offsets(chunks)
        maskable = ~pc.match_substring_regex(chunks, self._irregular).to_numpy(
            zero_copy_only=False
        )
        is_letter = ((data | 0x20) - np.uint8(ord("a")) < 26) | (data >= 0x80)
        masked = is_letter & np.repeat(maskable, np.diff(offsets))
        shapes = as_binary(
            np.where(masked, _PLACEHOLDER_LETTER, data), offsets
        ).dictionary_encode()

        shape_pieces = [
            self.pieces(shape.decode()) for shape in shapes.dictionary.to_pylist()
        ]
        pieces = pa.array(shape_pieces, pa.large_list(pa.large_binary())).take(
            shapes.indices
        )
        starts = pieces.offsets.to_numpy()
        content, byte_offsets = get_bytes_and_offsets(pieces.flatten())
        is_placeholder = (content == _PLACEHOLDER_LETTER) & np.repeat(
            maskable, np.diff(byte_offsets[starts])
        )
        content = content.copy()
        content[is_placeholder] = np.frombuffer(
            self._folded(data[masked].tobytes()), np.uint8
        )
        return _map_distinct(as_binary(content, byte_offsets), starts, convert)

    def agrees_on(self, text: str) -> bool:
        """Return whether splitting by chunks and shapes matches pre-tokenizing the whole text."""

        def add_delimiter(pieces: pa.Array) -> pa.Array:
            return pa.array([piece + b"\xff" for piece in pieces.to_pylist()])

        actual = map_chunks(
            pa.array([text]), lambda chunks: self.map_pieces(chunks, add_delimiter)
        )
        return actual[0].as_py().split(b"\xff")[:-1] == self.pieces(text)

    def _normalized(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        return text if normalizer is None else normalizer.normalize_str(text)

    def _folded(self, letters: bytes) -> bytes:
        if not self._lowers:
            return letters
        return (
            pc.utf8_lower(pa.scalar(letters, pa.large_string()))
            .as_buffer()
            .to_pybytes()
        )


def _map_distinct(
    parts: pa.Array, offsets: np.ndarray, convert: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    if not len(parts):
        return concat_binary_runs(parts, offsets)
    encoded = parts.dictionary_encode()
    return concat_binary_runs(
        convert(encoded.dictionary).take(encoded.indices), offsets
    )
