"""Vectorized word tokenization for batches of texts."""

from collections.abc import Iterable
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerspark.llm.arrays import mix64, lengths_to_offsets

# Bit flags for the character classes in a word. Uncased letters count as lowercase.
LOWER, UPPER, DIGIT = 1, 2, 4
_IDEOGRAPH = 8
# Kana and Chinese characters are written without spaces, so each counts as a word.
_IDEOGRAPHS = slice(0x3040, 0xA000)
_HASH_BASE = 0x9E3779B97F4A7C15


def split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_word),
        lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
    )


class Words:
    """The words (runs of Unicode letters and digits) in a batch of concatenated texts.

    Attributes:
        points: Code points of the texts, with a newline before each text and two after the last.
        text_starts: Start index of each text in ``points``.
        starts, ends: Start and end index of each word in ``points``.
        offsets: Index of each text's first word, followed by the total word count.
        first, rest: Flags of each word's first character, and the combined flags of the rest.
    """

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        self.points = np.frombuffer(
            "\n".join(["", *strings, "\n"]).encode("utf-32-le"), "<u4"
        )
        self.text_starts = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in strings])
        )

        flags = _character_tables()[0].take(self.points)
        in_word = flags > 0
        in_run = in_word & (flags < _IDEOGRAPH)
        continues_word = in_run[:-1] & in_run[1:]
        self.starts = np.flatnonzero(in_word[1:] > continues_word) + 1
        self.ends = np.flatnonzero(in_word[:-1] > continues_word) + 1
        self.offsets = np.searchsorted(self.starts, self.text_starts)

        flags &= LOWER | UPPER | DIGIT
        self.first = flags[self.starts]
        flags[self.starts] = 0
        self.rest = np.bitwise_or.reduceat(flags, self.starts)

    @cached_property
    def rows(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    @cached_property
    def keys(self) -> np.ndarray:
        """A 64-bit hash of each lowercased word."""
        return self.keys_without(np.empty(0, np.int64))

    def keys_without(self, excluded_indices: np.ndarray) -> np.ndarray:
        """Hash the words, skipping the characters at these indices. Each must end its word."""
        powers = np.cumprod(np.full(len(self.points), _HASH_BASE, np.uint64))
        terms = _character_tables()[1].take(self.points) * powers
        terms[excluded_indices] = 0
        # Divide by the power at each word's start to make the polynomial hash position-independent.
        inverses = powers[::-1][self.starts] * np.uint64(
            pow(_HASH_BASE, -len(powers), 1 << 64)
        )
        return mix64(np.add.reduceat(terms, self.starts) * inverses)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one, with 0 for the first word of each text."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[self.offsets < len(values)]] = 0
        return shifted


def compute_word_keys(words: Iterable[str]) -> np.ndarray:
    """Return the hash keys that :class:`Words` computes for these words."""
    return Words(pa.array([" ".join(words)])).keys


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build flag and lowercase lookup tables by code point. Non-word characters map to 0."""
    points = np.arange(0x110000, dtype="<u4")
    characters = points.view("<U1")
    flags = np.strings.isalpha(characters).astype(np.uint8) * LOWER
    flags[_IDEOGRAPHS] *= LOWER | _IDEOGRAPH
    flags[np.strings.isupper(characters)] = UPPER
    flags[np.strings.isdecimal(characters)] = DIGIT
    lowercase = points * (flags > 0)
    lowercase[flags == UPPER] = [
        ord(chr(point).lower()[0]) for point in points[flags == UPPER]
    ]
    return flags, lowercase
