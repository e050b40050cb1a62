"""Normalise texts into templates of lowercase words and typed slots for numbers, names and units.

``Tom walks 3.5 km`` and ``Mary Ann walks twelve miles`` both become ``NAME walks NUMBER UNIT``.
Punctuation and whitespace are ignored.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd

from ledgerspark.llm.arrays import mix64, lengths_to_offsets
from ledgerspark.llm.words import DIGIT, LOWER, UPPER, Words, compute_word_keys

# Slot types, also stored in the lowest two bits of each slot value.
LITERAL, NUMBER, NAME, UNIT = range(4)
# Template variants, in the order returned by extract_templates.
WITH_NAMES, CASE_BLIND, VERBATIM = range(3)
# A window that is mostly slots would match any list of names and numbers, so it is matched only
# by the verbatim variant, which has no slots.
MIN_LITERALS = 4

# Numbers that are spelt out.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen"""
# Units of length, mass, volume, time, currency and more, with an optional plural s. They are
# recognised only after a number.
_UNIT_WORDS = """mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer
    kilometre inch inches foot feet ft yard mile mg g kg gram kilogram ton tonne ounce oz pound lb
    ml l liter litre cup pint quart gallon second sec minute min h hour hr day week month year
    cent dollar euro yen rupee usd eur gbp percent degree mph kph watt kw volt kb mb gb"""
# Words that often start a sentence and are not names despite being capitalised.
_SENTENCE_STARTERS = """a after all an and are as at before but by calculate can did do does each every
    find for from given how i if in is it let of on so suppose that the then there these this to
    we what when where which while who why with you"""
# Pronouns change along with names, so they are all normalised to the same token.
_PRONOUNS = "he she they him her them his hers their theirs"


@dataclass(frozen=True)
class Templates:
    """The concatenated templates of a batch of texts.

    Attributes:
        tokens: The hash of each literal word, or the type of each slot.
        values: A hash of each slot's contents with its type in the lowest two bits; 0 for literals.
        offsets: The start offset of each text's tokens, followed by the final end offset.
    """

    tokens: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of each usable window of ``size`` tokens.

        Windows shorter than ``MIN_LITERALS`` match by chance, so they must cover a whole text.
        """
        num_windows = max(len(self.tokens) - size + 1, 0)
        hashes = np.full(num_windows, size, np.uint64)
        for offset in range(size):
            hashes *= np.uint64(0x100000001B3)
            hashes += self.tokens[offset : offset + num_windows]
        literal_cumsum = lengths_to_offsets(self.values == LITERAL)
        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))[:num_windows]
        is_usable = (np.arange(size, size + num_windows) <= text_ends) & (
            literal_cumsum[size:] - literal_cumsum[:num_windows] >= MIN_LITERALS
        )
        if size < MIN_LITERALS:
            starts = self.offsets[:-1][np.diff(self.offsets) == size]
            is_usable[starts] = (
                literal_cumsum[starts + size] - literal_cumsum[starts] == size
            )
        return np.flatnonzero(is_usable), mix64(hashes[is_usable])

    def form(self, row: int) -> int:
        """Hash one text's template together with the pattern of slots that share a value."""
        span = slice(self.offsets[row], self.offsets[row + 1])
        pattern = pd.factorize(self.values[span])[0]
        terms = mix64(
            self.tokens[span] + mix64(pattern << 32 | np.arange(len(pattern)))
        )
        return int(terms.view(np.int64).sum())


def extract_templates(words: Words) -> tuple[Templates, Templates, Templates]:
    """Return three variants: capitalised words as name slots, names as literals, and verbatim.

    The last two are case-insensitive, so they still match an all-uppercase or all-lowercase copy.
    """
    word_index, membership = _build_word_list_lookup()
    is_number_word, is_unit_word, is_starter, is_pronoun = membership[
        :, word_index.get_indexer(words.keys)
    ]
    is_number = (words.first == DIGIT) | is_number_word
    is_unit = is_unit_word & words.previous(is_number)
    is_name = (
        (words.first == UPPER) & (words.rest & LOWER > 0) & ~is_starter & ~is_pronoun
    )
    keys = np.where(is_pronoun, word_index[-1], words.keys)
    slot_types = NUMBER * is_number.view(np.uint8) + UNIT * is_unit.view(np.uint8)
    with_names = np.where(is_name & (slot_types == LITERAL), NAME, slot_types)
    verbatim = Templates(words.keys, np.zeros(len(keys), np.int64), words.offsets)
    return (
        _build_templates(words, keys, with_names),
        _build_templates(words, keys, slot_types),
        verbatim,
    )


def _build_templates(
    words: Words, keys: np.ndarray, slot_types: np.ndarray
) -> Templates:
    """Build templates, merging adjacent words of one slot type (``1,500.00``, ``Mary Ann``)."""
    is_slot = slot_types != LITERAL
    is_continuation = is_slot & (slot_types == words.previous(slot_types))
    starts = np.flatnonzero(~is_continuation)
    slot_words = np.flatnonzero(is_slot)
    word_hashes = mix64(
        keys[slot_words] + 3 * keys[slot_words - 1] * is_continuation[slot_words]
    )
    slot_hashes = np.add.reduceat(
        word_hashes, np.flatnonzero(~is_continuation[slot_words])
    )
    tokens = keys[starts]
    values = np.zeros(len(starts), np.int64)
    slot_mask = is_slot[starts]
    tokens[slot_mask] = slot_types[starts][slot_mask]
    values[slot_mask] = (slot_hashes << 2 | tokens[slot_mask]).view(np.int64)
    return Templates(tokens, values, np.searchsorted(starts, words.offsets))


@cache
def _build_word_list_lookup() -> tuple[pd.Index, np.ndarray]:
    """Return the word keys and their list membership mask. A miss (index -1) matches no list."""
    units = _UNIT_WORDS.split()
    plurals = [f"{unit}s" for unit in units]
    word_lists = [
        _NUMBER_WORDS.split(),
        units + plurals,
        _SENTENCE_STARTERS.split(),
        _PRONOUNS.split(),
    ]
    list_ids = np.append(
        np.repeat(np.arange(len(word_lists)), list(map(len, word_lists))), -1
    )
    keys = compute_word_keys(word for words in word_lists for word in words)
    return pd.Index(keys), list_ids == np.arange(len(word_lists))[:, None]
