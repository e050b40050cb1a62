"""Skip-chain CRF graph and prior weights for a batch of texts (Sutton and McCallum, 2004).

Nodes are the words that could be PII. A plain word (lowercase or in a caseless script) is a node if
it follows a name or secret cue, or matches another node in the same text. The remaining words have
a fixed label and break the chain. Chain edges connect adjacent words within a name or a number.
Skip edges connect mentions of a word at any distance, ignoring case and a trailing s: each mention
links to the previous one and to the first. They form cycles, and their number grows only linearly
with text length.

Plain mentions of a word without a cue are its *repeats*. They carry no independent evidence, so
they share one node and one skip edge, which prevents them from outweighing the other mentions.
"""

from collections.abc import Iterable, Iterator
from enum import IntEnum
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa

from ledgerspark.llm import crf
from ledgerspark.llm.arrays import mix64, is_run_start
from ledgerspark.llm.pii_patterns import Span
from ledgerspark.llm.words import DIGIT, LOWER, UPPER, Words, compute_word_keys

Label = IntEnum("Label", "NONE EMAIL IP CARD PHONE NAME SECRET", start=0)
Cue = IntEnum("Cue", "NONE LINK TITLE NAMING SECRET PHONE CARD", start=0)
# OPENER is a capitalised word at the start of a sentence. The CODE shapes mix letters and digits.
Shape = IntEnum(
    "Shape",
    "PLAIN CAPITALISED OPENER CAPITALS SHORT_CODE LONG_CODE DIGITS_1 DIGITS_3 DIGITS_5 DIGITS_13",
    start=0,
)
NAME_SHAPES = [Shape.CAPITALISED, Shape.OPENER, Shape.CAPITALS]
CODE_SHAPES = [Shape.SHORT_CODE, Shape.LONG_CODE]
NUMBER_SHAPES = [Shape.DIGITS_1, Shape.DIGITS_3, Shape.DIGITS_5, Shape.DIGITS_13]

# Cue words that precede PII in English, German, French and Spanish. A linking word may appear
# between the cue and the value.
_CUE_WORDS = {
    Cue.LINK: "is ist est es number no nr",
    Cue.TITLE: "mr mrs ms dr prof herr frau monsieur madame mme señor señora sr sra",
    Cue.NAMING: "name named dear signed nom nombre",
    Cue.SECRET: "password passwd passphrase secret token key apikey passwort contraseña",
    Cue.PHONE: "phone telephone tel mobile fax telefon téléphone teléfono",
    Cue.CARD: "card visa mastercard amex karte carte tarjeta",
}
# Titles that indicate a name even in lowercase, unlike those in "5 ms later" or "my prof said".
_SURE_TITLES = "mr mrs mme sra"
_SURE_WITH_FULL_STOP = "dr prof ms"
# Words that follow a title without being a name, as in "Mr. and Mrs. Okafor".
_FUNCTION_WORDS = """a an and are as at but by for from had has in is near of on or the to was were
    with und oder et ou de y o"""
_SENTENCE_ENDS = [ord(char) for char in ".!?\n"]
_NAME_JOINERS = [ord(char) for char in " -'"]
_NUMBER_JOINERS = [ord(char) for char in " -.()/"]
_PHONE_OPENERS = [ord(char) for char in "+("]
_MIN_SKIP_LENGTH = 3

# Feature templates: shape crossed with is_ordinary; cue crossed with shape; the ASCII characters
# before and after a number; and the number format, as group (up to 7) and digit (up to 23) counts.
_TEMPLATE_OFFSETS = np.cumsum(
    [0, 2 * len(Shape), len(Cue) * len(Shape), 128, 128, 8 * 24]
)
# A number's format is a stronger signal than its context.
_FORM_VALUE = 3


class SkipChain:
    """The skip-chain graph for a batch of texts, with the character offsets of its nodes.

    Attributes:
        fixed: Each node's ``Label`` from ``known_spans``. Chains do not extend beyond these spans.
        shapes, cues: Each node's ``Shape`` and the ``Cue`` that precedes it.
        runs, groups: Each node's chain id and mention group id.
        is_ordinary: Whether the word also appears in lowercase in the same text.
    """

    def __init__(self, texts: pa.Array, known_spans: Iterable[Iterable[Span]] = ()):
        words = Words(texts)
        cue_keys, cue_kinds = _build_cue_lookup()
        word_cues = cue_kinds[cue_keys.get_indexer(words.keys)]
        cues = words.previous(word_cues)
        for _ in range(2):
            cues = np.where(cues == Cue.LINK, words.previous(cues), cues)
        is_plain = words.first | words.rest == LOWER
        self._points = words.points
        self._text_starts = words.text_starts
        fixed = self._labels_between(words.starts, words.ends, known_spans)
        is_unlabelled = fixed == Label.NONE
        is_cue = word_cues > Cue.LINK
        has_name_cue = (
            ((cues == Cue.TITLE) | (cues == Cue.NAMING)) & is_plain & is_unlabelled
        )
        is_node = (~is_plain | (cues == Cue.SECRET) | has_name_cue) & ~is_cue
        cues[has_name_cue] = _plain_name_cues(words, np.flatnonzero(has_name_cue))

        last_pos = words.ends - 1
        stems = words.keys_without(
            last_pos[words.points[last_pos] | 0x20 == ord("s")]
        ) + mix64(words.rows)
        is_short = words.ends - words.starts < _MIN_SKIP_LENGTH
        repeats, sources = _find_repeated_mentions(
            stems, cues, is_node, is_unlabelled & ~is_short & ~is_cue
        )
        sources, first_idx, inverse = np.unique(
            sources, return_index=True, return_inverse=True
        )
        nodes = np.sort(np.append(np.flatnonzero(is_node), repeats[first_idx]))
        repeat_edges = np.searchsorted(nodes, [sources, repeats[first_idx]])
        repeat_spans = [
            repeat_edges[1][inverse],
            words.starts[repeats],
            words.ends[repeats],
        ]
        self._is_echo = ~is_node[nodes]
        self._later_echoes = np.delete(repeat_spans, first_idx, axis=1)

        self._starts = words.starts[nodes]
        self._ends = words.ends[nodes]
        self.cues = cues[nodes]
        self.shapes = _classify_word_shapes(words, nodes)
        self.fixed = fixed[nodes]
        chain = self._chain_edges()
        self.runs = np.cumsum(~np.isin(np.arange(len(nodes)), chain[1])) - 1

        self.is_ordinary = pd.Index(stems[nodes]).isin(stems[is_plain])
        self.groups = pd.factorize(
            np.where(is_short[nodes], mix64(nodes), stems[nodes])
        )[0]
        mentions = np.flatnonzero(~self._is_echo)
        skip = np.hstack([mentions[_skip_edges(self.groups[mentions])], repeat_edges])
        self.graph = crf.Graph(
            *self._features(), _ALLOWED_LABELS[:, self.shapes], (chain, skip)
        )

    def labels_of(self, spans: Iterable[Iterable[Span]]) -> np.ndarray:
        """Convert the spans of each text to one ``Label`` per node."""
        return self._labels_between(self._starts, self._ends, spans)

    def spans_of(self, labels: np.ndarray) -> Iterator[tuple[int, Span]]:
        """Yield ``(row, span)`` for each run of one PII label in a chain and each PII repeat."""
        first_nodes = np.flatnonzero(is_run_start(labels) | is_run_start(self.runs))
        last_nodes = np.append(first_nodes, len(labels))[1:] - 1
        spans = np.hstack(
            [
                [first_nodes, self._starts[first_nodes], self._ends[last_nodes]],
                self._later_echoes,
            ]
        )
        for node, start, end in spans.T[labels[spans[0]] != Label.NONE]:
            row = np.searchsorted(self._text_starts, start, "right") - 1
            if labels[node] == Label.PHONE:
                start -= self._points[start - 1] in _PHONE_OPENERS
            start, end = np.array([start, end]) - self._text_starts[row]
            yield row, Span(Label(labels[node]).name.lower(), int(start), int(end))

    def _labels_between(
        self, starts: np.ndarray, ends: np.ndarray, spans: Iterable[Iterable[Span]]
    ) -> np.ndarray:
        labels = np.zeros(len(starts), np.int64)
        for text_start, text_spans in zip(self._text_starts, spans, strict=False):
            for kind, start, end in text_spans:
                first = np.searchsorted(ends, text_start + start, "right")
                labels[first : np.searchsorted(starts, text_start + end)] = Label[
                    kind.upper()
                ]
        return labels

    def _chain_edges(self) -> np.ndarray:
        gaps = self._starts[1:] - self._ends[:-1]
        separators = self._points[[self._ends[:-1], self._starts[1:] - 1]]
        # Thirteen or more digits form a complete number, not a digit group within one.
        is_group = np.isin(self.shapes, NUMBER_SHAPES) & (
            self.shapes != Shape.DIGITS_13
        )
        is_name = np.isin(self.shapes, NAME_SHAPES)
        in_number = (
            is_group[:-1]
            & is_group[1:]
            & np.isin(separators, _NUMBER_JOINERS).all(axis=0)
        )
        in_name = is_name[:-1] & is_name[1:] & np.isin(separators[0], _NAME_JOINERS)
        is_joined = in_number & (gaps <= 2) | in_name & (gaps == 1)
        sources = np.flatnonzero(is_joined & (self.fixed[:-1] == self.fixed[1:]))
        return np.array([sources, sources + 1])

    def _features(self) -> tuple[np.ndarray, np.ndarray]:
        digits = (self._ends - self._starts) * np.isin(self.shapes, NUMBER_SHAPES)
        run_digits = np.bincount(self.runs, digits).astype(np.int64)
        format_ids = (
            24 * np.bincount(self.runs).clip(max=7) + run_digits.clip(max=23)
        )[self.runs]
        prev_chars, next_chars = self._points[[self._starts - 1, self._ends]].clip(
            max=127
        )
        shape_ids, cue_ids = (
            kinds * len(Shape) + self.shapes for kinds in (self.is_ordinary, self.cues)
        )
        features = np.array([shape_ids, cue_ids, prev_chars, next_chars, format_ids])
        # Mentions of a word share one shape potential because repetition adds no evidence.
        # A single cue can therefore outweigh any number of mentions without one.
        has_evidence = ~self._is_echo
        mention_weight = (
            has_evidence / np.bincount(self.groups, has_evidence)[self.groups]
        )
        number_weight = mention_weight * (digits > 0)
        has_cue = has_evidence & (self.cues != Cue.NONE)
        values = [
            mention_weight,
            has_cue,
            number_weight,
            number_weight,
            _FORM_VALUE * number_weight,
        ]
        return features + _TEMPLATE_OFFSETS[:-1, None], np.array(values, np.float32)


def prior_weights() -> crf.Weights:
    """Return the prior CRF weights, which treat a word as PII only when a cue indicates it."""
    node_weights = np.zeros((len(Label), _TEMPLATE_OFFSETS[-1]))
    shape_weights = node_weights[:, : _TEMPLATE_OFFSETS[1]]
    shape_weights[Label.NONE + 1 :] = -4
    shape_weights[Label.NAME, Shape.CAPITALISED] = -1.5
    for label, cue, shapes, weight in (
        (Label.NAME, Cue.TITLE, [Shape.PLAIN, *NAME_SHAPES], 14),
        (Label.NAME, Cue.NAMING, [Shape.CAPITALISED], 10),
        (Label.SECRET, Cue.SECRET, CODE_SHAPES, 10),
        (Label.PHONE, Cue.PHONE, NUMBER_SHAPES, 24),
        (Label.CARD, Cue.CARD, NUMBER_SHAPES, 24),
    ):
        node_weights[
            label, _TEMPLATE_OFFSETS[1] + cue * len(Shape) + np.array(shapes)
        ] = weight
    label_mismatch = 1 - np.eye(len(Label))
    chain = -16 * label_mismatch
    skip = -6 * label_mismatch
    chain[Label.NAME, Label.NONE], chain[Label.NONE, Label.NAME] = -8, -2
    return crf.Weights(node_weights, np.array([chain, skip]))


def _build_allowed_labels() -> np.ndarray:
    """Build the mask of allowed labels (rows) per shape. Pattern matches can override it."""
    allowed = np.zeros((len(Label), len(Shape)), bool)
    allowed[[Label.NONE, Label.SECRET]] = True
    allowed[Label.NAME, [Shape.PLAIN, *NAME_SHAPES]] = True
    allowed[np.ix_([Label.IP, Label.CARD, Label.PHONE], NUMBER_SHAPES)] = True
    return allowed


_ALLOWED_LABELS = _build_allowed_labels()


@cache
def _build_cue_lookup() -> tuple[pd.Index, np.ndarray]:
    """Return the cue word keys and their kinds. A lookup miss (index -1) maps to ``Cue.NONE``."""
    cue_by_word = {
        word: cue for cue, words in _CUE_WORDS.items() for word in words.split()
    }
    return pd.Index(compute_word_keys(cue_by_word)), np.array(
        [*cue_by_word.values(), Cue.NONE]
    )


def _plain_name_cues(words: Words, candidates: np.ndarray) -> np.ndarray:
    """Classify the name cue before each plain word as ``TITLE`` if unambiguous, else ``NAMING``.

    Lowercase is evidence against a name, so ambiguous cue weights are learnt from annotations.
    """

    def is_in_list(indices: np.ndarray, word_list: str) -> np.ndarray:
        return np.isin(words.keys[indices], compute_word_keys(word_list.split()))

    titles = candidates - 1
    has_full_stop = words.points[words.ends[titles]] == ord(".")
    is_caseless = ~np.strings.islower(
        words.points[words.starts[candidates]].view("<U1")
    )
    is_likely = is_caseless | has_full_stop & is_in_list(titles, _SURE_WITH_FULL_STOP)
    could_be_unit = words.previous(words.first)[titles] == DIGIT
    is_unambiguous = is_in_list(titles, _SURE_TITLES) | is_likely & ~could_be_unit
    return np.where(
        is_unambiguous & ~is_in_list(candidates, _FUNCTION_WORDS), Cue.TITLE, Cue.NAMING
    )


def _find_repeated_mentions(
    stems: np.ndarray, cues: np.ndarray, is_node: np.ndarray, can_link: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-node words that share a stem with a node, and the source node for each.

    The source is the first matching node with a cue, or the first match if none has a cue.
    """
    nodes = np.flatnonzero(can_link & is_node)
    non_nodes = np.flatnonzero(can_link & ~is_node)
    nodes = nodes[np.argsort(cues[nodes] <= Cue.LINK, kind="stable")]
    unique_stems, first_idx = np.unique(stems[nodes], return_index=True)
    match_idx = pd.Index(unique_stems).get_indexer(stems[non_nodes])
    return non_nodes[match_idx >= 0], nodes[first_idx[match_idx[match_idx >= 0]]]


def _classify_word_shapes(words: Words, nodes: np.ndarray) -> np.ndarray:
    flags = (words.first | words.rest)[nodes]
    starts = words.starts[nodes]
    lengths = words.ends[nodes] - starts
    is_sentence_start = np.isin(
        words.points[[starts - 1, starts - 2]], _SENTENCE_ENDS
    ).any(axis=0)
    cases = [
        (
            flags == DIGIT,
            Shape.DIGITS_1 + np.searchsorted([3, 5, 13], lengths, "right"),
        ),
        (flags & DIGIT > 0, np.where(lengths < 16, Shape.SHORT_CODE, Shape.LONG_CODE)),
        (flags == LOWER, Shape.PLAIN),
        (flags == UPPER, Shape.CAPITALS),
        (is_sentence_start, Shape.OPENER),
    ]
    return np.select(*zip(*cases, strict=True), Shape.CAPITALISED)


def _skip_edges(groups: np.ndarray) -> np.ndarray:
    order = np.argsort(groups, kind="stable")
    is_first = is_run_start(groups[order])
    after_first = np.flatnonzero(~is_first)
    after_second = after_first[~is_first[after_first - 1]]
    first_mentions = order[is_first][np.cumsum(is_first) - 1]
    edges_to_previous = order[after_first - 1], order[after_first]
    edges_to_first = first_mentions[after_second], order[after_second]
    return np.hstack([edges_to_previous, edges_to_first])
