"""A memory-mapped trie of word n-grams with Elias-Fano encoded levels.

Based on Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (SIGIR 2017).
Each level sorts its nodes by parent, then by word. The pointers to each parent's first child are
already monotonic. Word ids are made monotonic by adding the last stored value of the previous
context. A child is then found by a successor search for that sum.
"""

import mmap
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from ledgerspark.llm import elias_fano
from ledgerspark.llm.arrays import lengths_to_offsets, is_run_start

# Sentinel code for an n-gram that is not in the trie.
ABSENT = 0
# The other 255 codes are evenly spaced log10 probabilities, shared by all shards of a model.
LOG_STEP = 0.05
PROBABILITIES = np.append(0.0, 10.0 ** (-LOG_STEP * np.arange(255)))

_SECTIONS_PER_LEVEL = 4


class Nodes(NamedTuple):
    """The sorted nodes of one level. Word ids are 1-based; unused fields are empty arrays."""

    parents: np.ndarray
    words: np.ndarray
    probabilities: np.ndarray
    backoffs: np.ndarray


def serialize(levels: Iterable[Nodes]) -> bytes:
    """Serialize a trie, quantising each probability and back-off weight to one byte."""
    sections, num_contexts = [], 1
    for level in levels:
        pointers = lengths_to_offsets(
            np.bincount(level.parents, minlength=num_contexts)
        )
        deltas = np.where(
            is_run_start(level.parents), level.words, np.diff(level.words, prepend=0)
        )
        sections += [
            elias_fano.encode(pointers),
            elias_fano.encode(lengths_to_offsets(deltas)),
        ]
        sections += [_quantise(level.probabilities), _quantise(level.backoffs)]
        num_contexts = len(level.words)
    aligned = [section + bytes(-len(section) % 8) for section in sections]
    return b"".join([np.array([len(aligned), *map(len, aligned)], "<i8"), *aligned])


class Level:
    """One level of a memory-mapped trie. Node ids are 1-based; node 0 holds the ``ABSENT`` codes."""

    def __init__(self, sections: Sequence[np.ndarray]):
        self._pointers, self._words = map(elias_fano.EliasFano, sections[:2])
        self.probabilities, self.backoffs = sections[2:]

    def children(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, word) pair, or 0 if there is none."""
        valid = np.flatnonzero(parents)
        is_new = is_run_start(parents[valid])
        contexts = parents[valid][is_new]
        inverse = np.cumsum(is_new) - 1
        lower = self._pointers.at(contexts - 1)
        upper = self._pointers.at(contexts)
        node, is_equal = self._words.successors(
            self._words.at(lower)[inverse] + words[valid]
        )
        nodes = np.zeros_like(parents)
        nodes[valid] = node * (
            is_equal & (lower[inverse] < node) & (node <= upper[inverse])
        )
        return nodes


class NgramTrie:
    """A memory-mapped trie that is searched in place, without deserializing its levels."""

    def __init__(self, content: bytes | memoryview):
        # An anonymous mmap needs no local directory and frees its pages when the shard is done.
        buffer = mmap.mmap(-1, len(content))
        buffer.write(content)
        mapped = np.frombuffer(memoryview(buffer).toreadonly(), np.uint8)
        header = mapped.view("<i8")
        sizes = header[1 : 1 + header[0]]
        sections = np.split(mapped[8 * (1 + len(sizes)) :], np.cumsum(sizes)[:-1])
        starts = range(0, len(sections), _SECTIONS_PER_LEVEL)
        self.levels = [
            Level(sections[start : start + _SECTIONS_PER_LEVEL]) for start in starts
        ]

    def walk(self, windows: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the node of each window's prefix at every level. Sorted windows share lookups."""
        nodes = np.ones(len(windows[0]), np.int64)
        is_new = np.zeros(len(nodes), bool)
        for level, words in zip(self.levels, windows, strict=True):
            is_new |= is_run_start(words)
            nodes = level.children(nodes[is_new], words[is_new])[np.cumsum(is_new) - 1]
            yield nodes


def _quantise(probabilities: np.ndarray) -> bytes:
    codes = np.minimum(1 + np.rint(-np.log10(probabilities) / LOG_STEP), 255)
    return bytes([ABSENT]) + codes.astype(np.uint8).tobytes()
