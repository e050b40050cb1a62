"""Document quality scoring with k-nearest neighbours in a latent semantic space.

Texts are vectorised by feature hashing, weighted by IDF and projected onto the top components of
the labelled texts (latent semantic analysis). The labelled vectors are broadcast and each batch of
documents is multiplied by all of them, so the neighbour search is exact and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, xxhash64

from ledgerspark.llm.arrays import mix64
from ledgerspark.llm.tasks import map_text_batches
from ledgerspark.llm.words import Words

# Hash bucket counts for the three feature groups: words, word styles and characters.
_WORDS, _STYLES, _CHARACTERS = 384, 512, 128
_TERMS = _WORDS + _STYLES + _CHARACTERS
# Quantising to this step makes dot products of unit vectors exact in any summation order, so
# identical texts tie exactly regardless of their position.
_QUANTISATION_STEP = 2.0**-24
_SCORING_BATCH_SIZE = 256


@dataclass(frozen=True)
class NeighbourModel:
    """Labelled unit vectors and the projection from term vectors into their embedding space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit vector for each text, or a zero vector if the text is empty."""
        return _normalise_and_quantise(_term_vectors(texts) @ self.projection)

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the mean label of each vector's neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = np.full(len(vectors), self.labels.mean())
        kth = -min(neighbours, len(self.labels))
        for start in range(0, len(vectors), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            similarities = vectors[batch] @ self.vectors.T
            cutoff = np.maximum(
                np.partition(similarities, kth)[:, [kth]], _QUANTISATION_STEP
            )
            rows, neighbour_idx = np.divmod(
                np.flatnonzero(similarities >= cutoff), len(self.labels)
            )
            weights = similarities[rows, neighbour_idx]
            total_weight = np.bincount(rows, weights, len(similarities))
            positive_weight = np.bincount(
                rows, weights * self.labels[neighbour_idx], len(similarities)
            )
            np.divide(
                positive_weight, total_weight, out=scores[batch], where=total_weight > 0
            )
        return scores


def fit_neighbours(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 64
) -> NeighbourModel:
    """Fit a nearest-neighbour model on labelled documents, ignoring rows with a null id or label.

    Args:
        labels: ``doc_id`` and a ``label`` of 0 or 1. Multiple labels for an id are averaged.
        max_examples: Maximum number of training documents, sampled by a hash of their id.
            This bounds the amount of data that is collected and broadcast.
    """
    sample_order = [xxhash64("doc_id"), "doc_id"]
    labelled = (
        labels.select("doc_id", "label").dropna().join(docs, "doc_id", "left_semi")
    )
    mean_labels = labelled.groupBy("doc_id").agg(avg("label").alias("label"))
    examples = (
        docs.select("doc_id", "text")
        .join(
            broadcast(mean_labels.orderBy(*sample_order).limit(max_examples)), "doc_id"
        )
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select(
            "doc_id",
            "label",
            map_text_batches(_term_vectors_as_arrow, "array<float>").alias("terms"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    terms = examples["terms"].combine_chunks().flatten().to_numpy().reshape(-1, _TERMS)
    idf = 1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))
    tfidf = _normalise_and_quantise(terms * idf)
    eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = (
        idf[:, None]
        * eigenvectors[:, eigenvalues > _QUANTISATION_STEP][:, -dimensions:]
    )
    return NeighbourModel(
        projection,
        _normalise_and_quantise(terms @ projection),
        examples["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame, model: NeighbourModel, neighbours: int = 7
) -> DataFrame:
    """Return ``doc_id`` and ``score``, the estimated probability of label 1, for each input row.

    All neighbours tied with the k-th are included. A text with no similar examples, such as a null
    or empty one, gets the mean label, or 0.5 if there are no labels. Other columns are ignored.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be positive")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_model.value.vote(broadcast_model.value.embed(texts), neighbours)
        )

    return docs.select("doc_id", map_text_batches(score_batch, "double").alias("score"))


def _term_vectors_as_arrow(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(_term_vectors(texts).ravel(), _TERMS)


def _term_vectors(texts: pa.Array) -> np.ndarray:
    """Return square-root term frequencies, normalised so each feature group has equal weight."""
    words = Words(texts)
    lengths = np.diff(words.text_starts) - 1
    characters = np.delete(words.points[:-1], words.text_starts - 1)
    feature_groups = [
        (words.rows, words.keys, _WORDS),
        (words.rows, _hash_style_features(words), _STYLES),
        (np.repeat(np.arange(len(texts)), lengths), characters, _CHARACTERS),
    ]
    frequencies = []
    for rows, terms, num_buckets in feature_groups:
        flat_idx = rows * num_buckets + (terms % num_buckets).astype(np.int64)
        counts = np.bincount(flat_idx, minlength=len(texts) * num_buckets).reshape(
            -1, num_buckets
        )
        frequencies.append(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    return np.sqrt(np.hstack(frequencies), dtype=np.float32)


def _hash_style_features(words: Words) -> np.ndarray:
    """Hash each word's case, the two characters that follow it, and whether it is a repeat."""
    prev_keys = words.previous(words.keys)
    trigrams = (
        mix64(mix64(mix64(words.rows) + words.previous(prev_keys)) + prev_keys)
        + words.keys
    )
    repeat_flags = (words.keys == prev_keys) + 2 * pd.Index(trigrams).duplicated()
    next_starts = np.append(words.starts, len(words.points))[1:]
    style = mix64(repeat_flags * 64 + words.first * 8 + words.rest)
    for positions in (words.ends, words.ends + 1):
        style = mix64(style + words.points[positions] * (positions < next_starts))
    return style


def _normalise_and_quantise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        np.rint(vectors / np.maximum(norms, _QUANTISATION_STEP) / _QUANTISATION_STEP)
        * _QUANTISATION_STEP
    )
