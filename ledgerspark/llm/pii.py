"""Detect and redact PII with regex patterns and a skip-chain conditional random field (CRF).

Patterns detect PII that can be validated. Their matches fix the labels of the matched words, and
the CRF jointly labels the rest: names, secrets, and numbers that miss a pattern or fail validation.
Skip edges link mentions within a document, so ``Mrs. Okafor`` helps identify a bare ``OKAFOR``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from ledgerspark.llm import crf
from ledgerspark.llm.corpus import sample_texts
from ledgerspark.llm.pii_patterns import Span, extract_digits, find_matches
from ledgerspark.llm.skip_chain import (
    CODE_SHAPES,
    NAME_SHAPES,
    Cue,
    Label,
    SkipChain,
    prior_weights,
)
from ledgerspark.llm.tasks import map_text_batches, sanitise_text

_SPANS_SCHEMA = "array<struct<kind string, start int, end int, by_pattern boolean>>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)
# Reject fragments that cannot identify anyone, such as an area code repeated on its own.
_PII_CHECKS = {
    "ip": lambda value: value.count(".") >= 3,
    "card": lambda value: len(extract_digits(value)) >= 12,
    "phone": lambda value: len(extract_digits(value)) >= 7,
    "name": lambda value: len(value) >= 2,
    "secret": lambda value: len(value) >= 6,
}


def fit_tagger(
    docs: DataFrame, annotations: str | None = None, sample_bytes: int = 1 << 20
) -> crf.Weights:
    """Train the CRF on a sample of whole documents. An empty sample returns the prior weights.

    Args:
        annotations: Column listing the ``kind``, ``start`` and ``end`` of every PII span in a
            text; rows where it is null are skipped. If omitted, patterns and cue words provide weak
            labels for texts that contain digits, and uncertain labels are marginalised out.
        sample_bytes: Size of the training sample. Bounds the data collected to the driver.
    """
    if annotations:
        spans = col(annotations)
        eligible = docs.filter(spans.isNotNull()).select(
            "doc_id", "text", spans.alias("spans")
        )
    else:
        eligible = docs.select("doc_id", "text").filter(col("text").rlike("[0-9]"))
    sample = (
        sample_texts(eligible, sample_bytes)
        .withColumn("text", sanitise_text("text"))
        .drop("doc_id")
    )
    sample = sample.distinct().toArrow().sort_by("text")
    texts = sample["text"].combine_chunks()
    chain = SkipChain(texts, _find_pattern_spans(texts.to_pylist(), passing=True))
    if annotations:
        annotated = sample["spans"].to_pylist()
        spans = (
            [Span(*map(span.get, Span._fields)) for span in doc_spans]
            for doc_spans in annotated
        )
        observed = _one_hot_mask(chain.labels_of(spans))
    else:
        observed = _weak_labels(chain, texts.to_pylist())
    return crf.train(chain.graph, observed, prior_weights())


def find_personal_data(docs: DataFrame, weights: crf.Weights) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` of each input row, with spans sorted by start and kind.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``by_pattern``
    flag. Pattern matches may overlap each other; spans predicted by the CRF overlap no other span.
    A null or empty text has no spans. Other columns are ignored, and nothing is shuffled.
    """

    def tag_batch(texts: pa.Array) -> pa.Array:
        rows = [
            [(*span, by_pattern) for span, by_pattern in spans]
            for spans in _tag(texts, weights)
        ]
        return pa.array(rows, pa.list_(_SPAN_TYPE))

    return docs.select(
        "doc_id", map_text_batches(tag_batch, _SPANS_SCHEMA).alias("spans")
    )


def redact(docs: DataFrame, weights: crf.Weights) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged. Null texts, texts without PII and other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, _tag(texts, weights), strict=True)
        redacted = [
            _redact_text(text.as_py(), spans) if spans else None
            for text, spans in pairs
        ]
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", coalesce(map_text_batches(redact_batch, "string"), "text")
    )


def _tag(texts: pa.Array, weights: crf.Weights) -> list[list[tuple[Span, bool]]]:
    """Return the sorted ``(span, by_pattern)`` pairs for each text."""
    strings = texts.to_pylist()
    pattern_spans = _find_pattern_spans(strings, passing=True)
    chain = SkipChain(texts, pattern_spans)
    is_unlabelled = chain.fixed == Label.NONE
    allowed = np.where(is_unlabelled, chain.graph.allowed, _one_hot_mask(chain.fixed))
    labels = crf.marginals(chain.graph, weights, allowed).argmax(axis=0)

    detections = [[(span, True) for span in doc_spans] for doc_spans in pattern_spans]
    for row, span in chain.spans_of(np.where(is_unlabelled, labels, Label.NONE)):
        if _PII_CHECKS[span.kind](strings[row][span.start : span.end]):
            detections[row].append((span, False))
    return [
        sorted(doc_spans, key=lambda entry: entry[0].order())
        for doc_spans in detections
    ]


def _weak_labels(chain: SkipChain, texts: Sequence[str]) -> np.ndarray:
    """Return a mask of the labels that the heuristic rules allow for each node."""
    labels = chain.fixed.copy()
    failed = chain.labels_of(_find_pattern_spans(texts, passing=False))
    has_name_shape = np.isin(chain.shapes, NAME_SHAPES)
    labels[has_name_shape & (chain.cues == Cue.TITLE)] = Label.NAME
    labels[np.isin(chain.shapes, CODE_SHAPES) & (chain.cues == Cue.SECRET)] = (
        Label.SECRET
    )

    is_candidate = (
        (labels != Label.NONE) | (failed != Label.NONE) | (chain.cues > Cue.LINK)
    )
    for group_ids in (chain.runs, chain.groups, chain.runs):
        is_candidate = np.isin(group_ids, group_ids[is_candidate])
    is_unknown = (labels == Label.NONE) & (
        is_candidate | has_name_shape & ~chain.is_ordinary
    )
    return np.where(is_unknown, chain.graph.allowed, _one_hot_mask(labels))


def _find_pattern_spans(texts: Sequence[str], passing: bool) -> list[list[Span]]:
    return [
        [span for span, is_valid in find_matches(text) if is_valid == passing]
        for text in texts
    ]


def _one_hot_mask(labels: np.ndarray) -> np.ndarray:
    return labels == np.arange(len(Label))[:, None]


def _redact_text(text: str, spans: Sequence[tuple[Span, bool]]) -> str:
    parts, cursor = [], 0
    for span, _ in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
