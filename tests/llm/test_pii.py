"""Tests for PII patterns, CRF belief propagation and redaction. All PII here is synthetic."""

import hashlib
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm import crf, pii, queries
from ledgerspark.llm.pii_patterns import PATTERN_KINDS, Span, find_matches
from ledgerspark.llm.skip_chain import SkipChain, prior_weights
from tests.helpers import values
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows

FRAGMENTS = [*"a.@-+ ()0é", "x.org", "255", "256", "1.2", "0007."]
FRAGMENTS += ["4111 1111 1111 1111", "+1 5550100"]
LETTER = "Mrs. Ada Okafor wrote from Lagos. The reply went to OKAFOR. Okafors answer came later."


def passes_luhn_check(digits):
    return (
        sum(sum(divmod(int(d) << i % 2, 10)) for i, d in enumerate(digits[::-1])) % 10
        == 0
    )


def reference_matches(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) < 256,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda _, digits: 14 <= len(digits) <= 19 and passes_luhn_check(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=Span.order)


def redact_texts(spark, weights, *texts):
    return values(pii.redact(documents(spark, texts), weights), "text", "doc_id")


@pytest.fixture(scope="module")
def weights(small_docs):
    return pii.fit_tagger(small_docs)


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_linear_time_matcher_agrees_with_reference_regexes(text):
    spans = [span for span, is_valid in find_matches(text) if is_valid]
    assert sorted(spans, key=Span.order) == reference_matches(text)


@pytest.mark.parametrize(
    "text, tolerance",
    [("so Ada Lee met Lee", 1e-3), ("so Ada Lee met Ada Lee and Lee", 0.05)],
)
def test_marginals_are_exact_on_trees_and_approximate_on_loopy_graphs(text, tolerance):
    graph = SkipChain(pa.array([text])).graph
    prior = prior_weights()
    rng = np.random.default_rng(0)
    weights = crf.Weights(
        *(rng.normal(0, 0.5, part.shape) for part in (prior.nodes, prior.edges))
    )
    node_scores = (weights.nodes[:, graph.features] * graph.values).sum(axis=1)
    exact = np.zeros(node_scores.shape)
    nodes = np.arange(node_scores.shape[1])
    for labels in map(np.array, product(*map(np.flatnonzero, graph.allowed.T))):
        edge_scores = [
            weights.edges[kind][tuple(labels[endpoints])]
            for kind, endpoints in enumerate(graph.edges)
        ]
        exact[labels, nodes] += np.exp(
            node_scores[labels, nodes].sum() + np.concatenate(edge_scores).sum()
        )
    marginals = crf.marginals(graph, weights, graph.allowed)
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def test_skip_edges_propagate_names_only_within_a_document(spark, weights):
    long_text = "we asked Okafor and " * 200 + "then Dr Okafor left"
    assert redact_texts(spark, weights, LETTER, "It went to Okafor.", long_text) == [
        "Mrs. [NAME] wrote from Lagos. The reply went to [NAME]. [NAME] answer came later.",
        "It went to Okafor.",
        long_text.replace("Okafor", "[NAME]"),
    ]
    linear_chain = replace(
        weights, edges=weights.edges * np.array([1, 0])[:, None, None]
    )
    assert redact_texts(spark, linear_chain, LETTER) == [
        LETTER.replace("Ada Okafor", "[NAME]")
    ]


def test_detects_names_in_lowercase_and_caseless_scripts(spark, weights):
    cases = {
        "Mrs. Okafor wrote, so ask okafor": "Mrs. [NAME] wrote, so ask [NAME]",
        "ask okafor, " * 3000 + "Dear Okafor": "ask [NAME], " * 3000 + "Dear [NAME]",
        "mrs. okafor sent okafors file": "mrs. [NAME] sent [NAME] file",
        "Dr Okafor, okafor@x.org, or okafor": "Dr [NAME], [EMAIL], or [NAME]",
        "Dr 김민수 wrote, so ask 김민수": "Dr [NAME] wrote, so ask [NAME]",
        "Mr. and Mrs. Okafor wrote and left": "Mr. and Mrs. [NAME] wrote and left",
    }
    unchanged = ["ask okafor", "5 ms later my prof said the name changed"]
    unchanged += ["The end" + " of the road" * 20_000]
    assert redact_texts(spark, weights, *cases, *unchanged) == [
        *cases.values(),
        *unchanged,
    ]


def test_tagger_learns_lowercase_names_from_annotations(spark):
    rows = [(n, f"signed okafor on day {n}", [("name", 7, 13)]) for n in range(30)]
    schema = "doc_id bigint, text string, marks array<struct<kind string, start int, end int>>"
    weights = pii.fit_tagger(spark.createDataFrame(rows, schema), "marks")
    assert redact_texts(spark, weights, "signed moreau, ask moreau") == [
        "signed [NAME], ask [NAME]"
    ]


def test_crf_detects_pii_missed_by_patterns_and_ignores_other_numbers(spark, weights):
    cases = {
        "ring +1 (212) 555-0100 or just 555-0100 in town": "ring [PHONE] or just [PHONE] in town",
        "paid with 4111111111111112 today": "paid with [CARD] today",
        "the password is hunter22, so type hunter22": "the password is [SECRET], so type [SECRET]",
        "phone number is 030 5550 1234.": "phone number is [PHONE].",
        "so +1 (212) 555-0100 198.51.100.27 and": "so [PHONE] [IP] and",
        "so +1 (212) 555-0100 4111111111111111 and": "so [PHONE] [CARD] and",
        "to a.b@10.0.0.1 now": "to [EMAIL] now",
    }
    unchanged = ["Version 2.0 of 2024-05-03 cost 1,250.75 in 12.05.2024."]
    unchanged += ["Pi is 3.14159 or 1234567."]
    assert redact_texts(spark, weights, *cases, *unchanged) == [
        *cases.values(),
        *unchanged,
    ]
    assert redact_texts(spark, prior_weights(), "with 4111111111111112") == [
        "with 4111111111111112"
    ]


def test_tagger_learns_new_phone_format_from_annotations(spark):
    rows = [
        (n, f"on {700 + n}-{4000 + n} in {1990 + n}", [("phone", 3, 11)])
        for n in range(30)
    ]
    schema = "doc_id bigint, text string, marks array<struct<kind string, start int, end int>>"
    weights = pii.fit_tagger(
        spark.createDataFrame([*rows, (99, "x", None)], schema), "marks"
    )
    assert redact_texts(spark, weights, "try 555-0199 in 2031") == [
        "try [PHONE] in 2031"
    ]


def test_personal_data_query_matches_reference_regexes(spark, small_data, small_texts):
    rows = queries.personal_data(spark, small_data).collect()
    assert len(rows) == len(small_texts)
    for row in rows:
        base_spans = reference_matches(small_texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span.kind == kind for span in base_spans) for kind in PATTERN_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert {*span_strings} <= {*row.spans.split(",")}
        has_long_hex = re.search("[0-9a-fA-F]{16}", small_texts[row.doc_id])
        assert bool(row.spans) == bool(base_spans or has_long_hex)


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    weights = pii.fit_tagger(odd_docs)
    findings = pii.find_personal_data(odd_docs, weights).collect()
    assert sort_rows(findings) == sort_rows(
        (row[0], []) for row in make_edge_case_rows()
    )
    assert sort_rows(pii.redact(odd_docs, weights).collect()) == sort_rows(
        odd_docs.collect()
    )
    assert pii.find_personal_data(no_docs, pii.fit_tagger(no_docs)).collect() == []
    long_runs = "a" * 300_000 + " " + "7" * 300_000 + " 😀 "
    assert redact_texts(spark, weights, f"{long_runs}a@b.org") == [
        f"{long_runs}[EMAIL]"
    ]
