"""Tests for PPM code lengths against a reference coder, and for accuracy on held-out documents."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerspark.llm import language_id, queries
from ledgerspark.llm.corpus import sample_texts, text_bytes
from tests.helpers import get_query_plan, values
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text

TRAINING_TEXTS = {
    "aa": [generate_text(1, 60), "ta"],
    "bb": [generate_text(2, 60, "zü sch ig ßa ta")],
}


def extract_contexts(text, order):
    data = b"\n" * order + text.encode()
    return [(data[end - order : end], data[end]) for end in range(order, len(data))]


def build_reference_coder(texts, order):
    next_byte_counts = defaultdict(Counter)
    for context, byte in (
        pair for text in texts for pair in extract_contexts(text, order)
    ):
        for start in range(order + 1):
            next_byte_counts[context[start:]][byte] += 1

    def get_probability(context, byte):
        probability, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                b: n
                for b, n in next_byte_counts[context[start:]].items()
                if b not in excluded
            }
            if counts:
                probability *= counts.get(byte, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if byte in counts:
                return probability
            excluded |= counts.keys()
        return probability / (256 - len(excluded))

    return get_probability


def fit(spark, texts_by_lang, **options):
    rows = [(0, text, lang) for lang, texts in texts_by_lang.items() for text in texts]
    labelled_df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    return language_id.fit_languages(labelled_df, **options)


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference_coder(spark, order):
    texts = [generate_text(3, 30), "", "züig QQ 中", TRAINING_TEXTS["bb"][0]]
    code_lengths = fit(spark, TRAINING_TEXTS, order=order).code_lengths(pa.array(texts))
    for lang_index, lang_texts in enumerate(TRAINING_TEXTS.values()):
        get_probability = build_reference_coder(lang_texts, order)
        expected = [
            -sum(
                math.log2(get_probability(*pair))
                for pair in extract_contexts(text, order)
            )
            for text in texts
        ]
        assert code_lengths[:, lang_index] == pytest.approx(expected)
        assert sum(
            get_probability(b"ta tat"[:order], byte) for byte in range(256)
        ) == pytest.approx(1)


def test_held_out_accuracy(spark, small_data, small_docs):
    predictions_df = queries.document_languages(spark, small_data)
    held_out = predictions_df.filter("held_out").join(small_docs, "doc_id").collect()
    assert (
        sum(row.lang_pred == row.lang for row in held_out) > 0.98 * len(held_out) > 200
    )
    assert "Exchange" not in get_query_plan(predictions_df)


def test_ties_are_broken_alphabetically(spark):
    identical_models = fit(spark, {"bb": ["same text"], "aa": ["same text"]})
    prediction = language_id.identify_languages(
        documents(spark, ["same"]), identical_models
    ).first()
    assert (prediction.lang_pred, prediction.score) == ("aa", 0.5)


def test_filters_out_unwanted_languages_and_unknown_scripts(spark):
    docs = documents(
        spark, [generate_text(5, 20), "züsch igßa", "ждать слова", "1234", None]
    )
    models = fit(spark, TRAINING_TEXTS)
    assert values(language_id.keep_languages(docs, models), "doc_id", "doc_id") == [
        0,
        1,
    ]
    assert values(
        language_id.keep_languages(docs, models, ["bb"]), "doc_id", "doc_id"
    ) == [1]


def test_handles_edge_case_rows(odd_docs):
    models = language_id.fit_languages(odd_docs)
    predictions_df = language_id.identify_languages(odd_docs, models).drop(
        "bits_per_byte"
    )
    expected = [
        (n, "und", 0.0) if n in range(4) else (n, "aa", 1.0)
        for n, *_ in make_edge_case_rows()
    ]
    assert sort_rows(predictions_df.collect()) == sort_rows(expected)


def test_handles_empty_training_set(spark, no_docs):
    models = language_id.fit_languages(no_docs)
    assert language_id.identify_languages(no_docs, models).count() == 0
    predictions_df = language_id.identify_languages(documents(spark, ["a"]), models)
    assert predictions_df.collect() == [(0, "und", 0, None)]


def test_sample_is_bounded_deterministic_and_covers_all_languages(small_docs):
    def get_sample_sizes(docs):
        sample_df = sample_texts(docs, 200_000, col("lang"))
        return dict(sample_df.groupBy("lang").agg(F.sum(text_bytes())).collect())

    sizes = get_sample_sizes(small_docs)
    assert len(sizes) == 4 and all(25_000 < size <= 50_000 for size in sizes.values())
    assert get_sample_sizes(small_docs.repartition(5)) == sizes
