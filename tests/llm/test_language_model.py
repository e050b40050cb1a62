"""Tests for Elias-Fano encoding, and for n-gram scores against a count-based reference model."""

import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ledgerspark.llm import arrays, elias_fano, language_model, queries, queries_sql
from ledgerspark.llm.language_model import fit_model, load_model, score_corpus
from ledgerspark.llm.ngram_trie import LOG_STEP
from ledgerspark.llm.vocabulary import encode_corpus
from ledgerspark.session import session_settings
from tests.comparison import assert_same_rows
from tests.helpers import get_query_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    tokenize_on_whitespace,
)

NUMBERS = st.lists(
    st.integers(0, 300) | st.integers(0, 2**55), min_size=1, max_size=200
)


class ReferenceModel:
    """Smoothed n-gram model backed by in-memory counts, with optional quantisation."""

    def __init__(self, texts, order, quantised=True):
        self.order, self.quantised = order, quantised
        self.grams, self.contexts = Counter(), Counter()
        for text in texts:
            for ngram in self.ngrams(text):
                for start in range(len(ngram)):
                    self.grams[ngram[start:]] += 1
                    self.contexts[ngram[start:-1]] += 1
        self.words = [ngram[0] for ngram in self.grams if len(ngram) == 1]

    def ngrams(self, text):
        tokens = ("", *tokenize_on_whitespace(text), "")
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def stored(self, prob):
        if not (self.quantised and prob):
            return prob
        return 10 ** (LOG_STEP * round(math.log10(prob) / LOG_STEP))

    def chance(self, ngram):
        count = self.grams[ngram]
        total = self.contexts[ngram[:-1]]
        if len(ngram) == 1:
            return (count + 1) / (total + len(self.words) + 1)
        backoff_prob = self.chance(ngram[1:])
        prior = 8 * max(total, 1) ** 0.7
        if len(ngram) == 2:
            interpolated_prob = (count + prior * backoff_prob) / (total + prior)
            return self.stored(interpolated_prob) if count else interpolated_prob
        return (
            self.stored(count / (total + prior))
            + self.stored(prior / (total + prior)) * backoff_prob
        )

    def row(self, doc_id, text):
        ngrams = self.ngrams(text)
        base_score = sum(math.log10(self.chance(ngram[-1:])) for ngram in ngrams)
        num_in_vocab = sum(self.grams[ngram[-1:]] > 0 for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            num_in_vocab,
            base_score,
            sum(math.log10(self.chance(ngram)) for ngram in ngrams),
        )


def assert_same_scores(scores_df, expected):
    sorted_by_score = (
        sorted(rows, key=lambda row: row[-1])
        for rows in (scores_df.collect(), expected)
    )
    assert_same_rows(*sorted_by_score)


@pytest.fixture
def sent_to(monkeypatch):
    """Count how many times a corpus's n-gram windows are sent to each shard."""
    send_counts = Counter()
    original = language_model._send_windows

    def send_windows_spy(corpus, order, shards, target_shards, **options):
        send_counts.update(target_shards.tolist())
        return original(corpus, order, shards, target_shards, **options)

    monkeypatch.setattr(language_model, "_send_windows", send_windows_spy)
    return send_counts


@settings(deadline=None, database=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_access_and_search_match_sorted_array(values, targets):
    values, targets = np.sort(values), np.array([*targets, *values])
    encoded = elias_fano.EliasFano(np.frombuffer(elias_fano.encode(values), np.uint8))
    positions, is_equal = encoded.successors(targets)
    assert (encoded.at(np.arange(len(values))) == values).all()
    assert (positions == np.searchsorted(values, targets)).all()
    assert (is_equal == np.isin(targets, values)).all()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.arange(10_000) * 1000
    assert 8 * len(elias_fano.encode(values)) / len(values) < math.log2(1000) + 2.1


@settings(deadline=None, database=None)
@given(NUMBERS)
def test_varint_round_trip(values):
    offsets = [0, 0, len(values) // 2, len(values)]
    decoded = arrays.from_varints(
        arrays.to_varints(np.array(values), np.array(offsets))
    )
    assert [part.tolist() for part in decoded] == [values, offsets]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2**31, 2**40 + 1, 2**62])] * 3), min_size=1
    )
)
def test_distinct_rows_handles_rows_wider_than_one_sort_key(rows):
    columns, inverse_indices = arrays.distinct_rows(np.array(rows).T)
    distinct = list(zip(*columns, strict=True))
    assert (
        distinct == sorted({*rows}) and [distinct[i] for i in inverse_indices] == rows
    )


@pytest.mark.parametrize("order", [2, 3, 5])
def test_scores_match_reference_across_blocks_and_shards(spark, order):
    texts = [generate_text(seed, seed % 40, "a b c") for seed in range(150)] + [
        "new words a b",
        None,
    ]
    corpus = encode_corpus(
        documents(spark, texts), col("doc_id") < 120, block_bytes=1500
    )
    model = fit_model(corpus, order, shard_tokens=400)
    reference = ReferenceModel(texts[:120], order)
    assert model.shards > 4 and corpus.blocks.count() > 8
    assert_same_scores(
        score_corpus(corpus, model), [reference.row(*doc) for doc in enumerate(texts)]
    )


@pytest.mark.parametrize(
    "context", [("",), ("", "a"), ("a", "b"), ("new", "a"), ("a", "new")]
)
def test_reference_probabilities_sum_to_one(context):
    reference = ReferenceModel(
        [generate_text(seed, 30, "a b") for seed in range(20)], 3, quantised=False
    )
    assert sum(
        reference.chance((*context, word)) for word in [*reference.words, "?"]
    ) == pytest.approx(1)


def test_saved_model_scores_new_texts(spark, tmp_path):
    train_texts = ["a b c"] * 20
    new_texts = ["a b c", "c b a", "a b z c a b"]
    fit_model(
        encode_corpus(documents(spark, train_texts)),
        folder=str(tmp_path),
        shard_tokens=8,
    )
    model = load_model(spark, str(tmp_path))
    assert model.tries.count() < model.shards
    scores_df = score_corpus(
        encode_corpus(documents(spark, new_texts), vocabulary=model.vocabulary), model
    )
    assert_same_scores(
        scores_df,
        [ReferenceModel(train_texts, 3).row(*doc) for doc in enumerate(new_texts)],
    )


def test_handles_edge_case_rows(odd_docs):
    corpus = encode_corpus(odd_docs)
    reference = ReferenceModel([row[1] for row in make_edge_case_rows()], 3)
    expected = [reference.row(*row[:2]) for row in make_edge_case_rows()]
    assert_same_scores(score_corpus(corpus, fit_model(corpus)), expected)


def test_handles_empty_training_set(spark, no_docs):
    empty_corpus = encode_corpus(no_docs)
    assert score_corpus(empty_corpus, fit_model(empty_corpus)).count() == 0
    held_out_corpus = encode_corpus(documents(spark, ["a b"]), training=lit(False))
    assert score_corpus(held_out_corpus, fit_model(held_out_corpus)).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]


@pytest.mark.parametrize("order", [2, 3, 5])
def test_fit_and_score_shuffle_windows_once(spark, sent_to, order):
    texts = [generate_text(seed, 40) for seed in range(150)] + [
        "new words ta re",
        "",
        None,
    ]
    corpus = encode_corpus(
        documents(spark, texts), col("doc_id") < 120, block_bytes=4000
    )
    model = fit_model(corpus, order, shard_tokens=1200, answer=True)
    reference = ReferenceModel(texts[:120], order)
    assert_same_scores(
        score_corpus(corpus, model), [reference.row(*doc) for doc in enumerate(texts)]
    )
    assert model.shards > 4 and sent_to == Counter(range(model.shards))


def test_document_likelihoods_shuffles_windows_once(spark, tiny_data, sent_to):
    queries.document_likelihoods(spark, tiny_data)
    assert set(sent_to.values()) == {1}


def test_only_hot_bigram_shard_is_queried_twice(spark, sent_to):
    texts = [" ".join(f"of the w{doc}-{n}" for n in range(50)) for doc in range(60)]
    corpus = encode_corpus(documents(spark, texts), col("doc_id") < 50)
    model = fit_model(corpus, shard_tokens=800, answer=True)
    reference = ReferenceModel(texts[:50], 3)
    assert_same_scores(
        score_corpus(corpus, model), [reference.row(*doc) for doc in enumerate(texts)]
    )
    assert sorted(sent_to.values()) == [1] * (model.shards - 1) + [2]


def test_model_with_precomputed_lookups_scores_new_texts_before_and_after_reload(
    spark, tmp_path
):
    texts = ["a b c"] * 20 + ["c a"]
    new_texts = ["a b c", "c b a", "a b z c a b"]
    corpus = encode_corpus(documents(spark, texts), col("doc_id") < 20)
    fitted = fit_model(corpus, folder=str(tmp_path), shard_tokens=20, answer=True)
    new_corpus = encode_corpus(
        documents(spark, new_texts), vocabulary=fitted.vocabulary
    )
    expected = [ReferenceModel(texts[:20], 3).row(*doc) for doc in enumerate(new_texts)]
    for model in (fitted, load_model(spark, str(tmp_path))):
        assert_same_scores(score_corpus(new_corpus, model), expected)


def test_precomputed_lookups_handle_edge_cases_and_empty_training_set(
    spark, odd_docs, no_docs
):
    def fit_and_score(corpus):
        return score_corpus(corpus, fit_model(corpus, answer=True))

    reference = ReferenceModel([row[1] for row in make_edge_case_rows()], 3)
    assert_same_scores(
        fit_and_score(encode_corpus(odd_docs)),
        [reference.row(*row[:2]) for row in make_edge_case_rows()],
    )
    assert fit_and_score(encode_corpus(no_docs)).count() == 0
    held_out_corpus = encode_corpus(documents(spark, ["a b"]), training=lit(False))
    assert fit_and_score(held_out_corpus).collect() == [(0, 3, 0, 0.0, 0.0)]


def test_scoring_shuffles_lookup_results_but_not_blocks(spark):
    texts = [generate_text(seed, 40) for seed in range(100)] + [None]
    tables_before = spark.catalog.listTables()
    corpus = encode_corpus(documents(spark, texts), block_bytes=1500)
    reference = ReferenceModel(texts, 3)
    model = fit_model(corpus, answer=True)
    expected = [reference.row(*doc) for doc in enumerate(texts)]
    scores_df = score_corpus(corpus, model)
    assert get_query_plan(scores_df, "simple").count("Exchange") == 1
    assert spark.catalog.listTables() == tables_before
    assert_same_scores(scores_df, expected)
    for num_partitions in ("3", "20"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            assert_same_scores(score_corpus(corpus, model), expected)


def test_base_scores_match_sql_and_context_improves_held_out_scores(
    spark, small_data, small_texts
):
    scores = queries.document_likelihoods(spark, small_data).collect()
    train_ids = [
        doc_id for doc_id in small_texts if zlib.crc32(b"%d" % doc_id) % 7 != 2
    ]
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_data}/documents.parquet").create_view(
            "documents"
        )
        connection.execute(
            "CREATE TABLE training AS SELECT unnest(?) AS doc_id", [train_ids]
        )
        expected = connection.sql(queries_sql.WORD_FREQUENCY_SCORES)
        actual = [[row[name] for name in expected.columns] for row in scores]
        assert_same_rows(actual, expected.fetchall())
    assert sorted(row.doc_id for row in scores if not row.held_out) == sorted(train_ids)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
