"""Test k-NN quality scores against a brute-force reference and held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from ledgerspark.llm import quality, queries
from ledgerspark.llm.corpus import read_table
from tests.helpers import get_query_plan, values
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def labels_of(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def test_held_out_recall_is_high_for_both_classes(spark, small_data):
    scores_df = queries.document_quality(spark, small_data)
    labels_df = read_table(spark, small_data, "labels")
    rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.9
        )
    assert "Exchange" not in get_query_plan(scores_df)


def test_blockwise_knn_scores_match_brute_force(spark, small_docs, small_texts):
    labels_df = labels_of(spark, [(doc_id, doc_id % 2) for doc_id in small_texts])
    model = quality.fit_neighbours(
        small_docs, labels_df, max_examples=150, dimensions=20
    )
    assert model.vectors.shape == (150, 20)
    scores = dict(
        quality.score_quality(small_docs.repartition(3), model, neighbours=5).collect()
    )
    vectors = model.embed(pa.array(small_texts.values()))
    for doc_id, vector in zip(small_texts, vectors, strict=True):
        similarities = np.array([vector @ example for example in model.vectors])
        top_k_mask = similarities >= sorted(similarities)[-5]
        assert scores[doc_id] == pytest.approx(
            np.average(model.labels, weights=similarities * top_k_mask)
        )


def test_score_includes_all_tied_neighbours(spark):
    docs_df = documents(spark, [generate_text(1, 30)] * 4 + ["A!! B!! C!!"])
    model = quality.fit_neighbours(
        docs_df, labels_of(spark, list(enumerate([1, 1, 1, 0, 0])))
    )
    scores_df = quality.score_quality(docs_df, model, neighbours=1)
    assert values(scores_df, "score", "doc_id") == pytest.approx([0.75] * 4 + [0])


def test_handles_edge_case_rows(spark, odd_docs):
    labels = [(0, 0), (7, 1), (8, None), (None, 0), (20, 1), (20, 0), (21, 1), (999, 0)]
    model = quality.fit_neighbours(odd_docs, labels_of(spark, labels))
    assert model.labels.tolist() == [0, 1, 0.5, 1]
    scores = quality.score_quality(odd_docs, model).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert [row.score for row in scores if row.doc_id in (0, 1)] == [0.625, 0.625]


def test_empty_training_set_yields_default_score(spark, no_docs):
    model = quality.fit_neighbours(no_docs, labels_of(spark, []))
    assert quality.score_quality(no_docs, model).collect() == []
    assert quality.score_quality(documents(spark, ["a"]), model).collect() == [(0, 0.5)]
