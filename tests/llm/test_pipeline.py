"""End-to-end tests for the corpus pipeline, with synthetic documents injected for each stage."""

import numpy as np
import pytest

import corpus_pipeline
from ledgerspark.llm.corpus import SCHEMAS, read_table
from ledgerspark.llm.queries import PACKING_TOKENIZER
from tests.llm.corpora import make_edge_case_rows
from tests.llm.test_tokens import reference_token_ids


def test_each_stage_processes_previous_stage_output(spark, tiny_data, tmp_path):
    docs, benchmark_df = (
        read_table(spark, tiny_data, name) for name in ("documents", "benchmark")
    )
    longest_text = docs.orderBy("n_chars").tail(1)[0].text
    injected = {
        1001: "12345 ???",
        1002: longest_text.replace(" ", "  "),
        1003: f"The and {benchmark_df.first().text} of the",
        1004: "The and of the thin at ann@example.org is that and the rest of it",
    }
    rows = [(doc_id, text, None, None, len(text)) for doc_id, text in injected.items()]
    docs = docs.union(spark.createDataFrame(rows, SCHEMAS["documents"]))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    *stage_dfs, _ = (
        spark.read.parquet(f"{tmp_path}/out/{n}") for n, _ in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    stage_texts = [dict(df.select("doc_id", "text").collect()) for df in stage_dfs]
    assert [min(injected.keys() & texts.keys()) for texts in stage_texts] == [
        1002,
        1003,
        1004,
        1004,
    ]
    assert stage_texts[-1][1004] == injected[1004].replace("ann@example.org", "[EMAIL]")
    assert stage_dfs[-1].filter("n_chars != length(text)").isEmpty()
    assert len(stage_texts[-1]) > 0.85 * docs.count()
    for doc_id, text in stage_texts[-1].items():
        ids = b"".join(
            piece.ids for piece in sorted(p for p in pieces if p.doc_id == doc_id)
        )
        assert np.frombuffer(ids, "<u4").tolist() == [
            *reference_token_ids(text, PACKING_TOKENIZER),
            2,
        ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, tiny_data, odd_docs, no_docs, name, stage
):
    result_df = stage(spark, odd_docs, tiny_data)
    dropped_ids = {"language_id": {0, 1, 2, 3}, "near_dedup": {1, 2, 9, 10}}.get(
        name, set()
    )
    assert {row.doc_id for row in result_df.collect()} == {
        row[0] for row in make_edge_case_rows()
    } - dropped_ids
    assert name == "packing" or result_df.dtypes == odd_docs.dtypes
    assert stage(spark, no_docs, tiny_data).collect() == []
