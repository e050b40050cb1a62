"""Tests for the corpus query CLI."""

from ledgerspark.llm.__main__ import main
from ledgerspark.llm.corpus import read_table


def test_cli_writes_one_row_per_document(spark, tiny_data, tmp_path):
    main(["document_digests", tiny_data, f"{tmp_path}/digests"])
    output_df = spark.read.parquet(f"{tmp_path}/digests")
    assert output_df.columns == ["doc_id", "digest"]
    assert output_df.count() == read_table(spark, tiny_data, "documents").count()
