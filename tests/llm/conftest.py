"""Corpus fixtures shared by all operator tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm.corpus import read_table
from tests.llm.corpora import make_edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return with_clashing_columns(spark, [])


@pytest.fixture(scope="session")
def small_docs(spark: SparkSession, small_data: str) -> DataFrame:
    return read_table(spark, small_data, "documents")


@pytest.fixture(scope="session")
def small_texts(small_docs: DataFrame) -> dict[int, str]:
    return dict(small_docs.select("doc_id", "text").collect())
