"""Compare built-in queries with their DuckDB reference SQL on typical, edge-case and empty data."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest

from ledgerspark.queries.listing import get_builtin_queries
from tests.comparison import assert_matches_sql

QUERIES = get_builtin_queries()


def statement(query_name: str) -> str | None:
    sql_module = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(sql_module), query_name.upper(), None)
        if find_spec(sql_module)
        else None
    )


EXACT_QUERIES = [name for name in QUERIES if statement(name)]
OTHER_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]


def test_only_estimates_parsers_and_fuzzy_matches_lack_reference_sql():
    non_estimate_queries = {
        name for name in OTHER_QUERIES if "estimates" not in QUERIES[name].__module__
    }
    assert non_estimate_queries == {
        "clean_manual_ledger",
        "customer_identity_groups",
        "large_csv_export",
        "parse_free_form_dates",
    }


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in docs] == []


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_typical_data(spark, small_data, name):
    assert_matches_sql(QUERIES[name](spark, small_data), statement(name), small_data)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_skewed_edge_case_data(spark, awkward_data, as_if_large, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_data), statement(name), awkward_data
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_matches_sql_on_empty_data(spark, empty_data, name):
    assert_matches_sql(QUERIES[name](spark, empty_data), statement(name), empty_data)


@pytest.mark.parametrize("name", OTHER_QUERIES)
def test_queries_without_reference_sql_return_no_rows_on_empty_data(
    spark, empty_data, name
):
    assert QUERIES[name](spark, empty_data).collect() == []
