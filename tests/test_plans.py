"""Check the physical plan properties that keep the main queries efficient at scale."""

import re

import pytest

from ledgerspark.models.column_roles import column_profiles
from ledgerspark.operators import arrivals, cleaning, uploads
from ledgerspark.operators.ordering import number_by_position
from ledgerspark.operators.quality import rejected_lines
from ledgerspark.queries import ledger, mapped, quality, reports
from ledgerspark.queries.defaults import YEAR_END
from ledgerspark.schemas import LEDGER, RECEIVABLES
from ledgerspark.session import session_settings
from ledgerspark.sources.datasets import read_dataset
from tests.helpers import get_query_plan

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def count_plan_nodes(df, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", get_query_plan(df), re.MULTILINE))


def test_monthly_revenue_prunes_columns_and_pushes_down_filters(spark, small_data):
    plan = get_query_plan(reports.monthly_revenue(spark, small_data))
    assert "In(account_code, [4000,4100]), GreaterThan(credit,0.00)" in plan
    assert (
        "ReadSchema: struct<posting_date:date,account_code:string,credit:decimal(18,2)>"
        in plan
    )


def test_top_customers_avoids_global_sort(spark, small_data):
    df = reports.top_customers(spark, small_data)
    assert "In(status" in get_query_plan(df)
    assert (
        count_plan_nodes(df, "TakeOrderedAndProject"),
        count_plan_nodes(df, "Exchange"),
    ) == (1, 1)


def test_executive_summary_scans_each_table_once_without_joins(spark, small_data):
    summary_df = reports.executive_summary(spark, small_data)
    assert count_plan_nodes(summary_df, "Scan") == 2
    assert not re.search("Join|Cartesian", get_query_plan(summary_df))


@pytest.mark.parametrize(
    "query", [ledger.reversal_matching, ledger.duplicate_posting_suspects]
)
def test_posting_matching_uses_one_shuffle_and_no_self_join(spark, small_data, query):
    df = query(spark, small_data)
    assert (count_plan_nodes(df, "Scan"), count_plan_nodes(df, "Exchange")) == (1, 1)


def test_cleaning_shuffles_once_parses_dates_once_and_stays_under_jit_limit(
    spark, small_data
):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for cleaned_df, date_column_count in [
            (cleaning.clean_ledger(read_dataset(spark, small_data, "gl_export")), 1),
            (
                cleaning.clean_receivables(
                    read_dataset(spark, small_data, "ar_export"), YEAR_END
                ),
                2,
            ),
            (mapped.merge_look_alike_postings(spark, small_data), 1),
        ]:
            assert count_plan_nodes(cleaned_df, "Exchange") == 1
            assert get_query_plan(cleaned_df).count("d-MMM-yyyy") == date_column_count
            assert "Python" not in get_query_plan(cleaned_df)
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", get_query_plan(cleaned_df, "codegen")
            )
            assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_filter_on_cleaned_columns_does_not_duplicate_expressions(spark, small_data):
    predicate = "credit > 0 AND department = 'Sales' AND posting_date >= '2025-01-01'"
    for df in [
        cleaning.clean_ledger(read_dataset(spark, small_data, "gl_export")),
        mapped.merge_look_alike_postings(spark, small_data),
    ]:
        assert get_query_plan(df.filter(predicate)).count("RLIKE") == get_query_plan(
            df
        ).count("RLIKE")


def test_upload_id_filter_is_pushed_down(spark, small_data):
    uploads_df, lines_df = (
        read_dataset(spark, small_data, name) for name in ("uploads", "upload_lines")
    )
    for clean in (uploads.clean_ledgers, uploads.clean_receivables):
        assert "EqualTo(upload_id,5)" in get_query_plan(
            clean(uploads_df, lines_df).filter("upload_id = 5")
        )


def test_unused_columns_are_not_cleaned(spark, small_data):
    cleaned_df = cleaning.clean_ledger(read_dataset(spark, small_data, "gl_export"))
    assert "initcap" not in get_query_plan(
        cleaned_df.select("posting_date", "net_amount")
    )
    assert "narrative" not in get_query_plan(
        mapped.postings_with_defaults(spark, small_data)
    )


def test_other_parsing_jobs_stay_under_jit_limit(spark, small_data):
    export_df, uploads_df, lines_df = (
        read_dataset(spark, small_data, name)
        for name in ("gl_export", "uploads", "upload_lines")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in [
            rejected_lines(export_df, LEDGER),
            rejected_lines(read_dataset(spark, small_data, "ar_export"), RECEIVABLES),
            arrivals.new_postings(export_df, None),
            cleaning.clean_ledger(export_df, any_date_style=True),
            uploads.clean_ledgers(uploads_df, lines_df),
            uploads.clean_receivables(uploads_df, lines_df),
        ]:
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
            )
            assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


def test_profiling_uploads_splits_each_record_once(spark, small_data):
    uploads_df, lines_df = (
        read_dataset(spark, small_data, name) for name in ("uploads", "upload_lines")
    )
    assert (
        get_query_plan(column_profiles(uploads_df, lines_df)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_row_numbering_scans_input_twice(spark, small_data):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = number_by_position(
            read_dataset(spark, small_data, "gl_export"), "line_id"
        )
        assert count_plan_nodes(numbered_df, "Scan") == 2


def test_column_profile_scans_each_export_once(spark, small_data):
    assert (
        count_plan_nodes(quality.export_column_profile(spark, small_data), "Scan") == 2
    )
