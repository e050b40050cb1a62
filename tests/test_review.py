"""Test detection of silent data quality errors. All test data is synthetic."""

from decimal import Decimal

from ledgerspark.operators import (
    amount_repair,
    mapping,
    normalize,
    quality,
    upload_review,
)
from ledgerspark.operators.amount_repair import find_misparsed_amounts
from tests.helpers import make_dataframe, values

HEADERS = ["Date", "Code", "Account Name", "Debit", "Credit"]


def make_uploads(spark, *files):
    """Build uploads and upload_lines from (revenue codes, CSV records) pairs, with IDs from 0."""
    upload_rows = [
        {
            "upload_id": upload_id,
            "gl_headers": HEADERS,
            "revenue_codes": codes,
            "expense_codes": [],
        }
        for upload_id, (codes, _) in enumerate(files)
    ]
    records = [
        (upload_id, record)
        for upload_id, (_, lines) in enumerate(files)
        for record in lines
    ]
    line_rows = [
        {
            "line_id": line_id,
            "upload_id": upload_id,
            "file_kind": "gl",
            "csv_text": record,
        }
        for line_id, (upload_id, record) in enumerate(records)
    ]
    return make_dataframe(spark, "uploads", upload_rows), make_dataframe(
        spark, "upload_lines", line_rows
    )


def test_flags_only_unambiguously_misparsed_amounts(spark):
    misparsed = {
        "($1,500.25)": ("brackets", 0, Decimal("-1500.25")),
        "(1.500,25)": ("brackets", 0, Decimal("-1500.25")),
        " 40- ": ("trailing minus", 0, -40),
        "12,5": ("decimal comma", 125, Decimal("12.50")),
        "usd 7": ("currency", 0, 7),
        "£1 200": ("currency", 0, 1200),
    }
    valid_or_unparseable = [
        "1,250",
        "-$5",
        "0",
        "(0)",
        "-",
        "(5",
        "(-5)",
        "TXN-7",
        "15d",
        "1.2.3",
        None,
    ]
    input_rows = list(enumerate([*misparsed, *valid_or_unparseable]))
    lines_df = spark.createDataFrame(input_rows, "line_id bigint, debit string")
    rows = find_misparsed_amounts(
        lines_df, ["debit"], normalize.normalize_amounts
    ).collect()
    assert {row.amount_text: row[3:] for row in rows} == misparsed


def make_ledger_exports(spark, *records):
    """Build raw and column-mapped exports from (date, code, debit) tuples, with line IDs from 1."""
    rows = [
        {
            "line_id": line_id,
            "posting_date": posting_date,
            "account_code": code,
            "debit": debit,
        }
        for line_id, (posting_date, code, debit) in enumerate(records, start=1)
    ]
    export_df = make_dataframe(spark, "gl_export", rows)
    fields = mapping.LEDGER_FIELDS
    return export_df, mapping.map_columns(
        export_df, fields, mapping.build_identity_mapping(fields)
    )


def test_misbooked_amounts_exclude_duplicate_and_rejected_lines(spark):
    export_df, mapped_df = make_ledger_exports(
        spark,
        ("2024-05-03", "4000", "(5)"),
        ("2024-05-03", "4000", "(5)"),
        ("never", "4000", "(6)"),
        ("2024-05-03", "misc", "(7)"),
        ("May 3, 2024", "4000", "(5)"),
    )
    assert values(
        amount_repair.find_misbooked_amounts(export_df), "line_id", "line_id"
    ) == [1, 5]
    assert values(
        amount_repair.find_misbooked_mapped_amounts(mapped_df), "line_id", "line_id"
    ) == [1, 4]


def test_recovered_postings_are_deduplicated(spark):
    export_df, mapped_df = make_ledger_exports(
        spark,
        ("3rd May 2024", "4000", "5"),
        ("3rd May 2024", "4000", "5"),
        ("2024.05.03", "4000", "5"),
        ("3 May 2024 10:15 EST", "4000", "5"),
        ("20240503T101500", "4000", "5"),
        ("4th May 2024", "4000", "5"),
        ("2024-05-04", "4000", "5"),
    )
    assert values(quality.find_recovered_postings(export_df), "line_id", "line_id") == [
        1,
        3,
        4,
        5,
        6,
    ]
    assert values(
        quality.find_recovered_mapped_postings(mapped_df), "line_id", "line_id"
    ) == [1, 4]


def test_date_order_is_inferred_from_unambiguous_dates(spark):
    files = [
        ["25/12/2024", "01/05/2024", "02/05/2024"],
        ["12/25/2024", "07/07/2024"],
        ["12/25/2024", "25/12/2024"],
        ["01/05/2024"],
        ["2024-05-01", "31/31/2024"],
    ]
    date_order_df = upload_review.date_order(
        *make_uploads(spark, *[([], dates) for dates in files])
    )
    assert sorted(date_order_df.collect()) == [
        (0, 0, 1, 2, "day first"),
        (1, 1, 0, 0, "month first"),
        (2, 1, 1, 0, "mixed"),
        (3, 0, 0, 1, "unknown"),
    ]


def test_unselected_account_is_flagged_only_if_most_uploads_select_it(spark):
    complete = (["4000"], [",4000,Fees", ",1000,Bank"])
    incomplete = ([], [",RV-1,FEES ", ",RV-1,FEES ", ",4000", ",1000,Bank"])
    bank_codes = [str(code) for code in range(20)]
    outlier = (bank_codes, [f",{code},Bank" for code in bank_codes])
    missing_df = upload_review.find_missing_account_selections(
        *make_uploads(spark, incomplete, outlier, *[complete] * 3)
    )
    assert sorted(missing_df.collect()) == [
        (0, "4000", None, 1, "revenue", 3, 4),
        (0, "RV-1", "Fees", 2, "revenue", 3, 4),
    ]
