"""Tests for header detection on a single export and on a table of uploads."""

import pytest

from ledgerspark.operators import uploads
from ledgerspark.operators.mapping import (
    LEDGER_FIELDS,
    NOT_IN_FILE,
    RECEIVABLES_FIELDS,
    detect_mapping,
)
from ledgerspark.schemas import MissingColumnError
from ledgerspark.sources.datasets import read_dataset


def test_selects_leftmost_header_matching_keyword():
    headers = [
        "Txn ID",
        "Date",
        "Account Name",
        "Code",
        "Amount Dr",
        "Paid In",
        "Account_Dept",
    ]
    assert detect_mapping(headers, LEDGER_FIELDS) == {
        "posting_date": "Txn ID",
        "account_code": "Account Name",
        "account_name": "Account Name",
        "debit": "Amount Dr",
        "credit": "Paid In",
        "department": "Account_Dept",
    }


def test_overrides_replace_and_remove_matches():
    headers = ["Due Date", "Invoice Date", "Client", "Amount Paid", "Amount Due"]
    overrides = {"invoice_date": "Invoice Date", "amount_paid": NOT_IN_FILE}
    assert detect_mapping(headers, RECEIVABLES_FIELDS, overrides) == {
        "invoice_date": "Invoice Date",
        "customer_name": "Client",
        "amount_due": "Amount Paid",
    }


def test_unmatched_required_field_raises_unless_fallback_is_enabled():
    headers = ["Date", "Code", "Dr", "Cr"]
    with pytest.raises(MissingColumnError, match="debit"):
        detect_mapping(headers, LEDGER_FIELDS)
    assert (
        detect_mapping(headers, LEDGER_FIELDS, first_column_fallback=True)["debit"]
        == "Date"
    )


def test_override_for_unknown_field_raises():
    with pytest.raises(ValueError, match="debits"):
        detect_mapping(["Date"], LEDGER_FIELDS, {"debits": "Dr"})


@pytest.mark.parametrize("kind", uploads.FIELDS)
def test_upload_mapping_matches_single_export_mapping(spark, small_data, kind):
    uploads_df = read_dataset(spark, small_data, "uploads").dropna(
        subset=f"{kind}_headers"
    )
    expected = set()
    for upload in uploads_df.collect():
        overrides = upload[f"{kind}_overrides"]
        mapping = detect_mapping(
            upload[f"{kind}_headers"],
            uploads.FIELDS[kind],
            overrides and overrides.asDict(),
            first_column_fallback=True,
        )
        expected |= {
            (upload.upload_id, field, header) for field, header in mapping.items()
        }
    actual_df = (
        uploads.detect_columns(uploads_df, kind)
        .select("upload_id", "field", "header")
        .dropna()
    )
    assert set(actual_df.collect()) == expected
