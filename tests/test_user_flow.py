"""Tests for CLI previews, warnings and options. All input files are synthetic."""

import pytest

from ledgerspark import cli
from ledgerspark.streaming.ledger import read_clean_ledger
from tests.helpers import read_csv_lines, write_datasets, write_text
from tests.sample_exports import LEDGER_CSV, RECEIVABLES_CSV

FOREIGN_LEDGER = (
    "line_id,Date,Code,Dr,Cr\nL0,2024-05-03,RV-205,,10\nL1,soon,RV-205,,x\n"
)
FREE_FORM_LINE = "3 May 2024 10:15 EST,TXN-8,4000,fees,i,,10,sales,"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that writes each keyword argument to a CSV file and returns stdout."""

    def run_command(command, **files):
        path_args = [
            f"--{n}={write_text(tmp_path / n / 'in.csv', text)}"
            for n, text in files.items()
        ]
        cli.main([*command.split(), *path_args, "--output", str(tmp_path)])
        return capsys.readouterr().out

    return run_command


def test_review_reports_both_mappings_when_required_fields_are_missing(
    run, tmp_path, caplog
):
    ar_csv = (
        "Maturity Date,Issue Date,Party,Gross,Status\n2024-06-01,2024-05-01,A,5,Open\n"
    )
    run(
        "review --receivables-column status=status",
        ledger=FOREIGN_LEDGER,
        receivables=ar_csv,
    )
    assert {
        "posting_date,Date,Date,keyword,2,1,soon",
        'debit,"",line_id (1),fallback,2,2,L0',
    } < {*read_csv_lines(tmp_path / "reports/general_ledger_mapping")}
    assert {
        "invoice_date,Maturity Date | Issue Date,Maturity Date,keyword,1,0,",
        "status,Status,,unmapped,0,0,",
    } < {*read_csv_lines(tmp_path / "reports/accounts_receivable_mapping")}
    assert "No header is 'status', as chosen for status" in caplog.text


def test_lists_accounts_when_amount_columns_are_unmapped(run):
    stdout = run("accounts", ledger=FOREIGN_LEDGER)
    assert "debit: (not found)" in stdout and "RV-205" in stdout


def test_empty_dashboard_reports_warnings_without_failing(run, tmp_path, caplog):
    options = " ".join(
        f"--ledger-column {c}" for c in ("debit=Dr", "credit=Cr", "department=Dept")
    )
    run(f"dashboard --revenue-codes rv-205 {options}", ledger=FOREIGN_LEDGER)
    assert {*read_csv_lines(tmp_path / "reports/warnings")} == {
        "warning,subject",
        *("no_revenue,", "no_variance,", "no_expenses,", "no_open_invoices,"),
        *("unused_code,rv-205", "unmatched_override,department"),
    }
    assert "no posting has the ticked code 'rv-205'" in caplog.text


def test_batch_reports_clean_dropped_and_quarantined_counts(run):
    stdout = run("batch", ledger=f'{LEDGER_CSV}"open\n', receivables=RECEIVABLES_CSV)
    assert "general_ledger: 6 clean, 3 dropped, 1 quarantined" in stdout
    assert "6 clean, 4 dropped, 0 quarantined" in run("outcomes", ledger=LEDGER_CSV)


def test_append_with_free_form_dates_is_idempotent(run):
    ledger = LEDGER_CSV + FREE_FORM_LINE
    assert "6 postings" in run("append", ledger=ledger)
    for _ in range(2):
        assert "7 postings" in run("append --any-date-style", ledger=ledger)


@pytest.mark.parametrize(("option", "bad_dates"), [("", 2), ("--any-date-style", 1)])
def test_rejects_uses_same_date_parsing_as_cleaning(
    spark, run, tmp_path, option, bad_dates
):
    run(f"rejects {option}", ledger=LEDGER_CSV + FREE_FORM_LINE)
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine/*/reason=bad_date").count()
        == bad_dates
    )


def test_watch_ledger_parses_free_form_dates(spark, run, tmp_path):
    write_text(tmp_path / "inbox/a.csv", LEDGER_CSV + FREE_FORM_LINE)
    run(f"watch-ledger --any-date-style --ledger {tmp_path}/inbox")
    assert read_clean_ledger(spark, f"{tmp_path}/clean_ledger").count() == 7


@pytest.mark.parametrize("option", ["", "--any-date-style"])
def test_uploads_parses_free_form_dates_only_when_enabled(run, tmp_path, option):
    headers = LEDGER_CSV.splitlines()[0].split(",")
    upload = {
        "upload_id": 1,
        "gl_headers": headers,
        "revenue_codes": ["4000"],
        "expense_codes": [],
    }
    line = {"line_id": 1, "upload_id": 1, "file_kind": "gl", "csv_text": FREE_FORM_LINE}
    data_dir = write_datasets(tmp_path, {"uploads": [upload], "upload_lines": [line]})
    assert ("no_revenue" in run(f"uploads --data {data_dir} {option}")) == (not option)
