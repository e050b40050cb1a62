"""End-to-end tests for the batch and dashboard jobs."""

import os
from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from ledgerspark import cli
from ledgerspark.functions.postings import STANDARD_ACCOUNTS, AccountCodes
from ledgerspark.operators.reports import REPORT_COLUMNS, union_reports
from ledgerspark.plans import batch, dashboard, mapped
from ledgerspark.schemas import LEDGER
from tests.comparison import assert_same_rows
from tests.helpers import read_csv_lines, get_query_plan, values, write_text
from tests.sample_exports import AS_OF, LEDGER_CSV, RECEIVABLES_CSV


@pytest.fixture
def exports(tmp_path):
    return (
        write_text(tmp_path / "in/ledger.csv", LEDGER_CSV),
        write_text(tmp_path / "in/receivables.csv", RECEIVABLES_CSV),
    )


def test_batch_job_stores_tables_and_publishes_ordered_reports(
    spark, exports, tmp_path
):
    result = batch.run_batch(spark, *exports, str(tmp_path), AS_OF)
    assert result.checks == [
        ("general_ledger", 6, date(2023, 1, 10), date(2023, 4, 21)),
        ("accounts_receivable", 3, None, None),
    ]
    stored = spark.sql("SELECT * FROM general_ledger ORDER BY id").collect()
    assert [(r.id, r.transaction_id) for r in stored] == [
        (n, f"TXN-{n}") for n in range(1, 7)
    ]
    assert (stored[4].description, stored[5].account_code) == ('E "1\\\\2",\nF', "0100")

    published = {
        name: read_csv_lines(tmp_path / "reports" / name) for name in REPORT_COLUMNS
    }
    assert {name: lines[0].split(",") for name, lines in published.items()} == {
        name: list(columns) for name, columns in REPORT_COLUMNS.items()
    }
    assert published["mom_variance"][1:] == [
        "2023-01,2000.00,,,",
        "2023-02,500.00,2000.00,-1500.00,-75.0",
        "2023-04,750.00,500.00,250.00,50.0",
    ]
    assert published["rolling_cashflow"][2:] == [
        "2023-02,500.00,1250.00",
        "2023-04,400.00,966.67",
    ]
    assert published["ar_aging"][1:] == ["0-30 Days,1,11000.00", "90+ Days,1,200.00"]
    assert published["top_customers"][1:] == [
        "O'Harra Mills,1,11000.00",
        "Zed Llp,1,200.00",
    ]

    spark.sql("INSERT INTO general_ledger (id, account_code) VALUES (7, '1')")
    assert spark.sql(
        "SELECT debit, credit FROM general_ledger WHERE id = 7"
    ).first() == (0, 0)


def test_tables_are_written_under_relative_output_path(spark, exports, tmp_path):
    batch.run_batch(spark, *exports, os.path.relpath(tmp_path / "my books"), AS_OF)
    assert (
        spark.read.parquet(str(tmp_path / "my books/tables/general_ledger")).count()
        == 6
    )


def test_downstream_stages_rerun_without_source_exports(spark, exports, tmp_path):
    expected = union_reports(
        batch.run_batch(spark, *exports, str(tmp_path), AS_OF).reports
    ).collect()
    spark.sql("INSERT INTO general_ledger SELECT * FROM general_ledger")
    for stage in ("load", "report"):
        rerun = batch.run_batch(
            spark, "gone", "gone", str(tmp_path), AS_OF, start_at=stage
        )
        assert_same_rows(union_reports(rerun.reports).collect(), expected)
        # Simulate a restart: an in-memory catalog does not outlive its session.
        spark.sql("DROP TABLE general_ledger")


@pytest.mark.parametrize(("stage", "folder"), [("load", "clean"), ("report", "tables")])
def test_stage_fails_on_incomplete_upstream_output(spark, tmp_path, stage, folder):
    write_text(
        tmp_path / folder / "general_ledger/part-0", "the first of several files"
    )
    with pytest.raises(batch.VerificationError, match="general_ledger is unfinished"):
        batch.run_batch(spark, "gone", "gone", str(tmp_path), AS_OF, start_at=stage)


def test_reports_are_not_published_from_an_incomplete_table(
    spark, exports, tmp_path, monkeypatch
):
    store = batch.store_book
    monkeypatch.setattr(
        batch, "store_book", lambda df, *args: store(df.limit(1), *args)
    )
    with pytest.raises(batch.VerificationError, match="1 of 6"):
        batch.run_batch(spark, *exports, str(tmp_path), AS_OF)
    assert not (tmp_path / "reports").exists()


def test_verification_reuses_report_scans(spark, exports, tmp_path, monkeypatch):
    plans, verify = [], batch.verify_tables

    def verify_and_capture_plan(*args):
        checks_df = verify(*args)
        plans.append(get_query_plan(checks_df))
        return checks_df

    monkeypatch.setattr(batch, "verify_tables", verify_and_capture_plan)
    result = batch.run_batch(spark, *exports, str(tmp_path), AS_OF)
    assert len(plans) == 1 and "Scan parquet" not in plans[0]
    assert result.checks == verify(spark).collect()


def test_checks_count_duplicate_rows_null_rows_and_empty_tables(
    spark, exports, tmp_path
):
    def run_checks_after(*statements):
        for statement in statements:
            for table in ("general_ledger", "accounts_receivable"):
                spark.sql(statement.format(table))
        return batch.run_batch(
            spark, *exports, str(tmp_path), AS_OF, start_at="report"
        ).checks

    batch.run_batch(spark, *exports, str(tmp_path), AS_OF)
    assert run_checks_after(
        "INSERT INTO {0} TABLE {0}", "INSERT INTO {0} (id) VALUES (NULL)"
    ) == [
        ("general_ledger", 13, date(2023, 1, 10), date(2023, 4, 21)),
        ("accounts_receivable", 7, None, None),
    ]
    assert run_checks_after("INSERT OVERWRITE {0} (id) SELECT 1 WHERE false") == [
        ("general_ledger", 0, None, None),
        ("accounts_receivable", 0, None, None),
    ]


def test_refresh_recomputes_aging_without_modifying_clean_files(
    spark, exports, tmp_path
):
    batch.run_batch(spark, *exports, str(tmp_path), AS_OF)
    folders = [
        tmp_path / "clean" / name for name in ("general_ledger", "accounts_receivable")
    ]
    before = [read_csv_lines(folder) for folder in folders]
    result = dashboard.refresh_dashboard(
        spark, *map(str, folders), str(tmp_path), date(2023, 8, 1)
    )
    assert result["ar_aging"].collect() == [
        ("31-60 Days", 1, 11000),
        ("90+ Days", 1, 200),
    ]
    assert result["headline"].first()[:6] == (
        3250,
        300,
        2900,
        50,
        11200,
        "Needs follow-up",
    )
    assert [read_csv_lines(folder) for folder in folders] == before


def test_mapped_job_deduplicates_normalized_rows_and_preserves_codes(
    spark, exports, tmp_path
):
    ledger = mapped.Export(exports[0], {"account_name": "Account_Name"})
    result = mapped.run_mapped(
        spark,
        ledger,
        mapped.Export(exports[1]),
        STANDARD_ACCOUNTS,
        str(tmp_path),
        AS_OF,
    )
    assert result.headline.first()[:4] == (1750, 300, 1900, -25)
    averages = values(result.reports["rolling_cashflow"], "rolling_3m_avg", "month")
    assert averages == [None, None, Decimal("633.33")]
    assert result.ledger_size == mapped.ExportSize(
        raw_rows=9, raw_columns=9, clean_rows=5
    )
    assert result.receivables_size == mapped.ExportSize(
        raw_rows=4, raw_columns=8, clean_rows=3
    )


def test_ledger_only_run_has_default_names_and_empty_receivables_reports(
    spark, exports, tmp_path
):
    ledger = mapped.Export(exports[0], {"department": ""})
    result = mapped.run_mapped(
        spark, ledger, None, STANDARD_ACCOUNTS, str(tmp_path), AS_OF
    )
    assert result.reports["expense_breakdown"].collect() == [("2023-04", "5100", 300)]
    for name in ("ar_aging", "top_customers"):
        assert read_csv_lines(tmp_path / "reports" / name) == [
            ",".join(REPORT_COLUMNS[name])
        ]
    assert (result.headline.first().ar_flag, result.receivables_size) == (None, None)
    clean_df = mapped.clean_ledger_export(spark, ledger).rows
    assert {row.department for row in clean_df.collect()} == {"General"}


@pytest.mark.parametrize("lines", [0, 3])
def test_sizes_are_reported_when_cleaned_output_is_empty(spark, tmp_path, lines):
    path = write_text(
        tmp_path / "in.csv", ",".join(LEDGER.cells) + "\n" + "never,1,2\n" * lines
    )
    size = mapped.ExportSize(raw_rows=lines, raw_columns=9, clean_rows=0)
    assert mapped.clean_ledger_export(spark, mapped.Export(path)).size == size
    counts = batch.RecordCounts(clean=0, dropped=lines, quarantined=0)
    assert batch.clean_files(spark, path, LEDGER, str(tmp_path), AS_OF) == counts


def test_dashboard_requires_revenue_code(spark, tmp_path):
    with pytest.raises(mapped.NoRevenueCodeError):
        mapped.run_mapped(
            spark, mapped.Export("gone"), None, AccountCodes(), str(tmp_path), AS_OF
        )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("batch --ledger {0} --receivables {1} --as-of 2023-06-30", "O'Harra Mills"),
        ("dashboard --ledger {0} --revenue-codes 4000 ACC-4100", "2250.00"),
        (
            "accounts --ledger {0} --ledger-column account_name=Account_Name",
            "ACC-4100 — Retainer",
        ),
        ("append --ledger {0}", "6 postings are stored"),
        ("upsert --data {data}", "inserted"),
        ("uploads --data {data}", "uploads published"),
        ("query top_customers --data {data}", "total_outstanding"),
    ],
)
def test_commands(spark, exports, tiny_data, tmp_path, capsys, command, shown):
    cli.main(
        [
            *command.format(*exports, data=tiny_data).split(),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert shown in capsys.readouterr().out


def test_sql_command_queries_stored_tables(spark, exports, tmp_path):
    batch.run_batch(spark, *exports, str(tmp_path), AS_OF)
    cli.main(
        [
            "sql",
            "SELECT sum(credit) AS total FROM general_ledger",
            "--output",
            str(tmp_path),
        ]
    )
    assert read_csv_lines(tmp_path / "reports/answer") == ["total", "3250.00"]


def test_rejected_lines_are_quarantined_with_raw_values(spark, exports, tmp_path):
    ledger, receivables = exports
    cli.main(
        f"rejects --ledger {ledger} --receivables {receivables} --output {tmp_path}".split()
    )
    folder = tmp_path / "quarantine"
    assert {
        f"{path.parent.name}/{path.name}" for path in folder.glob("*/reason=*")
    } == {
        "dataset=general_ledger/reason=copy",
        "dataset=general_ledger/reason=bad_date",
        "dataset=general_ledger/reason=empty",
        "dataset=accounts_receivable/reason=bad_amount",
    }
    duplicate = spark.read.parquet(
        str(folder / "dataset=general_ledger/reason=copy")
    ).first()
    assert (duplicate.line_id, duplicate.copy_of, duplicate.credit) == (
        2,
        1,
        "$1,000.00",
    )


def test_cli_exits_with_error_message_on_missing_column(
    spark, exports, tmp_path, capsys
):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["append", "--ledger", exports[1], "--output", str(tmp_path)])
    assert exc_info.value.code == 1
    assert "has no column posting_date" in capsys.readouterr().err


def test_cli_exits_with_error_message_on_missing_path(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "append",
                "--ledger",
                str(tmp_path / "gone.csv"),
                "--output",
                str(tmp_path),
            ]
        )
    assert "Path does not exist" in capsys.readouterr().err


def test_any_date_style_option_accepts_additional_formats(spark, tmp_path):
    # One synthetic date in six formats: three at midnight, one in the morning, two in the evening.
    dates = [
        "2024-05-03",
        "3rd May 24",
        "2024.05.03",
        "5/3/24 5:45 am",
        "5/3/24 5:45 pm",
    ]
    dates += ["2024-05-03T17:45:00Z", "soon"]
    text = ",".join(LEDGER.cells) + "".join(
        f"\n{raw_date},T1,4000,,,,5" for raw_date in dates
    )
    path = write_text(tmp_path / "in.csv", text)
    run_cleaning = partial(batch.clean_files, spark, path, LEDGER, str(tmp_path), AS_OF)
    assert (run_cleaning().clean, run_cleaning(any_date_style=True).clean) == (1, 6)
    deduped_df = mapped.clean_ledger_export(
        spark, mapped.Export(path, any_date_style=True)
    ).rows
    assert [row.posting_date for row in deduped_df.collect()] == [date(2024, 5, 3)] * 3
