"""Check that streaming jobs match batch results regardless of file order or batching."""

import random
from collections import Counter, defaultdict
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, format_string, lit, sequence

from ledgerspark import cli
from ledgerspark.operators import cleaning
from ledgerspark.session import session_settings
from ledgerspark.sources.versions import VersionedTable
from ledgerspark.streaming import files, ledger, receivables
from tests.awkward_books import generate_edge_case_datasets
from tests.comparison import assert_same_rows
from tests.helpers import (
    make_arrow_table,
    make_dataframe,
    count_scanned_rows,
    write_text,
)
from tests.sample_exports import LEDGER_CSV

DATASETS = generate_edge_case_datasets()


class Inbox:
    """A streaming source directory that receives a dataset randomly split into three files."""

    def __init__(self, spark, folder, dataset):
        self.spark, self.dataset = spark, dataset
        self.folder = folder / "inbox"
        self.output = str(folder / "output")
        self.folder.mkdir()
        rows = random.Random(5).sample(DATASETS[dataset], len(DATASETS[dataset]))
        self.parts = [rows[part::3] for part in range(3)]
        self.delivered = []

    def deliver(self, *parts):
        for part in parts:
            rows = self.parts[part]
            pq.write_table(
                make_arrow_table(self.dataset, rows), self.folder / f"{part}.parquet"
            )
            self.delivered += rows
        return files.read_dataset_stream(self.spark, str(self.folder), self.dataset, 1)

    def result(self):
        return files.read_latest_snapshot(self.spark, self.output).collect()


@contextmanager
def stopping_in_second_batch(monkeypatch, table_suffix):
    """Inject and expect a failure in the second batch, between a table commit and the checkpoint."""
    original_commit = VersionedTable.commit

    def commit_then_fail(table, df, version):
        original_commit(table, df, version)
        if version == 1 and table.root.endswith(table_suffix):
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "commit", commit_then_fail)
        yield


def ordered_invoice_states(updates):
    initial_states = sorted(DATASETS["ar_invoices"], key=lambda row: row["invoice_id"])
    sorted_updates = sorted(
        updates, key=lambda row: (row["exported_at"], row["update_id"])
    )
    return [
        row
        for row in initial_states + sorted_updates
        if row["invoice_number"] is not None
    ]


def expected_balances(updates):
    latest_states = {
        row["invoice_number"]: row for row in ordered_invoice_states(updates)
    }
    balances_by_customer = defaultdict(list)
    for row in latest_states.values():
        if row["status"] in ("Open", "Overdue", "Partial"):
            balances_by_customer[row["customer_name"]].append(
                row["amount_due"] - row["amount_paid"]
            )
    return [
        (
            name,
            len(balances),
            sum(balances),
            "Needs follow-up" if sum(balances) > 10_000 else "On track",
        )
        for name, balances in balances_by_customer.items()
    ]


def expected_cash(updates):
    paid_by_invoice = Counter()
    daily_deltas = defaultdict(list)
    for row in ordered_invoice_states(updates):
        delta = row["amount_paid"] - paid_by_invoice[row["invoice_number"]]
        paid_by_invoice[row["invoice_number"]] = row["amount_paid"]
        if delta and "exported_at" in row:
            daily_deltas[row["exported_at"].date()].append(delta)
    payments = {
        day: [delta for delta in deltas if delta > 0]
        for day, deltas in daily_deltas.items()
    }
    return [
        (day, sum(paid), len(paid), sum(paid) - sum(daily_deltas[day]))
        for day, paid in payments.items()
    ]


def test_deduplicates_across_files_and_restarts(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "gl_export")
    for parts in [(0,), (1, 2)]:
        ledger.start_clean_ledger(
            inbox.deliver(*parts), inbox.output
        ).awaitTermination()
        expected_df = cleaning.clean_ledger(
            make_dataframe(spark, "gl_export", inbox.delivered)
        ).drop("line_id")
        assert_same_rows(
            ledger.read_clean_ledger(spark, inbox.output).collect(),
            expected_df.collect(),
        )


@pytest.mark.parametrize(
    ("dataset", "start", "at_once"),
    [
        ("gl_postings", ledger.start_monthly_totals, ledger.department_totals),
        ("gl_export", ledger.start_export_health, ledger.export_health),
    ],
)
def test_totals_match_batch_results_after_each_run(
    spark, tmp_path, dataset, start, at_once
):
    inbox = Inbox(spark, tmp_path, dataset)
    for parts in [(0,), (1, 2)]:
        start(inbox.deliver(*parts), inbox.output).awaitTermination()
        assert_same_rows(
            inbox.result(),
            at_once(make_dataframe(spark, dataset, inbox.delivered)).collect(),
        )


@pytest.mark.parametrize("stop_after", ["states", "folded", "table"])
@pytest.mark.parametrize(
    ("start", "expected"),
    [
        (receivables.start_customer_balances, expected_balances),
        (receivables.start_cash_collected, expected_cash),
    ],
)
def test_interrupted_batch_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, start, expected, stop_after
):
    inbox = Inbox(spark, tmp_path, "ar_updates")
    invoices_df = make_dataframe(spark, "ar_invoices", DATASETS["ar_invoices"])
    if stop_after == "folded":
        monkeypatch.setattr(receivables, "FOLD_BATCHES", 2)
    with stopping_in_second_batch(monkeypatch, stop_after):
        start(invoices_df, inbox.deliver(0, 1), inbox.output).awaitTermination()
    start(invoices_df, inbox.deliver(2), inbox.output).awaitTermination()
    assert_same_rows(inbox.result(), expected(inbox.delivered))


def test_compaction_keeps_one_state_per_invoice(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(receivables, "FOLD_BATCHES", 1)
    inbox = Inbox(spark, tmp_path, "ar_updates")
    invoices_df = make_dataframe(spark, "ar_invoices", DATASETS["ar_invoices"])
    updates = inbox.deliver(0, 1, 2)
    receivables.start_customer_balances(
        invoices_df, updates, inbox.output
    ).awaitTermination()
    assert_same_rows(inbox.result(), expected_balances(inbox.delivered))

    invoice_numbers = {
        row["invoice_number"] for row in ordered_invoice_states(inbox.delivered)
    }
    assert VersionedTable(spark, f"{inbox.output}/folded").latest().count() == len(
        invoice_numbers
    )
    assert VersionedTable(spark, f"{inbox.output}/states").versions() == [1, 2]


def test_small_batch_avoids_full_history_scan(spark, tmp_path):
    template_df = make_dataframe(spark, "ar_invoices", DATASETS["ar_invoices"][:1])
    invoices_df = template_df.withColumn(
        "invoice_id", explode(sequence(lit(1), lit(400_000)))
    )
    invoices_df = invoices_df.withColumn(
        "invoice_number", format_string("N-%06d", "invoice_id")
    )
    inbox = Inbox(spark, tmp_path, "ar_updates")
    receivables.start_cash_collected(
        invoices_df, inbox.deliver(0), inbox.output
    ).awaitTermination()

    history_df = VersionedTable(spark, f"{inbox.output}/folded").latest()
    batch_df = make_dataframe(
        spark, "ar_updates", [{"invoice_number": n} for n in ("N-000007", "N-399999")]
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        states_df = receivables.filter_history_for_batch(history_df, batch_df)
        assert len(states_df.collect()) == 2
        assert count_scanned_rows(states_df) <= history_df.count() / 10


def test_totals_are_idempotent_on_batch_replay(spark, tmp_path, monkeypatch):
    inbox = Inbox(spark, tmp_path, "gl_postings")
    with stopping_in_second_batch(monkeypatch, "table"):
        ledger.start_monthly_totals(
            inbox.deliver(0, 1), inbox.output
        ).awaitTermination()
    ledger.start_monthly_totals(inbox.deliver(2), inbox.output).awaitTermination()
    expected_df = ledger.department_totals(
        make_dataframe(spark, "gl_postings", inbox.delivered)
    )
    assert_same_rows(inbox.result(), expected_df.collect())


def test_watch_ledger_ingests_csv_exports(spark, tmp_path):
    for name, extra_line in [
        ("monday", ""),
        ("tuesday", "2023-05-02,TXN-8,4000,fees,i,,10,sales,\n"),
    ]:
        write_text(tmp_path / "in" / f"{name}.csv", LEDGER_CSV + extra_line)
        cli.main(f"watch-ledger --ledger {tmp_path}/in --output {tmp_path}".split())
    assert ledger.read_clean_ledger(spark, f"{tmp_path}/clean_ledger").count() == 7
    health_df = files.read_latest_snapshot(spark, f"{tmp_path}/export_health")
    assert health_df.groupBy().sum(
        "line_count", "empty_lines", "bad_date_lines"
    ).first() == (19, 2, 2)


def test_watch_invoices_applies_invoice_updates(spark, awkward_data, tmp_path):
    inbox = Inbox(spark, tmp_path, "ar_updates")
    inbox.deliver(0, 1)
    cli_args = f"--data {awkward_data} --updates {inbox.folder} --output {tmp_path}"
    cli.main(["watch-invoices", *cli_args.split()])
    views = {"customer_balances": expected_balances, "cash_collected": expected_cash}
    for name, expected in views.items():
        rows = files.read_latest_snapshot(spark, f"{tmp_path}/{name}").collect()
        assert_same_rows(rows, expected(inbox.delivered))
