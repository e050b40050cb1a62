"""Tests for incremental table updates and table state after interrupted writes."""

import re
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from ledgerspark import cli
from ledgerspark.operators import arrivals
from ledgerspark.plans import incremental, uploads
from ledgerspark.sources import scratch
from ledgerspark.sources.datasets import read_dataset
from ledgerspark.sources.versions import VersionedTable
from tests.comparison import assert_same_rows
from tests.helpers import make_dataframe, invoices, get_query_plan


def make_ledger_df(spark, *txn_ids):
    rows = [
        {
            "line_id": n,
            "posting_date": "1/2/2024",
            "account_code": "1",
            "transaction_id": txn_id,
        }
        for n, txn_id in enumerate(txn_ids)
    ]
    return make_dataframe(spark, "gl_export", rows)


def updates(spark, *entries):
    rows = [
        {
            "update_id": day,
            "exported_at": datetime(2026, 1, day),
            "invoice_date": date(2025, 12, 1),
            "invoice_number": invoice_number,
            "amount_due": Decimal(100),
            "amount_paid": Decimal(paid),
        }
        for invoice_number, day, paid in entries
    ]
    return make_dataframe(spark, "ar_updates", rows)


def make_upload_dfs(spark, records):
    metadata = [
        {"upload_id": n, "gl_headers": ["Date", "Code", "Debit", "Credit"]}
        for n in records
    ]
    lines = [
        {"line_id": n, "upload_id": n, "file_kind": "gl", "csv_text": record}
        for n, record in records.items()
    ]
    return make_dataframe(spark, "uploads", metadata), make_dataframe(
        spark, "upload_lines", lines
    )


def test_version_is_visible_only_after_commit_completes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(spark.range(1), 1)
    spark.range(50).write.parquet(str(tmp_path / "v00000002-unfinished"))
    with pytest.raises(PySparkException):
        table.commit(spark.range(9).filter(assert_true(col("id") < 8).isNull()), 2)
    assert (table.versions(), table.latest().count()) == ([1], 1)
    table.commit(spark.range(2), 2)
    table.commit(spark.range(7), 2)
    assert (table.latest().count(), table.combined().count()) == (2, 3)


def test_writer_expires_only_its_own_snapshots(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).commit(spark.range(1), 1)
    table = VersionedTable(spark, str(tmp_path), keep=1)
    for version in (2, 3):
        table.commit(spark.range(1), version)
    assert table.versions() == [1, 3]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_append_continues_id_sequence_and_is_idempotent(spark, tmp_path):
    output = str(tmp_path)
    incremental.append_ledger(make_ledger_df(spark, "a", "b", "a"), output, 1)
    second_load_df = make_ledger_df(spark, "c", "b", "b ")
    expected = [(1, 1, "a"), (2, 1, "b"), (3, 3, "c"), (4, 3, "b")]
    for load_number in (3, 3, None):
        ledger_df = incremental.append_ledger(second_load_df, output, load_number)
        assert (
            sorted(ledger_df.select("id", "load_number", "transaction_id").collect())
            == expected
        )
    with pytest.raises(ValueError, match="cannot follow"):
        incremental.append_ledger(second_load_df, output, 2)


def test_append_prunes_month_partitions_and_avoids_full_table_count(spark, tmp_path):
    def make_export_df(*dates):
        rows = [
            {"line_id": n, "posting_date": d, "account_code": "1"}
            for n, d in enumerate(dates)
        ]
        return make_dataframe(spark, "gl_export", rows)

    output = str(tmp_path)
    incoming_df = make_export_df("2024-03-01", "2024-03-02")
    incremental.append_ledger(make_export_df("2020-01-05", "2024-03-01"), output)
    incremental.append_ledger(make_export_df("2020-01-06"), output)
    existing_df = VersionedTable(spark, f"{output}/ledger_loads").combined()
    plan = get_query_plan(arrivals.new_postings(incoming_df, existing_df))
    assert re.search(r"PartitionFilters: .* = 2024-03", plan)
    # Corrupt the old partition's files so that any attempt to read them fails.
    for old_file in tmp_path.glob("ledger_loads/*/posting_month=2020-01/*.parquet"):
        old_file.write_bytes(b"spoilt")
    ledger_df = incremental.append_ledger(incoming_df, output)
    assert incremental.last_posting_id(spark, output) == 4
    with pytest.raises(Py4JJavaError):
        ledger_df.count()


def test_snapshots_of_earlier_runs_are_listed_for_expiry(spark, tmp_path, capsys):
    for version in range(1, 5):
        VersionedTable(spark, f"{tmp_path}/receivables").commit(spark.range(1), version)
    cli.main(["superseded", "--keep", "2", "--output", str(tmp_path)])
    folders = sorted(map(str, tmp_path.glob("receivables/*")))
    assert len(folders) == 4 and capsys.readouterr().out.split() == folders[:2]


def test_upsert_ignores_duplicate_and_stale_updates(spark, tmp_path):
    output = str(tmp_path)
    incremental.open_receivables(
        invoices(spark, *[("2025-12-01", "A", 100, "Open")] * 2), output
    )
    updates_df = updates(
        spark, ("I1", 5, 40), ("I1", 3, 10), ("New", 6, 0), (None, 7, 1)
    )
    merged = incremental.upsert_receivables(updates_df, output).collect()
    assert sorted(
        (row.invoice_id, row.balance_outstanding, row.outcome) for row in merged
    ) == [
        (1, 60, "updated"),
        (2, 100, "kept"),
        (3, 100, "inserted"),
    ]
    assert (
        spark.read.parquet(f"{output}/quarantine/invoice_updates").first().update_id
        == 7
    )
    rerun_df = incremental.upsert_receivables(
        updates_df.union(updates(spark, ("I1", 4, 25))), output
    )
    assert_same_rows(rerun_df.collect(), merged)


def test_reprocessing_upload_replaces_only_its_rows(spark, tmp_path):
    output = str(tmp_path)
    uploads.refresh_ledgers(
        *make_upload_dfs(spark, dict.fromkeys([1, 2, 3], "1/2/2024,old,1,")), output
    )
    df = uploads.refresh_ledgers(
        *make_upload_dfs(spark, {2: "1/2/2024,new,1,", 3: "no date"}), output
    )
    assert sorted(df.select("upload_id", "account_code").collect()) == [
        (1, "OLD"),
        (2, "NEW"),
    ]


def test_failed_upload_run_leaves_table_unchanged(spark, tmp_path):
    table = uploads.UploadTable(spark, str(tmp_path))
    df = spark.range(3).toDF("upload_id")
    table.replace(df, df)
    with pytest.raises(PySparkException):
        table.replace(
            df.filter(assert_true(col("upload_id") < 2).isNull()), df.union(df)
        )
    assert table.read().count() == 3
    table.replace(df.filter("upload_id = 0"), df.limit(0))
    assert sorted(table.read().collect()) == [(1,), (2,)]


def test_compacted_upload_table_is_read_from_single_run(spark, tmp_path):
    table = uploads.UploadTable(spark, str(tmp_path))
    df = spark.range(3).toDF("upload_id")
    corrected_df = df.filter("upload_id = 1")
    table.replace(df, df)
    table.replace(corrected_df, corrected_df.union(corrected_df))
    table.compact()
    assert sorted(table.read().collect()) == [(0,), (1,), (1,), (2,)]
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 1


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    records = {1: '"broken', 2: "a,b,c,d,e", 3: " ", 4: "a,b"}
    uploads.split_records(*make_upload_dfs(spark, records), str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine/records")).select(
        "verdict", "csv_text"
    )
    assert sorted(quarantined_df.collect()) == [
        ("bad_quotes", '"broken'),
        ("too_long", "a,b,c,d,e"),
    ]


def test_every_upload_is_published_or_rejected_and_reports_reconcile(
    spark, small_data, tmp_path
):
    uploads_df = read_dataset(spark, small_data, "uploads")
    lines_df = read_dataset(spark, small_data, "upload_lines")
    result = uploads.publish_dashboards(uploads_df, lines_df, str(tmp_path))
    assert 0 < result.refused.count() == uploads_df.count() - result.headline.count()
    for metric, report, column in [
        ("total_revenue", "mom_variance", "total_revenue"),
        ("total_expenses", "expense_breakdown", "total_expense"),
        ("net_cash_flow", "rolling_cashflow", "net_cash_flow"),
        ("outstanding_ar", "ar_aging", "total_outstanding"),
    ]:
        sums = dict(result.reports[report].groupBy("upload_id").sum(column).collect())
        assert all(
            row[metric] == sums.get(row.upload_id, 0)
            for row in result.headline.collect()
        )
    customer_counts_df = result.reports["top_customers"].groupBy("upload_id").count()
    assert max(row["count"] for row in customer_counts_df.collect()) == 10
