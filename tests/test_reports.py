"""Check reports against hand-calculated cases and reconcile totals across reports."""

from datetime import date
from decimal import Decimal

import pytest

from ledgerspark.functions.postings import STANDARD_ACCOUNTS, AccountCodes
from ledgerspark.operators import kpis, ledger_audit, reports, statements, summaries
from ledgerspark.plans.dashboard import build_dashboard
from ledgerspark.sources.datasets import read_dataset
from tests.comparison import assert_same_rows
from tests.helpers import invoices, postings, values

AS_OF = date(2023, 6, 30)


def activity(ledger_df):
    return summaries.categorize(summaries.ledger_activity(ledger_df), STANDARD_ACCOUNTS)


def test_months_without_revenue_are_skipped_and_refunds_ignored(spark):
    ledger_df = postings(
        spark,
        ("2023-01-10", "4000", 0, 200),
        ("2023-01-11", "4000", 50, -30),
        ("2023-02-10", "4100", 0, 200),
        ("2023-03-10", "1000", 0, 999),
        ("2023-04-10", "4000", 0, 50),
    )
    variance_df = reports.mom_variance(activity(ledger_df))
    assert values(variance_df, "month", "month") == ["2023-01", "2023-02", "2023-04"]
    assert values(variance_df, "mom_variance_pct", "month") == [None, 0, -75]
    directions_df = reports.variance_direction(activity(ledger_df))
    assert values(directions_df, "direction", "month") == ["growth", "decline"]


def test_aging_bucket_boundaries(spark):
    days = ["07-01", "05-31", "05-30", "05-01", "04-30", "04-01", "03-31"]
    invoices_df = invoices(spark, *[(f"2023-{day}", "A", 1, "Overdue") for day in days])
    aging_df = reports.ar_aging(summaries.invoice_exposure(invoices_df, AS_OF))
    assert values(aging_df, "invoice_count", "bucket_order") == [2, 2, 2, 1]


@pytest.mark.parametrize(
    ("entries", "outstanding", "flag"),
    [
        ([("10000.00", "Open")], "10000.00", "On track"),
        (
            [("10000.01", "Partial"), ("5", None), ("5", "open")],
            "10000.01",
            "Needs follow-up",
        ),
        ([("20000", "Paid")], "0", "On track"),
        ([], "0", None),
    ],
)
def test_follow_up_flag(spark, entries, outstanding, flag):
    invoices_df = invoices(
        spark, *[("2023-06-01", "A", due, status) for due, status in entries]
    )
    metrics = kpis.compute_receivables_kpis(
        summaries.invoice_exposure(invoices_df, AS_OF)
    ).first()
    assert (metrics.outstanding_ar, metrics.ar_flag) == (Decimal(outstanding), flag)


def test_top_customers_breaks_ties_by_name_with_nulls_last(spark):
    invoices_df = invoices(
        spark, *[("2023-06-01", name, 7, "Open") for name in [None, *"aKJIHGFEDCB"]]
    )
    top_customers_df = reports.top_customers(
        summaries.invoice_exposure(invoices_df, AS_OF)
    )
    assert values(top_customers_df, "customer_name", "position") == list("BCDEFGHIJK")


def test_reversals_match_latest_unmatched_posting_within_time_window(spark):
    ledger_df = postings(
        spark,
        ("2023-01-01", "5000", 9, 0),
        ("2023-01-20", "5000", 9, 0),
        ("2023-01-21", "5000", 9, 0),
        ("2023-01-22", "5000", 0, 9),
        ("2023-02-20", "5000", 0, 9),
        ("2023-02-21", "5000", 0, 9),
        ("2023-02-22", "5000", 9, 0),
    )
    pairs_df = ledger_audit.reversal_matching(ledger_df).drop("account_code", "amount")
    assert sorted(pairs_df.collect()) == [(4, 3, 1), (5, 2, 31), (7, 6, 1)]


def test_cash_flow_bridge_reconciles_when_account_is_both_revenue_and_expense(
    spark, awkward_data
):
    accounts = AccountCodes(revenue=["4000", "4100"], expense=["4000", "5000"])
    ledger_df = read_dataset(spark, awkward_data, "gl_postings")
    for row in statements.cash_flow_bridge(ledger_df, accounts).collect():
        adjustments = (
            row.revenue_adjustments + row.expense_adjustments + row.uncategorised_net
        )
        assert row.revenue - row.expenses + adjustments == row.net_cash_flow


def test_preaggregation_preserves_reports_and_totals_match_kpis(spark, awkward_data):
    ledger_df = read_dataset(spark, awkward_data, "gl_postings")
    invoices_df = read_dataset(spark, awkward_data, "ar_invoices")
    dashboard = build_dashboard(ledger_df, invoices_df, STANDARD_ACCOUNTS, AS_OF)
    rows_by_report = {
        name: report.collect() for name, report in dashboard.reports.items()
    }
    exposure_df = summaries.invoice_exposure(invoices_df, AS_OF)
    for name, report in reports.build_reports(
        activity(ledger_df), exposure_df, strict=True
    ).items():
        assert_same_rows(rows_by_report[name], report.collect())

    metrics = dashboard.headline.first()
    for metric, report, column in [
        ("total_revenue", "monthly_revenue", "total_revenue"),
        ("total_expenses", "expense_breakdown", "total_expense"),
        ("net_cash_flow", "rolling_cashflow", "net_cash_flow"),
        ("outstanding_ar", "ar_aging", "total_outstanding"),
    ]:
        assert metrics[metric] == sum(row[column] for row in rows_by_report[report])
