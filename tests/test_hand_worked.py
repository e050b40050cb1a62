"""Edge-case tests for each rule, using synthetic rows and hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

from ledgerspark.operators import (
    arrivals,
    balances,
    collections,
    date_repair,
    invoice_history,
    trends,
)
from ledgerspark.queries.defaults import YEAR_END
from tests.comparison import assert_same_rows
from tests.helpers import make_dataframe, invoices, postings, values


def revenue(spark, by_month, **kwargs):
    return postings(
        spark, *[(f"{m}-15", "4000", 0, n) for m, n in by_month.items()], **kwargs
    )


def expenses(spark, code, by_month, **kwargs):
    return postings(
        spark, *[(f"{m}-15", code, n, 0) for m, n in by_month.items()], **kwargs
    )


def states(spark, *entries):
    """Build updates from (invoice number, export time, customer, due, paid, status); IDs from 1."""
    rows = [
        {
            "update_id": update_id,
            "exported_at": datetime.fromisoformat(time),
            "invoice_number": number,
            "invoice_date": YEAR_END,
            "customer_name": customer,
            "amount_due": Decimal(due),
            "amount_paid": Decimal(paid),
            "status": status,
        }
        for update_id, (number, time, customer, due, paid, status) in enumerate(
            entries, start=1
        )
    ]
    return make_dataframe(spark, "ar_updates", rows)


def test_expense_alert_requires_over_150_percent_of_three_consecutive_month_average(
    spark,
):
    quarter = {"2024-01": 90, "2024-02": 100, "2024-03": 110}
    ledger_df = (
        expenses(spark, "5000", {**quarter, "2024-04": 150})
        .union(expenses(spark, "5100", {**quarter, "2024-04": "150.01"}))
        .union(expenses(spark, "5200", {**quarter, "2024-05": 900}))
    )
    assert trends.expense_growth_alerts(ledger_df).collect() == [
        ("5100", None, "2024-04", Decimal("150.01"), 100, 50)
    ]


def test_decline_streak_skips_missing_months_and_ends_on_flat_revenue(spark):
    declining = {"2024-01": 9, "2024-02": 8, "2024-04": 7, "2024-05": 6}
    ledger_df = (
        revenue(spark, declining)
        .union(revenue(spark, {**declining, "2024-06": 6}, department="Flat"))
        .union(revenue(spark, {**declining, "2024-04": 8}, department="Short"))
    )
    assert_same_rows(
        trends.revenue_decline_streaks(ledger_df).collect(),
        [
            (None, "2024-02", "2024-05", 3, 9, 6, True),
            ("Flat", "2024-02", "2024-05", 3, 9, 6, False),
        ],
    )


def test_prior_year_to_date_is_reported_without_matching_month(spark):
    ledger_df = revenue(
        spark, {"2023-01": 16, "2023-03": 50, "2024-01": 17, "2024-02": 30}
    )
    assert sorted(
        trends.revenue_year_over_year(ledger_df).filter("month > '2024'").collect()
    ) == [
        (None, "2024-01", 17, 16, Decimal("6.3"), 17, 16),
        (None, "2024-02", 30, None, None, 47, 16),
    ]


def test_missing_month_ends_recurring_expense(spark):
    months = ["2023-11", "2023-12", "2023-12", "2024-01", "2024-03", "2024-04"]
    charges = [(f"{month}-01", "5000", 70, 0) for month in months]
    ledger_df = postings(spark, *charges, description="Rent")
    assert trends.recurring_expenses(ledger_df).collect() == [
        ("5000", None, "Rent", 70, "2023-11", "2024-01", 3, 4, 280)
    ]


def test_balances_are_forward_filled_through_last_ledger_month(spark):
    ledger_df = postings(spark, ("2024-01-31", "1", 3, 10), ("2024-03-01", "2", 4, 0))
    assert sorted(balances.account_month_balances(ledger_df).collect()) == [
        ("1", None, "2024-01", 1, 0, 7, 7),
        ("1", None, "2024-02", 0, 7, 0, 7),
        ("1", None, "2024-03", 0, 7, 0, 7),
        ("2", None, "2024-03", 1, 0, -4, -4),
    ]


def test_trailing_cash_flow_window_includes_29_preceding_days(spark):
    entries = [
        ("2024-01-01", "1", 0, 100),
        ("2024-01-30", "1", 30, 0),
        ("2024-01-31", "2", 0, 5),
    ]
    rows = sorted(balances.daily_cash_position(postings(spark, *entries)).collect())
    assert [row[2:] for row in rows] == [
        (100, 100, 100, 0),
        (-30, 70, 70, 30),
        (5, -25, 75, 25),
    ]


def test_top_debtors_exclude_customers_after_exactly_80_percent_cumulative_share(spark):
    debts = [("A", 60), ("B", 20), (None, 10), ("C", 10), ("Credit", -50)]
    invoices_df = invoices(
        spark, *[("2025-12-01", name, amount, "Open") for name, amount in debts]
    )
    assert sorted(collections.receivables_concentration(invoices_df).collect()) == [
        (1, "A", 60, 60, 0.6, True),
        (2, "B", 20, 80, 0.8, True),
        (3, "C", 10, 90, 0.9, False),
        (4, None, 10, 100, 1.0, False),
    ]


def test_90_day_sales_window_includes_invoices_up_to_89_days_old(spark):
    invoices_df = invoices(
        spark,
        ("2025-10-03", "A", 30, "Open"),
        ("2025-10-02", "A", 10, "Open"),
        ("2025-12-31", "A", 60, "Paid"),
        ("2026-01-01", "A", 999, "Open"),
    )
    rows = collections.days_sales_outstanding(invoices_df, YEAR_END).collect()
    assert rows == [("A", 90, 40, 40, 89.25)]


def test_posting_is_late_from_sixth_day_unless_duplicate_arrived_earlier(spark):
    received = [
        ("1", "02-05 23:59:59"),
        ("1", "03-01 00:00:00"),
        ("20", "02-06 00:00:00"),
    ]
    rows = [
        {
            "posting_date": "2024-01-31",
            "account_code": "4000",
            "credit": credit,
            "received_at": datetime.fromisoformat(f"2024-{time}"),
        }
        for credit, time in received
    ]
    restated_df = arrivals.late_posting_restatements(
        make_dataframe(spark, "gl_export", rows)
    )
    assert restated_df.collect() == [("2024-01", 1, 21, 1, 21, 1)]


def test_day_first_date_is_used_only_if_strictly_closer_to_anchor(spark):
    # 5 January and 1 May 2023 are both 58 days from 4 March.
    anchors = [
        ("TXN-10", "2023-03-04"),
        ("TXN-20", "2023-03-05"),
        ("TXN-20", "2023-01-01"),
    ]
    ambiguous = [
        (txn_id, "01/05/2023") for txn_id in ("TXN-9", "TXN-19", "TXN-20", "none")
    ]
    rows = [
        {"line_id": line_id, "transaction_id": txn_id, "posting_date": posting_date}
        for line_id, (txn_id, posting_date) in enumerate([*anchors, *ambiguous])
    ]
    repaired_df = date_repair.repair_ambiguous_dates(
        make_dataframe(spark, "gl_export", rows)
    )
    january, may = date(2023, 1, 5), date(2023, 5, 1)
    assert values(repaired_df, "repaired_date", "line_id") == [
        january,
        january,
        may,
        january,
    ]
    assert values(repaired_df, "anchor_date", "line_id")[::3] == [None, None]


def test_status_history_versions_each_change_and_breaks_ties_by_latest_update(spark):
    updates_df = states(
        spark,
        ("I1", "2026-01-04", "A", 9, 0, None),
        ("I1", "2026-01-01", "A", 9, 0, None),
        ("I1", "2026-01-02", "Renamed", 9, 0, None),
        ("I1", "2026-01-03", "A", 9, 1, "Partial"),
        ("I1", "2026-01-03", "A", 9, 9, "Paid"),
    )
    jan_1, jan_3, jan_4 = (datetime(2026, 1, day) for day in (1, 3, 4))
    assert sorted(invoice_history.invoice_status_history(updates_df).collect()) == [
        ("I1", 1, None, 9, 0, jan_1, jan_3),
        ("I1", 2, "Paid", 9, 9, jan_3, jan_4),
        ("I1", 3, None, 9, 0, jan_4, None),
    ]


def test_roll_forward_attributes_invoice_balance_to_latest_customer(spark):
    debts = [("Old Name", 100), ("B", 7)]
    stored_df = invoices(
        spark, *[("2025-12-01", name, due, "Open") for name, due in debts]
    )
    updates_df = states(
        spark,
        ("I1", "2026-01-31 23:59:59", "Old Name", 100, 30, "Partial"),
        ("New", "2026-02-01", None, 50, 0, "Open"),
        ("I1", "2026-03-10", None, 100, 30, "Written Off"),
        ("I2", "2026-01-10", "B", 7, 0, "Void"),
        ("I1", "2026-04-01", "Too Late", 1, 1, "Paid"),
    )
    assert_same_rows(
        invoice_history.roll_forward(
            stored_df, updates_df, YEAR_END, date(2026, 3, 31)
        ).collect(),
        [
            (None, "2026-01", 100, 0, 30, 0, 0, 70),
            (None, "2026-02", 70, 50, 0, 0, 0, 120),
            (None, "2026-03", 120, 0, 0, 70, 0, 50),
            ("B", "2026-01", 7, 0, 0, 0, -7, 0),
        ],
    )
