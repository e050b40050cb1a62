"""Check that sketch estimates stay within their error bounds of the exact results."""

import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from ledgerspark.operators import sketches
from ledgerspark.queries import estimates
from tests.comparison import fetch_sql_rows
from tests.helpers import postings


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def test_billed_customers(spark, data):
    by_month = defaultdict(list)
    for invoice_date, name in fetch_sql_rows(
        data, "SELECT invoice_date, customer_name FROM ar_invoices"
    ):
        by_month[invoice_date.year * 12 + invoice_date.month].append(name)
    rows = estimates.approx_billed_customers(spark, data).collect()
    assert len(rows) == len(by_month)
    for month, invoice_count, *approx_counts in rows:
        month_index = int(month[:4]) * 12 + int(month[5:])
        assert invoice_count == len(by_month[month_index])
        for estimate, window_months in zip(
            approx_counts, [1, 12, math.inf], strict=True
        ):
            names = {
                name
                for m in by_month
                if 0 <= month_index - m < window_months
                for name in by_month[m]
            }
            assert estimate == pytest.approx(len(names - {None}), rel=0.03)


def test_posting_quantiles(spark, data):
    amounts_by_account = dict(
        fetch_sql_rows(
            data,
            """SELECT account_code, list_sort(list(abs(credit - debit)))
               FROM gl_postings WHERE credit <> debit GROUP BY account_code""",
        )
    )
    rows = estimates.approx_posting_quantiles(spark, data).collect()
    assert len(rows) == len(amounts_by_account)
    for row in rows:
        amounts = amounts_by_account[row.account_code]
        assert (row.posting_count, row.max_amount) == (len(amounts), amounts[-1])
        for name, quantile in sketches.QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(amounts)), 1)
            assert (
                row[name]
                in amounts[min_rank - 1 : math.ceil((quantile + 0.005) * len(amounts))]
            )


def assert_frequent_items(rows, exact_counts):
    approx_counts = dict(rows)
    total = sum(exact_counts.values())
    assert {
        text for text, count in exact_counts.items() if count >= 0.005 * total
    } <= approx_counts.keys()
    for text, estimate in approx_counts.items():
        assert exact_counts[text] >= 0.004 * total
        assert abs(estimate - exact_counts[text]) <= 0.001 * total


def test_frequent_descriptions(spark, data):
    rows = fetch_sql_rows(
        data, "SELECT description FROM gl_postings WHERE description IS NOT NULL"
    )
    exact_counts = Counter(text for (text,) in rows)
    assert_frequent_items(
        estimates.approx_frequent_descriptions(spark, data).collect(), exact_counts
    )


def test_frequent_descriptions_when_cardinality_exceeds_sketch_capacity(spark):
    item_id = when(col("id") % 2 == 0, col("id") % 200).otherwise(-col("id"))
    ledger_df = spark.range(600_000).select(item_id.cast("string").alias("description"))
    exact_counts = Counter(str(n % 200 if n % 2 == 0 else -n) for n in range(600_000))
    assert_frequent_items(
        sketches.frequent_descriptions(ledger_df).collect(), exact_counts
    )


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    amounts = {"1": "9999999999999999.99", "2": "1234567890123456.78", "3": "0.07"}
    ledger_df = postings(
        spark, *[("2025-01-01", code, amount, 0) for code, amount in amounts.items()]
    )
    for row in sketches.posting_quantiles(ledger_df).collect():
        assert set(row[2:]) == {Decimal(amounts[row.account_code])}
