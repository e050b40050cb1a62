"""The two narrow views of the books from which all reports and KPIs are computed.

*Activity* describes postings and *exposure* describes invoices. Each row carries its source row
count, so either view can be pre-aggregated without changing any report. A single report reads
the unaggregated view, which allows predicate pushdown. A job with many reports aggregates each
book in one scan and derives all reports from the result.

Throughout this module, ``by`` lists the grouping columns that identify each set of books.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, when

from ledgerspark.functions import invoices
from ledgerspark.functions.amounts import total
from ledgerspark.functions.dates import month_start
from ledgerspark.functions.postings import AccountCodes
from ledgerspark.schemas import RECEIVABLES

# Account code lists, or a DataFrame of ``account_code`` and ``category`` ("revenue" or "expense").
Categories = AccountCodes | DataFrame


def ledger_activity(ledger: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one activity row per posting."""
    return ledger.select(
        *by,
        month_start("posting_date").alias("month"),
        "account_code",
        "account_name",
        "debit",
        "credit",
        lit(1).alias("postings"),
        col("posting_date").alias("min_date"),
        col("posting_date").alias("max_date"),
    )


def aggregate_activity(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate activity by month and account, summing positive amounts in separate rows."""
    sign_flags = [(col(side) > 0).alias(f"has_{side}") for side in ("debit", "credit")]
    return (
        activity.groupBy(*by, "month", "account_code", "account_name", *sign_flags)
        .agg(
            total("debit").alias("debit"),
            total("credit").alias("credit"),
            F.sum("postings").alias("postings"),
            F.min("min_date").alias("min_date"),
            F.max("max_date").alias("max_date"),
        )
        .drop("has_debit", "has_credit")
    )


def flag_activity(
    activity: DataFrame, on_revenue_account: Column, on_expense_account: Column
) -> DataFrame:
    """Flag positive revenue credits as ``is_revenue`` and expense debits as ``is_expense``."""
    return activity.withColumns(
        {
            "is_revenue": on_revenue_account & (col("credit") > 0),
            "is_expense": on_expense_account & (col("debit") > 0),
        }
    )


def categorize(activity: DataFrame, categories: Categories) -> DataFrame:
    """Add the revenue and expense flags that reports require, using the selected account codes."""
    if isinstance(categories, AccountCodes):
        return flag_activity(
            activity, categories.on_revenue_account(), categories.on_expense_account()
        )
    account_flags = categories.groupBy("account_code").agg(
        bool_or(col("category") == "revenue").alias("_revenue"),
        bool_or(col("category") == "expense").alias("_expense"),
    )
    joined = activity.join(account_flags, "account_code", "left")
    return flag_activity(joined, col("_revenue"), col("_expense")).drop(
        "_revenue", "_expense"
    )


def has_revenue_code(categories: Categories) -> bool:
    """Return whether at least one revenue account is selected."""
    if isinstance(categories, AccountCodes):
        return any(code is not None for code in categories.revenue)
    return not categories.filter(col("category") == "revenue").isEmpty()


def get_selected_codes(spark: SparkSession, categories: Categories) -> DataFrame:
    """Return the distinct ``account_code`` values selected as revenue or expense."""
    if isinstance(categories, AccountCodes):
        codes = lit(list({*categories.revenue, *categories.expense})).cast(
            "array<string>"
        )
        return spark.range(1, numPartitions=1).select(
            explode(codes).alias("account_code")
        )
    return categories.select("account_code").distinct()


def invoice_exposure(
    receivables: DataFrame, as_of: date | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return one exposure row per invoice, aged at ``as_of`` or else by ``days_outstanding``."""
    age_days = col("days_outstanding") if as_of is None else invoices.age(as_of)
    return receivables.select(
        *by,
        invoices.is_open().alias("is_open"),
        "customer_name",
        invoices.bucket_order(age_days).alias("bucket_order"),
        invoices.unpaid_amount().alias("balance"),
        lit(1).alias("invoices"),
    )


def aggregate_exposure(exposure: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate open invoices by customer and aging bucket, and all others into a single row."""
    open_invoice_keys = [
        when(col("is_open"), col(name)).alias(name)
        for name in ("customer_name", "bucket_order")
    ]
    return exposure.groupBy(*by, "is_open", *open_invoice_keys).agg(
        total("balance").alias("balance"), F.sum("invoices").alias("invoices")
    )


def empty_receivables(spark: SparkSession) -> DataFrame:
    """Return empty receivables, so that reports keep their schema when the file is missing."""
    columns = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in RECEIVABLES.columns.items()
    ]
    return spark.range(1).selectExpr(*columns).limit(0)
