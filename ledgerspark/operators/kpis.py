"""Headline KPIs for the ledger and receivables, and post-load validation checks."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from ledgerspark.functions.amounts import or_zero, total
from ledgerspark.functions.invoices import FOLLOW_UP_THRESHOLD, follow_up_flag
from ledgerspark.operators import reports
from ledgerspark.schemas import LEDGER, RECEIVABLES

HEADLINE_COLUMNS = (
    "total_revenue",
    "total_expenses",
    "net_cash_flow",
    "latest_mom_pct",
    "outstanding_ar",
    "ar_flag",
    "posting_count",
    "invoice_count",
    "min_date",
    "max_date",
)
_NULL_WITHOUT_ROWS = ("ar_flag", "min_date", "max_date")


def compute_ledger_kpis(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute a ledger's revenue, expenses, net cash flow, posting count and date range.

    ``latest_mom_pct`` is the growth between the last two months with revenue (0 if fewer than two).
    """
    monthly = reports.with_variance(reports.monthly_totals(activity, by), by)
    month_with_variance = when(col("mom_variance_pct").isNotNull(), col("month"))
    return monthly.groupBy(*by).agg(
        total("total_revenue").alias("total_revenue"),
        total("total_expenses").alias("total_expenses"),
        total("net_cash_flow").alias("net_cash_flow"),
        or_zero(max_by("mom_variance_pct", month_with_variance)).alias(
            "latest_mom_pct"
        ),
        or_zero(F.sum("posting_count")).alias("posting_count"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    )


def compute_receivables_kpis(
    exposure: DataFrame, by: Sequence[str] = (), threshold: int = FOLLOW_UP_THRESHOLD
) -> DataFrame:
    """Compute the outstanding balance, invoice count and follow-up flag (null if no invoices)."""
    totals = exposure.groupBy(*by).agg(
        total(when(col("is_open"), col("balance"))).alias("outstanding_ar"),
        or_zero(F.sum("invoices")).alias("invoice_count"),
    )
    flag = follow_up_flag(col("outstanding_ar"), threshold)
    return totals.withColumn("ar_flag", when(col("invoice_count") > 0, flag))


def compute_headline_kpis(
    activity: DataFrame, exposure: DataFrame, book_keys: DataFrame | None = None
) -> DataFrame:
    """Combine the ledger and receivables KPIs into one row per set of books.

    Args:
        book_keys: Key columns identifying each set of books. Each gets a row, even without data.
    """
    by = book_keys.columns if book_keys is not None else []
    dfs = [compute_ledger_kpis(activity, by), compute_receivables_kpis(exposure, by)]
    if book_keys is not None:
        dfs.append(book_keys)
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return combined.groupBy(*by).agg(
        *[
            (F.max(name) if name in _NULL_WITHOUT_ROWS else or_zero(F.max(name))).alias(
                name
            )
            for name in HEADLINE_COLUMNS
        ]
    )


def table_row_counts(
    tables: Mapping[str, DataFrame], weight_col: str | None = None
) -> DataFrame:
    """Return each table's name and row count, summing ``weight_col`` for pre-aggregated rows."""
    count = or_zero(F.sum(weight_col)) if weight_col else F.count("*")
    counts = [
        df.agg(lit(name).alias("table_name"), count.alias("row_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def ledger_count_and_date_range(
    ledger: DataFrame, *, condensed: bool = False
) -> DataFrame:
    """Return the posting count and date range. Expects an activity summary if ``condensed``."""
    count = or_zero(F.sum("postings")) if condensed else F.count("*")
    first, last = (
        ("min_date", "max_date") if condensed else ("posting_date", "posting_date")
    )
    return ledger.agg(
        count.alias("row_count"),
        F.min(first).alias("min_date"),
        F.max(last).alias("max_date"),
    )


def verify_books(
    ledger: DataFrame, receivables: DataFrame, *, condensed: bool = False
) -> DataFrame:
    """Return both tables' row counts and the ledger's date range for post-load validation.

    Args:
        condensed: Whether the inputs are the activity and exposure aggregates from ``summaries``.
    """
    ledger_stats = ledger_count_and_date_range(ledger, condensed=condensed)
    counts = table_row_counts(
        {RECEIVABLES.table: receivables}, "invoices" if condensed else None
    )
    ledger_row = ledger_stats.select(lit(LEDGER.table).alias("table_name"), "*")
    return ledger_row.unionByName(counts, allowMissingColumns=True)
