"""Build the six executive reports from the activity and exposure views in ``summaries``.

Months without data are omitted and windows are row-based, so April is compared with February if
March is missing. Windows run over monthly totals only, so the number of months bounds their size.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    last,
    lit,
    row_number,
    when,
)

from ledgerspark.functions.amounts import percent, total
from ledgerspark.functions.dates import month_label
from ledgerspark.functions.invoices import AGING_BUCKETS, bucket_label
from ledgerspark.functions.postings import net_flow
from ledgerspark.schemas import TOTAL_TYPE

ROLLING_MONTHS = 3
TOP_CUSTOMERS = 10
PREVIEW_ROWS = 20

REPORT_COLUMNS = {
    "monthly_revenue": ("month", "total_revenue", "transaction_count"),
    "mom_variance": (
        "month",
        "total_revenue",
        "prev_month_revenue",
        "mom_variance",
        "mom_variance_pct",
    ),
    "rolling_cashflow": ("month", "net_cash_flow", "rolling_3m_avg"),
    "expense_breakdown": ("month", "account_name", "total_expense"),
    "ar_aging": ("aging_bucket", "invoice_count", "total_outstanding"),
    "top_customers": ("customer_name", "open_invoices", "total_outstanding"),
}

STACKED_COLUMNS = (
    "report",
    "month",
    "account_name",
    "aging_bucket",
    "customer_name",
    "total_revenue",
    "transaction_count",
    "prev_month_revenue",
    "mom_variance",
    "mom_variance_pct",
    "net_cash_flow",
    "rolling_3m_avg",
    "total_expense",
    "invoice_count",
    "open_invoices",
    "total_outstanding",
)


def monthly_revenue(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return total revenue and posting count for each month with revenue postings."""
    return (
        activity.filter("is_revenue")
        .groupBy(*by, "month")
        .agg(
            total("credit").alias("total_revenue"),
            F.sum("postings").alias("transaction_count"),
        )
        .withColumn("month", month_label("month"))
    )


def with_variance(monthly_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare each month's ``total_revenue`` with the most recent prior month that has revenue."""
    prev_revenue = col("prev_month_revenue")
    variance = col("total_revenue") - prev_revenue
    preceding_window = _month_window(by).rowsBetween(Window.unboundedPreceding, -1)
    return monthly_df.withColumn(
        "prev_month_revenue",
        last("total_revenue", ignorenulls=True).over(preceding_window),
    ).withColumns(
        {
            "mom_variance": variance.cast(TOTAL_TYPE),
            "mom_variance_pct": percent(variance, prev_revenue),
        }
    )


def mom_variance(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return month-over-month revenue change as an amount and percentage (null in month one)."""
    return with_variance(monthly_revenue(activity, by).drop("transaction_count"), by)


def variance_direction(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Label each revenue change as growth or decline. Zero change is labeled growth."""
    variance = col("mom_variance")
    direction = when(variance >= 0, "growth").otherwise("decline")
    variance_df = mom_variance(activity, by).filter(variance.isNotNull())
    return variance_df.select(*by, "month", variance, direction.alias("direction"))


def monthly_totals(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row of totals per month. ``total_revenue`` is null in months without revenue."""
    return (
        activity.groupBy(*by, "month")
        .agg(
            F.sum("postings").alias("posting_count"),
            F.sum(when(col("is_revenue"), col("credit")))
            .cast(TOTAL_TYPE)
            .alias("total_revenue"),
            total(when(col("is_expense"), col("debit"))).alias("total_expenses"),
            total(net_flow()).alias("net_cash_flow"),
            F.min("min_date").alias("min_date"),
            F.max("max_date").alias("max_date"),
        )
        .withColumn("month", month_label("month"))
    )


def monthly_cash_flow(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return monthly credits minus debits across all accounts (not revenue minus expenses)."""
    return monthly_totals(activity, by).select(*by, "month", "net_cash_flow")


def rolling_average(by: Sequence[str] = (), *, strict: bool = False) -> Column:
    """Return the mean ``net_cash_flow`` over the current and two preceding monthly rows.

    The first two months use a partial window, or are null if ``strict`` is set.
    """
    window = _month_window(by).rowsBetween(1 - ROLLING_MONTHS, 0)
    mean = avg("net_cash_flow").over(window).cast(TOTAL_TYPE)
    return when(count("*").over(window) == ROLLING_MONTHS, mean) if strict else mean


def rolling_cashflow(
    activity: DataFrame, by: Sequence[str] = (), *, strict: bool = False
) -> DataFrame:
    """Return monthly net cash flow with its :func:`rolling_average`."""
    average = rolling_average(by, strict=strict)
    return monthly_cash_flow(activity, by).withColumn("rolling_3m_avg", average)


def expense_breakdown(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum expenses by month and account name. An account posted under two names appears twice."""
    return (
        activity.filter("is_expense")
        .groupBy(*by, "month", "account_name")
        .agg(total("debit").alias("total_expense"))
        .withColumn("month", month_label("month"))
    )


def ar_aging(exposure: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the open invoice count and balance for each non-empty aging bucket."""
    return (
        exposure.filter("is_open")
        .groupBy(*by, "bucket_order")
        .agg(
            F.sum("invoices").alias("invoice_count"),
            total("balance").alias("total_outstanding"),
        )
        .select(
            *by,
            bucket_label(col("bucket_order")).alias("aging_bucket"),
            "bucket_order",
            "invoice_count",
            "total_outstanding",
        )
    )


def customer_balances(exposure: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the open invoice count and balance for each exact customer name, including null."""
    return (
        exposure.filter("is_open")
        .groupBy(*by, "customer_name")
        .agg(
            F.sum("invoices").alias("open_invoices"),
            total("balance").alias("total_outstanding"),
        )
    )


def top_customers(
    exposure: DataFrame, by: Sequence[str] = (), limit: int = TOP_CUSTOMERS
) -> DataFrame:
    """Return the top customers by balance owed, with their ``position``. Break ties by name."""
    return get_top_rows(customer_balances(exposure, by), "top_customers", limit, by)


def get_top_rows(
    df: DataFrame, report_name: str, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows per group in report sort order, with their ``position``.

    Each task keeps only its local top ``limit`` rows before the shuffle.
    """
    sort_order = report_sort_order(report_name)
    candidates_df = df if by else df.orderBy(*sort_order).limit(limit)
    position = row_number().over(Window.partitionBy(*by).orderBy(*sort_order))
    return candidates_df.select(position.alias("position"), "*").filter(
        col("position") <= limit
    )


def report_sort_order(report_name: str) -> list[Column]:
    """Return the sort expressions used to display a report."""
    match report_name:
        case "expense_breakdown":
            return [asc("month"), desc("total_expense"), asc_nulls_last("account_name")]
        case "ar_aging":
            return [array_position(lit(list(AGING_BUCKETS)), col("aging_bucket"))]
        case "top_customers":
            return [desc("total_outstanding"), asc_nulls_last("customer_name")]
        case _:
            return [asc("month")]


def sort_report(df: DataFrame, report_name: str, by: Sequence[str] = ()) -> DataFrame:
    """Sort a report for publishing.

    Single-firm reports have at most one row per month and are written as one file each. Only the
    expense breakdown and multi-firm reports can grow large, so only they use a distributed sort.
    """
    if by or report_name == "expense_breakdown":
        return df.orderBy(*by, *report_sort_order(report_name))
    return df.coalesce(1).sortWithinPartitions(*report_sort_order(report_name))


def build_reports(
    activity: DataFrame,
    exposure: DataFrame,
    by: Sequence[str] = (),
    *,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Return the six reports keyed by name, each with only its published columns."""
    reports = {
        "monthly_revenue": monthly_revenue(activity, by),
        "mom_variance": mom_variance(activity, by),
        "rolling_cashflow": rolling_cashflow(activity, by, strict=strict),
        "expense_breakdown": expense_breakdown(activity, by),
        "ar_aging": ar_aging(exposure, by),
        "top_customers": top_customers(exposure, by),
    }
    return {
        name: df.selectExpr(*by, *REPORT_COLUMNS[name]) for name, df in reports.items()
    }


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the six reports, labeling rows in ``report`` and filling missing columns with null."""
    labeled_dfs = [
        reports[name].withColumn("report", lit(name)) for name in REPORT_COLUMNS
    ]
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )
    return combined_df.selectExpr(*STACKED_COLUMNS)


def _month_window(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("month")
