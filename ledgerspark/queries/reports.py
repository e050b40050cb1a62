"""Executive report and KPI queries over the stored ledger and receivables tables."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions.postings import STANDARD_ACCOUNTS
from ledgerspark.operators import kpis, reports, statements, summaries
from ledgerspark.operators.ordering import with_row_ids
from ledgerspark.plans import batch
from ledgerspark.queries.defaults import YEAR_END
from ledgerspark.sources.datasets import read_dataset, register_views
from ledgerspark.sources.scratch import new_work_folder


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue and the revenue posting count for each month."""
    return reports.monthly_revenue(_load_categorized_activity(spark, data_dir))


def mom_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's revenue with the previous month that has revenue."""
    return reports.mom_variance(_load_categorized_activity(spark, data_dir))


def variance_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each month-over-month revenue change as growth or decline."""
    return reports.variance_direction(_load_categorized_activity(spark, data_dir))


def monthly_net_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net cash flow (credit minus debit) across all accounts."""
    return reports.monthly_cash_flow(_load_categorized_activity(spark, data_dir))


def rolling_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net cash flow with lenient and strict three-month rolling averages."""
    cash_flow_df = reports.rolling_cashflow(_load_categorized_activity(spark, data_dir))
    return cash_flow_df.withColumn(
        "strict_3m_avg", reports.rolling_average(strict=True)
    )


def rolling_cashflow_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's monthly net cash flow, with a null average until the third month."""
    return reports.rolling_cashflow(
        _load_categorized_activity(spark, data_dir), strict=True
    )


def expense_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly expenses by account name, numbered in report sort order."""
    expenses_df = reports.expense_breakdown(_load_categorized_activity(spark, data_dir))
    return with_row_ids(
        expenses_df, reports.report_sort_order("expense_breakdown"), "position"
    )


def expense_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the expense breakdown as a preview of the full file."""
    expenses_df = reports.expense_breakdown(_load_categorized_activity(spark, data_dir))
    return reports.get_top_rows(expenses_df, "expense_breakdown", reports.PREVIEW_ROWS)


def ar_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open invoices into the four aging buckets as of year end."""
    return reports.ar_aging(_load_invoice_exposure(spark, data_dir))


def ordered_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aging report sorted by ascending bucket age."""
    return ar_aging(spark, data_dir).orderBy(*reports.report_sort_order("ar_aging"))


def customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open invoice count and outstanding balance for each customer."""
    return reports.customer_balances(_load_invoice_exposure(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by outstanding balance."""
    return reports.top_customers(_load_invoice_exposure(spark, data_dir))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six reports as CSV files, read them back and return their union."""
    register_views(spark, data_dir, "gl_postings", "ar_invoices")
    published_reports = batch.publish_reports(
        spark,
        new_work_folder(spark, "reports"),
        YEAR_END,
        ledger_table="gl_postings",
        receivables_table="ar_invoices",
    )
    return reports.union_reports(published_reports)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all headline KPIs in a single row."""
    return kpis.compute_headline_kpis(
        _load_categorized_activity(spark, data_dir),
        _load_invoice_exposure(spark, data_dir),
    )


def summary_without_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline KPIs for a company with no receivables data."""
    exposure_df = summaries.invoice_exposure(summaries.empty_receivables(spark))
    return kpis.compute_headline_kpis(
        _load_categorized_activity(spark, data_dir), exposure_df
    )


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue across the ledger."""
    revenue_df = _load_categorized_activity(spark, data_dir).filter("is_revenue")
    return kpis.compute_ledger_kpis(revenue_df).select("total_revenue")


def total_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total expenses across the ledger."""
    expenses_df = _load_categorized_activity(spark, data_dir).filter("is_expense")
    return kpis.compute_ledger_kpis(expenses_df).select("total_expenses")


def total_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net cash flow (credit minus debit) across the ledger."""
    return kpis.compute_ledger_kpis(_load_categorized_activity(spark, data_dir)).select(
        "net_cash_flow"
    )


def latest_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage change between the last two months with revenue."""
    revenue_df = _load_categorized_activity(spark, data_dir).filter("is_revenue")
    return kpis.compute_ledger_kpis(revenue_df).select("latest_mom_pct")


def outstanding_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total outstanding balance of open invoices and its follow-up flag."""
    return kpis.compute_receivables_kpis(
        _load_invoice_exposure(spark, data_dir)
    ).select("outstanding_ar", "ar_flag")


def cash_flow_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's net cash flow with revenue minus expenses."""
    return statements.cash_flow_bridge(read_dataset(spark, data_dir, "gl_postings"))


def billing_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoiced amounts with booked revenue by month."""
    ledger_df = read_dataset(spark, data_dir, "gl_postings")
    invoices_df = read_dataset(spark, data_dir, "ar_invoices")
    return statements.billing_revenue_reconciliation(ledger_df, invoices_df)


def department_profit_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit by department and month, with subtotals and a grand total."""
    return statements.department_profit_and_loss(
        read_dataset(spark, data_dir, "gl_postings")
    )


def _load_categorized_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    activity_df = summaries.ledger_activity(
        read_dataset(spark, data_dir, "gl_postings")
    )
    return summaries.categorize(activity_df, STANDARD_ACCOUNTS)


def _load_invoice_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.invoice_exposure(
        read_dataset(spark, data_dir, "ar_invoices"), YEAR_END
    )
