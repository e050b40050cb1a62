"""Approximate and model-based queries, whose results are tested against error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerspark.models import (
    account_codes,
    anomalies,
    bad_debt,
    column_roles,
    forecast,
    segments,
)
from ledgerspark.operators import invoice_history, similar_names, sketches
from ledgerspark.queries.defaults import (
    INVOICE_CUT_OFF,
    LEDGER_CUT_OFF,
    UPDATES_END,
    YEAR_END,
)
from ledgerspark.sources.datasets import read_dataset, read_for_parsing


def approx_billed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing-year and cumulative distinct counts of billed customers."""
    return sketches.billed_customers(read_dataset(spark, data_dir, "ar_invoices"))


def approx_posting_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of posting amounts per account."""
    return sketches.posting_quantiles(read_dataset(spark, data_dir, "gl_postings"))


def approx_frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent descriptions that are candidates for automatic posting rules."""
    return sketches.frequent_descriptions(read_dataset(spark, data_dir, "gl_postings"))


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match names to find pairs that likely refer to the same customer."""
    return similar_names.similar_customer_names(
        read_dataset(spark, data_dir, "ar_invoices")
    )


def write_off_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the write-off probability of an invoice in each aging bucket."""
    invoices = read_dataset(spark, data_dir, "ar_invoices")
    updates = read_dataset(spark, data_dir, "ar_updates")
    versions = invoice_history.month_end_versions(
        invoices, updates, YEAR_END, UPDATES_END
    )
    return bad_debt.estimate_write_off_probabilities(versions)


def suggest_account_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an account code for each recent posting, training on earlier postings."""
    ledger = read_dataset(spark, data_dir, "gl_postings")
    is_train = col("posting_date") < LEDGER_CUT_OFF
    return account_codes.suggest_account_codes(
        ledger.filter(is_train), ledger.filter(~is_train)
    )


def bad_debt_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the non-payment risk of each recent invoice, training on earlier invoices."""
    invoices = read_dataset(spark, data_dir, "ar_invoices")
    is_train = col("invoice_date") < INVOICE_CUT_OFF
    return bad_debt.bad_debt_risk(invoices.filter(is_train), invoices.filter(~is_train))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a six-month revenue forecast per department alongside the actuals."""
    return forecast.revenue_forecast(
        read_dataset(spark, data_dir, "gl_postings"), LEDGER_CUT_OFF
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by billing and payment behavior."""
    return segments.customer_segments(read_dataset(spark, data_dir, "ar_invoices"))


def unusual_posting_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all postings by anomaly score relative to their account."""
    return anomalies.unusual_posting_scores(
        read_dataset(spark, data_dir, "gl_postings")
    )


def infer_columns_from_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's field-to-column mapping from its column values."""
    uploads = read_dataset(spark, data_dir, "uploads")
    lines = read_for_parsing(spark, data_dir, "upload_lines")
    return column_roles.infer_columns_from_values(uploads, lines)
