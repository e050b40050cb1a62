"""Accounts receivable queries for collections, customers and invoice history."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import collections, customers, invoice_history
from ledgerspark.queries.defaults import UPDATES_END, YEAR_END
from ledgerspark.sources.datasets import read_dataset


def invoice_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices that fail consistency checks, with one row per rule violation."""
    return collections.invoice_exceptions(
        read_dataset(spark, data_dir, "ar_invoices"), YEAR_END
    )


def customer_aging_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each customer's open balance across the four aging buckets."""
    return collections.customer_aging_matrix(
        read_dataset(spark, data_dir, "ar_invoices"), YEAR_END
    )


def collections_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all open invoices by collection priority and assign each a next action."""
    return collections.collections_worklist(
        read_dataset(spark, data_dir, "ar_invoices"), YEAR_END
    )


def past_due_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open invoices by both invoice-date and due-date aging bucket."""
    return collections.past_due_aging(
        read_dataset(spark, data_dir, "ar_invoices"), YEAR_END
    )


def receivables_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all debtors and compute their cumulative share of the outstanding balance."""
    return collections.receivables_concentration(
        read_dataset(spark, data_dir, "ar_invoices")
    )


def days_sales_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days sales outstanding (DSO) for each customer."""
    invoices = read_dataset(spark, data_dir, "ar_invoices")
    return collections.days_sales_outstanding(invoices, YEAR_END)


def merged_customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open balances by normalized customer name."""
    return customers.merged_customer_balances(
        read_dataset(spark, data_dir, "ar_invoices")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelled names into customer identities by transitive fuzzy matching."""
    return customers.customer_identity_groups(
        read_dataset(spark, data_dir, "ar_invoices")
    )


def invoice_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each invoice's status and amounts."""
    return invoice_history.invoice_status_history(
        read_dataset(spark, data_dir, "ar_updates")
    )


def month_end_aging_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the aging report as of each month end since the snapshot."""
    snapshot = read_dataset(spark, data_dir, "ar_invoices")
    updates = read_dataset(spark, data_dir, "ar_updates")
    versions = invoice_history.month_end_versions(
        snapshot, updates, YEAR_END, UPDATES_END
    )
    return invoice_history.aging_history(versions)


def receivables_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly opening, billed, collected, written-off and closing amounts per customer."""
    snapshot = read_dataset(spark, data_dir, "ar_invoices")
    updates = read_dataset(spark, data_dir, "ar_updates")
    return invoice_history.roll_forward(snapshot, updates, YEAR_END, UPDATES_END)
