"""Audit, balance and trend queries over the ledger table."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import balances, ledger_audit, trends
from ledgerspark.sources.datasets import read_dataset


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing ranges in the transaction ID sequence."""
    return ledger_audit.transaction_id_gaps(
        read_dataset(spark, data_dir, "gl_postings")
    )


def transaction_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs and classify them as re-sends or conflicts."""
    return ledger_audit.transaction_id_conflicts(
        read_dataset(spark, data_dir, "gl_postings")
    )


def account_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts posted under multiple names, along with the most frequent name."""
    return ledger_audit.account_name_conflicts(
        read_dataset(spark, data_dir, "gl_postings")
    )


def duplicate_posting_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate postings within three days of each other."""
    return ledger_audit.duplicate_posting_suspects(
        read_dataset(spark, data_dir, "gl_postings")
    )


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match postings one-to-one with their reversing entries."""
    return ledger_audit.reversal_matching(read_dataset(spark, data_dir, "gl_postings"))


def posting_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postings with unusually large amounts for their account."""
    return ledger_audit.posting_amount_outliers(
        read_dataset(spark, data_dir, "gl_postings")
    )


def trial_balance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the yearly trial balance by account, group and class."""
    return balances.trial_balance_rollup(read_dataset(spark, data_dir, "gl_postings"))


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every posting with its account's running balance."""
    return balances.account_running_balance(
        read_dataset(spark, data_dir, "gl_postings")
    )


def account_month_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opening and closing balances by account, department and month."""
    return balances.account_month_balances(read_dataset(spark, data_dir, "gl_postings"))


def daily_cash_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily cash flow, position and drawdown per department."""
    return balances.daily_cash_position(read_dataset(spark, data_dir, "gl_postings"))


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's revenue with the same period in the prior year."""
    return trends.revenue_year_over_year(read_dataset(spark, data_dir, "gl_postings"))


def revenue_decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find departments whose revenue declined for three or more consecutive months."""
    return trends.revenue_decline_streaks(read_dataset(spark, data_dir, "gl_postings"))


def revenue_variance_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three departments that contribute most to each month's revenue change."""
    return trends.revenue_variance_drivers(read_dataset(spark, data_dir, "gl_postings"))


def expense_growth_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag expense accounts with unexpected growth within a department."""
    return trends.expense_growth_alerts(read_dataset(spark, data_dir, "gl_postings"))


def recurring_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses that recur monthly."""
    return trends.recurring_expenses(read_dataset(spark, data_dir, "gl_postings"))


def smoothed_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed cash flow and its trend by department and account."""
    return trends.smoothed_cash_flow(read_dataset(spark, data_dir, "gl_postings"))
