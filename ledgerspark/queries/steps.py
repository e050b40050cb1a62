"""Individual cleaning and reporting steps, each run on a full dataset to isolate its effect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions import dates, invoices, text
from ledgerspark.functions.postings import STANDARD_ACCOUNTS
from ledgerspark.operators import cleaning, normalize
from ledgerspark.queries.defaults import YEAR_END
from ledgerspark.schemas import LEDGER, LINE_ID, RECEIVABLES
from ledgerspark.sources.datasets import read_dataset


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ledger lines where every raw column is null."""
    return normalize.drop_empty_rows(_read_ledger_cells(spark, data_dir), LEDGER.cells)


def drop_blank_critical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ledger lines whose date, account code and amounts are all whitespace."""
    return normalize.drop_blank_critical(
        _read_ledger_cells(spark, data_dir), LEDGER.critical
    )


def drop_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ledger lines on all raw columns, keeping the first occurrence."""
    deduplicated_df = normalize.drop_duplicate_lines(
        _read_ledger_cells(spark, data_dir), LEDGER.cells
    )
    return deduplicated_df.select(LINE_ID, *LEDGER.cells)


def drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed date and account code, dropping ledger lines where either is null."""
    parsed_df = cleaning.read_required_cells(
        _read_ledger_cells(spark, data_dir), LEDGER
    )
    return normalize.require(parsed_df, LEDGER.required).select(
        LINE_ID, *LEDGER.required
    )


def normalize_currency_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse nominal ledger amounts, ignoring currency symbols; missing amounts become null."""
    amount_columns = ["charge_value", "receipt_value"]
    raw_df = _read_cells(spark, data_dir, "nominal_export", amount_columns)
    return normalize.normalize_currency_amounts(raw_df, amount_columns)


def fill_zero_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ledger debits and credits, filling missing or invalid amounts with 0."""
    raw_df = _read_cells(spark, data_dir, "gl_export", LEDGER.zero_defaults)
    amounts_df = normalize.normalize_amounts(raw_df, LEDGER.zero_defaults)
    return normalize.fill_zero(amounts_df, LEDGER.zero_defaults)


def account_codes_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove non-digit characters from ledger account codes."""
    raw_df = _read_cells(spark, data_dir, "gl_export", ["account_code"])
    return raw_df.withColumn("account_code", text.digits_code("account_code"))


def account_codes_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase nominal ledger account codes."""
    raw_df = _read_cells(spark, data_dir, "nominal_export", ["nominal_code"])
    return raw_df.select(LINE_ID, text.upper_code("nominal_code").alias("account_code"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and title-case ledger account names, descriptions, departments and notes."""
    columns = ["account_name", "description", "department", "notes"]
    return normalize.normalize_text(
        _read_cells(spark, data_dir, "gl_export", columns), columns
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim invoice numbers and notes, converting empty strings to null."""
    columns = ["invoice_number", "notes"]
    return normalize.blank_to_null(
        _read_cells(spark, data_dir, "ar_export", columns), columns
    )


def net_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each posting's net amount (credit minus debit)."""
    ledger_df = read_dataset(spark, data_dir, "gl_postings")
    return normalize.with_net_amount(ledger_df.select("posting_id", "debit", "credit"))


def posting_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the reporting month for each posting."""
    month_col = dates.month_label("posting_date").alias("month")
    return read_dataset(spark, data_dir, "gl_postings").select(
        "posting_id", "posting_date", month_col
    )


def revenue_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings included in revenue totals."""
    return read_dataset(spark, data_dir, "gl_postings").filter(
        STANDARD_ACCOUNTS.is_revenue()
    )


def expense_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings included in expense totals."""
    return read_dataset(spark, data_dir, "gl_postings").filter(
        STANDARD_ACCOUNTS.is_expense()
    )


def open_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open invoices included in receivables totals."""
    return read_dataset(spark, data_dir, "ar_invoices").filter(invoices.is_open())


def balance_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's outstanding balance (amount due minus amount paid)."""
    receivables_df = read_dataset(spark, data_dir, "ar_invoices")
    return normalize.with_balance(
        receivables_df.select("invoice_id", "amount_due", "amount_paid")
    )


def days_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's age in days as of year end."""
    receivables_df = read_dataset(spark, data_dir, "ar_invoices")
    return normalize.with_age(
        receivables_df.select("invoice_id", "invoice_date"), YEAR_END
    )


def aging_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each invoice's age and aging bucket as of year end."""
    bucket_col = invoices.aging_bucket(invoices.age(YEAR_END))
    return days_outstanding(spark, data_dir).withColumn("aging_bucket", bucket_col)


def invoices_in_table_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with balance and age, in the column order of the receivables table."""
    receivables_df = normalize.with_balance(
        read_dataset(spark, data_dir, "ar_invoices")
    )
    aged_df = normalize.with_age(receivables_df, YEAR_END)
    return normalize.select_canonical_columns(
        aged_df, ["invoice_id", *RECEIVABLES.columns]
    )


def _read_cells(
    spark: SparkSession, data_dir: str, dataset: str, cells: Sequence[str]
) -> DataFrame:
    raw_df = read_dataset(spark, data_dir, dataset).select(LINE_ID, *cells)
    return normalize.mark_missing(raw_df, cells)


def _read_ledger_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_cells(spark, data_dir, "gl_export", LEDGER.cells)
