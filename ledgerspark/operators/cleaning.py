"""Clean fixed-header exports.

Deduplication runs on the raw text before parsing, so lines that only become identical after
cleaning are all retained. Exports with other headers follow the rules in ``mapped_cleaning``.
"""

from datetime import date

from pyspark.sql import DataFrame

from ledgerspark.functions import text
from ledgerspark.operators import normalize
from ledgerspark.operators.date_repair import normalize_date_formats
from ledgerspark.schemas import LEDGER, LINE_ID, RECEIVABLES, BookSchema

_NULLABLE_TITLE_RULES = (text.strip, text.unless_empty, text.title_case)


def deduplicate_lines(export: DataFrame, book: BookSchema) -> DataFrame:
    """Set missing values to null and deduplicate on all untrimmed cells, keeping the first line.

    Blank lines need no separate filter: they are deduplicated here, then fail the date check.
    """
    return normalize.drop_duplicate_lines(
        normalize.mark_missing(export, book.cells), book.cells
    )


def read_required_cells(
    lines: DataFrame, book: BookSchema, any_date_style: bool = False
) -> DataFrame:
    """Parse the required columns, setting unparseable values to null."""
    if any_date_style:
        lines = normalize_date_formats(lines)
    if book is LEDGER:
        parsed = normalize.normalize_dates(lines, ["posting_date"])
        return parsed.withColumn("account_code", text.digits_code("account_code"))
    parsed = normalize.normalize_dates(lines, ["invoice_date"])
    return normalize.normalize_amounts(parsed, ["amount_due"])


def to_postings(lines: DataFrame, any_date_style: bool = False) -> DataFrame:
    """Convert lines with a date and an account code to postings. Other columns pass through."""
    title_case_columns = ["account_name", "description", "department", "notes"]
    return (
        read_required_cells(lines, LEDGER, any_date_style)
        .transform(normalize.normalize_amounts, LEDGER.zero_defaults)
        .transform(normalize.require, LEDGER.required)
        .transform(normalize.fill_zero, LEDGER.zero_defaults)
        .transform(normalize.blank_to_null, ["transaction_id"])
        .transform(normalize.apply_rules, title_case_columns, *_NULLABLE_TITLE_RULES)
        .transform(normalize.with_net_amount)
    )


def to_invoices(lines: DataFrame, any_date_style: bool = False) -> DataFrame:
    """Convert lines with a date and an amount due to invoices. Other columns pass through."""
    title_case_columns = ["customer_name", "status", "notes"]
    return (
        read_required_cells(lines, RECEIVABLES, any_date_style)
        .transform(normalize.normalize_amounts, RECEIVABLES.zero_defaults)
        .transform(normalize.require, RECEIVABLES.required)
        .transform(normalize.normalize_dates, ["due_date"])
        .transform(normalize.fill_zero, RECEIVABLES.zero_defaults)
        .transform(normalize.blank_to_null, ["invoice_number"])
        .transform(normalize.apply_rules, title_case_columns, *_NULLABLE_TITLE_RULES)
        .transform(normalize.with_balance)
    )


def clean_ledger(export: DataFrame, *, any_date_style: bool = False) -> DataFrame:
    """Convert a ledger export to typed postings, using a single shuffle.

    Drops blank lines, duplicates, and lines without a date or a digit in their account code.
    An unparseable debit or credit defaults to 0.

    Args:
        any_date_style: Also parse non-standard date formats, such as ``3rd May '24``.
    """
    postings = to_postings(deduplicate_lines(export, LEDGER), any_date_style)
    return postings.select(LINE_ID, *LEDGER.columns)


def clean_receivables(
    export: DataFrame, as_of: date, *, any_date_style: bool = False
) -> DataFrame:
    """Convert a receivables export to typed invoices with their balance and age at ``as_of``.

    Drops blank lines, duplicates, and lines without an invoice date or an amount due.
    See :func:`clean_ledger` for ``any_date_style``.
    """
    invoices = to_invoices(deduplicate_lines(export, RECEIVABLES), any_date_style)
    return normalize.with_age(invoices, as_of).select(LINE_ID, *RECEIVABLES.columns)
