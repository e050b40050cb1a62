"""Cleaning and deduplication of lines conformed by a column mapping.

Deduplication uses the cleaned fields, which do not include a document number. Otherwise identical
postings with different vouchers are therefore merged, unless their times of day differ.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, lit, struct, when

from ledgerspark.functions import dates, text
from ledgerspark.operators import normalize
from ledgerspark.operators.mapping import LEDGER_FIELDS, RECEIVABLES_FIELDS, UNMAPPED
from ledgerspark.operators.normalize import (
    CURRENCY_RULES,
    DATE_RULES,
    TITLE_RULES,
    chain_rules,
    fence,
)
from ledgerspark.schemas import LINE_ID

# Defaults for fields that have no column in the source file.
DEFAULT_DEPARTMENT = "General"
DEFAULT_STATUS = "Open"

POSTING_COLUMNS = (
    "posting_date",
    "account_code",
    "debit",
    "credit",
    "net_amount",
    "account_name",
    "department",
)
INVOICE_COLUMNS = (
    "invoice_date",
    "customer_name",
    "amount_due",
    "amount_paid",
    "status",
    "balance_outstanding",
    "days_outstanding",
)

_TIME = "_time_of_day"


def parse_postings(lines: DataFrame) -> DataFrame:
    """Parse conformed ledger lines with a valid date into typed postings, keeping duplicates."""
    defaults = {
        "account_name": col("account_code"),
        "department": lit(DEFAULT_DEPARTMENT),
    }
    return (
        normalize.mark_missing(lines, [field.name for field in LEDGER_FIELDS])
        .transform(_parse_date_and_time, "posting_date")
        .transform(normalize.require, ["posting_date"])
        .withColumn("account_code", text.upper_code("account_code"))
        .transform(chain_rules, ["debit", "credit"], *CURRENCY_RULES)
        .transform(normalize.fill_zero, ["debit", "credit"])
        .transform(chain_rules, ["account_name", "department"], *TITLE_RULES)
        .transform(_with_defaults, defaults)
        .transform(fence, [field.name for field in LEDGER_FIELDS])
    )


def parse_invoices(lines: DataFrame) -> DataFrame:
    """Parse conformed lines with a valid date and amount due into typed invoices."""
    return (
        normalize.mark_missing(lines, [field.name for field in RECEIVABLES_FIELDS])
        .transform(_parse_date_and_time, "invoice_date")
        .transform(chain_rules, ["amount_due"], *CURRENCY_RULES)
        .transform(normalize.require, ["invoice_date", "amount_due"])
        .transform(chain_rules, ["amount_paid"], *CURRENCY_RULES)
        .transform(normalize.fill_zero, ["amount_paid"])
        .transform(chain_rules, ["customer_name", "status"], *TITLE_RULES)
        .transform(_with_defaults, {"status": lit(DEFAULT_STATUS)})
        .transform(fence, [field.name for field in RECEIVABLES_FIELDS])
    )


def clean_ledger(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Parse and deduplicate conformed ledger lines.

    Args:
        by: Columns that identify each set of books, such as an upload id.
    """
    fields = [field.name for field in LEDGER_FIELDS]
    postings = normalize.drop_duplicate_lines(
        parse_postings(lines), [*by, *fields, _TIME]
    )
    return normalize.with_net_amount(postings).select(
        *_line_id_columns(lines), *by, *POSTING_COLUMNS
    )


def find_unmatched_postings(lines: DataFrame, other_lines: DataFrame) -> DataFrame:
    """Return the distinct postings in conformed ``lines`` that have no match in ``other_lines``."""
    keys = [*(field.name for field in LEDGER_FIELDS), _TIME]
    postings = normalize.drop_duplicate_lines(parse_postings(lines), keys)
    other_keys = (
        parse_postings(other_lines).select(struct(*keys).alias("_known")).distinct()
    )
    return postings.join(other_keys, struct(*keys) == col("_known"), "left_anti").drop(
        _TIME
    )


def clean_receivables(
    lines: DataFrame, as_of: date | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Parse and deduplicate conformed receivables lines, adding balance and age.

    ``as_of`` may be one of the ``by`` columns, to age each set of books as of its own date.
    """
    fields = [field.name for field in RECEIVABLES_FIELDS]
    return (
        normalize.drop_duplicate_lines(parse_invoices(lines), [*by, *fields, _TIME])
        .transform(normalize.with_balance)
        .transform(normalize.with_age, as_of)
        .select(*_line_id_columns(lines), *by, *INVOICE_COLUMNS)
    )


def _parse_date_and_time(lines: DataFrame, name: str) -> DataFrame:
    return (
        lines.withColumn(_TIME, col(name))
        .transform(chain_rules, [_TIME], text.strip, dates.time_of_day)
        .transform(chain_rules, [name], *DATE_RULES)
    )


def _with_defaults(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    return rows.withColumns(
        {
            name: when(array_contains(UNMAPPED, name), default).otherwise(col(name))
            for name, default in defaults.items()
        }
    )


def _line_id_columns(lines: DataFrame) -> list[str]:
    return [LINE_ID] if LINE_ID in lines.columns else []
