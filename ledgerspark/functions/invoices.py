"""Column expressions for invoice status, balance and aging."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, datediff, element_at, lit, when

from ledgerspark.schemas import MONEY_TYPE

# Statuses of invoices that are still being collected.
OPEN_STATUSES = ("Open", "Overdue", "Partial")
PAID = "Paid"
WRITTEN_OFF = "Written Off"

# Aging bucket labels (ascending), inclusive upper bounds in days (the last has none), and actions.
AGING_BUCKETS = ("0-30 Days", "31-60 Days", "61-90 Days", "90+ Days")
AGING_LIMITS = (30, 60, 90)
AGING_ACTIONS = ("none", "follow up", "chase", "at risk")

# Outstanding receivables above this amount need follow-up.
FOLLOW_UP_THRESHOLD = 10_000


def is_open() -> Column:
    """Return whether the invoice is open based on status alone; false for a null status."""
    return col("status").isNotNull() & col("status").isin(*OPEN_STATUSES)


def unpaid_amount() -> Column:
    """Return amount due minus amount paid; negative for overpayments and credit notes."""
    return col("amount_due") - col("amount_paid")


def balance() -> Column:
    """Cast :func:`unpaid_amount` to ``MONEY_TYPE``, returning null on overflow."""
    return unpaid_amount().try_cast(MONEY_TYPE)


def age(as_of: date | Column) -> Column:
    """Return the number of days from the invoice date (not the due date) to ``as_of``."""
    return datediff(lit(as_of), "invoice_date")


def bucket_order(days: Column) -> Column:
    """Return the 1-based aging bucket index. Negative ages fall in the first bucket."""
    last_bucket = lit(len(AGING_BUCKETS))
    limits = enumerate(AGING_LIMITS, start=1)
    return coalesce(
        *[when(days <= limit, index) for index, limit in limits], last_bucket
    )


def bucket_label(index: Column, labels: Sequence[str] = AGING_BUCKETS) -> Column:
    """Return the label for a 1-based bucket index."""
    return element_at(lit(list(labels)), index)


def aging_bucket(days: Column) -> Column:
    """Return the aging bucket label for an age in days."""
    return bucket_label(bucket_order(days))


def follow_up_flag(outstanding: Column, threshold: int = FOLLOW_UP_THRESHOLD) -> Column:
    """Label an outstanding total "Needs follow-up" if above the threshold, else "On track"."""
    return when(outstanding > threshold, "Needs follow-up").otherwise("On track")
