"""Incremental ledger loading and restatements for postings that arrive after month-end close."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    expr,
    last_day,
    lit,
    to_date,
    when,
)

from ledgerspark.functions import text
from ledgerspark.functions.amounts import total
from ledgerspark.functions.dates import month_label, month_start
from ledgerspark.functions.postings import STANDARD_ACCOUNTS, AccountCodes, net_flow
from ledgerspark.operators import cleaning, normalize
from ledgerspark.schemas import LEDGER
from ledgerspark.sources.scratch import materialize_and_measure

FINGERPRINT = "fingerprint"
MONTH = "posting_month"
# Each month closes at the start of this day of the following month.
CLOSING_DAY = 6


def received_between(
    export: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter to lines received in ``[start, end)``. None leaves that side unbounded."""
    if start:
        export = export.filter(col("received_at") >= lit(start).cast("timestamp_ntz"))
    if end:
        export = export.filter(col("received_at") < lit(end).cast("timestamp_ntz"))
    return export


def new_postings(
    export: DataFrame, loaded: DataFrame | None, any_date_style: bool = False
) -> DataFrame:
    """Return cleaned postings for the raw export lines that have not already been loaded.

    Both the result and ``loaded`` include each raw line's ``fingerprint`` and ``posting_month``.
    Duplicates share a posting date, so the scan of ``loaded`` is pruned to the export's months and
    only rows matching the export's dates are shuffled.
    """
    lines = cleaning.deduplicate_lines(export, LEDGER)
    lines = lines.withColumn(FINGERPRINT, text.fingerprint(LEDGER.cells))
    postings = cleaning.to_postings(lines, any_date_style)
    postings = postings.withColumn(MONTH, month_label("posting_date"))
    if loaded is None:
        return postings
    # Dates have low cardinality, so they are safe to collect to the driver.
    postings, days = materialize_and_measure(
        postings, expr("collect_set(string(posting_date))")
    )
    if not days:
        return postings
    months = {day.rpartition("-")[0] for day in days}
    existing = loaded.filter(_build_in_predicate(MONTH, months)).filter(
        _build_in_predicate("posting_date", days)
    )
    return postings.join(existing.select(FINGERPRINT), FINGERPRINT, "left_anti")


def late_posting_restatements(
    export: DataFrame,
    accounts: AccountCodes = STANDARD_ACCOUNTS,
    closing_day: int = CLOSING_DAY,
) -> DataFrame:
    """Compare each month's revenue and cash flow at close with the final totals.

    Duplicate lines are counted once, using the earliest ``received_at``.
    """
    lines = (
        normalize.mark_missing(export, LEDGER.cells)
        .groupBy(*LEDGER.cells)
        .agg(F.min(to_date("received_at")).alias("received_on"))
    )
    is_on_time = col("received_on") < date_add(last_day("posting_date"), closing_day)
    revenue = when(accounts.is_revenue(), col("credit"))
    return (
        cleaning.to_postings(lines)
        .groupBy(month_start("posting_date").alias("month"))
        .agg(
            total(when(is_on_time, revenue)).alias("revenue_at_close"),
            total(revenue).alias("final_revenue"),
            total(when(is_on_time, net_flow())).alias("net_at_close"),
            total(net_flow()).alias("final_net"),
            count_if(~is_on_time).alias("late_postings"),
        )
        .withColumn("month", month_label("month"))
    )


def _build_in_predicate(column: str, values: Iterable[str]) -> str:
    """Build an IN predicate as a SQL string, so a long value list needs only one JVM call."""
    return f"{column} IN ({', '.join(map(repr, sorted(values)))})"
