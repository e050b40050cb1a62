"""Reusable cleaning transformations. Each operates on whole columns and preserves their names."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import lru_cache, reduce
from operator import and_

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    inline,
    isnotnull,
    spark_partition_id,
    struct,
    when,
)

from ledgerspark.functions import amounts, dates, invoices, postings, text
from ledgerspark.schemas import LINE_ID, MissingColumnError

Rule = Callable[[Column], Column]

DATE_RULES = (text.strip, dates.parse_date)
CURRENCY_RULES = (text.strip, amounts.currency_number, amounts.to_money)
TITLE_RULES = (text.strip, text.title_case)


def apply_rules(rows: DataFrame, columns: Sequence[str], *rules: Rule) -> DataFrame:
    """Apply rules to the given columns in order, using one projection per rule.

    Rules reference their input several times, so passing a column instead of the previous rule's
    expression avoids recomputing it. Chains of rules also block predicate pushdown, which would
    expand a downstream filter into hundreds of copies of the first rule.
    """
    return chain_rules(rows, columns, *rules, *[_stop_pushdown] * (len(rules) > 1))


def chain_rules(rows: DataFrame, columns: Sequence[str], *rules: Rule) -> DataFrame:
    """Like :func:`apply_rules`, but allow predicate pushdown. Follow it with :func:`fence`."""
    sc = rows.sparkSession.sparkContext
    for rule in rules:
        rows = rows.withColumns(
            {name: _get_cached_expression(sc, rule, name) for name in columns}
        )
    return rows


def fence(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on the given computed columns; other filters still reach the scan.

    This also prevents column pruning, so these columns are computed even if unused.
    """
    other_columns = [
        text.quote_identifier(name) for name in rows.columns if name not in columns
    ]
    return rows.select(*other_columns, inline(array(struct(*columns))))


def keep_where(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive computed columns without evaluating them twice.

    Spark pushes an ordinary filter below its input projection, repeating the parsing in both.
    A generator that emits zero or one row is not pushed down. It also ends the generated method,
    which keeps the code for long parsing chains small enough for the JVM to compile.
    """
    singleton_or_empty = F.filter(array(condition), lambda keep: keep)
    return rows.withColumn("_kept", explode(singleton_or_empty)).drop("_kept")


def select_canonical_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns case-insensitively, returning them with the given names and order."""
    source_names = {name.lower(): name for name in rows.columns}
    missing_columns = [name for name in columns if name.lower() not in source_names]
    if missing_columns:
        raise MissingColumnError(f"No column {', '.join(missing_columns)}")
    return rows.selectExpr(
        *[
            f"{text.quote_identifier(source_names[name.lower()])} AS {name}"
            for name in columns
        ]
    )


def mark_missing(lines: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Replace empty cells and missing-value markers such as ``N/A`` with null."""
    return apply_rules(lines, cells, text.unless_missing)


def is_empty(cells: Sequence[str]) -> Column:
    """Return whether all the cells are null."""
    return coalesce(*cells).isNull()


def is_blank(cells: Sequence[str]) -> Column:
    """Return whether all the cells are non-null and contain only whitespace."""
    return concat(*cells).rlike(rf"\A[{text.WHITE_SPACE}]*+\z").eqNullSafe(True)


def drop_empty_rows(lines: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Drop rows in which all the given cells are null."""
    return lines.filter(~is_empty(cells))


def drop_blank_critical(lines: DataFrame, critical_columns: Sequence[str]) -> DataFrame:
    """Drop rows in which all critical columns contain only whitespace."""
    return lines.filter(~is_blank(critical_columns))


def drop_duplicate_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on the given columns, keeping the lowest ``line_id`` if that column exists.

    Partial aggregation runs before the shuffle, so a repeated line costs at most one row per task.
    """
    if LINE_ID not in lines.columns:
        return lines.select(*columns).distinct()
    return lines.groupBy(*columns).agg(F.min(LINE_ID).alias(LINE_ID))


def require(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows in which any of the parsed columns is null."""
    return keep_where(rows, reduce(and_, [isnotnull(name) for name in columns]))


def normalize_dates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse strings as dates, month-first when ambiguous. Unparseable values become null."""
    return apply_rules(rows, columns, *DATE_RULES)


def normalize_amounts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse dollar amounts. Non-numeric values become null."""
    rules = text.strip, amounts.plain_number, text.strip, amounts.to_money
    return apply_rules(rows, columns, *rules)


def normalize_currency_amounts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse amounts with dollar, pound or euro signs or spaces. Non-numeric values become null."""
    return apply_rules(rows, columns, *CURRENCY_RULES)


def normalize_text(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip and title-case strings. Other spelling differences are preserved."""
    return apply_rules(rows, columns, *TITLE_RULES)


def blank_to_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip whitespace and replace empty strings with null."""
    return apply_rules(rows, columns, text.strip, text.unless_empty)


def fill_zero(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null amounts with 0."""
    return apply_rules(rows, columns, amounts.or_zero)


def with_net_amount(ledger: DataFrame) -> DataFrame:
    """Add ``net_amount``: credit minus debit."""
    return ledger.withColumn("net_amount", postings.net_amount())


def with_balance(receivables: DataFrame) -> DataFrame:
    """Add ``balance_outstanding``: amount due minus amount paid."""
    return receivables.withColumn("balance_outstanding", invoices.balance())


def with_age(receivables: DataFrame, as_of: date | Column) -> DataFrame:
    """Add ``days_outstanding``: days from the invoice date to ``as_of``."""
    return receivables.withColumn("days_outstanding", invoices.age(as_of))


def _stop_pushdown(cell: Column) -> Column:
    """Wrap the value in a no-op that Spark treats as nondeterministic to block filter pushdown."""
    return when(spark_partition_id() >= 0, cell)


@lru_cache(maxsize=1024)
def _get_cached_expression(_sc: SparkContext, rule: Rule, column_name: str) -> Column:
    """Cache a rule's expression per SparkContext, since building it takes hundreds of JVM calls."""
    return rule(col(text.quote_identifier(column_name)))
