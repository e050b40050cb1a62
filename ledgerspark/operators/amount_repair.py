"""Detect amounts in accounting notations that cleaning defaults to 0 or parses incorrectly."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    regexp_replace,
    replace,
    translate,
    when,
)

from ledgerspark.functions import text
from ledgerspark.functions.amounts import or_zero, to_money
from ledgerspark.operators import cleaning, mapped_cleaning, normalize
from ledgerspark.schemas import LEDGER, LINE_ID

# Currency codes allowed in an amount. Matching any three letters would parse TXN-7 as an amount.
CURRENCY_CODES = ("AUD", "CAD", "CHF", "EUR", "GBP", "INR", "NZD", "USD")

_CURRENCY = f"(?i)[$£€{text.WHITE_SPACE}]|{'|'.join(CURRENCY_CODES)}"
_ACCOUNTING_NEGATIVE = r"\A(?:\((.*)\)|(.*)-)\z"
# A comma followed by only one or two digits cannot be a thousands separator.
_DECIMAL_COMMA = r"\A-?(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})++),[0-9]{1,2}\z"

AmountReader = Callable[[DataFrame, Sequence[str]], DataFrame]


def find_misbooked_amounts(export: DataFrame) -> DataFrame:
    """Run :func:`find_misparsed_amounts` on fixed-header ledger lines that pass cleaning."""
    lines = cleaning.read_required_cells(
        cleaning.deduplicate_lines(export, LEDGER), LEDGER
    )
    valid = normalize.require(lines, LEDGER.required)
    return find_misparsed_amounts(
        valid, LEDGER.zero_defaults, normalize.normalize_amounts
    )


def find_misbooked_mapped_amounts(lines: DataFrame) -> DataFrame:
    """Run :func:`find_misparsed_amounts` on conformed ledger lines that pass mapped cleaning."""
    valid = lines.join(
        mapped_cleaning.clean_ledger(lines).select(LINE_ID), LINE_ID, "left_semi"
    )
    return find_misparsed_amounts(
        valid, LEDGER.zero_defaults, normalize.normalize_currency_amounts
    )


def find_misparsed_amounts(
    lines: DataFrame, columns: Sequence[str], parser: AmountReader
) -> DataFrame:
    """Return one row per cell whose ``intended_amount`` differs from its cleaned ``booked_amount``.

    The ``notation`` is ``brackets`` or ``trailing minus`` for a negative amount, ``decimal comma``,
    or ``currency`` for a symbol, code or whitespace that the cleaning rule does not remove.

    Args:
        parser: The cleaning rule that parses amounts, such as ``normalize.normalize_amounts``.
    """
    stripped, signed = col("bare"), col("signed")
    has_decimal_comma = signed.rlike(_DECIMAL_COMMA)
    numeric_text = when(has_decimal_comma, translate(signed, ",.", ".")).otherwise(
        replace(signed, lit(","))
    )
    notation = (
        when(stripped.startswith("("), "brackets")
        .when(stripped.endswith("-"), "trailing minus")
        .when(has_decimal_comma, "decimal comma")
        .otherwise("currency")
    )
    return (
        lines.unpivot(LINE_ID, list(columns), "field", "amount_text")
        .filter(isnotnull("amount_text"))
        .withColumn("booked_amount", col("amount_text"))
        .transform(parser, ["booked_amount"])
        .withColumn("booked_amount", or_zero("booked_amount"))
        .withColumn("bare", regexp_replace("amount_text", _CURRENCY, ""))
        .withColumn("signed", regexp_replace(stripped, _ACCOUNTING_NEGATIVE, "-$1$2"))
        .withColumn("intended_amount", numeric_text)
        .transform(normalize.apply_rules, ["intended_amount"], to_money)
        .transform(normalize.keep_where, col("intended_amount") != col("booked_amount"))
        .withColumn("notation", notation)
        .select(
            LINE_ID,
            "field",
            "amount_text",
            "notation",
            "booked_amount",
            "intended_amount",
        )
    )
