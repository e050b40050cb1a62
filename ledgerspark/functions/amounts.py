"""Amount parsing and exact decimal arithmetic for monetary values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    replace,
    try_divide,
    try_mod,
    when,
)

from ledgerspark.functions.text import WHITE_SPACE
from ledgerspark.schemas import MONEY_TYPE, PERCENT_TYPE, TOTAL_TYPE

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL = rf"\A{_MANTISSA}\z"
_SCIENTIFIC = rf"\A{_MANTISSA}[eE][+-]?[0-9]++\z"
# Zero with any exponent, or an exponent so negative that expanding it would stall the task.
_ZERO_OR_UNDERFLOW = r"\A[^1-9]*[eE]|[eE]-0*[1-9][0-9]{4}"


def plain_number(text: Column) -> Column:
    """Remove ``$`` and commas from trimmed text. A bare ``0`` means "no amount" and yields null."""
    return when(text != "0", replace(replace(text, lit("$")), lit(",")))


def currency_number(text: Column) -> Column:
    """Like :func:`plain_number`, but also remove ``£``, ``€`` and inner whitespace.

    Currencies are not converted, and a decimal comma is treated as a thousands separator.
    """
    return when(text != "0", regexp_replace(text, f"[$,£€{WHITE_SPACE}]", ""))


def to_money(number: Column) -> Column:
    """Parse a numeric string, rounding to cents (half away from zero); null if invalid."""
    amount = number.try_cast(MONEY_TYPE)
    scientific = when(number.rlike(_ZERO_OR_UNDERFLOW), 0).otherwise(amount)
    return when(number.rlike(_DECIMAL), amount).when(
        number.rlike(_SCIENTIFIC), scientific
    )


def or_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def total(amount: Column | str) -> Column:
    """Return the exact sum of an amount column, or 0 if there are no non-null values."""
    return or_zero(F.sum(amount)).cast(TOTAL_TYPE)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if ``denominator`` is 0.

    Rounds to one decimal place, half away from zero. Decimal division also rounds, and double
    rounding can change the last digit, so the remainder is subtracted first to make it exact.
    """
    scaled = numerator.cast(TOTAL_TYPE) * 10_000
    divisor = denominator.cast(TOTAL_TYPE)
    basis_points = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return (basis_points / 100).cast(PERCENT_TYPE)
