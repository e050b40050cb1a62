"""Date parsing and calendar month helpers."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    lit,
    month,
    substring_index,
    trunc,
    try_to_date,
    when,
    year,
)

MONTH_FIRST = "M/d/yyyy"
DAY_FIRST = "d/M/yyyy"

# Date formats used in exports, in order of precedence.
DATE_FORMATS = (
    "yyyy-M-d",
    MONTH_FIRST,
    DAY_FIRST,
    "d-MMM-yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "yyyy/M/d",
    "yyyyMMdd",
    "yyyy-M-d H:m:s",
)

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Regex for each supported date format field.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMMM": f"(?i:{'|'.join(MONTH_NAMES)})",
    "MMM": "[A-Za-z]{3}",
    "MM": "(?:0[1-9]|1[0-2])",
    "M": "(?:0?[1-9]|1[0-2])",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
    "H": "[0-9]{1,2}",
    "m": "[0-9]{1,2}",
    "s": "[0-9]{1,2}",
}


def _format_to_regex(fmt: str) -> str:
    parts = [match[0] for match in re.finditer(r"(.)\1*", fmt)]
    unsupported = [
        part for part in parts if part.isalpha() and part not in _FIELD_PATTERNS
    ]
    if unsupported:
        raise ValueError(
            f"Date form {fmt!r} has unsupported fields: {', '.join(unsupported)}"
        )
    return (
        r"\A"
        + "".join(_FIELD_PATTERNS.get(part, re.escape(part)) for part in parts)
        + r"\z"
    )


def parse_with_format(text: Column, fmt: str) -> Column:
    """Parse trimmed text as a date in the given format, returning null on failure.

    A regex check runs first because a failed parse throws an exception inside the JVM, making it
    several times more expensive than a successful one.
    """
    return when(text.rlike(_format_to_regex(fmt)), try_to_date(text, fmt))


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse trimmed text with the first format that succeeds: ``01/05/2024`` is 5 January."""
    return coalesce(*[parse_with_format(text, fmt) for fmt in formats])


def date_form(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the format that :func:`parse_date` uses for the text, or null if none matches."""
    return coalesce(
        *[when(parse_with_format(text, fmt).isNotNull(), fmt) for fmt in formats]
    )


def parse_alternate_date(text: Column) -> Column:
    """Return the day-first date if the text also parses to a different month-first date."""
    day_first = parse_with_format(text, DAY_FIRST)
    return when(day_first != parse_with_format(text, MONTH_FIRST), day_first)


def time_of_day(text: Column) -> Column:
    """Parse the trailing time of trimmed text as a timestamp on 1970-01-01; midnight if absent."""
    time_str = when(text.contains(":"), substring_index(text, " ", -1)).otherwise(
        "0:0:0"
    )
    return concat(lit("1970-01-01 "), time_str).try_cast("timestamp_ntz")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to its month. Used as the grouping key so labels are formatted per group."""
    return trunc(date_col, "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM`` for reports."""
    return date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return a consecutive calendar month index for range-based window frames."""
    return year(date_col) * 12 + month(date_col)
