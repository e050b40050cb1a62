"""String column helpers for missing values, whitespace, casing and identifiers."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    expr,
    greatest,
    initcap,
    least,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    unhex,
    upper,
    when,
)

# Sentinel strings that spreadsheets and data tools write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_SPACE_PLACEHOLDER = "_ "


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def unless_missing(cell: Column) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    return when(~cell.isin(*MISSING_MARKERS), cell)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs, line breaks and non-breaking spaces.

    Trimming by a character list is slow, so it is skipped when both ends are visible ASCII.
    """
    text = col(text) if isinstance(text, str) else text
    encoded = text.cast("binary")
    boundary_bytes = encoded.substr(1, 1), encoded.substr(-1, 1)
    is_trimmed = (least(*boundary_bytes) >= b"!") & (greatest(*boundary_bytes) <= b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def unless_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def title_case(text: Column) -> Column:
    """Capitalise every run of letters: ``o'neil-smith`` gives ``O'Neil-Smith``.

    ``initcap`` only starts a word after a space. Where a word follows a digit or a sign, each run
    of those is lent a marked space for the duration of the call.
    """
    spaced = regexp_replace(text, r"[^ \p{L}]++", f"$0{_SPACE_PLACEHOLDER}")
    title_cased = replace(initcap(spaced), lit(_SPACE_PLACEHOLDER))
    return when(text.rlike(r"[^ \p{L}]\p{L}"), title_cased).otherwise(initcap(text))


def words(text: Column) -> Column:
    """Tokenize text into runs of letters, returning an empty array for null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"\p{L}+"), 0)


def digits_code(cell: Column | str) -> Column:
    """Extract an account code's digits (``acc-0400`` becomes ``0400``); null if it has none."""
    return nullif(regexp_replace(cell, "[^0-9]+", ""), lit(""))


def upper_code(cell: Column | str) -> Column:
    """Trim and uppercase an account code from any chart of accounts."""
    return upper(strip(cell))


def transaction_number(transaction_id: Column | str) -> Column:
    """Extract the number from an id such as ``TXN-1042``; null for any other format."""
    return regexp_extract(transaction_id, r"\ATXN-([0-9]{1,18})\z", 1).try_cast(
        "bigint"
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Hash a row's string columns to detect duplicates without storing or shuffling the text.

    Uses SHA-256 truncated to 128 bits; the collision probability is about 1e-15 in a trillion rows.
    """
    # Length prefixes make column boundaries and nulls unambiguous.
    lengths = [
        expr(f"ifnull(octet_length({quote_identifier(name)}), -1)") for name in columns
    ]
    return unhex(sha2(concat_ws(",", *lengths, *columns), 256)).substr(1, 16)
