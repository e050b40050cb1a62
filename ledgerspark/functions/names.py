"""Customer name normalization for matching spelling variants."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
)

# Legal suffixes to ignore when matching customers.
LEGAL_SUFFIXES = ("ltd", "inc", "llp", "llc")

_SEPARATORS = r"[^\p{L}\p{Nd}]+"


def compact_name(name: Column | str) -> Column:
    """Lowercase the name and remove non-alphanumeric characters."""
    return regexp_replace(lower(name), _SEPARATORS, "")


def customer_key(name: Column | str) -> Column:
    """Like :func:`compact_name`, but drop a legal suffix after another word; null if empty."""
    normalized = trim(regexp_replace(lower(name), _SEPARATORS, " "))
    key = regexp_replace(normalized, rf" (?:(?:{'|'.join(LEGAL_SUFFIXES)})\z)?", "")
    return nullif(key, lit(""))


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams in the text."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))."), 1))
