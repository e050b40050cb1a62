"""Build a raw ledger's chart of accounts, from which users select revenue and expense accounts.

Includes every conformed line with an account code, even those that cleaning would drop.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, max_by

from ledgerspark.functions import text
from ledgerspark.operators import normalize
from ledgerspark.schemas import LINE_ID

LABEL_SEPARATOR = " — "


def account_codes(lines: DataFrame) -> DataFrame:
    """Return the distinct account codes in sorted order."""
    code = text.upper_code(text.unless_missing(col("account_code"))).alias(
        "account_code"
    )
    return lines.select(code).dropna().distinct().orderBy("account_code")


def account_catalog(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return :func:`named_accounts` with names formatted as a ``label``, e.g. ``4000 — Fees``."""
    label = concat_ws(LABEL_SEPARATOR, "account_code", "account_name").alias("label")
    return named_accounts(lines, by).select(*by, "account_code", label, "record_count")


def named_accounts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per account code, with its ``account_name`` and ``record_count``.

    If a code has several spellings or names, the variant with the latest first occurrence supplies
    the name. The most recent rename therefore applies even if an older variant appears after it.
    """
    variants = (
        normalize.mark_missing(lines, ["account_code", "account_name"])
        .groupBy(*by, "account_code", "account_name")
        .agg(F.min(LINE_ID).alias("first_line"), count("*").alias("lines"))
        .transform(normalize.require, ["account_code"])
    )
    accounts = variants.groupBy(
        *by, text.upper_code("account_code").alias("account_code")
    ).agg(
        max_by("account_name", "first_line").alias("account_name"),
        F.sum("lines").alias("record_count"),
    )
    return normalize.normalize_text(accounts, ["account_name"])
