"""Warnings for empty dashboard sections and user selections that match no data.

Each warning is a row with ``warning`` and ``subject`` columns. Warnings never fail a job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

UNUSED_CODE = "unused_code"
UNMATCHED_OVERRIDE = "unmatched_override"

# User-facing message templates; the placeholder is filled with the warning's subject.
EXPLANATIONS = {
    "no_revenue": "no posting has a positive credit on an account ticked as revenue",
    "no_variance": "fewer than two months have revenue, so there is nothing to compare",
    "no_expenses": "no posting has a positive debit on an account ticked as an expense",
    "no_open_invoices": "no invoice is Open, Overdue or Partial",
    UNUSED_CODE: "no posting has the ticked code {!r}; case counts",
    UNMATCHED_OVERRIDE: "the header chosen for {} is not in the file; case counts",
}


def find_warnings(
    activity: DataFrame,
    exposure: DataFrame,
    selected_codes: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Derive warnings from flagged activity and exposure. ``activity`` is read twice.

    Args:
        selected_codes: One row per selected ``account_code``. Every set of books in it is checked,
            even one without postings or invoices.
    """
    revenue_month = when(col("is_revenue"), col("month"))
    checks = {
        "no_revenue": F.min(revenue_month).isNull(),
        "no_variance": F.min(revenue_month).eqNullSafe(F.max(revenue_month)),
        "no_expenses": count_if("is_expense") == 0,
        "no_open_invoices": count_if("is_open") == 0,
    }
    names = array_compact(array(*[when(cond, name) for name, cond in checks.items()]))
    empty_section_warnings = (
        activity.select(*by, "month", "is_revenue", "is_expense")
        .unionByName(exposure.select(*by, "is_open"), allowMissingColumns=True)
        .unionByName(selected_codes.select(*by), allowMissingColumns=True)
        .groupBy(*by)
        .agg(names.alias("names"))
        .select(*by, explode("names").alias("warning"))
    )
    join_keys = [*by, "account_code"]
    unused_code_warnings = (
        selected_codes.filter(isnotnull("account_code"))
        .join(activity.select(*join_keys).distinct(), join_keys, "left_anti")
        .select(
            *by, lit(UNUSED_CODE).alias("warning"), col("account_code").alias("subject")
        )
    )
    return empty_section_warnings.unionByName(
        unused_code_warnings, allowMissingColumns=True
    )


def firm_warnings(
    activity: DataFrame,
    exposure: DataFrame,
    codes: DataFrame,
    unmatched_overrides: Sequence[str],
) -> DataFrame:
    """Return all warnings for one firm, including overrides that matched no header."""
    warnings = find_warnings(activity, exposure, codes)
    if not unmatched_overrides:
        return warnings
    rows = [(UNMATCHED_OVERRIDE, field) for field in unmatched_overrides]
    return warnings.union(
        warnings.sparkSession.createDataFrame(rows, "warning string, subject string")
    )
