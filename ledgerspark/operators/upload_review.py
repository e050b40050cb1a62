"""Data quality checks for uploads that process successfully but may yield incorrect dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    when,
)

from ledgerspark.functions import dates, text
from ledgerspark.operators import catalog, normalize
from ledgerspark.operators.skew import join_lookup
from ledgerspark.operators.uploads import (
    LEDGER_FILE,
    UPLOAD_ID,
    conform_records,
    with_category_flags,
)
from ledgerspark.sources.scratch import materialize

# Minimum number of uploads that must select an account before its category is inferred.
MIN_SELECTING_UPLOADS = 3


def date_order(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer whether each ledger formats dates such as ``01/05/2024`` month first or day first.

    Only unambiguous dates determine ``date_order``. If it is ``day first``, cleaning has assigned
    the ``ambiguous_dates`` to the wrong month. It is ``mixed`` if both formats occur, and
    ``unknown`` if all dates are ambiguous. Ledgers with no dates in either format are omitted.
    """
    raw_date = col("posting_date")
    month_first = col("month_first")
    day_first = col("day_first")
    has_month_first = col("month_first_dates") > 0
    has_day_first = col("day_first_dates") > 0
    inferred_order = (
        when(has_month_first & has_day_first, "mixed")
        .when(has_month_first, "month first")
        .when(has_day_first, "day first")
        .otherwise("unknown")
    )
    return (
        conform_records(uploads, lines, LEDGER_FILE)
        .transform(normalize.apply_rules, ["posting_date"], text.strip)
        .withColumn("month_first", dates.parse_with_format(raw_date, dates.MONTH_FIRST))
        .withColumn("day_first", dates.parse_with_format(raw_date, dates.DAY_FIRST))
        .transform(
            normalize.keep_where, month_first.isNotNull() | day_first.isNotNull()
        )
        .groupBy(UPLOAD_ID)
        .agg(
            count_if(day_first.isNull()).alias("month_first_dates"),
            count_if(month_first.isNull()).alias("day_first_dates"),
            count_if(month_first != day_first).alias("ambiguous_dates"),
        )
        .withColumn("date_order", inferred_order)
    )


def find_missing_account_selections(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Find unselected accounts that most uploads containing them select as revenue or expense.

    Their postings are missing from the upload's totals. Accounts are matched by name, or by code
    if unnamed. Each upload is counted once, regardless of how many matching accounts it has.
    """
    named = catalog.named_accounts(
        conform_records(uploads, lines, LEDGER_FILE), [UPLOAD_ID]
    )
    accounts = materialize(with_category_flags(named, uploads))
    join_keys = (
        concat(lit("name "), text.unless_empty(col("account_name"))),
        concat(lit("code "), "account_code"),
    )
    num_revenue = count_if("revenue")
    num_expense = count_if("expense")
    num_selected = col("uploads_ticking")
    majority_categories = (
        accounts.withColumn("clue", explode(array(*join_keys)))
        .groupBy("clue", UPLOAD_ID)
        .agg(
            bool_or("is_revenue").alias("revenue"),
            bool_or("is_expense").alias("expense"),
        )
        .groupBy("clue")
        .agg(
            when(num_revenue >= num_expense, "revenue")
            .otherwise("expense")
            .alias("usual_category"),
            greatest(num_revenue, num_expense).alias("uploads_ticking"),
            count("*").alias("uploads_with_account"),
        )
        .filter(
            (num_selected >= MIN_SELECTING_UPLOADS)
            & (2 * num_selected > col("uploads_with_account"))
        )
    )
    unselected = accounts.filter("NOT is_revenue AND NOT is_expense").select(
        UPLOAD_ID,
        "account_code",
        "account_name",
        "record_count",
        coalesce(*join_keys).alias("clue"),
    )
    return join_lookup(unselected, majority_categories, ["clue"]).drop("clue")
