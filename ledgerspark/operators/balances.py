"""Account and department balances over time.

Except in the detailed ledger, postings are pre-aggregated by day, month or year, so window
partition sizes are bounded by the number of periods regardless of posting volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lead,
    lit,
    sequence,
    struct,
    substring,
    unix_date,
    when,
    year,
)

from ledgerspark.functions.amounts import total
from ledgerspark.functions.dates import month_label, month_start
from ledgerspark.functions.postings import net_amount, net_flow
from ledgerspark.operators.ordering import with_running_totals
from ledgerspark.operators.skew import split_hot_groups
from ledgerspark.schemas import TOTAL_TYPE

TRAILING_DAYS = 30


def account_running_balance(ledger: DataFrame) -> DataFrame:
    """Build the detailed ledger: each posting with its entry number and running account balance."""
    keys = ["account_code"]
    order_by = ["posting_date", "posting_id"]
    amounts = {"entry_number": lit(1), "running_balance": net_flow()}

    def add_running_totals(df: DataFrame, split: bool) -> DataFrame:
        return with_running_totals(df, keys, order_by, amounts, split=split)

    postings = ledger.select(*keys, *order_by, "debit", "credit")
    return split_hot_groups(postings, keys, add_running_totals).select(
        "posting_id",
        "account_code",
        "posting_date",
        net_amount().alias("net_amount"),
        "entry_number",
        col("running_balance").cast(TOTAL_TYPE),
    )


def account_month_balances(ledger: DataFrame) -> DataFrame:
    """Compute opening and closing balances by account, department and month.

    Each series is forward-filled from its first month to the last month of the whole ledger.
    """
    series_keys = ["account_code", "department"]
    series_window = Window.partitionBy(*series_keys).orderBy("active_month")
    last_month = ledger.agg(month_start(F.max("posting_date"))).scalar()
    active_months = (
        ledger.groupBy(*series_keys, month_start("posting_date").alias("active_month"))
        .agg(count("*").alias("postings"), total(net_flow()).alias("net"))
        .withColumns(
            {
                "closing_balance": F.sum("net").over(series_window).cast(TOTAL_TYPE),
                "quiet_until": add_months(lead("active_month").over(series_window), -1),
            }
        )
        .withColumn("quiet_until", coalesce("quiet_until", last_month))
    )
    months = sequence("active_month", "quiet_until", expr("INTERVAL 1 MONTH"))
    is_active = col("month") == col("active_month")
    movement = when(is_active, col("net")).otherwise(0)
    return active_months.withColumn("month", explode(months)).select(
        *series_keys,
        month_label("month").alias("month"),
        when(is_active, col("postings")).otherwise(0).alias("posting_count"),
        (col("closing_balance") - movement).cast(TOTAL_TYPE).alias("opening_balance"),
        movement.alias("net_movement"),
        "closing_balance",
    )


def trial_balance_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up yearly trial balances by account, group (2-char prefix) and class (1-char prefix)."""
    code = col("account_code")
    nodes = {
        "account": code,
        "group": substring(code, 1, 2),
        "class": substring(code, 1, 1),
    }
    tiers = [
        struct(lit(tier).alias("tier"), nodes[tier].alias("node")) for tier in nodes
    ]
    yearly = (
        ledger.groupBy(code, year("posting_date").alias("fiscal_year"))
        .agg(total("debit").alias("debit"), total("credit").alias("credit"))
        .select(inline(array(*tiers)), "fiscal_year", "debit", "credit")
        .groupBy("tier", "node", "fiscal_year")
        .agg(total("debit").alias("debit"), total("credit").alias("credit"))
    )
    closing = F.sum(net_flow()).over(
        Window.partitionBy("tier", "node").orderBy("fiscal_year")
    )
    return yearly.withColumn("closing_balance", closing.cast(TOTAL_TYPE)).select(
        "tier",
        "node",
        "fiscal_year",
        (col("closing_balance") - net_flow()).cast(TOTAL_TYPE).alias("opening_balance"),
        col("debit").alias("total_debit"),
        col("credit").alias("total_credit"),
        "closing_balance",
    )


def daily_cash_position(ledger: DataFrame) -> DataFrame:
    """Compute each department's daily and trailing cash flow, cash position and drawdown."""
    department_window = Window.partitionBy("department").orderBy("day")
    trailing_window = department_window.rangeBetween(1 - TRAILING_DAYS, 0)
    drawdown = F.max("cash_position").over(department_window) - col("cash_position")
    return (
        ledger.groupBy("department", "posting_date")
        .agg(total(net_flow()).alias("net_cash_flow"))
        .withColumn("day", unix_date("posting_date"))
        .withColumns(
            {
                "trailing_30d": F.sum("net_cash_flow")
                .over(trailing_window)
                .cast(TOTAL_TYPE),
                "cash_position": F.sum("net_cash_flow")
                .over(department_window)
                .cast(TOTAL_TYPE),
            }
        )
        .withColumn("drawdown", drawdown.cast(TOTAL_TYPE))
        .drop("day")
    )
