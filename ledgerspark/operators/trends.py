"""Monthly revenue, expense and cash flow trends by department.

Postings are aggregated by month first, so windows and arrays hold at most one row per month.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    year,
)

from ledgerspark.functions.amounts import or_zero, percent, total
from ledgerspark.functions.dates import month_index, month_label, month_start
from ledgerspark.functions.postings import STANDARD_ACCOUNTS, AccountCodes, net_flow
from ledgerspark.schemas import TOTAL_TYPE

STREAK_MONTHS = 3
BASELINE_MONTHS = 3
ALERT_GROWTH = Decimal("1.5")
# Fractions of each month's forecast error applied to the smoothed level and trend.
LEVEL_SMOOTHING = 0.5
TREND_SMOOTHING = 0.125


def department_revenue(
    ledger: DataFrame, accounts: AccountCodes = STANDARD_ACCOUNTS
) -> DataFrame:
    """Return ``total_revenue`` for each department and ``month`` (start date) that has revenue."""
    return (
        ledger.filter(accounts.is_revenue())
        .groupBy("department", month_start("posting_date").alias("month"))
        .agg(total("credit").alias("total_revenue"))
    )


def revenue_year_over_year(
    ledger: DataFrame, accounts: AccountCodes = STANDARD_ACCOUNTS
) -> DataFrame:
    """Compare each department's monthly and year-to-date revenue with the prior-year period."""
    period_window = Window.partitionBy("department").orderBy("period")
    revenue = col("total_revenue")
    prior_revenue = col("prior_year_revenue")

    def sum_revenue_between(start: int, end: int) -> Column:
        return (
            F.sum(revenue).over(period_window.rangeBetween(start, end)).cast(TOTAL_TYPE)
        )

    # Periods are yyyyMM integers: an offset of -100 is one year back, and -11 stays in the year.
    comparison = (
        department_revenue(ledger, accounts)
        .withColumn("period", year("month") * 100 + F.month("month"))
        .withColumns(
            {
                "prior_year_revenue": sum_revenue_between(-100, -100),
                "ytd_revenue": sum_revenue_between(-11, 0),
                "prior_ytd_revenue": or_zero(sum_revenue_between(-111, -100)),
            }
        )
    )
    return comparison.select(
        "department",
        month_label("month").alias("month"),
        revenue,
        prior_revenue,
        percent(revenue - prior_revenue, prior_revenue).alias("yoy_pct"),
        "ytd_revenue",
        "prior_ytd_revenue",
    )


def revenue_decline_streaks(
    ledger: DataFrame,
    accounts: AccountCodes = STANDARD_ACCOUNTS,
    min_months: int = STREAK_MONTHS,
) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive declines in a department's revenue."""
    month_window = Window.partitionBy("department").orderBy("month")
    is_decline = col("total_revenue") < col("before")
    return (
        department_revenue(ledger, accounts)
        .withColumns(
            {
                "before": lag("total_revenue").over(month_window),
                "is_last": lead("month").over(month_window).isNull(),
            }
        )
        .withColumn("run", count_if(~is_decline).over(month_window))
        .filter(is_decline)
        .groupBy("department", "run")
        .agg(
            month_label(F.min("month")).alias("first_month"),
            month_label(F.max("month")).alias("last_month"),
            count("*").cast("int").alias("decline_months"),
            F.max("before").alias("revenue_before"),
            F.min("total_revenue").alias("revenue_after"),
            bool_or("is_last").alias("ongoing"),
        )
        .filter(col("decline_months") >= min_months)
        .drop("run")
    )


def revenue_variance_drivers(
    ledger: DataFrame, accounts: AccountCodes = STANDARD_ACCOUNTS, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` departments by absolute contribution to each month's revenue change."""
    revenue = col("total_revenue")
    department_totals = department_revenue(ledger, accounts)
    month_window = Window.orderBy("month")
    monthly_changes = (
        department_totals.groupBy("month")
        .agg(total(revenue).alias("total_revenue"))
        .select(
            col("month").alias("compared"),
            lag("month").over(month_window).alias("base"),
            (revenue - lag(revenue).over(month_window))
            .cast(TOTAL_TYPE)
            .alias("mom_variance"),
        )
        .filter(isnotnull("base"))
        .withColumn("month", explode(array("compared", "base")))
    )
    signed_revenue = when(col("month") == col("compared"), revenue).otherwise(-revenue)
    rank_window = Window.partitionBy("compared").orderBy(
        F.abs("department_variance").desc(), asc_nulls_last("department")
    )
    return (
        department_totals.join(monthly_changes, "month")
        .groupBy("compared", "department", "mom_variance")
        .agg(total(signed_revenue).alias("department_variance"))
        .select(
            month_label("compared").alias("month"),
            row_number().over(rank_window).alias("position"),
            "department",
            "department_variance",
            "mom_variance",
        )
        .filter(col("position") <= top_n)
    )


def expense_growth_alerts(
    ledger: DataFrame,
    accounts: AccountCodes = STANDARD_ACCOUNTS,
    growth: Decimal = ALERT_GROWTH,
) -> DataFrame:
    """Find months where a department's expenses on an account exceed ``growth`` times the baseline.

    ``baseline`` is the mean of the previous three calendar months, which must all have expenses.
    """
    expense = col("total_expense")
    baseline_total = col("earlier_total")
    baseline_window = (
        Window.partitionBy("account_code", "department")
        .orderBy("index")
        .rangeBetween(-BASELINE_MONTHS, -1)
    )
    monthly = (
        ledger.filter(accounts.is_expense())
        .groupBy(
            "account_code", "department", month_start("posting_date").alias("month")
        )
        .agg(total("debit").alias("total_expense"))
        .withColumn("index", month_index("month"))
        .withColumns(
            {
                "earlier_total": F.sum(expense).over(baseline_window).cast(TOTAL_TYPE),
                "earlier_months": count("*").over(baseline_window),
                "department_total": F.sum(expense).over(
                    Window.partitionBy("department", "month")
                ),
            }
        )
    )
    has_baseline = col("earlier_months") == BASELINE_MONTHS
    return monthly.filter(
        has_baseline & (expense * BASELINE_MONTHS > baseline_total * growth)
    ).select(
        "account_code",
        "department",
        month_label("month").alias("month"),
        expense,
        (baseline_total / BASELINE_MONTHS).cast(TOTAL_TYPE).alias("baseline"),
        percent(expense, col("department_total")).alias("share_pct"),
    )


def recurring_expenses(
    ledger: DataFrame,
    accounts: AccountCodes = STANDARD_ACCOUNTS,
    min_months: int = STREAK_MONTHS,
) -> DataFrame:
    """Find identical expenses posted in at least ``min_months`` consecutive calendar months."""
    keys = ["account_code", "department", "description", "debit"]
    # Gaps and islands: month index minus row number is constant across consecutive months.
    run_id = month_index("month") - row_number().over(
        Window.partitionBy(*keys).orderBy("month")
    )
    return (
        ledger.filter(accounts.is_expense() & isnotnull("description"))
        .groupBy(*keys, month_start("posting_date").alias("month"))
        .agg(count("*").alias("postings"), total("debit").alias("expense"))
        .withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(
            month_label(F.min("month")).alias("first_month"),
            month_label(F.max("month")).alias("last_month"),
            count("*").cast("int").alias("month_count"),
            F.sum("postings").alias("posting_count"),
            total("expense").alias("total_expense"),
        )
        .filter(col("month_count") >= min_months)
        .drop("run")
    )


def smoothed_cash_flow(ledger: DataFrame) -> DataFrame:
    """Return monthly cash flow by department and account, with Holt's smoothed level and trend."""

    def make_point(month: Column, level: Column, trend: Column) -> Column:
        return struct(
            month.month.alias("month"),
            month.flow.alias("net_cash_flow"),
            level.alias("smoothed_flow"),
            trend.alias("trend"),
        )

    def append_point(acc: Column, month: Column) -> Column:
        previous = element_at(acc, -1)
        forecast = previous.smoothed_flow + previous.trend
        error = month.flow.cast("double") - forecast
        level = forecast + error * LEVEL_SMOOTHING
        trend = previous.trend + error * TREND_SMOOTHING
        return array_append(acc, make_point(month, level, trend))

    series_keys = ["department", "account_code"]
    first_month = col("months")[0]
    initial = array(make_point(first_month, first_month.flow.cast("double"), lit(0.0)))
    points = aggregate(F.slice("months", 2, size("months")), initial, append_point)
    return (
        ledger.groupBy(*series_keys, month_start("posting_date").alias("month"))
        .agg(total(net_flow()).alias("flow"))
        .groupBy(*series_keys)
        .agg(sort_array(collect_list(struct("month", "flow"))).alias("months"))
        .select(*series_keys, inline(points))
        .withColumn("month", month_label("month"))
    )
