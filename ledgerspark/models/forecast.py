"""Forecast each department's revenue from its level, its growth and firm-wide seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    first,
    greatest,
    least,
    lit,
    map_from_entries,
    median,
    pmod,
    posexplode,
    struct,
    try_divide,
    try_element_at,
    when,
)

from ledgerspark.functions.amounts import or_zero, total
from ledgerspark.functions.dates import month_index, month_label
from ledgerspark.functions.postings import STANDARD_ACCOUNTS, AccountCodes
from ledgerspark.schemas import TOTAL_TYPE
from ledgerspark.sources.scratch import materialize

YEAR = 12
BASELINE_MONTHS = 3
# Number of postings at which a department's growth gets the same weight as firm-wide growth.
GROWTH_CREDIBILITY = 500
GROWTH_RANGE = (0.5, 2.0)
# Months below this fraction of the average posting count are assumed to be misdated postings.
OUTLIER_SHARE = 0.1


def revenue_forecast(
    ledger: DataFrame,
    first_month: date,
    months: int = 6,
    accounts: AccountCodes = STANDARD_ACCOUNTS,
) -> DataFrame:
    """Forecast up to a year of revenue from ``first_month``, with actuals and a naive baseline.

    The forecast is the product of the department's deseasonalized revenue for the past year, its
    year-over-year growth and the firm-wide seasonal index. Growth and seasonality use posting
    counts, valued at the department's median monthly revenue per posting, so a single mistyped
    amount does not distort the result. Postings from ``first_month`` onward are used only for
    ``actual_revenue``.
    """
    if not 1 <= months <= YEAR:
        raise ValueError(f"months must be from 1 to {YEAR}")
    offset = col("offset")
    revenue = col("revenue")
    postings = col("postings")
    months_since_start = month_index("posting_date") - month_index(lit(first_month))
    monthly = materialize(
        ledger.filter(accounts.is_revenue())
        .groupBy("department", months_since_start.alias("offset"))
        .agg(total("credit").alias("revenue"), count("*").alias("postings"))
    )
    firm_stats = _estimate_growth_and_seasonality(
        monthly.filter(offset.between(-2 * YEAR, -1))
    ).scalar()

    def get_seasonality(month_offset: Column) -> Column:
        return try_element_at("firm.months", pmod(month_offset, YEAR))

    past_year = offset.between(-YEAR, -1)
    year_before = offset.between(-2 * YEAR, -YEAR - 1)
    comparable_postings = when(get_seasonality(offset).comparable, postings)
    median_amount = median(when(past_year, revenue.cast("double") / postings))
    departments = (
        monthly.withColumn("firm", firm_stats)
        .groupBy("department")
        .agg(
            first("firm").alias("firm"),
            F.min(offset).alias("first_offset"),
            (F.sum(when(past_year, postings)) * median_amount).alias("past_revenue"),
            or_zero(F.sum(when(past_year, comparable_postings))).alias("recent"),
            or_zero(F.sum(when(year_before, comparable_postings))).alias("earlier"),
            total(when(offset.between(-BASELINE_MONTHS, -1), revenue)).alias(
                "last_months"
            ),
            array(*[total(when(offset == n, revenue)) for n in range(months)]).alias(
                "actuals"
            ),
        )
        .filter("first_offset < 0")
    )
    growth = (col("recent") + col("firm.growth") * GROWTH_CREDIBILITY) / (
        col("earlier") + GROWTH_CREDIBILITY
    )
    clamped_growth = least(greatest(growth, lit(GROWTH_RANGE[0])), lit(GROWTH_RANGE[1]))
    level = or_zero(try_divide("past_revenue", "firm.past_weight"))
    forecast = (
        level * clamped_growth * coalesce(get_seasonality(offset).index, lit(1.0))
    )
    horizon = departments.select(
        "*", posexplode("actuals").alias("offset", "actual_revenue")
    )
    return horizon.select(
        "department",
        month_label(add_months(lit(first_month), offset)).alias("month"),
        "actual_revenue",
        (col("last_months") / BASELINE_MONTHS)
        .cast(TOTAL_TYPE)
        .alias("baseline_revenue"),
        forecast.alias("forecast_revenue"),
    )


def _estimate_growth_and_seasonality(history: DataFrame) -> DataFrame:
    """Return one struct of firm-wide growth and a seasonal index per calendar month with revenue.

    ``history`` covers two years. Growth compares only the months that have revenue in both.
    """
    offset = col("offset")
    postings = col("postings")
    recent = col("recent")
    earlier = col("earlier")
    monthly = (
        history.groupBy(offset)
        .agg(F.sum(postings).alias("postings"))
        .withColumn("average", avg(postings).over(Window.partitionBy()))
        .filter(postings >= col("average") * OUTLIER_SHARE)
        .groupBy(pmod(offset, YEAR).alias("month"))
        .agg(
            F.sum(when(offset >= -YEAR, postings)).alias("recent"),
            F.sum(when(offset < -YEAR, postings)).alias("earlier"),
        )
    )
    is_comparable = recent.isNotNull() & earlier.isNotNull()
    avg_count = coalesce((recent + earlier) / 2, recent, earlier)
    indexed = monthly.withColumn(
        "index", avg_count / avg(avg_count).over(Window.partitionBy())
    )
    seasonality = struct("index", is_comparable.alias("comparable"))
    growth = F.sum(when(is_comparable, recent)) / F.sum(when(is_comparable, earlier))
    return indexed.agg(
        struct(
            map_from_entries(collect_list(struct("month", seasonality))).alias(
                "months"
            ),
            coalesce(growth, lit(1.0)).alias("growth"),
            F.sum(when(recent.isNotNull(), col("index"))).alias("past_weight"),
        )
    )
