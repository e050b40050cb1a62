"""Financial statements that reconcile the KPIs with each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, grouping_id, lit, when

from ledgerspark.functions.amounts import percent, total
from ledgerspark.functions.dates import month_label, month_start
from ledgerspark.functions.postings import STANDARD_ACCOUNTS, AccountCodes, net_flow
from ledgerspark.schemas import TOTAL_TYPE

# Aggregation levels of the profit and loss statement, indexed by grouping id.
_GRAINS = ("department_month", "department", "month", "total")


def cash_flow_bridge(
    ledger: DataFrame, accounts: AccountCodes = STANDARD_ACCOUNTS
) -> DataFrame:
    """Reconcile each month's revenue minus expenses to its net cash flow.

    Adjustments are the refunds and reversals excluded from revenue and expenses. Together with
    the net flow of all other accounts, they explain the full difference. An account listed as
    both revenue and expense has its adjustment reported under revenue.
    """
    revenue = when(accounts.is_revenue(), col("credit")).otherwise(0)
    expense = when(accounts.is_expense(), col("debit")).otherwise(0)
    adjustment = net_flow() - revenue + expense
    on_revenue = accounts.on_revenue_account()
    on_expense = accounts.on_expense_account()
    uncategorised = when(on_revenue | on_expense, 0).otherwise(net_flow())
    return (
        ledger.groupBy(month_start("posting_date").alias("month"))
        .agg(
            total(revenue).alias("revenue"),
            total(expense).alias("expenses"),
            total(when(on_revenue, adjustment)).alias("revenue_adjustments"),
            total(when(on_expense & ~on_revenue, adjustment)).alias(
                "expense_adjustments"
            ),
            total(uncategorised).alias("uncategorised_net"),
            total(net_flow()).alias("net_cash_flow"),
        )
        .withColumn("month", month_label("month"))
    )


def billing_revenue_reconciliation(
    ledger: DataFrame,
    receivables: DataFrame,
    accounts: AccountCodes = STANDARD_ACCOUNTS,
) -> DataFrame:
    """Compare billed amounts with booked revenue by month, as the books share no join key."""
    booked = ledger.filter(accounts.is_revenue()).select(
        month_start("posting_date").alias("month"), "credit"
    )
    billed = receivables.select(
        month_start("invoice_date").alias("month"), "amount_due"
    )
    return (
        booked.unionByName(billed, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            total("credit").alias("booked_revenue"),
            total("amount_due").alias("billed"),
            count("amount_due").alias("invoice_count"),
            (total("amount_due") - total("credit")).cast(TOTAL_TYPE).alias("gap"),
        )
        .withColumn(
            "cumulative_gap",
            F.sum("gap").over(Window.orderBy("month")).cast(TOTAL_TYPE),
        )
        .withColumn("month", month_label("month"))
    )


def department_profit_and_loss(
    ledger: DataFrame, accounts: AccountCodes = STANDARD_ACCOUNTS
) -> DataFrame:
    """Return revenue, expenses and profit by department and month, with subtotals and a total.

    ``grain`` distinguishes subtotal rows from postings with a null department. Postings are
    pre-aggregated so that the cube only expands the monthly totals.
    """
    is_revenue = accounts.is_revenue()
    is_expense = accounts.is_expense()
    monthly = (
        ledger.filter(is_revenue | is_expense)
        .groupBy("department", month_start("posting_date").alias("month"))
        .agg(
            total(when(is_revenue, col("credit"))).alias("revenue"),
            total(when(is_expense, col("debit"))).alias("expenses"),
        )
    )
    cube = monthly.cube("department", "month").agg(
        get(lit(list(_GRAINS)), grouping_id().cast("int")).alias("grain"),
        total("revenue").alias("revenue"),
        total("expenses").alias("expenses"),
    )
    profit = col("revenue") - col("expenses")
    return cube.select(
        "grain",
        "department",
        month_label("month").alias("month"),
        "revenue",
        "expenses",
        profit.cast(TOTAL_TYPE).alias("profit"),
        percent(profit, col("revenue")).alias("margin_pct"),
    )
