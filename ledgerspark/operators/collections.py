"""Accounts receivable reports on outstanding balances, aging and collection priority."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from ledgerspark.functions import invoices
from ledgerspark.functions.amounts import total
from ledgerspark.operators.ordering import with_row_ids, with_running_totals
from ledgerspark.operators.skew import join_lookup
from ledgerspark.schemas import TOTAL_TYPE

DSO_DAYS = 90
CONCENTRATION_SHARE = Decimal("0.8")
# The aged-debtors report's columns, one per aging bucket.
_BUCKET_COLUMNS = ("days_0_30", "days_31_60", "days_61_90", "days_over_90")


def invoice_exceptions(receivables: DataFrame, as_of: date) -> DataFrame:
    """Return invoices that fail consistency checks, with one row per rule violation."""
    status = col("status")
    balance = invoices.unpaid_amount()
    due_date = col("due_date")
    rules = {
        "overpaid": (col("amount_paid") > 0) & (balance < 0),
        "paid_with_balance": (status == invoices.PAID) & (balance > 0),
        "open_without_balance": invoices.is_open() & (balance == 0),
        "due_before_invoice": due_date < col("invoice_date"),
        "stale_open": (status == "Open") & (due_date < as_of),
        "missing_status": status.isNull(),
        "missing_customer": invoices.is_open() & isnull("customer_name"),
        "repeated_number": isnotnull("count"),
    }
    issues = array(*[when(condition, issue) for issue, condition in rules.items()])
    duplicate_numbers = (
        receivables.groupBy("invoice_number").count().filter("count > 1")
    )
    return (
        join_lookup(receivables, duplicate_numbers, ["invoice_number"], "left")
        .select(
            "invoice_id",
            explode(issues).alias("issue"),
            "invoice_number",
            invoices.balance().alias("balance_outstanding"),
        )
        .filter(isnotnull("issue"))
    )


def customer_aging_matrix(receivables: DataFrame, as_of: date) -> DataFrame:
    """Build the aged-debtors report: each customer's open balance pivoted by aging bucket."""
    balance = invoices.unpaid_amount()
    age = invoices.age(as_of)
    bucket_totals = [
        total(when(col("bucket") == order, balance)).alias(name)
        for order, name in enumerate(_BUCKET_COLUMNS, start=1)
    ]
    return (
        receivables.filter(invoices.is_open())
        .withColumn("bucket", invoices.bucket_order(age))
        .groupBy("customer_name")
        .agg(
            count("*").alias("open_invoices"),
            total(balance).alias("total_outstanding"),
            *bucket_totals,
            F.max(age).alias("oldest_days"),
        )
    )


def collections_worklist(receivables: DataFrame, as_of: date) -> DataFrame:
    """Rank open invoices for collection by largest customer balance, then oldest invoice."""
    open_invoices = receivables.filter(invoices.is_open())
    customer_balances = open_invoices.groupBy("customer_name").agg(
        total(invoices.unpaid_amount()).alias("customer_outstanding")
    )
    items = open_invoices.select(
        "invoice_id",
        "customer_name",
        invoices.balance().alias("balance_outstanding"),
        invoices.age(as_of).alias("days_outstanding"),
    )
    priority_order = [
        desc("customer_outstanding"),
        asc_nulls_last("customer_name"),
        desc("days_outstanding"),
        "invoice_id",
    ]
    with_balances = join_lookup(
        items, customer_balances, ["customer_name"], match_nulls=True
    )
    bucket = invoices.bucket_order(col("days_outstanding"))
    return with_row_ids(with_balances, priority_order, "position").select(
        *items.columns,
        invoices.bucket_label(bucket).alias("aging_bucket"),
        invoices.bucket_label(bucket, invoices.AGING_ACTIONS).alias("next_action"),
        "customer_outstanding",
        "position",
    )


def past_due_aging(receivables: DataFrame, as_of: date) -> DataFrame:
    """Aggregate open invoices by both invoice-date and due-date aging to show overdue balances."""
    overdue_days = datediff(lit(as_of), "due_date")
    past_due_bucket = (
        when(overdue_days.isNull(), "No Due Date")
        .when(overdue_days <= 0, "Not Due")
        .otherwise(invoices.aging_bucket(overdue_days))
    )
    return (
        receivables.filter(invoices.is_open())
        .groupBy(
            invoices.aging_bucket(invoices.age(as_of)).alias("aging_bucket"),
            past_due_bucket.alias("past_due_bucket"),
        )
        .agg(
            count("*").alias("invoice_count"),
            total(invoices.unpaid_amount()).alias("total_outstanding"),
        )
    )


def receivables_concentration(receivables: DataFrame) -> DataFrame:
    """Rank debtors by descending balance, with their cumulative share of the total outstanding."""
    balance = col("total_outstanding")
    cumulative = col("so_far")
    overall = col("overall")
    debtors = (
        receivables.filter(invoices.is_open())
        .groupBy("customer_name")
        .agg(total(invoices.unpaid_amount()).alias("total_outstanding"))
        .filter(balance > 0)
    )
    ranked = with_running_totals(
        debtors,
        keys=[],
        order_by=[balance.desc(), asc_nulls_last("customer_name")],
        amounts={"position": lit(1), "so_far": balance},
    )
    grand_total = ranked.agg(total(balance)).scalar()
    return ranked.withColumns(
        {"so_far": cumulative.cast(TOTAL_TYPE), "overall": grand_total}
    ).select(
        "position",
        "customer_name",
        balance,
        cumulative.alias("cumulative_outstanding"),
        (cumulative.cast("double") / overall.cast("double")).alias("cumulative_share"),
        (cumulative - balance < overall * CONCENTRATION_SHARE).alias("in_top_80"),
    )


def days_sales_outstanding(receivables: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's days sales outstanding (DSO) and balance-weighted invoice age.

    Invoices dated after ``as_of`` are ignored.
    """
    age = invoices.age(as_of)
    balance = invoices.unpaid_amount()
    debt = when(invoices.is_open() & (balance > 0), balance)
    billed = total(when(age < DSO_DAYS, col("amount_due")))
    outstanding = total(when(invoices.is_open(), balance))
    dso = try_divide((outstanding * DSO_DAYS).cast("double"), billed.cast("double"))
    return (
        receivables.filter(col("invoice_date") <= as_of)
        .groupBy("customer_name")
        .agg(
            billed.alias("billed_90d"),
            outstanding.alias("total_outstanding"),
            when(billed > 0, dso).alias("dso_days"),
            (F.sum(debt * age).cast("double") / F.sum(debt)).alias("weighted_age_days"),
        )
    )
