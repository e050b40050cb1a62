"""Invoice history, built from a stored snapshot and the full-row states exported after it.

States are ordered by ``exported_at`` and then ``update_id``, so results do not depend on arrival
order. States with a null invoice number cannot be matched and are ignored.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lag,
    last_day,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from ledgerspark.functions import invoices
from ledgerspark.functions.amounts import or_zero, total
from ledgerspark.functions.dates import month_label, month_start
from ledgerspark.operators.ordering import (
    with_previous,
    with_row_ids,
    with_running_totals,
)
from ledgerspark.operators.skew import join_lookup, split_hot_groups
from ledgerspark.schemas import TOTAL_TYPE
from ledgerspark.sources.scratch import materialize

INVOICE_KEY = "invoice_number"
STATE_ORDER = ("exported_at", "update_id")
INVOICE_FIELDS = (
    "invoice_date",
    "customer_name",
    "amount_due",
    "amount_paid",
    "due_date",
    "status",
    "notes",
)


def to_baseline_states(snapshot: DataFrame) -> DataFrame:
    """Convert stored invoices to states that sort before all updates, ordered by invoice id."""
    return snapshot.withColumns(
        {"exported_at": lit(None).cast("timestamp_ntz"), "update_id": col("invoice_id")}
    )


def get_latest_states(
    states: DataFrame, fields: Sequence[str], per: Sequence[str] = (INVOICE_KEY,)
) -> DataFrame:
    """Return the latest state for each ``per`` key, partially aggregating before the shuffle."""
    state = struct(*[name for name in STATE_ORDER if name not in per], *fields)
    latest = (
        states.filter(isnotnull(INVOICE_KEY))
        .groupBy(*per)
        .agg(F.max(state).alias("state"))
    )
    return latest.select(*per, "state.*")


def merge_updates(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update for each invoice number into the snapshot.

    Rows record the last update applied, so duplicate or stale updates have no effect, even in a
    later merge. ``outcome`` holds each row's merge result: ``kept``, ``updated`` or ``inserted``.
    New ids continue from the highest stored id, in invoice number order.
    """
    if "outcome" not in snapshot.columns:
        snapshot = to_baseline_states(snapshot).withColumn("outcome", lit("kept"))
    update_columns = [*STATE_ORDER, *INVOICE_FIELDS]
    latest_updates = materialize(get_latest_states(updates, INVOICE_FIELDS))

    incoming = latest_updates.select(
        INVOICE_KEY, struct(*update_columns).alias("update")
    )
    is_newer = struct(*[f"update.{name}" for name in STATE_ORDER]) > struct(
        *STATE_ORDER
    )
    replacements = {name: col(f"update.{name}") for name in update_columns}
    replacements["outcome"] = lit("updated")
    existing = join_lookup(snapshot, incoming, [INVOICE_KEY], "left").withColumns(
        {
            name: when(is_newer, new).otherwise(col(name))
            for name, new in replacements.items()
        }
    )

    max_id = snapshot.agg(or_zero(F.max("invoice_id"))).first()[0]
    unmatched = latest_updates.join(
        snapshot.select(INVOICE_KEY).distinct(), INVOICE_KEY, "left_anti"
    )
    inserts = with_row_ids(unmatched, [INVOICE_KEY], "invoice_id", after=max_id)
    columns = ["invoice_id", INVOICE_KEY, *update_columns, "outcome"]
    return (
        existing.select(*columns)
        .unionByName(inserts.withColumn("outcome", lit("inserted")))
        .withColumn("balance_outstanding", invoices.balance())
    )


def invoice_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of unchanged status and amounts."""
    tracked_columns = ["status", "amount_due", "amount_paid"]
    keys = [INVOICE_KEY]
    state = struct(*tracked_columns)
    start = col("valid_from")

    def build_periods(states: DataFrame, split: bool) -> DataFrame:
        return (
            get_latest_states(states, tracked_columns, per=[INVOICE_KEY, "exported_at"])
            .select(
                INVOICE_KEY, *tracked_columns, col("exported_at").alias("valid_from")
            )
            .transform(with_previous, keys, [start], {"before": state}, split=split)
            .filter(~col("before").eqNullSafe(state))
            .drop("before")
            .transform(
                with_running_totals, keys, [start], {"version": lit(1)}, split=split
            )
            .transform(
                with_previous, keys, [start.desc()], {"valid_to": start}, split=split
            )
        )

    version = col("version").cast("int").alias("version_number")
    history = split_hot_groups(
        updates.filter(isnotnull(INVOICE_KEY)), keys, build_periods
    )
    return history.select(
        INVOICE_KEY, version, *tracked_columns, "valid_from", "valid_to"
    )


def month_end_versions(
    snapshot: DataFrame, updates: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return each invoice's state as of every ``month_end`` from the first month to the last.

    States are reduced to one per invoice and month before windowing, then forward-filled until
    the next state. Every version uses the ``customer_name`` of the invoice's last version.
    """
    fields = ["invoice_date", "customer_name", "status", "amount_due", "amount_paid"]
    first = month_start(lit(first_month))
    last = month_start(lit(last_month))
    states = (
        to_baseline_states(snapshot)
        .unionByName(updates, allowMissingColumns=True)
        .withColumn("since", greatest(month_start(to_date("exported_at")), first))
        .filter(col("since") <= last)
    )
    latest_first = Window.partitionBy(INVOICE_KEY).orderBy(desc("since"))
    until = coalesce(add_months(lag("since").over(latest_first), -1), last)
    months = sequence("since", "until", expr("INTERVAL 1 MONTH"))
    return (
        get_latest_states(states, fields, per=[INVOICE_KEY, "since"])
        .withColumns(
            {
                "until": until,
                "customer_name": F.first("customer_name").over(latest_first),
            }
        )
        .withColumn("month", explode(months))
        .select(INVOICE_KEY, last_day("month").alias("month_end"), *fields)
    )


def aging_history(versions: DataFrame) -> DataFrame:
    """Compute the aging report for each month end in the output of :func:`month_end_versions`."""
    bucket = invoices.aging_bucket(invoices.age(col("month_end")))
    return (
        versions.filter(invoices.is_open())
        .groupBy("month_end", bucket.alias("aging_bucket"))
        .agg(
            count("*").alias("invoice_count"),
            total(invoices.unpaid_amount()).alias("total_outstanding"),
        )
    )


def roll_forward(
    snapshot: DataFrame, updates: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute each customer's balance roll-forward for every month after ``start``, up to ``end``.

    ``closing_balance = opening_balance + billed - collected - written_off + other_changes``, where
    ``other_changes`` is due to status changes alone. Months in which all six are 0 are omitted.
    Each month-end version closes its own month and opens the next, so one aggregation is enough.
    """
    is_closing = col("months_later") == 0
    sign = when(is_closing, 1).otherwise(-1)
    unpaid = invoices.unpaid_amount()
    amounts = {
        "opening_balance": when(invoices.is_open() & ~is_closing, unpaid),
        "billed": sign * col("amount_due"),
        "collected": sign * col("amount_paid"),
        "written_off": when(col("status") == invoices.WRITTEN_OFF, sign * unpaid),
        "closing_balance": when(invoices.is_open() & is_closing, unpaid),
    }
    residual = expr(
        "closing_balance - opening_balance - billed + collected + written_off"
    )
    *leading_columns, closing_column = amounts
    return (
        month_end_versions(snapshot, updates, start, end)
        .withColumn("months_later", explode(lit([0, 1])))
        .withColumn("month", month_start(add_months("month_end", "months_later")))
        .filter((col("month") > start) & (col("month") <= end))
        .groupBy("customer_name", "month")
        .agg(*[total(amount).alias(name) for name, amount in amounts.items()])
        .filter(greatest(*map(F.abs, amounts)) > 0)
        .withColumns(
            {"month": month_label("month"), "other_changes": residual.cast(TOTAL_TYPE)}
        )
        .select(
            "customer_name", "month", *leading_columns, "other_changes", closing_column
        )
    )
