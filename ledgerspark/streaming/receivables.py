"""Streaming views of receivables, built from a stored snapshot and a stream of invoice states.

States can arrive late, duplicated or out of order, and each can retract an earlier contribution,
which streaming aggregation cannot express. Each batch is therefore applied as a delta: the
affected invoices' contributions after the batch, minus their contributions before it. Earlier
states come from a column-pruned history sorted by invoice number, so the scan skips Parquet pages
that hold none of the batch's invoices. A batch only reads versions below its own ID, which makes
replays idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnotnull,
    lit,
    spark_partition_id,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions import invoices
from ledgerspark.functions.amounts import or_zero, total
from ledgerspark.operators.invoice_history import (
    INVOICE_KEY,
    STATE_ORDER,
    get_latest_states,
    to_baseline_states,
)
from ledgerspark.operators.ordering import with_previous
from ledgerspark.operators.skew import join_lookup, split_hot_groups
from ledgerspark.sources.versions import VersionedTable
from ledgerspark.streaming import files

# Number of batches between history compactions.
FOLD_BATCHES = 50
# Maximum number of invoice number ranges pushed down to the history scan per batch.
NUMBER_RANGES = 32

_BALANCE_FIELDS = ("customer_name", "status", "amount_due", "amount_paid")
# +1 for an invoice's states including the current batch, -1 for its states before the batch.
_SIGN = "sign"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _IncrementalView:
    """An incrementally maintained sum over invoices.

    Attributes:
        fields: The invoice fields that the view depends on.
        condense: Drops states that can no longer affect the result.
        contributions: Converts signed states to signed deltas with the result's columns.
        add_up: Aggregates the deltas and the previous result's rows into the new result.
    """

    fields: Sequence[str]
    condense: Transform
    contributions: Transform
    add_up: Transform

    def narrow(self, states: DataFrame) -> DataFrame:
        """Drop states with a null invoice number and select the columns that the view needs."""
        return states.filter(isnotnull(INVOICE_KEY)).select(
            INVOICE_KEY, *STATE_ORDER, *self.fields
        )


class _StateHistory:
    """Invoice state history, stored per batch in ``states/`` and compacted into ``folded/``.

    Compaction bounds the number of folders to read and drops obsolete states.
    The first batch is compacted immediately, which sorts the initial snapshot.
    """

    def __init__(self, baseline_df: DataFrame, compact: Transform, output: str):
        self._opening = baseline_df
        self._condense = compact
        spark = baseline_df.sparkSession
        self._recent = VersionedTable(spark, f"{output}/states", keep=2 * FOLD_BATCHES)
        self._folded = VersionedTable(spark, f"{output}/folded", keep=2)

    def record(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Commit a batch's states, compact the history if due, and return the committed states."""
        self._recent.commit(
            self._condense(batch).sortWithinPartitions(INVOICE_KEY), batch_id
        )
        incoming_df = self._recent.read([batch_id])
        if batch_id == 0 or (batch_id + 1) % FOLD_BATCHES == 0:
            history_df = self.before(batch_id).unionByName(incoming_df)
            self._folded.commit(
                self._condense(history_df).orderBy(INVOICE_KEY, *STATE_ORDER), batch_id
            )
        return incoming_df

    def before(self, batch_id: int) -> DataFrame:
        """Return the states recorded before the given batch."""
        last_compacted_id = max(self._folded.versions(before=batch_id), default=-1)
        base_df = (
            self._folded.read([last_compacted_id])
            if last_compacted_id >= 0
            else self._opening
        )
        uncompacted_ids = range(last_compacted_id + 1, batch_id)
        return (
            base_df.unionByName(self._recent.read(uncompacted_ids))
            if uncompacted_ids
            else base_df
        )


def start_customer_balances(
    snapshot_df: DataFrame, updates: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each customer's open balance and follow-up flag."""
    view = _IncrementalView(
        _BALANCE_FIELDS,
        _get_latest_balance_states,
        _compute_balance_deltas,
        _aggregate_by_customer,
    )
    return _start(view, snapshot_df, updates, output, interval)


def start_cash_collected(
    snapshot_df: DataFrame, updates: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains daily cash collected from changes in each invoice's amount paid."""
    view = _IncrementalView(
        ["amount_paid"],
        lambda states: states.distinct(),
        _derive_payments,
        _aggregate_by_day,
    )
    return _start(view, snapshot_df, updates, output, interval)


def filter_history_for_batch(history_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter the history to a batch's invoices, using range predicates that can be pushed down."""
    keys_df = batch.select(INVOICE_KEY).distinct()
    partitioned_df = keys_df.repartitionByRange(NUMBER_RANGES, INVOICE_KEY)
    ranges = (
        partitioned_df.groupBy(spark_partition_id())
        .agg(F.min(INVOICE_KEY), F.max(INVOICE_KEY))
        .collect()
    )
    predicates = [col(INVOICE_KEY).between(low, high) for _, low, high in ranges]
    range_filter = reduce(or_, predicates, lit(False))
    return join_lookup(
        history_df.filter(range_filter), keys_df, [INVOICE_KEY], "left_semi"
    )


def _start(
    view: _IncrementalView,
    snapshot_df: DataFrame,
    updates: DataFrame,
    output: str,
    interval: str | None,
) -> StreamingQuery:
    result_table = files.get_snapshot_table(snapshot_df.sparkSession, output)
    history = _StateHistory(
        view.narrow(to_baseline_states(snapshot_df)), view.condense, output
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming_df = history.record(batch, batch_id)
        history_df = history.before(batch_id)
        previous_df = result_table.latest(before=batch_id)
        if previous_df is None:
            rows = view.contributions(
                history_df.unionByName(incoming_df).withColumn(_SIGN, lit(1))
            )
        else:
            affected_df = filter_history_for_batch(history_df, incoming_df)
            signed_df = affected_df.withColumn(
                _SIGN, explode(lit([1, -1]))
            ).unionByName(incoming_df.withColumn(_SIGN, lit(1)))
            rows = view.contributions(signed_df).unionByName(
                previous_df, allowMissingColumns=True
            )
        result_table.commit(view.add_up(rows), batch_id)

    return files.start(
        view.narrow(updates).writeStream.foreachBatch(process_batch), output, interval
    )


def _get_latest_balance_states(states: DataFrame) -> DataFrame:
    return get_latest_states(states, _BALANCE_FIELDS)


def _compute_balance_deltas(states: DataFrame) -> DataFrame:
    open_invoices_df = get_latest_states(
        states, _BALANCE_FIELDS, per=[INVOICE_KEY, _SIGN]
    ).filter(invoices.is_open())
    return open_invoices_df.select(
        "customer_name",
        col(_SIGN).alias("open_invoices"),
        (invoices.unpaid_amount() * col(_SIGN)).alias("total_outstanding"),
    )


def _aggregate_by_customer(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("customer_name")
        .agg(
            F.sum("open_invoices").alias("open_invoices"),
            total("total_outstanding").alias("total_outstanding"),
        )
        .filter("open_invoices > 0")
        .withColumn("ar_flag", invoices.follow_up_flag(col("total_outstanding")))
    )


def _derive_payments(states: DataFrame) -> DataFrame:
    """Derive signed payments and reversals from changes in ``amount_paid`` between states.

    Snapshot states have no export time and only serve as the baseline for the first update.
    Duplicate states sort next to each other, so they produce a zero delta.
    """

    def with_previous_paid(df: DataFrame, split: bool) -> DataFrame:
        lag_columns = {"paid_before": col("amount_paid")}
        return with_previous(
            df, [INVOICE_KEY, _SIGN], STATE_ORDER, lag_columns, split=split
        )

    delta = col("amount_paid") - or_zero("paid_before")
    sign = col(_SIGN)
    lagged_df = split_hot_groups(states, [INVOICE_KEY], with_previous_paid)
    return lagged_df.filter(isnotnull("exported_at") & (delta != 0)).select(
        to_date("exported_at").alias("payment_day"),
        when(delta > 0, delta * sign).alias("collected"),
        when(delta > 0, sign).otherwise(0).alias("payment_count"),
        when(delta < 0, -delta * sign).alias("reversed"),
    )


def _aggregate_by_day(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("payment_day")
        .agg(
            total("collected").alias("collected"),
            F.sum("payment_count").alias("payment_count"),
            total("reversed").alias("reversed"),
        )
        .filter("collected > 0 OR reversed > 0")
    )
