"""Streaming views of the ledger.

None of these queries uses a watermark: duplicates and backdated postings can arrive arbitrarily
late and must still be handled correctly.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    datediff,
    isnull,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions import text
from ledgerspark.functions.amounts import total
from ledgerspark.functions.dates import month_label, month_start
from ledgerspark.functions.postings import STANDARD_ACCOUNTS, AccountCodes, net_flow
from ledgerspark.operators import cleaning, normalize
from ledgerspark.operators.arrivals import FINGERPRINT
from ledgerspark.schemas import LEDGER
from ledgerspark.session import session_settings, get_shuffle_partitions
from ledgerspark.streaming import files

BACKDATED_DAYS = 30
# Each state partition writes files in every batch, and these only receive partial aggregates.
TOTALS_PARTITIONS = 8


def start_clean_ledger(
    lines: DataFrame,
    output: str,
    interval: str | None = None,
    *,
    any_date_style: bool = False,
) -> StreamingQuery:
    """Clean and deduplicate incoming ledger lines, and append them to a Parquet table.

    State grows by a 16-byte fingerprint per distinct line and never expires, so configure the
    RocksDB state store, as :func:`~ledgerspark.session.build_session` does.
    """
    fingerprinted_df = normalize.mark_missing(lines, LEDGER.cells).select(
        *LEDGER.cells, text.fingerprint(LEDGER.cells).alias(FINGERPRINT)
    )
    deduplicated_df = _deduplicate_within_batches(fingerprinted_df).dropDuplicates(
        [FINGERPRINT]
    )
    postings = cleaning.to_postings(deduplicated_df, any_date_style).select(
        *LEDGER.columns
    )
    return files.start_append_sink(postings, output, interval)


def read_clean_ledger(spark: SparkSession, output: str) -> DataFrame:
    """Read the postings that :func:`start_clean_ledger` has committed so far."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in LEDGER.columns.items())
    return spark.read.schema(schema).parquet(f"{output}/table")


def department_totals(
    postings: DataFrame, accounts: AccountCodes = STANDARD_ACCOUNTS
) -> DataFrame:
    """Aggregate revenue, expenses and net cash flow by department and month (batch or streaming)."""
    return (
        postings.groupBy("department", month_start("posting_date").alias("month"))
        .agg(
            count("*").alias("posting_count"),
            total(when(accounts.is_revenue(), col("credit"))).alias("total_revenue"),
            total(when(accounts.is_expense(), col("debit"))).alias("total_expenses"),
            total(net_flow()).alias("net_cash_flow"),
        )
        .withColumn("month", month_label("month"))
    )


def export_health(lines: DataFrame, any_date_style: bool = False) -> DataFrame:
    """Count ledger lines and data quality issues by day received (batch or streaming)."""
    is_non_empty = ~col("empty")
    parsed_df = (
        normalize.mark_missing(lines, LEDGER.cells)
        .withColumn("empty", normalize.is_empty(LEDGER.cells))
        .withColumn("received_day", to_date("received_at"))
        .transform(cleaning.read_required_cells, LEDGER, any_date_style)
    )
    delay_days = datediff("received_day", "posting_date")
    return parsed_df.groupBy("received_day").agg(
        count("*").alias("line_count"),
        count_if("empty").alias("empty_lines"),
        count_if(is_non_empty & isnull("posting_date")).alias("bad_date_lines"),
        count_if(is_non_empty & isnull("account_code")).alias("bad_code_lines"),
        count_if(delay_days > BACKDATED_DAYS).alias("backdated_lines"),
    )


def start_monthly_totals(
    postings: DataFrame,
    output: str,
    interval: str | None = None,
    accounts: AccountCodes = STANDARD_ACCOUNTS,
) -> StreamingQuery:
    """Start a query that maintains a snapshot of :func:`department_totals` as postings arrive."""
    return _start_snapshot_sink(department_totals(postings, accounts), output, interval)


def start_export_health(
    lines: DataFrame,
    output: str,
    interval: str | None = None,
    *,
    any_date_style: bool = False,
) -> StreamingQuery:
    """Start a query that maintains a snapshot of :func:`export_health` as ledger lines arrive."""
    return _start_snapshot_sink(export_health(lines, any_date_style), output, interval)


def _start_snapshot_sink(
    totals_df: DataFrame, output: str, interval: str | None
) -> StreamingQuery:
    """Write a full snapshot per batch. Its size grows with the date range, not the posting count."""
    table = files.get_snapshot_table(totals_df.sparkSession, output)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            # Spark requires a replayed batch to commit its state, so force it to be evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.commit(batch_df, batch_id)

    writer = totals_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    # The number of state partitions is fixed the first time a query starts.
    num_partitions = min(
        get_shuffle_partitions(totals_df.sparkSession), TOTALS_PARTITIONS
    )
    with session_settings(
        totals_df.sparkSession, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        return files.start(writer, output, interval)


def _deduplicate_within_batches(lines: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch.

    Streaming deduplication has no map-side step, so without this all duplicates of a hot key
    would be shuffled to a single task. Only the fingerprint column is sent to Python.
    """

    @arrow_udf("boolean")
    def is_first(fingerprints: pa.Array) -> pa.Array:
        return pc.equal(
            pc.index_in(fingerprints, fingerprints), np.arange(len(fingerprints))
        )

    return lines.filter(is_first.asNondeterministic()(FINGERPRINT))
