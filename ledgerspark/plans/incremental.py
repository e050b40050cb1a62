"""Incremental loads and upserts for the ledger and receivables tables.

Each change is committed atomically as one version of a :class:`VersionedTable`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull, lit

from ledgerspark.operators import invoice_history
from ledgerspark.operators.arrivals import FINGERPRINT, MONTH, new_postings
from ledgerspark.operators.ordering import number_by_position
from ledgerspark.schemas import LEDGER, LINE_ID
from ledgerspark.sources.csv_files import read_export
from ledgerspark.sources.scratch import materialize_and_measure
from ledgerspark.sources.versions import VersionedTable

LEDGER_COLUMNS = ("id", "load_number", LINE_ID, *LEDGER.columns)
INVOICE_COLUMNS = (
    "invoice_id",
    "invoice_date",
    "invoice_number",
    "customer_name",
    "amount_due",
    "amount_paid",
    "balance_outstanding",
    "due_date",
    "status",
    "notes",
    "outcome",
)


def append_ledger(
    export: DataFrame,
    output_dir: str,
    load_number: int | None = None,
    *,
    any_date_style: bool = False,
) -> DataFrame:
    """Append an export's new rows to ``ledger_loads`` and return the full table.

    IDs continue without gaps, and existing rows are never modified. Loads are idempotent, whether
    rerun with the same load number or a new one. Only the month partitions present in the export
    are scanned, so the cost of a load does not grow with the table's history.

    Args:
        load_number: Defaults to the next number. Must increase with each new load.
    """
    table = _ledger_loads(export.sparkSession, output_dir)
    if load_number is None:
        load_number = table.next_version()
    if load_number not in table.versions():
        if load_number < table.next_version():
            raise ValueError(
                f"Load {load_number} cannot follow load {table.next_version() - 1}"
            )
        last_id = last_posting_id(export.sparkSession, output_dir)
        new_rows = new_postings(export, table.combined(), any_date_style)
        postings, row_count = materialize_and_measure(new_rows, count("*"))
        load_df = (
            number_by_position(postings, LINE_ID, after=last_id)
            .withColumn("load_number", lit(load_number))
            .select(*LEDGER_COLUMNS, FINGERPRINT, MONTH)
        )
        table.commit(
            load_df.hint("rebalance", MONTH), load_number, last_id=last_id + row_count
        )
    return table.combined().select(*LEDGER_COLUMNS)


def append_files(
    spark: SparkSession,
    path: str,
    output_dir: str,
    *,
    order_column: str | None = None,
    any_date_style: bool = False,
) -> DataFrame:
    """Run :func:`append_ledger` on CSV files, using a separate quarantine folder for each load."""
    load_number = _ledger_loads(spark, output_dir).next_version()
    quarantine = f"{output_dir}/malformed/ledger_loads/load_number={load_number}"
    export = read_export(
        spark, path, LEDGER, order_column=order_column, quarantine=quarantine
    )
    return append_ledger(export, output_dir, load_number, any_date_style=any_date_style)


def last_posting_id(spark: SparkSession, output_dir: str) -> int:
    """Return the max ID (and row count) of ``ledger_loads`` from the latest load's metadata."""
    table = _ledger_loads(spark, output_dir)
    versions = table.versions()
    return table.facts(versions[-1])["last_id"] if versions else 0


def open_receivables(invoices: DataFrame, output_dir: str) -> None:
    """Initialize the ``receivables`` table from an invoice snapshot, unless it already exists."""
    _receivables(invoices, output_dir).commit(invoices, 1)


def upsert_receivables(updates: DataFrame, output_dir: str) -> DataFrame:
    """Upsert invoice updates into the ``receivables`` table and return the updated table.

    Updates with a null invoice number are written to ``quarantine/invoice_updates``, partitioned
    by the table version that the merge creates.
    """
    table = _receivables(updates, output_dir)
    target_df = table.latest()
    if target_df is None:
        raise FileNotFoundError(f"{output_dir} has no receivables table to merge into")
    version = table.next_version()
    null_key_updates = updates.filter(isnull(invoice_history.INVOICE_KEY)).distinct()
    null_key_updates.write.parquet(
        f"{output_dir}/quarantine/invoice_updates/version={version}", mode="overwrite"
    )
    table.commit(invoice_history.merge_updates(target_df, updates), version)
    return table.latest().select(*INVOICE_COLUMNS)


def _ledger_loads(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/ledger_loads", partition_by=[MONTH])


def _receivables(df: DataFrame, output_dir: str) -> VersionedTable:
    return VersionedTable(df.sparkSession, f"{output_dir}/receivables")
