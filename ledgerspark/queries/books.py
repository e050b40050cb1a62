"""Queries that load, update and validate the ledger and receivables tables."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import arrivals, kpis
from ledgerspark.operators.ordering import with_row_ids
from ledgerspark.plans import batch, incremental, large_export
from ledgerspark.queries.defaults import LOAD_STARTS, YEAR_END
from ledgerspark.schemas import LEDGER, RECEIVABLES
from ledgerspark.sources import csv_files
from ledgerspark.sources.datasets import read_dataset, register_views
from ledgerspark.sources.scratch import new_work_folder


def load_ledger_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ``general_ledger`` table, staging the cleaned ledger as CSV."""
    output_dir = new_work_folder(spark, "ledger")
    batch.write_clean_csv(
        read_dataset(spark, data_dir, "gl_export"), LEDGER, output_dir, YEAR_END
    )
    return batch.load_book(spark, LEDGER, output_dir)


def load_receivables_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ``accounts_receivable`` table, staging the cleaned receivables as CSV."""
    output_dir = new_work_folder(spark, "receivables")
    batch.write_clean_csv(
        read_dataset(spark, data_dir, "ar_export"), RECEIVABLES, output_dir, YEAR_END
    )
    return batch.load_book(spark, RECEIVABLES, output_dir)


def rebuild_and_verify_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both tables from their exports and return their row counts and date range."""
    return batch.rebuild_books(
        read_dataset(spark, data_dir, "gl_export"),
        read_dataset(spark, data_dir, "ar_export"),
        new_work_folder(spark, "books"),
        YEAR_END,
    )


def large_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a ledger CSV file stored in chunks and return the outcome of every record."""
    chunks = read_dataset(spark, data_dir, "gl_file")
    output_dir = new_work_folder(spark, "large-csv")
    return large_export.clean_large_export(spark, chunks, output_dir).outcomes


def append_ledger_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger export incrementally, batched by arrival time, and return the table."""
    export = read_dataset(spark, data_dir, "gl_export")
    output_dir = new_work_folder(spark, "ledger-loads")
    for load_number, (start, end) in enumerate(
        pairwise([None, *LOAD_STARTS, None]), start=1
    ):
        load_df = arrivals.received_between(export, start, end)
        table = incremental.append_ledger(load_df, output_dir, load_number)
    return table


def late_posting_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month's totals at close with its totals after late-arriving postings."""
    return arrivals.late_posting_restatements(
        read_dataset(spark, data_dir, "gl_export")
    )


def upsert_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert invoice updates into a copy of the invoices table and return the result."""
    output_dir = new_work_folder(spark, "receivables-merge")
    incremental.open_receivables(
        read_dataset(spark, data_dir, "ar_invoices"), output_dir
    )
    return incremental.upsert_receivables(
        read_dataset(spark, data_dir, "ar_updates"), output_dir
    )


def export_ledger_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger table to CSV files and read them back."""
    ledger = read_dataset(spark, data_dir, "gl_postings")
    output_dir = new_work_folder(spark, "ledger-csv")
    csv_files.write_csv(ledger, output_dir)
    return csv_files.read_csv(spark, output_dir, ledger.schema)


def account_totals_by_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum debits and credits per account by querying the ledger view with Spark SQL."""
    register_views(spark, data_dir, "gl_postings")
    return spark.sql("""
        SELECT account_code, count(*) AS posting_count,
               sum(debit) AS total_debit, sum(credit) AS total_credit
        FROM gl_postings
        GROUP BY account_code
        """)


def journal_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive journal numbers to all postings in date order."""
    postings = read_dataset(spark, data_dir, "gl_postings").select(
        "posting_id", "posting_date"
    )
    return with_row_ids(postings, ["posting_date", "posting_id"])


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the ledger and receivables tables."""
    names = ("gl_postings", "ar_invoices")
    return kpis.table_row_counts(
        {name: read_dataset(spark, data_dir, name) for name in names}
    )


def ledger_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest posting dates."""
    return kpis.ledger_count_and_date_range(
        read_dataset(spark, data_dir, "gl_postings")
    ).drop("row_count")
