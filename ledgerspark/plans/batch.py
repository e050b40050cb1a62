"""Batch job that turns raw CSV exports into clean files, catalog tables and six reports.

Each stage reads only the previous stage's output and fully overwrites its own, so an
interrupted job can resume from the incomplete stage. Output folder layout::

    clean/<table>/     clean CSV, with each row's line_id
    tables/<table>/    Parquet files of the catalog table
    reports/<report>/  one CSV per report
    malformed/<table>/ records that could not be parsed, if any
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import count

from ledgerspark.functions.postings import STANDARD_ACCOUNTS
from ledgerspark.operators import cleaning, kpis, normalize
from ledgerspark.operators.ordering import number_by_position
from ledgerspark.operators.summaries import Categories
from ledgerspark.plans.dashboard import Dashboard, build_dashboard, write_reports
from ledgerspark.plans.running import run_concurrently
from ledgerspark.schemas import LEDGER, LINE_ID, RECEIVABLES, BookSchema
from ledgerspark.sources import csv_files
from ledgerspark.sources.folders import UniqueFolder, is_complete
from ledgerspark.sources.scratch import (
    materialize_as_parquet,
    materialize,
    get_shared_folder,
)
from ledgerspark.sources.tables import attach_table, replace_table, table_name

log = logging.getLogger(__name__)

STAGES = ("clean", "load", "report")


class VerificationError(RuntimeError):
    """Raised when a stage's output is incomplete and must not be used downstream."""


@dataclass(frozen=True)
class RecordCounts:
    """Record counts by outcome, which sum to the export's total record count."""

    clean: int
    dropped: int
    quarantined: int


@dataclass(frozen=True)
class BatchResult:
    """A verification row per stored table, the published reports, and counts per cleaned table."""

    checks: list[Row]
    reports: dict[str, DataFrame]
    counts: dict[str, RecordCounts]


def clean_folder(output: str, book: BookSchema) -> str:
    """Return the path of a book's clean CSV."""
    return f"{output}/clean/{book.table}"


def table_folder(output: str, book: BookSchema) -> str:
    """Return the path of a book's table files."""
    return f"{output}/tables/{book.table}"


def malformed_folder(output: str, book: BookSchema) -> str:
    """Return the quarantine path for a book's records with invalid quoting or too many cells."""
    return f"{output}/malformed/{book.table}"


def read_clean_csv(spark: SparkSession, book: BookSchema, output: str) -> DataFrame:
    """Read the rows written by :func:`write_clean_csv`."""
    columns = {LINE_ID: "bigint", **book.columns}
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return csv_files.read_csv(spark, clean_folder(output, book), schema)


def write_clean_csv(
    export: DataFrame,
    book: BookSchema,
    output: str,
    as_of: date,
    *,
    any_date_style: bool = False,
) -> int:
    """Clean an export, overwrite the book's clean CSV and return the number of clean rows."""
    metrics = Observation()
    clean = _clean(export, book, as_of, any_date_style).observe(
        metrics, count("*").alias("rows")
    )
    csv_files.write_csv(clean, clean_folder(output, book))
    return metrics.get["rows"]


def clean_files(
    spark: SparkSession,
    path: str,
    book: BookSchema,
    output: str,
    as_of: date,
    *,
    order_column: str | None = None,
    any_date_style: bool = False,
) -> RecordCounts:
    """Read an export's CSV files, quarantine malformed records and run :func:`write_clean_csv`."""
    quarantine_path = malformed_folder(output, book)
    scan = csv_files.scan_export(
        spark, path, book, order_column=order_column, quarantine=quarantine_path
    )
    num_clean = write_clean_csv(
        scan.rows, book, output, as_of, any_date_style=any_date_style
    )
    counts = RecordCounts(
        num_clean, scan.records - scan.quarantined - num_clean, scan.quarantined
    )
    log.info("%s: %s", book.table, counts)
    return counts


def store_book(
    clean: DataFrame, book: BookSchema, output: str, database: str | None = None
) -> DataFrame:
    """Overwrite a book's table with materialized clean rows, adding gap-free ids in load order."""
    numbered = number_by_position(
        normalize.fill_zero(clean, book.zero_defaults), LINE_ID
    )
    table_df = normalize.select_canonical_columns(numbered, ["id", *book.columns])
    replace_table(table_df, book, table_folder(output, book), database)
    return clean.sparkSession.table(table_name(book, database))


def load_book(
    spark: SparkSession, book: BookSchema, output: str, database: str | None = None
) -> DataFrame:
    """Overwrite a book's table from its clean CSV and return the table."""
    # Row numbering scans its input twice. Staging as Parquet prunes the first scan to one column.
    staging_folder = UniqueFolder(spark, f"{get_shared_folder(spark)}/{book.table}")
    clean = materialize_as_parquet(
        read_clean_csv(spark, book, output), staging_folder.location
    )
    table_df = store_book(clean, book, output, database)
    staging_folder.remove()
    return table_df


def verify_tables(
    spark: SparkSession, database: str | None = None, dashboard: Dashboard | None = None
) -> DataFrame:
    """Return the row counts of the stored tables and the ledger's date range.

    Args:
        dashboard: A dashboard built from the same tables. Reusing its aggregates avoids a rescan.
    """
    if dashboard:
        return kpis.verify_books(dashboard.activity, dashboard.exposure, condensed=True)
    return kpis.verify_books(
        spark.table(table_name(LEDGER, database)),
        spark.table(table_name(RECEIVABLES, database)),
    )


def rebuild_books(
    ledger_export: DataFrame,
    receivables_export: DataFrame,
    output: str,
    as_of: date,
    database: str | None = None,
) -> DataFrame:
    """Overwrite both tables directly from their exports, skipping clean CSVs, and verify them."""

    def rebuild(export: DataFrame, book: BookSchema) -> None:
        store_book(materialize(_clean(export, book, as_of)), book, output, database)

    spark = ledger_export.sparkSession
    exports = [(ledger_export, LEDGER), (receivables_export, RECEIVABLES)]
    run_concurrently(
        spark, [partial(rebuild, export, book) for export, book in exports]
    )
    return verify_tables(spark, database)


def publish_reports(
    spark: SparkSession,
    output: str,
    as_of: date,
    categories: Categories = STANDARD_ACCOUNTS,
    ledger_table: str = LEDGER.table,
    receivables_table: str = RECEIVABLES.table,
    *,
    verify: Callable[[Dashboard], None] | None = None,
) -> dict[str, DataFrame]:
    """Overwrite the six report CSVs from the named tables, scanning each table once.

    Args:
        verify: Called with the aggregated tables before any report is written. May raise to abort.
    """
    ledger = spark.table(ledger_table)
    receivables = spark.table(receivables_table)
    dashboard = build_dashboard(ledger, receivables, categories, as_of, strict=False)
    if verify:
        verify(dashboard)
    return write_reports(dashboard.reports, output)


def run_batch(
    spark: SparkSession,
    ledger_path: str,
    receivables_path: str,
    output: str,
    as_of: date,
    *,
    categories: Categories = STANDARD_ACCOUNTS,
    database: str | None = None,
    start_at: str = STAGES[0],
    order_column: str | None = None,
    any_date_style: bool = False,
) -> BatchResult:
    """Run the batch job from the ``start_at`` stage, processing both books concurrently.

    Args:
        order_column: Optional column that defines the load order in both exports.
        any_date_style: Whether to also parse non-standard date formats.

    Raises:
        MissingColumnError: If an export lacks an expected column.
        VerificationError: If the stage before ``start_at`` did not finish, or a table's row count
            differs from its number of clean rows. Existing reports are left unchanged.
    """
    stages = STAGES[STAGES.index(start_at) :]
    _verify_stage_input(spark, start_at, output)
    counts: dict[str, RecordCounts] = {}
    checks: list[Row] = []
    clean = partial(
        clean_files, order_column=order_column, any_date_style=any_date_style
    )

    def prepare_table(path: str, book: BookSchema) -> None:
        if "clean" in stages:
            counts[book.table] = clean(spark, path, book, output, as_of)
        if "load" in stages:
            load_book(spark, book, output, database)
        else:
            attach_table(spark, book, table_folder(output, book), database)

    def verify(dashboard: Dashboard) -> None:
        checks.extend(verify_tables(spark, database, dashboard).collect())
        _verify_row_counts(checks, counts)

    paths = [(ledger_path, LEDGER), (receivables_path, RECEIVABLES)]
    run_concurrently(
        spark, [partial(prepare_table, path, book) for path, book in paths]
    )
    tables = table_name(LEDGER, database), table_name(RECEIVABLES, database)
    reports = publish_reports(spark, output, as_of, categories, *tables, verify=verify)
    return BatchResult(checks, reports, counts)


def _verify_row_counts(checks: list[Row], counts: dict[str, RecordCounts]) -> None:
    for check in checks:
        log.info("Stored %s", check.asDict())
        expected = counts[check.table_name].clean if counts else check.row_count
        if check.row_count != expected:
            raise VerificationError(
                f"{check.table_name} has {check.row_count} of {expected} rows"
            )


def _verify_stage_input(spark: SparkSession, stage: str, output: str) -> None:
    get_input_path = {"load": clean_folder, "report": table_folder}.get(stage)
    for book in (LEDGER, RECEIVABLES):
        if get_input_path and not is_complete(spark, get_input_path(output, book)):
            raise VerificationError(
                f"{get_input_path(output, book)} is unfinished; start earlier"
            )


def _clean(
    export: DataFrame, book: BookSchema, as_of: date, any_date_style: bool = False
) -> DataFrame:
    if book is LEDGER:
        return cleaning.clean_ledger(export, any_date_style=any_date_style)
    return cleaning.clean_receivables(export, as_of, any_date_style=any_date_style)
