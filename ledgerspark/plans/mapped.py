"""Map columns, clean data and build reports for one firm's exports from any accounting system."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ledgerspark.operators import mapped_cleaning, mapping, summaries
from ledgerspark.operators.date_repair import normalize_date_formats
from ledgerspark.operators.mapping import LEDGER_FIELDS, RECEIVABLES_FIELDS
from ledgerspark.plans.batch import malformed_folder
from ledgerspark.plans.dashboard import HEADLINE, WARNINGS, build_dashboard
from ledgerspark.plans.running import run_concurrently
from ledgerspark.schemas import LEDGER, LINE_ID, RECEIVABLES
from ledgerspark.sources.csv_files import Scan, scan_export
from ledgerspark.sources.scratch import materialize_and_measure

log = logging.getLogger(__name__)


class NoRevenueCodeError(ValueError):
    """Raised when no revenue account is selected, which would leave the dashboard empty."""


@dataclass(frozen=True)
class Export:
    """An export with source-specific headers, plus user overrides for the detected column mapping.

    Attributes:
        source: Path to the CSV files, or a DataFrame of string columns.
        overrides: Field-to-header mapping. ``NOT_IN_FILE`` leaves an optional field unmapped.
        order_column: The source column that defines the load order, if any.
        first_column_fallback: Whether an unmatched required field falls back to the first column
            instead of failing the job.
        any_date_style: Whether to also parse non-standard date formats.
    """

    source: str | DataFrame
    overrides: Mapping[str, str] = field(default_factory=dict)
    order_column: str | None = None
    first_column_fallback: bool = False
    any_date_style: bool = False


@dataclass(frozen=True)
class ExportSize:
    """The size of an export before and after cleaning. ``raw_rows`` includes quarantined rows."""

    raw_rows: int
    raw_columns: int
    clean_rows: int
    quarantined: int = 0


@dataclass(frozen=True)
class CleanExport:
    """An export's cleaned, materialized rows and its size metrics."""

    rows: DataFrame
    size: ExportSize


@dataclass(frozen=True)
class MappedDashboard:
    """The published reports, headline KPIs and warnings, plus size metrics for each export."""

    reports: dict[str, DataFrame]
    headline: DataFrame
    warnings: DataFrame
    ledger_size: ExportSize
    receivables_size: ExportSize | None


@dataclass(frozen=True)
class _PreparedExport:
    """A scanned export, its unevaluated clean DataFrame, and fields with unmatched overrides."""

    scan: Scan
    clean: DataFrame
    unmatched: list[str]


def clean_ledger_export(
    spark: SparkSession, export: Export, quarantine: str | None = None
) -> CleanExport:
    """Map and clean a ledger export. Malformed records raise unless ``quarantine`` is set."""
    return _materialize_export(_prepare_ledger(spark, export, quarantine))


def clean_receivables_export(
    spark: SparkSession, export: Export, as_of: date, quarantine: str | None = None
) -> CleanExport:
    """Map and clean receivables like :func:`clean_ledger_export`, aging invoices at ``as_of``."""
    return _materialize_export(_prepare_receivables(spark, export, quarantine, as_of))


def run_mapped(
    spark: SparkSession,
    ledger: Export,
    receivables: Export | None,
    categories: summaries.Categories,
    output_dir: str,
    as_of: date,
    *,
    require_revenue: bool = True,
) -> MappedDashboard:
    """Publish the dashboard from a ledger export and an optional receivables export.

    Each export is cleaned once for all reports, and the cleaned rows are not persisted. Malformed
    records are quarantined under ``malformed/``.

    Raises:
        NoRevenueCodeError: If ``require_revenue`` is true and no revenue account is selected.
            Raised before any export is read.
        MissingColumnError: If a required field has no matching column.
    """
    if require_revenue and not summaries.has_revenue_code(categories):
        raise NoRevenueCodeError("Tick at least one revenue account")
    readers = [
        partial(_prepare_ledger, spark, ledger, malformed_folder(output_dir, LEDGER))
    ]
    if receivables:
        quarantine = malformed_folder(output_dir, RECEIVABLES)
        readers.append(
            partial(_prepare_receivables, spark, receivables, quarantine, as_of)
        )
    exports = run_concurrently(spark, readers)
    invoices = exports[1].clean if receivables else None
    dashboard = build_dashboard(exports[0].clean, invoices, categories, as_of)

    reports = dashboard.publish(
        output_dir, [name for export in exports for name in export.unmatched]
    )
    headline = reports.pop(HEADLINE)
    warnings = reports.pop(WARNINGS)
    kpi_row = headline.first()
    log.info("Postings run from %s to %s", kpi_row.min_date, kpi_row.max_date)
    return MappedDashboard(
        reports,
        headline,
        warnings,
        _get_export_size(exports[0].scan, kpi_row.posting_count),
        (
            _get_export_size(exports[1].scan, kpi_row.invoice_count)
            if receivables
            else None
        ),
    )


def _prepare_ledger(
    spark: SparkSession, export: Export, quarantine: str | None
) -> _PreparedExport:
    scan = _scan(spark, export, quarantine)
    return _prepare(scan, export, LEDGER_FIELDS, mapped_cleaning.clean_ledger)


def _prepare_receivables(
    spark: SparkSession, export: Export, quarantine: str | None, as_of: date
) -> _PreparedExport:
    clean_fn = partial(mapped_cleaning.clean_receivables, as_of=as_of)
    return _prepare(
        _scan(spark, export, quarantine), export, RECEIVABLES_FIELDS, clean_fn
    )


def _scan(spark: SparkSession, export: Export, quarantine: str | None) -> Scan:
    if not isinstance(export.source, str):
        return Scan(export.source, export.source.count(), quarantined=0)
    path = export.source
    scan = scan_export(
        spark, path, order_column=export.order_column, quarantine=quarantine
    )
    return scan if export.order_column else replace(scan, rows=scan.rows.drop(LINE_ID))


def _prepare(
    scan: Scan,
    export: Export,
    fields: Sequence[mapping.Field],
    clean_fn: Callable[[DataFrame], DataFrame],
) -> _PreparedExport:
    mapped_df = mapping.conform(
        scan.rows,
        fields,
        export.overrides,
        first_column_fallback=export.first_column_fallback,
    )
    if export.any_date_style:
        mapped_df = normalize_date_formats(mapped_df)
    unmatched = mapping.unmatched_overrides(
        mapping.get_headers(scan.rows), export.overrides
    )
    return _PreparedExport(scan, clean_fn(mapped_df), unmatched)


def _materialize_export(export: _PreparedExport) -> CleanExport:
    clean_df, row_count = materialize_and_measure(export.clean, count("*"))
    return CleanExport(clean_df, _get_export_size(export.scan, row_count))


def _get_export_size(scan: Scan, clean_row_count: int) -> ExportSize:
    num_cols = len(mapping.get_headers(scan.rows))
    size = ExportSize(scan.records, num_cols, clean_row_count, scan.quarantined)
    log.info("Cleaned %s", size)
    return size
