"""Build the dashboard's six reports and headline KPIs from cleaned files or mapped exports.

Each report, ``headline`` and ``warnings`` is written as a CSV folder under ``<output>/reports/``.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions import text
from ledgerspark.functions.postings import STANDARD_ACCOUNTS
from ledgerspark.operators import kpis, reports, summaries
from ledgerspark.operators.dashboard_warnings import EXPLANATIONS, firm_warnings
from ledgerspark.operators.summaries import Categories
from ledgerspark.plans.running import run_concurrently
from ledgerspark.schemas import LEDGER, RECEIVABLES
from ledgerspark.sources import csv_files
from ledgerspark.sources.scratch import materialize

log = logging.getLogger(__name__)

HEADLINE = "headline"
WARNINGS = "warnings"

# Columns required by the reports.
_LEDGER_COLUMNS = ("posting_date", "account_code", "account_name", "debit", "credit")
_INVOICE_COLUMNS = (
    "invoice_date",
    "customer_name",
    "amount_due",
    "amount_paid",
    "status",
)


@dataclass(frozen=True)
class Dashboard:
    """Pre-aggregated ledger and receivables data, from which reports and KPIs are cheap to compute.

    With ``strict``, the rolling average is null until its window contains three months.
    """

    activity: DataFrame
    exposure: DataFrame
    categories: Categories
    strict: bool = True

    @cached_property
    def reports(self) -> dict[str, DataFrame]:
        """The six reports, keyed by name."""
        return reports.build_reports(self.activity, self.exposure, strict=self.strict)

    @cached_property
    def headline(self) -> DataFrame:
        """A single row of headline KPIs, with row counts and the ledger's date range."""
        return kpis.compute_headline_kpis(self.activity, self.exposure)

    def publish(
        self, output_dir: str, unmatched_overrides: Sequence[str] = ()
    ) -> dict[str, DataFrame]:
        """Overwrite all CSV outputs, read them back, and log the first few warnings."""
        # Building a query plan takes as long as executing it, so plans are also built concurrently.
        actions = [
            lambda: write_reports(self.reports, output_dir),
            lambda: write_reports({HEADLINE: self.headline}, output_dir),
            lambda: self._publish_warnings(output_dir, unmatched_overrides),
        ]
        return reduce(or_, run_concurrently(self.activity.sparkSession, actions))

    def _publish_warnings(
        self, output_dir: str, overrides: Sequence[str]
    ) -> dict[str, DataFrame]:
        selected_codes = summaries.get_selected_codes(
            self.activity.sparkSession, self.categories
        )
        warnings = firm_warnings(
            self.activity, self.exposure, selected_codes, overrides
        )
        published = write_reports({WARNINGS: warnings}, output_dir)
        preview_rows = (
            published[WARNINGS].orderBy("warning", "subject").take(reports.PREVIEW_ROWS)
        )
        for warning, subject in preview_rows:
            log.warning("%s: %s", warning, EXPLANATIONS[warning].format(subject))
        return published


def build_dashboard(
    ledger: DataFrame,
    receivables: DataFrame | None,
    categories: Categories,
    as_of: date,
    *,
    strict: bool = True,
) -> Dashboard:
    """Aggregate each cleaned input in one scan. Without receivables, both AR reports are empty."""
    spark = ledger.sparkSession
    if receivables is None:
        receivables = summaries.empty_receivables(spark)
    activity = summaries.aggregate_activity(summaries.ledger_activity(ledger))
    aggregates = [
        summaries.categorize(activity, categories),
        summaries.aggregate_exposure(summaries.invoice_exposure(receivables, as_of)),
    ]
    materialized = run_concurrently(
        spark, [partial(materialize, df) for df in aggregates]
    )
    return Dashboard(*materialized, categories, strict)


def write_reports(
    tables: Mapping[str, DataFrame], output_dir: str, group_cols: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Overwrite one CSV folder per table and read each back. Reports are sorted for display."""

    def write_table(name: str, df: DataFrame) -> DataFrame:
        path = f"{output_dir}/reports/{name}"
        if name in reports.REPORT_COLUMNS:
            df = reports.sort_report(df, name, group_cols)
        csv_files.write_csv(df, path)
        return csv_files.read_csv(df.sparkSession, path, df.schema)

    spark = next(iter(tables.values())).sparkSession
    results = run_concurrently(
        spark, [partial(write_table, name, df) for name, df in tables.items()]
    )
    return dict(zip(tables, results, strict=True))


def refresh_dashboard(
    spark: SparkSession,
    ledger_path: str,
    receivables_path: str,
    output_dir: str,
    as_of: date,
    categories: Categories = STANDARD_ACCOUNTS,
) -> dict[str, DataFrame]:
    """Publish the dashboard from cleaned CSV files, recomputing invoice aging at ``as_of``.

    The input files are not modified. The only cleaning reapplied is trimming account codes.
    """
    readers = [
        partial(csv_files.read_clean, spark, ledger_path, LEDGER, _LEDGER_COLUMNS),
        partial(
            csv_files.read_clean, spark, receivables_path, RECEIVABLES, _INVOICE_COLUMNS
        ),
    ]
    ledger, invoices = run_concurrently(spark, readers)
    ledger = ledger.withColumn("account_code", text.strip("account_code"))
    return build_dashboard(ledger, invoices, categories, as_of).publish(output_dir)
