"""Jobs that build canonical tables, a quarantine and per-upload dashboards for all firms."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerspark.operators import kpis, reports
from ledgerspark.operators import uploads as operators
from ledgerspark.operators.normalize import keep_where
from ledgerspark.operators.skew import join_lookup
from ledgerspark.operators.uploads import UPLOAD_ID
from ledgerspark.plans.dashboard import HEADLINE, WARNINGS, write_reports
from ledgerspark.plans.running import run_concurrently
from ledgerspark.sources.scratch import materialize
from ledgerspark.sources.versions import VersionedTable

REFUSED = "refused_uploads"
_RUN = "run"


class UploadTable:
    """A merge-on-read table of cleaned uploads. Reprocessing an upload replaces only its own rows.

    Partitioning by upload would create millions of small files, and a full rewrite is too costly
    for a single correction. Instead, each run appends its rows and a manifest of the uploads it
    processed, and reads filter out rows superseded by a later run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._rows = VersionedTable(spark, f"{folder}/rows")
        self._covered = VersionedTable(spark, f"{folder}/uploads")

    def replace(self, uploads: DataFrame, rows: DataFrame) -> None:
        """Replace the data for ``uploads`` with ``rows``, clearing any upload that now has no rows.

        The manifest is written last as the commit marker, so an interrupted run has no effect.
        """
        run_id = self._rows.next_version()
        self._rows.commit(rows.withColumn(_RUN, lit(run_id)), run_id)
        self._covered.commit(uploads.select(UPLOAD_ID, lit(run_id).alias(_RUN)), run_id)

    def read(self) -> DataFrame:
        """Return the current rows of all uploads. Fully superseded runs are not scanned."""
        runs = self._covered.versions()
        if len(runs) <= 1:
            return self._rows.read(runs).drop(_RUN)
        latest = materialize(
            self._covered.read(runs).groupBy(UPLOAD_ID).agg(F.max(_RUN).alias(_RUN))
        )
        active_runs = sorted(
            {
                runs[-1],
                *(run_id for (run_id,) in latest.select(_RUN).distinct().collect()),
            }
        )
        superseded = self._covered.read(active_runs).join(
            latest, [UPLOAD_ID, _RUN], "left_anti"
        )
        rows = join_lookup(
            self._rows.read(active_runs), superseded, [UPLOAD_ID, _RUN], "left_anti"
        )
        return rows.drop(_RUN)

    def compact(self) -> None:
        """Rewrite the current rows as a single run. Use when many corrections have slowed reads."""
        self.replace(self._covered.combined().select(UPLOAD_ID).distinct(), self.read())


@dataclass(frozen=True)
class UploadDashboards:
    """The published reports, headline KPIs and warnings per upload, plus the rejected uploads."""

    reports: dict[str, DataFrame]
    headline: DataFrame
    refused: DataFrame
    warnings: DataFrame


def split_records(uploads: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Split all records into cells, and write the malformed ones to ``quarantine/records``."""
    records = operators.read_records(uploads, lines)
    malformed = keep_where(records, col("verdict").isin(*operators.MALFORMED_VERDICTS))
    malformed.drop("cells").write.parquet(
        f"{output_dir}/quarantine/records", mode="overwrite", partitionBy="verdict"
    )
    return records.drop("csv_text")


def refresh_ledgers(uploads: DataFrame, lines: DataFrame, output_dir: str) -> DataFrame:
    """Clean and load ledger uploads into ``uploaded_ledgers`` and return the full table."""
    table = UploadTable(uploads.sparkSession, f"{output_dir}/uploaded_ledgers")
    table.replace(uploads, operators.clean_ledgers(uploads, lines))
    return table.read()


def refresh_receivables(
    uploads: DataFrame, lines: DataFrame, output_dir: str
) -> DataFrame:
    """Clean and load invoice uploads into ``uploaded_receivables`` and return the full table."""
    table = UploadTable(uploads.sparkSession, f"{output_dir}/uploaded_receivables")
    table.replace(uploads, operators.clean_receivables(uploads, lines))
    return table.read()


def aggregate_uploads(
    uploads: DataFrame, lines: DataFrame, any_date_style: bool = False
) -> list[DataFrame]:
    """Clean all uploads and materialize their activity and exposure aggregates once each."""
    aggregates = [
        operators.upload_activity(
            uploads, operators.clean_ledgers(uploads, lines, any_date_style)
        ),
        operators.upload_exposure(
            operators.clean_receivables(uploads, lines, any_date_style)
        ),
    ]
    return run_concurrently(
        uploads.sparkSession, [partial(materialize, df) for df in aggregates]
    )


def publish_dashboards(
    uploads: DataFrame,
    lines: DataFrame,
    output_dir: str,
    *,
    any_date_style: bool = False,
) -> UploadDashboards:
    """Write the six reports, headline KPIs and warnings for every upload under ``reports/``.

    Uploads without a revenue code are listed in ``refused_uploads`` instead. Invalid records and
    values are dropped or parsed as null without raising, so one bad upload cannot fail the others.
    """
    group_cols = [UPLOAD_ID]
    accepted = uploads.filter(operators.can_process())
    activity, exposure = aggregate_uploads(accepted, lines, any_date_style)
    tables = reports.build_reports(activity, exposure, group_cols, strict=True)
    tables[HEADLINE] = kpis.compute_headline_kpis(
        activity, exposure, accepted.select(UPLOAD_ID)
    )
    tables[WARNINGS] = operators.upload_warnings(accepted, activity, exposure)
    tables[REFUSED] = uploads.filter(~operators.can_process()).select(
        UPLOAD_ID, lit("no revenue code").alias("reason")
    )
    published = write_reports(tables, output_dir, group_cols)
    headline, rejected, warnings = map(published.pop, (HEADLINE, REFUSED, WARNINGS))
    return UploadDashboards(published, headline, rejected, warnings)
