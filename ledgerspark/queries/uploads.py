"""Queries over files uploaded by multiple companies."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import upload_review, uploads
from ledgerspark.plans import uploads as jobs
from ledgerspark.sources.datasets import read_dataset, read_for_parsing
from ledgerspark.sources.scratch import new_work_folder


def read_upload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each CSV record into fields and quarantine malformed records."""
    output_dir = new_work_folder(spark, "uploads")
    return jobs.split_records(*_read_uploads_and_lines(spark, data_dir), output_dir)


def detect_ledger_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the column mapping for each upload's ledger file."""
    return uploads.detect_columns(
        read_dataset(spark, data_dir, "uploads"), uploads.LEDGER_FILE
    )


def detect_receivables_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the column mapping for each upload's receivables file."""
    uploads_df = read_dataset(spark, data_dir, "uploads")
    return uploads.detect_columns(uploads_df, uploads.RECEIVABLES_FILE)


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each upload's record and column counts, unusable records and missing selections."""
    return uploads.validate_uploads(*_read_uploads_and_lines(spark, data_dir))


def clean_uploaded_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all uploaded ledgers and return the postings from the canonical table."""
    output_dir = new_work_folder(spark, "uploads")
    return jobs.refresh_ledgers(*_read_uploads_and_lines(spark, data_dir), output_dir)


def clean_uploaded_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all uploaded receivables and return the invoices from the canonical table."""
    output_dir = new_work_folder(spark, "uploads")
    return jobs.refresh_receivables(
        *_read_uploads_and_lines(spark, data_dir), output_dir
    )


def upload_account_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's chart of accounts, flagging selected revenue and expense accounts."""
    return uploads.account_catalogs(*_read_uploads_and_lines(spark, data_dir))


def upload_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each upload's reports and return its headline KPIs."""
    output_dir = new_work_folder(spark, "uploads")
    dashboards = jobs.publish_dashboards(
        *_read_uploads_and_lines(spark, data_dir), output_dir
    )
    return dashboards.headline.drop("min_date", "max_date")


def upload_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-upload warnings for empty dashboard sections and unmatched codes or overrides."""
    uploads_df, lines_df = _read_uploads_and_lines(spark, data_dir)
    accepted_df = uploads_df.filter(uploads.can_process())
    return uploads.upload_warnings(
        accepted_df, *jobs.aggregate_uploads(accepted_df, lines_df)
    )


def upload_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's monthly revenue, variance, cash flow and rolling average."""
    return uploads.monthly_trends(*_read_uploads_and_lines(spark, data_dir))


def upload_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's date order, since ambiguous dates in day-first files are misparsed."""
    return upload_review.date_order(*_read_uploads_and_lines(spark, data_dir))


def forgotten_account_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each upload's unselected accounts that most uploads classify as revenue or expense."""
    return upload_review.find_missing_account_selections(
        *_read_uploads_and_lines(spark, data_dir)
    )


def _read_uploads_and_lines(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines_df = read_for_parsing(spark, data_dir, "upload_lines")
    return read_dataset(spark, data_dir, "uploads"), lines_df
