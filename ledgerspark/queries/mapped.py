"""Queries over the nominal ledger and debtors exports, which use non-standard headers."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import catalog, mapped_cleaning, mapping, reports, summaries
from ledgerspark.operators.mapping import (
    LEDGER_FIELDS,
    NOT_IN_FILE,
    RECEIVABLES_FIELDS,
    UNMAPPED,
)
from ledgerspark.operators.mapping_review import review_mapping
from ledgerspark.operators.ordering import with_row_ids
from ledgerspark.plans.mapped import Export, run_mapped
from ledgerspark.queries.defaults import DEBTORS_OVERRIDES, NOMINAL_OVERRIDES, YEAR_END
from ledgerspark.schemas import LINE_ID
from ledgerspark.sources.datasets import read_dataset
from ledgerspark.sources.scratch import new_work_folder


def ledger_only_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline metrics for a minimal upload: four ledger fields and no receivables."""
    overrides = {
        field.name: NOT_IN_FILE for field in LEDGER_FIELDS if not field.required
    }
    dashboard = run_mapped(
        spark,
        Export(read_dataset(spark, data_dir, "nominal_export"), overrides),
        None,
        read_dataset(spark, data_dir, "account_categories"),
        new_work_folder(spark, "dashboard"),
        YEAR_END,
        require_revenue=False,
    )
    return dashboard.headline.drop("invoice_count", "min_date", "max_date")


def aging_with_default_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aging with amount_paid and status unmapped, so every invoice is open and unpaid."""
    overrides = {**DEBTORS_OVERRIDES, "amount_paid": NOT_IN_FILE, "status": NOT_IN_FILE}
    raw_df = read_dataset(spark, data_dir, "debtors_export")
    mapped_df = mapping.conform(raw_df, RECEIVABLES_FIELDS, overrides)
    invoices = mapped_cleaning.clean_receivables(mapped_df, YEAR_END)
    return reports.ar_aging(summaries.invoice_exposure(invoices)).drop("bucket_order")


def review_column_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keyword matches, selected headers and parse failures for both exports."""
    mapping_configs = {
        "nominal_export": (LEDGER_FIELDS, NOMINAL_OVERRIDES),
        "debtors_export": (RECEIVABLES_FIELDS, DEBTORS_OVERRIDES),
    }
    ledger_review, receivables_review = (
        review_mapping(name, read_dataset(spark, data_dir, name), *config)
        for name, config in mapping_configs.items()
    )
    return ledger_review.unionByName(receivables_review)


def account_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account code in the raw ledger with its label, numbered in code order."""
    accounts = catalog.account_catalog(conform_ledger(spark, data_dir)).drop(
        "record_count"
    )
    return with_row_ids(accounts, ["account_code"], "position")


def distinct_account_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct account codes in the raw ledger."""
    return catalog.account_codes(conform_ledger(spark, data_dir))


def conform_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the ledger export to the canonical schema using keywords and overrides."""
    raw_df = read_dataset(spark, data_dir, "nominal_export")
    return mapping.conform(raw_df, LEDGER_FIELDS, NOMINAL_OVERRIDES).drop(UNMAPPED)


def conform_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the debtors export to the canonical schema using keywords and overrides."""
    raw_df = read_dataset(spark, data_dir, "debtors_export")
    return mapping.conform(raw_df, RECEIVABLES_FIELDS, DEBTORS_OVERRIDES).drop(UNMAPPED)


def map_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an explicit mapping of the four required fields to the ledger export."""
    column_mapping = {
        "posting_date": "entry_date",
        "account_code": "nominal_code",
        "debit": "charge_value",
        "credit": "receipt_value",
    }
    raw_df = read_dataset(spark, data_dir, "nominal_export")
    return mapping.map_columns(raw_df, LEDGER_FIELDS, column_mapping).select(
        LINE_ID, *column_mapping
    )


def postings_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings with valid dates, defaulting the unmapped account name and department."""
    raw_df = read_dataset(spark, data_dir, "nominal_export")
    mapped_df = mapping.conform(raw_df, LEDGER_FIELDS, {"department": NOT_IN_FILE})
    postings = mapped_cleaning.parse_postings(mapped_df)
    return postings.select(LINE_ID, "account_code", "account_name", "department")


def merge_look_alike_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the fixed-header ledger with the mapped rules, which deduplicate on parsed values."""
    raw_df = read_dataset(spark, data_dir, "gl_export")
    mapped_df = mapping.map_columns(
        raw_df, LEDGER_FIELDS, mapping.build_identity_mapping(LEDGER_FIELDS)
    )
    return mapped_cleaning.clean_ledger(mapped_df)
