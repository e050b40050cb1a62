"""Data quality queries for the raw exports and their cleaning results."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerspark.operators import amount_repair, cleaning, date_repair, mapping, quality
from ledgerspark.plans.quarantine import quarantine_exports
from ledgerspark.queries.defaults import NOMINAL_OVERRIDES
from ledgerspark.schemas import LEDGER, LINE_ID, RECEIVABLES, BookSchema
from ledgerspark.sources.datasets import read_dataset, read_for_parsing
from ledgerspark.sources.scratch import new_work_folder


def ingest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, duplicate, invalid and clean rows in each export."""
    exports = _read_exports(spark, data_dir).items()
    return _union_by_dataset(
        {name: quality.ingest_profile(*export) for name, export in exports}
    )


def rejected_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows dropped by cleaning and return each with its rejection reason."""
    output_dir = new_work_folder(spark, "rejected")
    return quarantine_exports(spark, _read_exports(spark, data_dir), output_dir)


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column: missing, blank, padded and distinct counts, and max length."""
    exports = _read_exports(spark, data_dir).items()
    return _union_by_dataset(
        {
            name: quality.column_profile(raw_df, schema.cells)
            for name, (raw_df, schema) in exports
        }
    )


def date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each distinct date string in the exports is parsed."""
    value_counts = quality.count_cell_values(
        (read_dataset(spark, data_dir, "gl_export"), ["posting_date"]),
        (read_dataset(spark, data_dir, "ar_export"), ["invoice_date", "due_date"]),
    )
    return quality.profile_date_parsing(value_counts)


def amount_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each distinct ledger amount string is parsed under both cleaning rule sets."""
    value_counts = quality.count_cell_values(
        (read_dataset(spark, data_dir, "gl_export"), ["debit", "credit"]),
        (
            read_dataset(spark, data_dir, "nominal_export"),
            ["charge_value", "receipt_value"],
        ),
    )
    return quality.profile_amount_parsing(value_counts)


def cleaning_profile_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly results of the fixed-header and mapped rules on the same ledger."""
    return quality.reconcile_cleaning_rules(
        read_for_parsing(spark, data_dir, "gl_export")
    )


def ambiguous_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve dates with ambiguous day/month order using neighbouring transactions."""
    return date_repair.repair_ambiguous_dates(
        read_for_parsing(spark, data_dir, "gl_export")
    )


def parse_free_form_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated postings recovered by parsing dates in any common format."""
    output_columns = [
        LINE_ID,
        "date_text",
        "date_style",
        "posting_date",
        "account_code",
        "debit",
        "credit",
    ]
    recovered = {
        "gl_export": quality.find_recovered_postings(
            read_dataset(spark, data_dir, "gl_export")
        ),
        "nominal_export": quality.find_recovered_mapped_postings(
            _conform_nominal_export(spark, data_dir)
        ),
    }
    return _union_by_dataset(
        {name: postings.select(*output_columns) for name, postings in recovered.items()}
    )


def clean_manual_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a manually maintained ledger, accepting dates in any common format."""
    raw_df = read_dataset(spark, data_dir, "manual_export")
    return cleaning.clean_ledger(raw_df, any_date_style=True)


def misread_ledger_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits and credits that cleaning misparses, such as (500), with intended amounts."""
    return _union_by_dataset(
        {
            "gl_export": amount_repair.find_misbooked_amounts(
                read_dataset(spark, data_dir, "gl_export")
            ),
            "nominal_export": amount_repair.find_misbooked_mapped_amounts(
                _conform_nominal_export(spark, data_dir)
            ),
        }
    )


def _conform_nominal_export(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_df = read_dataset(spark, data_dir, "nominal_export")
    return mapping.conform(raw_df, mapping.LEDGER_FIELDS, NOMINAL_OVERRIDES)


def _read_exports(
    spark: SparkSession, data_dir: str
) -> dict[str, tuple[DataFrame, BookSchema]]:
    schemas = {"gl_export": LEDGER, "ar_export": RECEIVABLES}
    return {
        name: (read_dataset(spark, data_dir, name), schema)
        for name, schema in schemas.items()
    }


def _union_by_dataset(results: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.select(lit(name).alias("dataset"), "*") for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
