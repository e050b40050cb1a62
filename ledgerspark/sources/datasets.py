"""Schemas and readers for the named Parquet datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.schemas import LEDGER, LINE_ID, MONEY_TYPE, RECEIVABLES


def _build_string_ddl(*column_names: str) -> str:
    return ", ".join(f"{name} string" for name in column_names)


_INVOICE_SCHEMA = (
    f"invoice_date date, invoice_number string, customer_name string, amount_due {MONEY_TYPE}, "
    f"amount_paid {MONEY_TYPE}, due_date date, status string, notes string"
)
_LEDGER_OVERRIDES_SCHEMA = _build_string_ddl(
    "posting_date", "account_code", "debit", "credit", "account_name", "department"
)
_INVOICE_OVERRIDES_SCHEMA = _build_string_ddl(
    "invoice_date", "customer_name", "amount_due", "amount_paid", "status"
)

SCHEMAS = {
    "gl_export": f"line_id bigint, received_at timestamp_ntz, {_build_string_ddl(*LEDGER.cells)}",
    "manual_export": f"line_id bigint, {_build_string_ddl(*LEDGER.cells)}",
    "gl_file": "piece_id bigint, content string",
    "ar_export": f"line_id bigint, {_build_string_ddl(*RECEIVABLES.cells)}",
    "nominal_export": (
        f"line_id bigint, {_build_string_ddl('voucher', 'entry_date', 'nominal_code', 'nominal_name')}, "
        f"{_build_string_ddl('narrative', 'charge_value', 'receipt_value', 'branch')}"
    ),
    "debtors_export": (
        f"{_build_string_ddl('doc_ref', 'maturity_date', 'issue_date', 'party_name')}, "
        f"{_build_string_ddl('gross_value', 'settled_value', 'stage')}"
    ),
    "account_categories": _build_string_ddl("account_code", "category"),
    "uploads": (
        "upload_id bigint, uploaded_at timestamp_ntz, "
        f"gl_headers array<string>, gl_overrides struct<{_LEDGER_OVERRIDES_SCHEMA}>, "
        f"ar_headers array<string>, ar_overrides struct<{_INVOICE_OVERRIDES_SCHEMA}>, "
        "revenue_codes array<string>, expense_codes array<string>"
    ),
    "upload_lines": "line_id bigint, upload_id bigint, file_kind string, csv_text string",
    "gl_postings": (
        "posting_id bigint, posting_date date, "
        f"{_build_string_ddl('transaction_id', 'account_code', 'account_name', 'description')}, "
        f"debit {MONEY_TYPE}, credit {MONEY_TYPE}, department string, notes string"
    ),
    "ar_invoices": f"invoice_id bigint, {_INVOICE_SCHEMA}",
    "ar_updates": f"update_id bigint, exported_at timestamp_ntz, {_INVOICE_SCHEMA}",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read numbered lines with :func:`read_dataset`, for parsing that precedes any shuffle.

    Text compresses so well that one file split can take minutes to parse. If the partitions would
    occupy at most half of the cores, repartition across all of them; otherwise skip the shuffle.
    """
    lines_df = read_dataset(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        lines_df
        if 2 * lines_df.rdd.getNumPartitions() > num_cores
        else lines_df.repartition(num_cores, LINE_ID)
    )


def register_views(spark: SparkSession, data_dir: str, *names: str) -> None:
    """Register each dataset as a temporary view with the same name."""
    for name in names:
        read_dataset(spark, data_dir, name).createOrReplaceTempView(name)
