"""Helpers for building small test inputs and inspecting results."""

import io
from collections.abc import Mapping
from contextlib import redirect_stdout
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerspark.sources.datasets import SCHEMAS


def make_arrow_table(dataset: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the dataset's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[dataset]))
    )


def make_dataframe(spark: SparkSession, dataset: str, rows: list[dict]) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(dataset, rows), SCHEMAS[dataset])


def write_datasets(data_dir: Path, datasets: Mapping[str, list[dict]]) -> str:
    """Write each dataset to a Parquet file in ``data_dir`` and return the directory path."""
    for name, rows in datasets.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def postings(
    spark: SparkSession, *entries: tuple[str, str, object, object], **shared
) -> DataFrame:
    """A ledger from (date, account code, debit, credit), numbered from 1."""
    rows = [
        {
            "posting_id": posting_id,
            "posting_date": date.fromisoformat(posting_date),
            "account_code": account_code,
            "debit": Decimal(debit),
            "credit": Decimal(credit),
            **shared,
        }
        for posting_id, (posting_date, account_code, debit, credit) in enumerate(
            entries, start=1
        )
    ]
    return make_dataframe(spark, "gl_postings", rows)


def invoices(
    spark: SparkSession, *entries: tuple[str, str | None, object, str | None]
) -> DataFrame:
    """Build unpaid invoices from (date, customer, amount due, status) tuples, with IDs from 1."""
    rows = [
        {
            "invoice_id": invoice_id,
            "invoice_number": f"I{invoice_id}",
            "invoice_date": date.fromisoformat(invoice_date),
            "customer_name": customer,
            "amount_due": Decimal(amount_due),
            "amount_paid": Decimal(0),
            "status": status,
        }
        for invoice_id, (invoice_date, customer, amount_due, status) in enumerate(
            entries, start=1
        )
    ]
    return make_dataframe(spark, "ar_invoices", rows)


def values(df: DataFrame, column: str, order_by: str) -> list:
    """Collect the values of ``column``, sorted by the ``order_by`` column."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def write_text(path: Path, text: str) -> str:
    """Write a text file without translating line endings and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def read_csv_lines(folder: Path) -> list[str]:
    """Return the lines of all CSV files in a directory, in file name order."""
    return [
        line
        for part in sorted(folder.glob("*.csv"))
        for line in part.read_text().splitlines()
    ]


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the first scan's output row count. ``df`` must have been collected with AQE off."""
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
