"""Read and write CSV files with headers: raw exports, cleaned books and reports.

A path may be a file, directory or glob. All external files are parsed with ``csv_grammar``,
regardless of size. Malformed records are never repaired or silently dropped: they are quarantined
if a quarantine path is given, and fail the read otherwise. Empty lines are ignored, and empty or
missing cells are read as null.
"""

import csv
import io
import logging
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    raise_error,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerspark.functions.records import cell_text, split_record, unquote
from ledgerspark.functions.text import quote_identifier
from ledgerspark.schemas import LINE_ID, BookSchema, MissingColumnError
from ledgerspark.sources import csv_grammar, csv_records
from ledgerspark.sources.folders import exists, read_chunks
from ledgerspark.sources.text_blocks import BYTE_ORDER_MARK

log = logging.getLogger(__name__)

QUARANTINE_COLUMNS = ("file", "line_number", "verdict", "csv_text")

_CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true"}
# The reader maps unquoted empty cells to this sentinel, then maps the sentinel to null.
_NULL_TOKEN = "\uffffnull\uffff"


class MalformedRecordError(ValueError):
    """Raised when a badly quoted or oversized record cannot be quarantined."""


@dataclass(frozen=True)
class CsvLayout:
    """The headers and line terminator byte detected from the first input file."""

    headers: list[str]
    line_end: bytes


@dataclass(frozen=True)
class Scan:
    """The valid rows of an export, with its total and quarantined record counts."""

    rows: DataFrame
    records: int
    quarantined: int


def read_layout(spark: SparkSession, path: str) -> CsvLayout:
    """Detect the layout from the first file that has a record, skipping leading empty lines."""
    for file in sorted(spark.read.text(path).inputFiles()):
        if head := _read_file_head(spark, file):
            header_extent = csv_grammar.follow(head, 0, len(head) + 1)
            if header_extent.state != "ends":
                raise MalformedRecordError(f"{file} has a badly quoted header")
            buffer = io.StringIO(
                head[: header_extent.end].decode(errors="replace"), newline=""
            )
            return CsvLayout(next(csv.reader(buffer)), _detect_line_end(head))
    raise MissingColumnError(f"{path} has no header line")


def read_line_end(spark: SparkSession, path: str) -> bytes:
    """Detect the line terminator as :func:`read_layout` does, without requiring a header."""
    heads = (
        _read_file_head(spark, file)
        for file in sorted(spark.read.text(path).inputFiles())
    )
    return _detect_line_end(next(filter(None, heads), b"\n"))


def scan_export(
    spark: SparkSession,
    path: str,
    book: BookSchema | None = None,
    *,
    order_column: str | None = None,
    quarantine: str | None = None,
) -> Scan:
    """Read an export as ``line_id`` plus string columns, limited to those of ``book`` if given.

    Headers are matched to the book schema regardless of case or order. Empty, duplicate and
    ``line_id`` headers get a position suffix, as in ``Memo (7)``. The read fails if headers differ
    between files.

    Args:
        order_column: Header of an integer column that defines the load order. By default, records
            are numbered from 1 in order of file name and position.
        quarantine: Parquet directory to overwrite with the malformed records.

    Raises:
        MissingColumnError: If expected columns are missing. The message lists all of them.
        MalformedRecordError: If a record is malformed and no quarantine is set. The message gives
            the file and line.
    """
    layout = read_layout(spark, path)
    column_map = (
        _resolve_headers(layout.headers, book, book.cells, path) if book else None
    )
    scan = _scan_csv(spark, path, layout, order_column, quarantine)
    return (
        replace(
            scan, rows=_select_and_rename(scan.rows, {LINE_ID: LINE_ID, **column_map})
        )
        if book
        else scan
    )


def read_export(
    spark: SparkSession,
    path: str,
    book: BookSchema | None = None,
    **options: str | None,
) -> DataFrame:
    """Read an export with :func:`scan_export` and return only its valid rows."""
    return scan_export(spark, path, book, **options).rows


def stream_exports(
    spark: SparkSession,
    input_dir: str,
    book: BookSchema,
    files_per_batch: int,
    staging_dir: str,
) -> tuple[DataStreamWriter, DataFrame, DataFrame]:
    """Stream exports, returning an unstarted writer and streams of valid and malformed records.

    The writer splits incoming files into records under ``staging_dir``, which both streams read.
    Valid rows have the book's columns plus ``received_at``, the source file's modification time.
    At least one file must already exist, and all later files must have the same headers.
    """
    layout = read_layout(spark, input_dir)
    column_map = _resolve_headers(layout.headers, book, book.cells, input_dir)
    width = len(layout.headers)

    def read_batch(paths: list[str]) -> DataFrame:
        records = csv_records.read_records(spark, paths, width, layout.line_end)
        return _get_data_records(records.all, layout.headers).unionByName(
            records.malformed
        )

    writer, records_df = csv_records.stream_records(
        spark, input_dir, staging_dir, read_batch, files_per_batch
    )
    column_names = _deduplicate_headers(layout.headers)
    positions = {
        name: column_names.index(header) for name, header in column_map.items()
    }
    valid_df = split_cells(
        records_df.filter(isnull("verdict")), positions, col("received_at")
    )
    return (
        writer,
        valid_df,
        records_df.filter(isnotnull("verdict")).select(*QUARANTINE_COLUMNS),
    )


def read_clean(
    spark: SparkSession,
    path: str,
    book: BookSchema,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read columns from a cleaned CSV (all by default) and cast them to their declared types.

    Headers are matched regardless of case or order. The read fails if a value cannot be cast.
    """
    layout = read_layout(spark, path)
    column_map = _resolve_headers(
        layout.headers, book, columns or list(book.columns), path
    )
    cast_exprs = [
        f"CAST({quote_identifier(column_map[name])} AS {book.columns[name]}) AS {name}"
        for name in column_map
    ]
    return _scan_csv(spark, path, layout).rows.selectExpr(*cast_exprs)


def split_cells(
    records_df: DataFrame, positions: Mapping[str, int], *passthrough_cols: Column
) -> DataFrame:
    """Split valid records, selecting the passthrough columns and cells at 0-based ``positions``."""
    split_df = records_df.withColumn("cells", split_record(col("csv_text")))
    cell_cols = [
        cell_text("cells", position).alias(name) for name, position in positions.items()
    ]
    return split_df.select(*passthrough_cols, *cell_cols)


def quarantine_malformed(records: csv_records.Records, quarantine: str | None) -> None:
    """Overwrite ``quarantine`` with the malformed records. If it is unset, raise if any exist."""
    spark = records.all.sparkSession
    malformed_count = records.malformed_count
    if malformed_count and not quarantine:
        first = records.malformed.orderBy("file", "line_number").first()
        raise MalformedRecordError(
            f"{first.file}, line {first.line_number}: {first.verdict} (malformed records: {malformed_count})"
        )
    if malformed_count or (quarantine and exists(spark, quarantine)):
        records.malformed.select(*QUARANTINE_COLUMNS).write.parquet(
            quarantine, mode="overwrite"
        )
    if malformed_count:
        log.warning(
            "%d malformed records are not booked; see %s", malformed_count, quarantine
        )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` as CSV with headers, ISO dates, empty cells for nulls and no trimming."""
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read :func:`write_csv` output losslessly, keeping empty strings distinct from nulls."""
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", nullValue=_NULL_TOKEN)
    return reader.schema(schema).csv(path)


def _read_file_head(spark: SparkSession, file: str) -> bytes:
    """Read enough of a file to cover its first record, skipping any BOM and leading empty lines."""
    head = b""
    with closing(read_chunks(spark, file)) as chunks:
        for chunk in chunks:
            head = (head + chunk).removeprefix(BYTE_ORDER_MARK.encode()).lstrip(b"\r\n")
            record_end = csv_grammar.follow(head, 0, len(head) + 1).end
            if min(record_end, csv_grammar.MAX_RECORD_BYTES) < len(head):
                break
    return head


def _detect_line_end(head: bytes) -> bytes:
    return b"\r" if head.count(b"\r") > 2 * head.count(b"\n") else b"\n"


def _scan_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    order_column: str | None = None,
    quarantine: str | None = None,
) -> Scan:
    if order_column and order_column not in layout.headers:
        raise MissingColumnError(f"{path} has no column {order_column}")
    column_names = _deduplicate_headers(layout.headers)
    records = csv_records.read_records(spark, path, len(column_names), layout.line_end)
    quarantine_malformed(records, quarantine)
    generated_id = expr("records_in_earlier_files + record_number - 1").alias(LINE_ID)
    positions = {name: position for position, name in enumerate(column_names)}
    df = split_cells(
        _get_data_records(records.all, layout.headers), positions, generated_id
    )
    if order_column:
        name = column_names[layout.headers.index(order_column)]
        # Concatenated files contain repeated header rows.
        explicit_id = nullif(quote_identifier(name), lit(order_column)).cast("bigint")
        df = df.withColumn(LINE_ID, explicit_id).drop(name)
    return Scan(df, records.count, records.malformed_count)


def _get_data_records(records_df: DataFrame, headers: Sequence[str]) -> DataFrame:
    """Return the valid, non-empty data records, validating and dropping each file's header."""
    actual_headers = transform(
        split_record(col("csv_text")), lambda cell: lower(unquote(cell))
    )
    error_message = format_string(
        "%s: header does not conform to the others: %s", "file", "csv_text"
    )
    return records_df.filter(
        when(col("csv_text") == "", False)
        .when(col("record_number") > 1, isnull("verdict"))
        .when(actual_headers == lit([header.lower() for header in headers]), False)
        .otherwise(raise_error(error_message))
    )


def _deduplicate_headers(headers: Sequence[str]) -> list[str]:
    """Suffix empty, duplicate or reserved headers with their position, as in ``Memo (7)``."""
    names: dict[str, str] = {}
    for position, name in enumerate(headers, start=1):
        while name.lower() in ("", LINE_ID, *names):
            name = f"{name} ({position})"
        names[name.lower()] = name
    return list(names.values())


def _resolve_headers(
    headers: Sequence[str], book: BookSchema, required_columns: Sequence[str], path: str
) -> dict[str, str]:
    """Map each required column to its leftmost matching header, preferring names over aliases."""
    headers_by_name = {header.strip().lower(): header for header in reversed(headers)}
    for alias, name in book.header_aliases.items():
        if alias in headers_by_name:
            headers_by_name.setdefault(name, headers_by_name[alias])
    missing_columns = [name for name in required_columns if name not in headers_by_name]
    if missing_columns:
        raise MissingColumnError(f"{path} has no column {', '.join(missing_columns)}")
    return {name: headers_by_name[name] for name in required_columns}


def _select_and_rename(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *[
            f"{quote_identifier(header)} AS {name}"
            for name, header in column_map.items()
        ]
    )
