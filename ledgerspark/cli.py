"""Run the ledger and receivables jobs from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from ledgerspark.functions.postings import STANDARD_ACCOUNTS, AccountCodes
from ledgerspark.operators import catalog, mapping, reports
from ledgerspark.operators.mapping_review import review_mapping
from ledgerspark.plans import (
    batch,
    dashboard,
    incremental,
    large_export,
    mapped,
    quarantine,
    uploads,
)
from ledgerspark.queries.listing import get_builtin_queries
from ledgerspark.schemas import LEDGER, RECEIVABLES, BookSchema, MissingColumnError
from ledgerspark.session import build_session
from ledgerspark.sources import csv_files
from ledgerspark.sources.datasets import read_dataset
from ledgerspark.sources.folders import exists
from ledgerspark.sources.versions import VersionedTable
from ledgerspark.streaming.files import (
    RETAINED_SNAPSHOTS,
    read_dataset_stream,
    await_all,
    start,
    start_append_sink,
)
from ledgerspark.streaming.ledger import start_clean_ledger, start_export_health
from ledgerspark.streaming.receivables import (
    start_cash_collected,
    start_customer_balances,
)

Command = Callable[[SparkSession, argparse.Namespace], None]

# Tables that the upsert and watch commands write as full snapshots.
_SNAPSHOT_TABLES = (
    "receivables",
    "export_health/table",
    "customer_balances/table",
    "customer_balances/folded",
    "cash_collected/table",
    "cash_collected/folded",
)
_INPUT_ERRORS = (
    MissingColumnError,
    csv_files.MalformedRecordError,
    mapped.NoRevenueCodeError,
    batch.VerificationError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Exit with a one-line message on input errors."""
    parser = _parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ledgerspark").setLevel(logging.INFO)
    try:
        args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except _INPUT_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    except AnalysisException as error:
        parser.exit(1, f"{parser.prog}: {str(error).splitlines()[0]}\n")


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean fixed-header exports, store both tables and publish the six reports."""
    result = batch.run_batch(
        spark,
        args.ledger,
        args.receivables,
        args.output,
        args.as_of,
        categories=_get_account_codes(args),
        database=args.database,
        start_at=args.start_at,
        order_column=args.order_column,
        any_date_style=args.any_date_style,
    )
    for name, report_df in result.reports.items():
        _show(name, report_df.orderBy(*reports.report_sort_order(name)))
    for table, counts in result.counts.items():
        _show_counts(table, counts)


def _audit_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean one ledger file, reading columns by position, and report each record's outcome."""
    result = large_export.clean_large_export(spark, args.ledger, args.output)
    _show_counts(LEDGER.table, result.counts)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query on the batch command's output tables and write the result as CSV."""
    session = spark.newSession()
    for schema in (LEDGER, RECEIVABLES):
        session.read.parquet(batch.table_folder(args.output, schema)).createTempView(
            schema.table
        )
    result_df = session.sql(args.statement)
    _show(
        "answer", dashboard.write_reports({"answer": result_df}, args.output)["answer"]
    )


def _refresh_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the dashboard from cleaned CSV files for a new as-of date."""
    published = dashboard.refresh_dashboard(
        spark,
        args.ledger,
        args.receivables,
        args.output,
        args.as_of,
        _get_account_codes(args),
    )
    _show(dashboard.HEADLINE, published[dashboard.HEADLINE])


def _review_mappings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preview each export's column mapping and show how well its values parse."""
    mapping_specs = [(LEDGER, mapping.LEDGER_FIELDS, args.ledger_column)]
    if args.receivables:
        mapping_specs.append(
            (RECEIVABLES, mapping.RECEIVABLES_FIELDS, args.receivables_column)
        )
    for schema, fields, overrides in mapping_specs:
        raw_df = _read_export(spark, args, schema, any_headers=True)
        name = f"{schema.table}_mapping"
        review_df = review_mapping(schema.table, raw_df, fields, dict(overrides)).drop(
            "dataset"
        )
        review_df = review_df.withColumn("candidates", array_join("candidates", " | "))
        _show(name, dashboard.write_reports({name: review_df}, args.output)[name])


def _export_chart_of_accounts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a ledger's column mapping and write its chart of accounts."""
    raw_df = _read_export(spark, args, LEDGER, any_headers=True)
    fields = mapping.LEDGER_FIELDS
    relaxed_fields = [
        replace(field, required=field.name == "account_code") for field in fields
    ]
    headers = mapping.get_headers(raw_df)
    column_mapping = mapping.detect_mapping(
        headers, relaxed_fields, dict(args.ledger_column)
    )
    for field in fields:
        print(f"{field.name}: {column_mapping.get(field.name, '(not found)')}")
    accounts = catalog.account_catalog(
        mapping.map_columns(raw_df, fields, column_mapping)
    )
    written = dashboard.write_reports(
        {"accounts": accounts.orderBy("account_code")}, args.output
    )
    _show("accounts", written["accounts"].orderBy("account_code"))


def _build_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Map, clean and report on exports from any accounting system."""
    make_export = partial(
        mapped.Export,
        order_column=args.order_column,
        first_column_fallback=args.first_column_fallback,
        any_date_style=args.any_date_style,
    )
    ledger = make_export(args.ledger, dict(args.ledger_column))
    receivables = None
    if args.receivables:
        receivables = make_export(args.receivables, dict(args.receivables_column))
    result = mapped.run_mapped(
        spark, ledger, receivables, _get_account_codes(args), args.output, args.as_of
    )
    _show(dashboard.HEADLINE, result.headline)


def _quarantine_rejects(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine the rows of fixed-header exports that cleaning would drop."""
    schemas = [LEDGER, RECEIVABLES] if args.receivables else [LEDGER]
    exports = {
        schema.table: (_read_export(spark, args, schema), schema) for schema in schemas
    }
    rejected = quarantine.quarantine_exports(
        spark, exports, args.output, any_date_style=args.any_date_style
    )
    _show(
        "rejected lines",
        rejected.groupBy("dataset", "reason").count().sort("dataset", "reason"),
    )


def _append_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new rows from a fixed-header ledger export."""
    incremental.append_files(
        spark,
        args.ledger,
        args.output,
        order_column=args.order_column,
        any_date_style=args.any_date_style,
    )
    print(f"{incremental.last_posting_id(spark, args.output)} postings are stored")


def _upsert_invoices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a data directory's invoice updates into the stored copy of its invoices."""
    incremental.open_receivables(
        read_dataset(spark, args.data, "ar_invoices"), args.output
    )
    updates = read_dataset(spark, args.data, "ar_updates")
    merged_df = incremental.upsert_receivables(updates, args.output)
    _show("invoices", merged_df.groupBy("outcome").count().sort("outcome"))


def _watch_ledger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean ledger exports as they land in a directory and count data quality issues per day."""
    raw_dir = f"{args.output}/records"
    if exists(spark, f"{args.output}/export_health/checkpoint") and not exists(
        spark, raw_dir
    ):
        raise SystemExit(
            f"{raw_dir} is missing, so exports would count twice: use a new --output"
        )
    writer, records, malformed = csv_files.stream_exports(
        spark, args.ledger, LEDGER, args.files_per_batch, f"{raw_dir}/table"
    )
    ingest_query = start(writer, raw_dir, args.every)
    if not args.every:
        # Finish ingestion first: run-once queries only see data available when they start.
        await_all(ingest_query)
    options = {"interval": args.every, "any_date_style": args.any_date_style}
    await_all(
        ingest_query,
        start_clean_ledger(records, f"{args.output}/clean_ledger", **options),
        start_export_health(records, f"{args.output}/export_health", **options),
        start_append_sink(malformed, f"{args.output}/malformed_records", args.every),
    )


def _watch_invoices(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update balances and cash collected from a Parquet stream of invoice updates."""
    invoices = read_dataset(spark, args.data, "ar_invoices")
    updates = read_dataset_stream(
        spark, args.updates, "ar_updates", args.files_per_batch
    )
    await_all(
        start_customer_balances(
            invoices, updates, f"{args.output}/customer_balances", args.every
        ),
        start_cash_collected(
            invoices, updates, f"{args.output}/cash_collected", args.every
        ),
    )


def _publish_upload_dashboards(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a dashboard for each upload in a data directory."""
    files, lines = (
        read_dataset(spark, args.data, name) for name in ("uploads", "upload_lines")
    )
    result = uploads.publish_dashboards(
        files, lines, args.output, any_date_style=args.any_date_style
    )
    print(
        f"{result.headline.count()} uploads published, {result.refused.count()} refused"
    )
    _show(
        dashboard.WARNINGS, result.warnings.groupBy("warning").count().sort("warning")
    )


def _list_superseded_snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    """List snapshots in an output directory that are no longer needed, without deleting them."""
    for table in _SNAPSHOT_TABLES:
        for snapshot_dir in VersionedTable(spark, f"{args.output}/{table}").superseded(
            args.keep
        ):
            print(snapshot_dir)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a data directory and write the result as Parquet."""
    output_dir = f"{args.output}/{args.name}"
    get_builtin_queries()[args.name](spark, args.data).write.parquet(
        output_dir, mode="overwrite"
    )
    _show(args.name, spark.read.parquet(output_dir))


def _read_export(
    spark: SparkSession,
    args: argparse.Namespace,
    schema: BookSchema,
    *,
    any_headers: bool = False,
) -> DataFrame:
    return csv_files.read_export(
        spark,
        args.ledger if schema is LEDGER else args.receivables,
        None if any_headers else schema,
        order_column=args.order_column,
        quarantine=batch.malformed_folder(args.output, schema),
    )


def _get_account_codes(args: argparse.Namespace) -> AccountCodes:
    return AccountCodes(args.revenue_codes, args.expense_codes)


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(reports.PREVIEW_ROWS, truncate=False)


def _show_counts(table: str, counts: batch.RecordCounts) -> None:
    print(
        f"{table}:",
        ", ".join(f"{count} {name}" for name, count in asdict(counts).items()),
    )


def _build_override_option(fields: Sequence[mapping.Field]) -> dict:
    """Return the ``add_argument`` kwargs for a repeatable ``FIELD=HEADER`` option."""
    names = [field.name for field in fields]

    def parse_override(text: str) -> tuple[str, str]:
        name, separator, header = text.partition("=")
        if not separator or name not in names:
            raise argparse.ArgumentTypeError(
                f"give FIELD=HEADER, with one of {', '.join(names)}"
            )
        return name, header

    return {
        "type": parse_override,
        "action": "append",
        "default": [],
        "metavar": "FIELD=HEADER",
        "help": "correct the detected mapping; an empty header means not in the file",
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerspark", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *path_flags: str
    ) -> argparse.ArgumentParser:
        cmd = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        cmd.set_defaults(command=command)
        for flag in (*path_flags, "--output"):
            cmd.add_argument(flag, required=True, metavar="PATH")
        return cmd

    batch_cmd = add_command("batch", _run_batch, "--ledger", "--receivables")
    refresh_cmd = add_command(
        "refresh", _refresh_dashboard, "--ledger", "--receivables"
    )
    review_cmd = add_command("review", _review_mappings, "--ledger")
    accounts_cmd = add_command("accounts", _export_chart_of_accounts, "--ledger")
    dashboard_cmd = add_command("dashboard", _build_dashboard, "--ledger")
    rejects_cmd = add_command("rejects", _quarantine_rejects, "--ledger")
    append_cmd = add_command("append", _append_ledger, "--ledger")
    watch_ledger_cmd = add_command("watch-ledger", _watch_ledger, "--ledger")
    watch_invoices_cmd = add_command(
        "watch-invoices", _watch_invoices, "--data", "--updates"
    )
    add_command("upsert", _upsert_invoices, "--data")
    uploads_cmd = add_command("uploads", _publish_upload_dashboards, "--data")
    add_command("outcomes", _audit_ledger, "--ledger")
    add_command("superseded", _list_superseded_snapshots).add_argument(
        "--keep", type=int, default=RETAINED_SNAPSHOTS
    )
    add_command("sql", _sql).add_argument("statement")
    add_command("query", _run_query, "--data").add_argument(
        "name",
        choices=get_builtin_queries(),
        metavar="NAME",
        help="one of: %(choices)s",
    )

    batch_cmd.add_argument("--database", help="database of the stored tables")
    batch_cmd.add_argument("--start-at", choices=batch.STAGES, default=batch.STAGES[0])
    dashboard_cmd.add_argument(
        "--first-column-fallback",
        action="store_true",
        help="let a required field without a header take the first column, as uploads do",
    )
    for cmd in (dashboard_cmd, review_cmd):
        cmd.add_argument(
            "--receivables-column", **_build_override_option(mapping.RECEIVABLES_FIELDS)
        )
    for cmd in (dashboard_cmd, review_cmd, rejects_cmd):
        cmd.add_argument("--receivables", metavar="PATH")
    for cmd in (dashboard_cmd, review_cmd, accounts_cmd):
        cmd.add_argument(
            "--ledger-column", **_build_override_option(mapping.LEDGER_FIELDS)
        )
    for cmd in (batch_cmd, refresh_cmd, dashboard_cmd):
        defaults = AccountCodes() if cmd is dashboard_cmd else STANDARD_ACCOUNTS
        cmd.add_argument(
            "--revenue-codes", nargs="*", default=defaults.revenue, metavar="CODE"
        )
        cmd.add_argument(
            "--expense-codes", nargs="*", default=defaults.expense, metavar="CODE"
        )
        cmd.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=date.today(),
            help="default: today",
        )
    for cmd in (
        batch_cmd,
        dashboard_cmd,
        rejects_cmd,
        append_cmd,
        watch_ledger_cmd,
        uploads_cmd,
    ):
        cmd.add_argument(
            "--any-date-style",
            action="store_true",
            help="also read dates such as 3rd May 24",
        )
    for cmd in (watch_ledger_cmd, watch_invoices_cmd):
        cmd.add_argument("--files-per-batch", type=int, default=1000, metavar="N")
        cmd.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '5 minutes'; default: catch up and stop",
        )
    for cmd in (
        batch_cmd,
        review_cmd,
        accounts_cmd,
        dashboard_cmd,
        rejects_cmd,
        append_cmd,
    ):
        cmd.add_argument(
            "--order-column",
            metavar="HEADER",
            help="whole numbers that give the load order; default: by file name and position",
        )
    return parser
