"""Test that Python task memory stays well below the CSV split size. All data is synthetic."""

import random
import tracemalloc
import uuid

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from ledgerspark.plans import batch, dashboard, mapped
from ledgerspark.schemas import LEDGER, RECEIVABLES
from ledgerspark.session import session_settings
from ledgerspark.sources import (
    csv_files,
    csv_grammar,
    csv_records,
    csv_runs,
    text_blocks,
)
from tests.helpers import write_text
from tests.sample_exports import AS_OF

ROWS = 250_000
MEMO = "x" * 150
LONG_ROWS = 6000
LONG_MEMO = "Café 振込 " * 600
# Smaller than each of the large test files, which are each read as a single split.
MAX_MEMORY_BYTES = 40 << 20
SINGLE_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}


@pytest.fixture
def python_peak(spark, monkeypatch, tmp_path_factory):
    """Yield a callable returning peak Arrow task memory: Python objects plus the largest batch."""
    metrics_dir = tmp_path_factory.mktemp("peaks")
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def map_with_memory_tracking(df, func, schema):
        def run_task(batches):
            batch_sizes = [0]

            def track_sizes(record_batches):
                for record_batch in record_batches:
                    batch_sizes.append(record_batch.nbytes)
                    yield record_batch

            # Arrow's first conversion imports pandas; warm up to exclude that from the measurement.
            pa.array([0])
            tracemalloc.start()
            try:
                yield from track_sizes(func(track_sizes(batches)))
                peak_bytes = tracemalloc.get_traced_memory()[1] + max(batch_sizes)
            finally:
                tracemalloc.stop()
            (metrics_dir / uuid.uuid4().hex).write_text(str(peak_bytes))

        return map_in_arrow(df, run_task, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_memory_tracking)
    with session_settings(spark, SINGLE_SPLIT_CONF):
        yield lambda: max(int(file.read_text()) for file in metrics_dir.iterdir())


def write_large_csv(path, headers, template, num_rows=ROWS, memo=MEMO):
    records = (template.format(number=number, memo=memo) for number in range(num_rows))
    return write_text(path, "\n".join([",".join(headers), *records]))


@pytest.fixture(scope="module")
def ledger_file(tmp_path_factory):
    template = "2024-01-02,TXN-{number},4000,Fees,plain,0,10,Sales,{memo}"
    return write_large_csv(
        tmp_path_factory.mktemp("ledger") / "in.csv", LEDGER.cells, template
    )


@pytest.fixture(scope="module")
def invoice_file(tmp_path_factory):
    template = "2024-01-02,INV-{number},Acme,10,4,2024-02-01,Open,{memo}"
    return write_large_csv(
        tmp_path_factory.mktemp("invoices") / "in.csv", RECEIVABLES.cells, template
    )


@pytest.fixture(scope="module")
def wordy_invoices(tmp_path_factory):
    template = "2024-01-02,INV-{number},Acme,10,4,2024-02-01,Open,{memo}"
    path = tmp_path_factory.mktemp("invoices") / "in.csv"
    return write_large_csv(path, RECEIVABLES.cells, template, LONG_ROWS, LONG_MEMO)


@pytest.fixture(scope="module")
def wordy_ledger(tmp_path_factory):
    template = '2024-01-02,TXN-{number},4000,Fees,plain,0,10,Sales,"Re:\r\n{memo}\nEnd"'
    path = tmp_path_factory.mktemp("ledger") / "in.csv"
    return write_large_csv(path, LEDGER.cells, template, LONG_ROWS, LONG_MEMO)


def test_read_export_memory_is_bounded(spark, ledger_file, python_peak):
    df = csv_files.read_export(spark, ledger_file, LEDGER)
    in_order_count = expr("count_if(transaction_id = concat('TXN-', line_id - 1))")
    assert df.agg(count("*"), in_order_count).first() == (ROWS, ROWS)
    assert python_peak() < MAX_MEMORY_BYTES


def test_read_clean_memory_is_bounded(spark, invoice_file, python_peak):
    df = csv_files.read_clean(spark, invoice_file, RECEIVABLES, RECEIVABLES.cells)
    assert df.agg(count("due_date"), F.sum("amount_due")).first() == (ROWS, 10 * ROWS)
    assert python_peak() < MAX_MEMORY_BYTES


def test_read_clean_memory_is_bounded_with_long_notes(
    spark, wordy_invoices, python_peak
):
    df = csv_files.read_clean(spark, wordy_invoices, RECEIVABLES, RECEIVABLES.cells)
    assert df.groupBy("notes").count().collect() == [(LONG_MEMO, LONG_ROWS)]
    assert python_peak() < MAX_MEMORY_BYTES


def test_mapped_cleaning_memory_is_bounded(spark, ledger_file, python_peak):
    export = mapped.Export(ledger_file, {"account_name": "transaction_id"})
    assert mapped.clean_ledger_export(spark, export).size == mapped.ExportSize(
        ROWS, 9, ROWS
    )
    assert python_peak() < MAX_MEMORY_BYTES


def test_mapped_cleaning_memory_is_bounded_with_mixed_line_endings(
    spark, tmp_path, python_peak
):
    header = ",".join(LEDGER.cells)
    template = "2024-01-02,TXN-{},4000,Fees,plain,0,10,Sales," + MEMO
    write_text(tmp_path / "a.csv", f"{header}\n{template.format(0)}\n")
    write_text(
        tmp_path / "b.csv", "\r".join([header, *map(template.format, range(1, ROWS))])
    )
    export = mapped.Export(str(tmp_path), {"account_name": "transaction_id"})
    assert mapped.clean_ledger_export(spark, export).size == mapped.ExportSize(
        ROWS, 9, ROWS
    )
    assert python_peak() < MAX_MEMORY_BYTES


def test_clean_files_memory_is_bounded(spark, ledger_file, tmp_path, python_peak):
    counts = batch.clean_files(spark, ledger_file, LEDGER, str(tmp_path), AS_OF)
    assert counts == batch.RecordCounts(clean=ROWS, dropped=0, quarantined=0)
    assert python_peak() < MAX_MEMORY_BYTES


def test_clean_files_memory_is_bounded_with_multiline_notes(
    spark, wordy_ledger, tmp_path, python_peak
):
    counts = batch.clean_files(spark, wordy_ledger, LEDGER, str(tmp_path), AS_OF)
    assert counts == batch.RecordCounts(clean=LONG_ROWS, dropped=0, quarantined=0)
    note_counts_df = (
        batch.read_clean_csv(spark, LEDGER, str(tmp_path)).groupBy("notes").count()
    )
    assert note_counts_df.collect() == [(f"Re:\r\n{LONG_MEMO}\nEnd", LONG_ROWS)]
    assert python_peak() < MAX_MEMORY_BYTES


def test_dashboard_memory_is_bounded(
    spark, ledger_file, invoice_file, tmp_path, python_peak
):
    reports = dashboard.refresh_dashboard(
        spark, ledger_file, invoice_file, str(tmp_path), AS_OF
    )
    assert reports["monthly_revenue"].select("total_revenue").collect() == [
        (10 * ROWS,)
    ]
    assert reports["top_customers"].select("total_outstanding").collect() == [
        (6 * ROWS,)
    ]
    assert python_peak() < MAX_MEMORY_BYTES


def test_dashboard_memory_is_bounded_with_long_notes(
    spark, wordy_ledger, wordy_invoices, tmp_path, python_peak
):
    reports = dashboard.refresh_dashboard(
        spark, wordy_ledger, wordy_invoices, str(tmp_path), AS_OF
    )
    assert reports["monthly_revenue"].select("total_revenue").collect() == [
        (10 * LONG_ROWS,)
    ]
    assert reports["top_customers"].select("total_outstanding").collect() == [
        (6 * LONG_ROWS,)
    ]
    assert python_peak() < MAX_MEMORY_BYTES


def test_chunked_read_memory_is_bounded(spark, python_peak):
    content = lit(f"a,{MEMO},{'y' * 40}\n" * 100).alias("content")
    chunks_df = spark.range(ROWS // 100).select(col("id").alias("piece_id"), content)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        records_df = csv_records.read_chunked_records(chunks_df, "f", 3).all
    assert (
        records_df.agg(count_distinct("line_number"), F.max("line_number")).first()
        == (ROWS,) * 2
    )
    assert python_peak() < MAX_MEMORY_BYTES


def test_task_consumes_entire_split_before_yielding(spark, invoice_file, monkeypatch):
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def map_and_assert_input_consumed(df, func, schema):
        def run_task(batches):
            for output_batch in func(batches):
                assert next(batches, None) is None
                yield output_batch

        return map_in_arrow(df, run_task, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_and_assert_input_consumed)
    with session_settings(spark, SINGLE_SPLIT_CONF):
        assert csv_files.read_export(spark, invoice_file, RECEIVABLES).count() == ROWS


def test_multiline_row_is_split_into_blocks(monkeypatch):
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 100)
    record_batch = pa.record_batch(
        {"file": ["f"], "split": [0], "data": [b"a,b\r" * 1000]}
    )
    blocks = list(text_blocks.group_lines_into_blocks(iter([record_batch]), b"\n"))
    assert b"".join(block["data"] for block in blocks) == b"a,b\r" * 1000 + b"\n"
    assert [block["part"] for block in blocks] == list(range(len(blocks)))
    assert all(
        len(block["data"]) < 200 and block["data"].startswith(b"a") for block in blocks
    )


@pytest.mark.parametrize("size", [1, 3, 50])
def test_chunks_are_merged_into_line_aligned_blocks(monkeypatch, size):
    monkeypatch.setattr(text_blocks, "BLOCK_BYTES", 20)
    data = b"".join(
        random.Random(size).choices([b"a", b"b" * 30, b"\n", b"\r", b"\r\n"], k=400)
    )
    chunks = (data[start : start + size] for start in range(0, len(data), size))
    batches = (
        pa.record_batch({"file": ["f"], "split": [0], "data": [chunk]})
        for chunk in chunks
    )
    blocks = [
        block["data"] for block in text_blocks.group_lines_into_blocks(batches, b"")
    ]
    lines = [line for block in blocks for line in block.splitlines(keepends=True)]
    assert lines == data.splitlines(keepends=True)
    assert max(map(len, blocks)) <= 2 * 20 + size + max(map(len, lines))


@pytest.mark.parametrize("run_bytes", [1, 10, 1000])
def test_runs_preserve_records_for_both_initial_quote_states(monkeypatch, run_bytes):
    monkeypatch.setattr(csv_runs, "RUN_BYTES", run_bytes)
    rng = random.Random(run_bytes)
    tokens = [b'"', b",", b"a", b"\n", b"\r", b',"', b'"\n', b"b\nc"]
    for _ in range(3000):
        data = b"".join(rng.choices(tokens, k=rng.randint(1, 40)))
        continuation = csv_grammar.follow(data, 0, 3, in_quotes=True)
        runs = list(
            csv_runs.split_into_runs(
                data, list(csv_grammar.find_irregular_lines(data, 3)), continuation
            )
        )
        parse_modes = [("records", 0), ("records_after_rest", continuation.end)]
        for count_attr, start_offset in parse_modes[
            : 1 if continuation.state == "broken" else 2
        ]:
            mode_runs = [run for run in runs if getattr(run, count_attr) is not None]
            assert b"".join(run.text + run.line_end for run in mode_runs) == data
            texts, errors, line_numbers = [], [], []
            for run in (run for run in mode_runs if run.start >= start_offset):
                assert getattr(run, count_attr) == sum(map(bool, texts))
                first_line = run.line - csv_grammar.count_lines(data[:start_offset])
                texts += (
                    (run.text + run.line_end).splitlines()
                    if run.size > 1
                    else [run.text]
                )
                errors += [run.verdict] * run.size
                line_numbers += range(first_line, first_line + run.size)
            assert (texts, errors, line_numbers) == csv_grammar.split_records(
                data[start_offset:], 3
            )
