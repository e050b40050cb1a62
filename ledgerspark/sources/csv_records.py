"""Read CSV records in parallel, with results independent of file size and split boundaries.

Spark's built-in reader assigns each multiline file to a single task and silently repairs malformed
records. This module instead reads all files in splits, as plain text. A single pass summarizes
each block of lines to resolve its record boundaries (see ``csv_outlines``) and materializes it as
short runs (see ``csv_runs``). Spark SQL then splits the runs into records, so the text is never
sent back to Python and only cross-block records need a shuffle.
"""

import hashlib
import json
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    isnotnull,
    lit,
    make_valid_utf8,
    posexplode,
    rtrim,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerspark.session import get_size_setting_bytes
from ledgerspark.sources import csv_grammar as grammar
from ledgerspark.sources import text_blocks
from ledgerspark.sources.csv_outlines import BlockPlan, summarize_block, plan_files
from ledgerspark.sources.csv_runs import split_into_runs
from ledgerspark.sources.folders import UniqueFolder, exists
from ledgerspark.sources.scratch import materialize_and_measure
from ledgerspark.sources.shipping import ship_package

# Line and record numbers are 1-based within each file. The line number is the record's first line,
# and the record number counts only non-empty records.
RECORD_SCHEMA = (
    StructType()
    .add("file", "string")
    .add("line_number", "long")
    .add("record_number", "long")
    .add("records_in_earlier_files", "long")
    .add("csv_text", "string")
    .add("verdict", "string")
)
_RUN_SCHEMA = (
    "block binary, file string, start long, line long, size int, verdict string, records long, "
    "records_after_rest long, text binary, line_end binary, outline string"
)
_SPAN_SCHEMA = (
    "block binary, records_in_earlier_files long, span_start long, span_stop long"
)
_RECORD_SPAN_SCHEMA = f"{_SPAN_SCHEMA}, lines_before long, records_before long, malformed long, after_rest boolean"
_FRAGMENT_SCHEMA = f"{_SPAN_SCHEMA}, line_number long, record_number long, block_order long, after_rest boolean"
_RUNS_PER_BATCH = 4096
_MIN_TASK_RECORDS = 4000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class Records:
    """CSV records conforming to ``RECORD_SCHEMA``, including empty lines and headers.

    Attributes:
        count: Number of non-empty records, excluding headers.
        malformed: Records with a non-null ``verdict``, available without rereading all the others.
    """

    all: DataFrame
    count: int
    malformed: DataFrame
    malformed_count: int


def read_records(
    spark: SparkSession, path: str | list[str], width: int, line_end: bytes = b"\n"
) -> Records:
    """Read records from files, directories or globs whose header has ``width`` cells.

    Args:
        line_end: Separator used to align input splits. All line terminators are recognized
            regardless of this value.
    """
    lines_df = spark.read.text(path, lineSep=line_end.decode())
    return _parse_records(text_blocks.with_source_metadata(lines_df, line_end), width)


def read_chunked_records(
    chunks_df: DataFrame, file: str, width: int, block_bytes: int = 8 << 20
) -> Records:
    """Read records from a single file stored as rows of ``piece_id`` and ``content``."""
    return _parse_records(
        text_blocks.align_chunks_to_lines(chunks_df, file, block_bytes), width
    )


def stream_records(
    spark: SparkSession,
    input_dir: str,
    staging_dir: str,
    read_batch: Callable[[list[str]], DataFrame],
    files_per_batch: int,
) -> tuple[DataStreamWriter, DataFrame]:
    """Return a writer that stages records from incoming files, and a stream of the staged records.

    A streaming query cannot collect block summaries mid-plan, so the writer streams only paths and
    calls ``read_batch`` to parse each micro-batch in parallel. Each batch is published to
    ``staging_dir`` atomically and exactly once, with the file modification time as ``received_at``.
    """

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = [
            _GLOB_CHARACTER.sub(r"\\\g<0>", row.path) for row in batch_df.collect()
        ]
        batch_dir = f"{staging_dir}/batch-{batch_id:08d}"
        if not paths or exists(spark, batch_dir):
            return
        file_times_df = spark.read.load(paths, "binaryFile").selectExpr(
            "_metadata.file_path AS file",
            "CAST(modificationTime AS timestamp_ntz) AS received_at",
        )
        temp_dir = UniqueFolder(spark, f"{staging_dir}/_draft")
        read_batch(paths).join(broadcast(file_times_df), "file", "left").write.parquet(
            temp_dir.location
        )
        temp_dir.publish(batch_dir)

    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    writer = (
        reader.load(input_dir, "binaryFile")
        .select("path")
        .writeStream.foreachBatch(stage_batch)
    )
    schema = StructType([*RECORD_SCHEMA]).add("received_at", "timestamp_ntz")
    return writer, spark.readStream.schema(schema).parquet(f"{staging_dir}/batch-*")


def _parse_records(lines_df: DataFrame, width: int) -> Records:
    spark = lines_df.sparkSession
    ship_package(spark)
    schema = StructType.fromDDL(_RUN_SCHEMA)
    build_runs = partial(_spill_runs, width=width, schema=to_arrow_schema(schema))
    summarized_df = text_blocks.split_into_slices(lines_df).mapInArrow(
        build_runs, schema
    )
    runs_df, json_summaries = materialize_and_measure(
        summarized_df, collect_set("outline")
    )
    plans, record_count = plan_files(json_summaries or [], width)

    records_df = in_block_df = _extract_in_block_records(runs_df, plans)
    if any(plan.fragments for plan in plans.values()):
        records_df = records_df.unionByName(
            _assemble_cross_block_records(runs_df, plans)
        )
    # With few splits, repartition to use idle cores: parsing cells costs far more than the shuffle.
    num_partitions = min(
        spark.sparkContext.defaultParallelism, record_count // _MIN_TASK_RECORDS
    )
    if num_partitions > 2 * len(
        {(file, split) for file, split, _ in map(json.loads, plans)}
    ):
        records_df = records_df.repartition(num_partitions, "line_number")
    if not (malformed_count := sum(plan.cut.malformed for plan in plans.values())):
        return Records(records_df, record_count, records_df.limit(0), 0)
    return Records(
        records_df,
        record_count,
        in_block_df.where(isnotnull("verdict")),
        malformed_count,
    )


def _spill_runs(
    batches: Iterator[pa.RecordBatch], width: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Spill a partition's runs to a temporary file and yield them once all input is consumed.

    This avoids a deadlock when the worker's socket buffers fill up in both directions.
    """
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with tempfile.TemporaryFile() as spill_file:
        with pa.ipc.new_stream(spill_file, schema, options=options) as writer:
            for run_batch in _iter_run_batches(batches, width, schema):
                writer.write_batch(run_batch)
        spill_file.seek(0)
        yield from pa.ipc.open_stream(
            spill_file, options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def _iter_run_batches(
    batches: Iterator[pa.RecordBatch], width: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's runs block by block, attaching each block's summary to its first run."""
    for block in text_blocks.group_lines_into_blocks(batches):
        irregular_records = list(grammar.find_irregular_lines(block["data"], width))
        summary = summarize_block(block, irregular_records, width)
        source_fields = _hash_block_key(json.dumps(summary.key)), block["file"]
        summary_values = chain([json.dumps(summary)], repeat(None))
        runs = split_into_runs(block["data"], irregular_records, summary.rest)
        while rows := [
            (*source_fields, *run, next(summary_values))
            for run in islice(runs, _RUNS_PER_BATCH)
        ]:
            yield _to_record_batch(rows, schema)


def _extract_in_block_records(
    runs_df: DataFrame, plans: Mapping[str, BlockPlan]
) -> DataFrame:
    """Extract the records that are fully contained in a single block."""
    spans = [
        (key, plan.records_in_earlier_files, *plan.cut) for key, plan in plans.items()
    ]
    # The split limit keeps multiline records intact.
    record_texts = F.split(_decode_utf8(col("text")), r"\r\n?|\n", col("size"))
    records_df = _filter_runs_by_spans(runs_df, spans, _RECORD_SPAN_SCHEMA).select(
        "*", posexplode(record_texts).alias("n", "csv_text")
    )
    return records_df.selectExpr(
        "file",
        "lines_before + line + n + 1 AS line_number",
        "records_before + records + if(csv_text = '', 0, n + 1) AS record_number",
        "records_in_earlier_files",
        "csv_text",
        "verdict",
    )


def _assemble_cross_block_records(
    runs_df: DataFrame, plans: Mapping[str, BlockPlan]
) -> DataFrame:
    """Reassemble cross-block records from their fragments. These records are always valid."""
    fragments = [
        (
            key,
            plan.records_in_earlier_files,
            *fragment,
            block_order,
            plan.cut.after_rest,
        )
        for block_order, (key, plan) in enumerate(plans.items())
        for fragment in plan.fragments
    ]
    run_struct = struct(
        "block_order", "start", _decode_utf8(concat("text", "line_end")).alias("text")
    )
    record_text = rtrim(
        array_join(sort_array(collect_list(run_struct)).text, ""), lit("\r\n")
    )
    return (
        _filter_runs_by_spans(runs_df, fragments, _FRAGMENT_SCHEMA)
        .groupBy("file", "line_number", "record_number", "records_in_earlier_files")
        .agg(record_text.alias("csv_text"), lit(None).cast("string").alias("verdict"))
    )


def _filter_runs_by_spans(
    runs_df: DataFrame, spans: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Return the runs within the given spans, using the parse variant chosen for each block."""
    spark = runs_df.sparkSession
    rows = [(_hash_block_key(key), *span) for key, *span in spans]
    table = pa.table(
        _to_record_batch(rows, to_arrow_schema(StructType.fromDDL(schema_ddl)))
    )
    can_broadcast = table.nbytes <= get_size_setting_bytes(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    )
    spans_df = spark.createDataFrame(table).hint(
        "broadcast" if can_broadcast else "shuffle_hash"
    )
    return (
        runs_df.join(spans_df, "block")
        .withColumn("records", expr("if(after_rest, records_after_rest, records)"))
        .where("records IS NOT NULL AND start >= span_start AND start < span_stop")
    )


def _align_to_record_boundaries(blocks: Iterable[bytes], width: int) -> Iterator[bytes]:
    """Re-split the blocks so that no record crosses a block boundary."""
    buffer = b""
    for block in blocks:
        buffer += block
        irregular_records = grammar.filter_record_starts(
            grammar.find_irregular_lines(buffer, width), 0
        )
        min_start = len(buffer) - grammar.MAX_RECORD_BYTES
        open_starts = (
            record.start
            for record in irregular_records
            if record.open_cells and record.start >= min_start
        )
        if stop := next(open_starts, len(buffer)):
            yield buffer[:stop]
            buffer = buffer[stop:]
    if buffer:
        yield buffer


def _hash_block_key(key: str) -> bytes:
    """Hash a block key so that long paths do not make the plans too large to broadcast."""
    return hashlib.blake2b(key.encode(), digest_size=16).digest()


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[index] for row in rows] for index in range(len(schema))], schema
    )


def _decode_utf8(binary_col: Column) -> Column:
    return make_valid_utf8(binary_col.cast("string"))
