"""File sources, sinks and query helpers shared by the streaming jobs.

Each job owns an output folder, with its checkpoint in ``checkpoint/`` and its result in ``table/``.
A job restarted with the same folder resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerspark.sources.datasets import SCHEMAS
from ledgerspark.sources.versions import VersionedTable

# A snapshot stays readable for this many micro-batches before the running job deletes it.
RETAINED_SNAPSHOTS = 5


def read_dataset_stream(
    spark: SparkSession, folder: str, dataset: str, max_files_per_trigger: int
) -> DataFrame:
    """Stream a dataset's Parquet files from a folder, limiting the files per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[dataset])
    return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``, or processes available data and stops if None."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_append_sink(
    df: DataFrame, output: str, interval: str | None
) -> StreamingQuery:
    """Start appending a stream to the Parquet folder ``table`` with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", f"{output}/table")
    return start(writer, output, interval)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def get_snapshot_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return a job's snapshot table, versioned by batch ID so that replays are idempotent."""
    return VersionedTable(spark, f"{output}/table", keep=RETAINED_SNAPSHOTS)


def read_latest_snapshot(spark: SparkSession, output: str) -> DataFrame | None:
    """Read a job's latest snapshot, or return None if no batch has been committed."""
    return get_snapshot_table(spark, output).latest()
