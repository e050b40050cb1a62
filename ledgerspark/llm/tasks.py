"""Helpers for running vectorised code in Spark tasks on batches of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from ledgerspark.llm.arrays import lengths_to_offsets
from ledgerspark.session import get_shuffle_partitions
from ledgerspark.sources.shipping import ship_package

# Sized so that arrays with one entry per byte of a batch fit in the CPU cache.
BLOCK_BYTES = 1 << 18
# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 64
# The bucket count grows with the corpus, so cap the number of tasks per shuffle partition.
_TASKS_PER_PARTITION = 4


def sanitise_text(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts up to ``block_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(
        pc.binary_length(texts).to_numpy() + np.int64(_ROW_BYTES)
    )
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to batches of texts in an Arrow UDF, returning a ``return_type`` column."""
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[batch]).cast(arrow_type) for batch in blocks(texts, block_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and run it twice.
    return arrow_udf(apply_in_batches, return_type).asNondeterministic()(
        sanitise_text(text)
    )


def deal_out(rows: DataFrame, number: Column, count: int) -> DataFrame:
    """Assign buckets 0 to ``count - 1`` to partitions round-robin. Hashing would cause skew."""
    num_partitions = min(
        count, _TASKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    )
    return rows.repartitionById(num_partitions, number)


def group_by_bucket(rows: DataFrame, bucket_col: str, count: int) -> GroupedData:
    """Repartition and group by bucket id (0 to ``count - 1``) for a grouped map UDF."""
    ship_package(rows.sparkSession)
    return deal_out(
        rows.withColumn(bucket_col, col(bucket_col).cast("int")), col(bucket_col), count
    ).groupBy(bucket_col)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema to the Arrow schema that a task's output must match."""
    return to_arrow_schema(DataType.fromDDL(ddl))
