"""Split text of any size into blocks of complete lines, preserving the original line endings.

Each block is a row with its source ``file``, its position in that file (``split`` and ``part``),
and its ``data``.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    left,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    stack,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from ledgerspark.operators.ordering import with_previous
from ledgerspark.operators.skew import join_lookup
from ledgerspark.session import get_shuffle_partitions
from ledgerspark.sources.csv_grammar import find_line_boundaries

# Bounds Python worker memory to a few copies of one block, regardless of split size.
BLOCK_BYTES = 4 << 20
# An Arrow batch has thousands of rows, so rows must be short to keep it smaller than a block.
SLICE_BYTES = 256
BYTE_ORDER_MARK = "\ufeff"

# A chunk's first complete line. A trailing CR does not count: the next chunk may start with LF.
_FIRST_LINE = r"\A[^\r\n]*+(?:\r?\n|\r(?!\z))"
_LINE = r"[^\r\n]*+(?:\r\n?|\n)|[^\r\n]++"
_BEFORE_ALL_PIECES = -(1 << 63)


def with_source_metadata(scan_df: DataFrame, line_sep: bytes) -> DataFrame:
    """Add file and split metadata to each row of a text scan, and restore its ``line_sep``."""
    return scan_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "_metadata.file_size",
        f"concat(binary(value), X'{line_sep.hex()}') AS data",
    )


def split_into_slices(lines_df: DataFrame) -> DataFrame:
    """Split ``data`` into rows of at most ``SLICE_BYTES``, preserving order."""

    def slice_binary(data: Column) -> Column:
        offsets = sequence(lit(1), octet_length(data), lit(SLICE_BYTES))
        return transform(offsets, lambda offset: substring(data, offset, SLICE_BYTES))

    # A lambda argument copies the bytes once; a column reference would copy them for every slice.
    return lines_df.withColumn(
        "data", explode(transform(array("data"), slice_binary)[0])
    )


def group_lines_into_blocks(
    batches: Iterator[pa.RecordBatch], line_sep: bytes = b""
) -> Iterator[dict]:
    """Concatenate a partition's rows into blocks of complete lines.

    Input rows may be split at any byte. ``line_sep`` is appended to each row.
    """

    def iter_segments() -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            run_ends = [
                pc.run_end_encode(batch[name]).run_ends for name in ("file", "split")
            ]
            offsets = np.append(0, np.union1d(*run_ends))
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["data"]), line_sep
            )
            sources = batch.drop_columns("data").take(offsets[:-1])
            yield from zip(sources.to_pylist(), texts.to_pylist(), strict=True)

    def iter_blocks(segments: Iterator[tuple[dict, bytes]]) -> Iterator[bytes]:
        buffer = []
        for _, text in segments:
            text += line_sep
            # A trailing CR may be the first half of a CRLF.
            end = max(text.rfind(b"\n"), text.rfind(b"\r", 0, -1)) + 1
            if end and sum(map(len, buffer)) + end >= BLOCK_BYTES:
                data, buffer = b"".join([*buffer, text[:end]]), [text[end:]]
                offsets = find_line_boundaries(
                    data, len(data) // (len(data) // BLOCK_BYTES)
                )
                yield from (data[start:stop] for start, stop in pairwise(offsets))
            else:
                buffer.append(text)
        if any(buffer):
            yield b"".join(buffer)

    for source, segments in groupby(iter_segments(), key=lambda segment: segment[0]):
        for part, data in enumerate(iter_blocks(segments)):
            yield {**source, "part": part, "data": data}


def align_chunks_to_lines(
    chunks_df: DataFrame, file: str, block_bytes: int
) -> DataFrame:
    """Reassemble a file's lines from arbitrarily split ``content`` chunks ordered by ``piece_id``.

    Lines keep their endings and are grouped by block, as :func:`group_lines_into_blocks` requires.
    Chunks are sampled by hash to start a new block after their first line ending. The probability
    is proportional to chunk size, so blocks average ``block_bytes``, or less if that would leave
    tasks idle.
    """
    total_bytes = chunks_df.agg(F.sum(octet_length("content"))).first()[0] or 0
    target_bytes = min(
        block_bytes,
        1 + total_bytes // (2 * get_shuffle_partitions(chunks_df.sparkSession)),
    )
    content = col("content")
    first_line = regexp_extract("content", _FIRST_LINE, 0)
    is_sampled = pmod(xxhash64("piece_id"), lit(target_bytes)) < octet_length(content)
    new_block_id = when(is_sampled & (first_line != ""), col("piece_id"))
    block_starts_df = chunks_df.select("piece_id", new_block_id.alias("own"))
    block_ids_df = with_previous(
        block_starts_df, [], ["piece_id"], {"before": col("own")}
    )

    split_pos = length(when(isnull("own"), content).otherwise(first_line))
    prev_block_id = coalesce("before", lit(_BEFORE_ALL_PIECES))
    parts = stack(
        lit(2),
        prev_block_id,
        left(content, split_pos),
        "own",
        substr(content, split_pos + 1),
    )
    text = array_join(sort_array(collect_list(struct("piece_id", "text"))).text, "")
    text_without_bom = regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", "")
    data = when(col("split") == _BEFORE_ALL_PIECES, text_without_bom).otherwise(text)
    lines = regexp_extract_all(make_valid_utf8("data"), lit(_LINE), 0).cast(
        "array<binary>"
    )
    return (
        join_lookup(chunks_df, block_ids_df, ["piece_id"])
        .select("piece_id", parts.alias("split", "text"))
        .filter("text != ''")
        .groupBy("split")
        .agg(data.alias("data"))
        .select(lit(file).alias("file"), "split", explode(lines).alias("data"))
    )
