"""Divide a block of CSV text into short runs of lines that Spark SQL can split into records.

A block has two parse variants: from its start, or after the continuation of a record from the
previous block. The correct one is known only once all blocks are summarized, so runs are emitted
for both. Each variant covers the whole block. Most runs are shared and are emitted only once.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from ledgerspark.sources import csv_grammar as grammar

RUN_BYTES = 64 << 10

_BEFORE_EMPTY_LINES = re.compile(rb"(?:\n|\r(?=\r))[\r\n]++")


class LineRun(NamedTuple):
    """One irregular record, or ``size`` consecutive lines that are all non-empty or all empty.

    Attributes:
        start, line: Byte offset and 0-based line number within the block.
        records, records_after_rest: Number of preceding non-empty records in the block for each
            parse variant, or None if the run is not part of that variant.
        text: The run's bytes, excluding the trailing ``line_end``.
    """

    start: int
    line: int
    size: int
    verdict: str | None
    records: int | None
    records_after_rest: int | None
    text: bytes
    line_end: bytes


def split_into_runs(
    data: bytes,
    irregular_records: Sequence[grammar.IrregularRecord],
    continuation: grammar.ParseExtent,
) -> Iterator[LineRun]:
    """Split a block into runs, given its irregular records and an open record's continuation."""
    entry_offsets = [0] if continuation.state == "broken" else [0, continuation.end]
    records_by_start = {record.start: record for record in irregular_records}
    boundaries = {
        *entry_offsets,
        *records_by_start,
        *(record.end for record in irregular_records),
    }
    boundaries.update(
        grammar.find_line_boundaries(data, RUN_BYTES), _find_empty_line_boundaries(data)
    )

    positions = [0, 0]
    record_counts = [0, 0]
    line_number = 0
    for start, stop in pairwise(sorted(boundaries)):
        line_count = grammar.count_lines(data[start:stop])
        regular_run = stop, line_count + (data[stop - 1] not in b"\r\n"), None
        counts_by_run: dict[tuple, list[int | None]] = {}
        for variant, entry_offset in enumerate(entry_offsets):
            if positions[variant] != start:
                continue
            record = records_by_start.get(start) if start >= entry_offset else None
            end, size, error = (record.end, 1, record.fault) if record else regular_run
            counts_by_run.setdefault((end, size, error), [None, None])[variant] = (
                record_counts[variant]
            )
            positions[variant] = end
            if start >= entry_offset and data[start] not in b"\r\n":
                record_counts[variant] += size
        for (end, size, error), records_before in counts_by_run.items():
            text = data[start:end].removesuffix(b"\n").removesuffix(b"\r")
            yield LineRun(
                start,
                line_number,
                size,
                error,
                *records_before,
                text,
                data[start + len(text) : end]
            )
        line_number += line_count


def _find_empty_line_boundaries(data: bytes) -> Iterator[int]:
    for match in _BEFORE_EMPTY_LINES.finditer(b"\n" + data):
        yield from (match.start(), match.end() - 1)
    # A plan may skip the first byte (half of a split CRLF) and the last (added by block assembly).
    if data.startswith(b"\n"):
        yield 1
    if data.endswith((b"\n\n", b"\n\r", b"\r\r")):
        yield len(data) - 1
