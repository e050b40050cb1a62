"""Resolve record boundaries for every block of a CSV file without a sequential scan.

A block starts either outside or inside quotes. Its task parses both cases and emits a compact
summary. Processing the summaries in file order then gives each block's read plan. Summaries are
serialized as JSON.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from ledgerspark.sources import csv_grammar as grammar
from ledgerspark.sources import text_blocks


class BlockExit(NamedTuple):
    """A candidate ``stop`` offset: the block's end, or the start of a record with ``open_cells``."""

    stop: int
    open_cells: int
    lines: int
    records: int
    malformed: int


class BlockSummary(NamedTuple):
    """The block metadata needed to resolve record boundaries across blocks.

    Attributes:
        rest: The continuation, parsed as if the block starts inside a quoted cell.
        exits, exits_after_rest: Candidate exits in priority order, when parsing from the start of
            the block and from the end of the continuation, respectively.
    """

    key: tuple[str, int, int]
    file_size: int | None
    size: int
    first_byte: int
    last_byte: int
    rest: grammar.ParseExtent
    exits: list[BlockExit]
    exits_after_rest: list[BlockExit]


class RecordSpan(NamedTuple):
    """The byte range of a block's complete records, with the preceding line and record counts.

    ``after_rest`` is true if the block starts inside a record.
    """

    start: int
    stop: int
    lines_before: int
    records_before: int
    malformed: int
    after_rest: bool


class RecordFragment(NamedTuple):
    """The byte range of a block that belongs to the cross-block record at ``line_number``."""

    start: int
    stop: int
    line_number: int
    record_number: int


class BlockPlan(NamedTuple):
    """The read plan for one block."""

    cut: RecordSpan
    fragments: list[RecordFragment]
    records_in_earlier_files: int


def summarize_block(
    block: dict, irregular_records: Sequence[grammar.IrregularRecord], width: int
) -> BlockSummary:
    """Summarize a block from ``text_blocks``, expecting records of ``width`` cells."""
    data = block["data"]

    def iter_exits(position: int) -> Iterator[BlockExit]:
        record_count = malformed_count = 0
        for start, end, error, open_cells in grammar.filter_record_starts(
            irregular_records, position
        ):
            record_count += grammar.count_filled_lines(data[position:start])
            if open_cells:
                line_count = grammar.count_lines(data[:start])
                yield BlockExit(
                    start, open_cells, line_count, record_count, malformed_count
                )
            position = end
            record_count = record_count + 1
            malformed_count = malformed_count + bool(error)
        record_count += grammar.count_filled_lines(data[position:])
        yield BlockExit(
            len(data), 0, grammar.count_lines(data), record_count, malformed_count
        )

    continuation = grammar.follow(data, 0, width, in_quotes=True)
    continuation_exits = (
        list(iter_exits(continuation.end)) if continuation.state != "broken" else []
    )
    key = (block["file"], block["split"], block["part"])
    sizes = (block.get("file_size"), len(data))
    return BlockSummary(
        key,
        *sizes,
        data[0],
        data[-1],
        continuation,
        list(iter_exits(0)),
        continuation_exits
    )


def _parse_block_summary(text: str) -> BlockSummary:
    key, *scalar_fields, continuation, exits, continuation_exits = json.loads(text)
    exit_lists = (
        [BlockExit(*fields) for fields in raw_exits]
        for raw_exits in (exits, continuation_exits)
    )
    return BlockSummary(
        tuple(key), *scalar_fields, grammar.ParseExtent(*continuation), *exit_lists
    )


def plan_files(
    json_summaries: Iterable[str], width: int
) -> tuple[dict[str, BlockPlan], int]:
    """Return the read plans by block key and the count of non-empty records, excluding headers."""
    plans, total_records = {}, 0
    sorted_summaries = sorted(map(_parse_block_summary, json_summaries))
    for _, file_summaries in groupby(
        sorted_summaries, key=lambda summary: summary.key[0]
    ):
        blocks, record_count = list(file_summaries), 0
        file_plans = _plan_file_blocks(blocks, width)
        for block, (span, fragments, record_count) in zip(
            blocks, file_plans, strict=True
        ):
            plans[json.dumps(block.key)] = BlockPlan(span, fragments, total_records)
        total_records += max(record_count - 1, 0)
    return plans, total_records


def _plan_file_blocks(
    blocks: Sequence[BlockSummary], width: int
) -> Iterator[tuple[RecordSpan, list[RecordFragment], int]]:
    """Yield each block's record span and fragments, with a running count of non-empty records."""
    line_count = record_count = 0
    open_record: tuple[int, int] | None = None
    for index, block in enumerate(blocks):
        start = block.rest.end if open_record else 0
        fragments = [RecordFragment(0, start, *open_record)] if open_record else []
        if index and bytes([blocks[index - 1].last_byte, block.first_byte]) == b"\r\n":
            start, line_count = max(start, 1), line_count - 1
        exits = block.exits_after_rest if open_record else block.exits
        block_exit = next(
            candidate
            for candidate in exits
            if _is_valid_exit(candidate, blocks, index, width)
        )
        stop = block_exit.stop - (
            index == len(blocks) - 1 and _has_appended_line_end(blocks)
        )
        span = RecordSpan(
            start,
            stop,
            line_count,
            record_count,
            block_exit.malformed,
            bool(open_record),
        )

        record_count += block_exit.records + bool(block_exit.open_cells)
        if block_exit.open_cells:
            open_record = line_count + block_exit.lines + 1, record_count
            fragments.append(RecordFragment(block_exit.stop, block.size, *open_record))
        elif block.rest.state != "open":
            open_record = None
        line_count += exits[-1].lines
        yield span, fragments, record_count


def _is_valid_exit(
    block_exit: BlockExit, blocks: Sequence[BlockSummary], index: int, width: int
) -> bool:
    """Return whether an exit leaves no record open, or later blocks complete it as a valid one."""
    if not block_exit.open_cells:
        return True
    cell_count = block_exit.open_cells
    size = blocks[index].size - block_exit.stop
    for next_index in range(index + 1, len(blocks)):
        continuation = blocks[next_index].rest
        cell_count = cell_count + continuation.commas
        size = size + continuation.end
        if continuation.state != "open":
            return (
                continuation.state == "ends"
                and cell_count == width
                and size <= grammar.MAX_RECORD_BYTES
            )
    return False


def _has_appended_line_end(blocks: Sequence[BlockSummary]) -> bool:
    """Return whether block assembly appended a terminator to the file's last line.

    The size comparison allows for a byte order mark, which text scans strip.
    """
    size = sum(block.size for block in blocks) - 1
    return blocks[0].file_size in (
        size,
        size + len(text_blocks.BYTE_ORDER_MARK.encode()),
    )
