"""Find CSV record boundaries within a block of complete lines.

Lines end with CRLF, LF or CR. A quoted cell extends to its closing quote, which must end the cell;
embedded quotes are escaped by doubling. A record may span lines only if it has exactly as many
cells as the header and does not exceed ``MAX_RECORD_BYTES``. Any other line with an unclosed quote
or invalid quoting is treated as a single malformed record, and parsing resumes on the next line.
A stray quote therefore invalidates one line rather than the rest of the file.
"""

import re
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

BAD_QUOTES = "bad_quotes"
TOO_LONG = "too_long"
MAX_RECORD_BYTES = 64 << 20

_LINE = re.compile(rb"[^\r\n]*+(?:\r\n?|\n|\Z)")
_QUOTED_TEXT = re.compile(rb'(?:[^"]++|"")*+')
_PLAIN_TEXT = re.compile(rb"[^,\r\n]*+")


class ParseExtent(NamedTuple):
    """The result of parsing cells up to offset ``end``, past ``commas`` delimiters.

    ``state`` is ``ends`` for a complete record, ``broken`` for an invalid one, or ``open`` if the
    block ends inside a quoted cell.
    """

    state: str
    end: int
    commas: int


class IrregularRecord(NamedTuple):
    """A multiline record, or a malformed record with its error code in ``fault``.

    If ``open_cells`` is nonzero, the error applies only if later blocks do not complete the record.
    """

    start: int
    end: int
    fault: str | None
    open_cells: int = 0


def follow(
    data: bytes, position: int, max_cells: int, *, in_quotes: bool = False
) -> ParseExtent:
    """Parse cells from the start of a record or from inside a quoted cell.

    A record with more than ``max_cells`` cells is reported as ``broken``.
    """
    for comma_count in range(max_cells):
        if in_quotes or data.startswith(b'"', position):
            position = _QUOTED_TEXT.match(data, position + (not in_quotes)).end() + 1
            if position > len(data):
                return ParseExtent("open", len(data), comma_count)
        else:
            position = _PLAIN_TEXT.match(data, position).end()
        if data[position : position + 1] in (b"", b"\r", b"\n"):
            return ParseExtent("ends", _LINE.match(data, position).end(), comma_count)
        if not data.startswith(b",", position):
            break
        position, in_quotes = position + 1, False
    return ParseExtent("broken", position, max_cells)


def find_irregular_lines(data: bytes, width: int) -> Iterator[IrregularRecord]:
    """Yield a candidate record starting at each line that is not a valid record on its own."""
    position = 0
    valid_lines_pattern = _compile_valid_lines_pattern(width)
    while (start := valid_lines_pattern.match(data, position).end()) < len(data):
        position = _LINE.match(data, start).end()
        line_extent = follow(data[start:position], 0, position - start + 1)
        record_extent = (
            follow(data, start, width) if line_extent.state == "open" else line_extent
        )
        within_limit = record_extent.end - start <= MAX_RECORD_BYTES
        if line_extent.state == "ends":
            yield IrregularRecord(start, position, TOO_LONG)
        elif (
            record_extent.state == "ends"
            and record_extent.commas + 1 == width
            and within_limit
        ):
            yield IrregularRecord(start, record_extent.end, None)
        else:
            open_cells = (
                record_extent.commas + 1 if record_extent.state == "open" else 0
            )
            yield IrregularRecord(start, position, BAD_QUOTES, open_cells)


def filter_record_starts(
    candidates: Iterable[IrregularRecord], position: int
) -> Iterator[IrregularRecord]:
    """Yield the candidates that start a record, given a record boundary at ``position``."""
    for candidate in candidates:
        if candidate.start >= position:
            yield candidate
            position = candidate.end


def split_records(
    data: bytes, width: int
) -> tuple[list[bytes], list[str | None], list[int]]:
    """Return each record's text, error code and 0-based first line for a self-contained block."""
    texts = []
    errors = []
    line_numbers = []
    position = 0
    line_number = 0
    sentinel = IrregularRecord(len(data), len(data), None)
    for start, end, error, _ in [
        *filter_record_starts(find_irregular_lines(data, width), 0),
        sentinel,
    ]:
        valid_lines = data[position:start].splitlines()
        texts += [*valid_lines, data[start:end].rstrip(b"\r\n")]
        errors += [*[None] * len(valid_lines), error]
        line_numbers += range(line_number, line_number + len(valid_lines) + 1)
        position = end
        line_number = line_numbers[-1] + count_lines(data[start:end])
    return texts[:-1], errors[:-1], line_numbers[:-1]


def find_line_boundaries(data: bytes, size: int) -> Iterator[int]:
    """Yield offsets from 0 to the end, each at the first line boundary over ``size`` bytes ahead."""
    yield (position := 0)
    while position < len(data):
        yield (position := _LINE.match(data, position + size).end())


def count_lines(data: bytes) -> int:
    """Count the line terminators."""
    return data.count(b"\n") + data.count(b"\r") - data.count(b"\r\n")


def count_filled_lines(data: bytes) -> int:
    """Count the non-empty lines."""
    lines = data.splitlines()
    return len(lines) - lines.count(b"")


@cache
def _compile_valid_lines_pattern(width: int) -> re.Pattern[bytes]:
    cell_pattern = rb'(?:[^",\r\n][^,\r\n]*+|"(?:[^"\r\n]++|"")*+"|)'
    return re.compile(
        rb"(?:%b(?:,%b){0,%d}(?:\r\n?|\n|\Z))*+"
        % (cell_pattern, cell_pattern, width - 1)
    )
