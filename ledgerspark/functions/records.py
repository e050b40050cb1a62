"""Parse CSV records with a variable number of fields.

``from_csv`` requires one schema for all rows and silently repairs invalid quoting, so it can
neither parse multiple firms' files at once nor detect malformed records.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

# One cell and its trailing comma. Possessive quantifiers avoid a stack overflow on long cells.
_NEXT_CELL = r'\G("(?:[^"]++|"")*+"|(?!")[^,]*+),'


def split_record(record: Column) -> Column:
    """Split a record into cells, preserving quotes and stopping at the first malformed cell."""
    quote_aware = regexp_extract_all(concat(record, lit(",")), lit(_NEXT_CELL), 1)
    return when(record.contains('"'), quote_aware).otherwise(split(record, ","))


def is_well_quoted(record: Column, cells: Column) -> Column:
    """Return whether the cells from :func:`split_record` reconstruct the entire record."""
    return array_join(cells, ",") == record


def unquote(cell: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a cell from :func:`split_record`."""
    inner = substr(cell, lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )


def cell_text(cells_col: str, index: int) -> Column:
    """Return the unquoted cell at a 0-based index of an array column; null if empty or missing."""
    # Files can be wide, so use a SQL expression: one JVM call per column instead of dozens.
    cell = f"get({cells_col}, {index})"
    inner = f"""replace(substr({cell}, 2, length({cell}) - 2), '""', '"')"""
    return expr(f"""CASE WHEN {cell} IN ('', '""') THEN NULL
                 WHEN startswith({cell}, '"') THEN {inner} ELSE {cell} END""")
