"""Repair of dates that the standard parser misinterprets or cannot parse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    concat_ws,
    date_add,
    datediff,
    desc,
    find_in_set,
    get,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    zip_with,
)

from ledgerspark.functions import dates, text
from ledgerspark.operators import normalize
from ledgerspark.operators.ordering import with_previous
from ledgerspark.schemas import LINE_ID
from ledgerspark.sources.scratch import materialize

DATE_FIELDS = ("posting_date", "invoice_date", "due_date")
# Two-digit years at or above this value map to the 1900s.
CENTURY_PIVOT = 75
# Day zero for spreadsheet serial dates.
SPREADSHEET_EPOCH = "1899-12-30"

# Tokens a date string may contain besides its day, month and year.
_CLOCK = (
    r"(?=\d\d?:|\d{6}(?!\d))(2[0-3]|[01]?\d):?([0-5]\d)(?::?([0-5]\d)(?:[.,]\d+)?)?"
)
_TIME = rf"(?:(?<![a-z])t|\s+(?:at\s+)?){_CLOCK}\s*(?:([ap])\.?m\.?(?![a-z]?t\b))?"
_ZONE = r"\s*(?:(?:z|utc|[a-z]{2,3}t)\b)?(?:[+-]\d\d:?(?:\d\d)?)?"
_WEEKDAY = r"\b(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b"
_ORDINAL = r"(?<=\d)(?:st|nd|rd|th)\b"
_NOISE = rf"{_TIME}{_ZONE}|{_WEEKDAY}|{_ORDINAL}|\b(?:the|of)\b"
_SEPARATORS = rf"[-./,'’{text.WHITE_SPACE}]+|(?<=\d)(?=[a-z])|(?<=[a-z])(?=\d)"

_MONTH_NAME = "|".join(
    ["sept", *dates.MONTH_NAMES, *(name[:3] for name in dates.MONTH_NAMES)]
)
_YEAR = r"(\d{4}|\d\d)"
# Style -> (regex for the normalized text, replacement giving "year month day"), in priority order.
_STYLES = {
    "year first": (rf"(\d{{4}}) (\d\d?|{_MONTH_NAME}) (\d\d?)", "$1 $2 $3"),
    "month first": (rf"(\d\d?|{_MONTH_NAME}) (\d\d?) {_YEAR}", "$3 $1 $2"),
    "day first": (rf"(\d\d?) (\d\d?|{_MONTH_NAME}) {_YEAR}", "$3 $2 $1"),
    "compact": (r"(\d{4})(\d\d)(\d\d)", "$1 $2 $3"),
}


def repair_ambiguous_dates(export: DataFrame) -> DataFrame:
    """Resolve ambiguous dates such as ``01/05/2024`` as either month-first or day-first.

    Assumes transaction numbers increase over time. The nearest unambiguous line at or below a
    line's number provides its ``anchor_date``. Day-first is used only if strictly closer to it.
    """
    date_text = col("posting_date")
    day_first = col("day_first_date")
    month_first = col("month_first_date")
    anchor = col("anchor_date")
    lines = normalize.apply_rules(export, ["posting_date"], text.strip).select(
        LINE_ID,
        text.transaction_number(text.strip("transaction_id")).alias("number"),
        dates.parse_date(date_text).alias("month_first_date"),
        dates.parse_alternate_date(date_text).alias("day_first_date"),
    )
    # with_previous reads its input twice; materializing these columns is cheaper than reparsing.
    parsed = materialize(normalize.require(lines, ["month_first_date"]))
    is_ambiguous = day_first.isNotNull()
    # Lines with a null number sort first, so they get no anchor. Within a number, anchors sort
    # before ambiguous lines, and the anchor with the lowest line id sorts last, so it is used.
    anchored = with_previous(
        parsed,
        keys=[],
        order_by=[asc_nulls_first("number"), is_ambiguous, desc(LINE_ID)],
        values={"anchor_date": when(isnotnull("number") & ~is_ambiguous, month_first)},
    )
    use_day_first = F.abs(datediff(day_first, anchor)) < F.abs(
        datediff(month_first, anchor)
    )
    repaired = when(use_day_first, day_first).otherwise(month_first)
    return anchored.filter(is_ambiguous).select(
        LINE_ID, month_first, day_first, anchor, repaired.alias("repaired_date")
    )


def recover_dates(
    export: DataFrame, column: str, *, spreadsheet_days: bool = False
) -> DataFrame:
    """Parse the dates in a column that match none of the standard formats.

    Handles ordinals, weekdays, any separator, two-digit years and times with time zones. Adds
    ``date_text`` (the stripped value) and, where a date was recovered, ``date_style``. The column
    then holds that date in ISO format, so cleaning keeps the line. Ambiguous dates are parsed as
    month-first, consistent with the standard parser.

    Args:
        spreadsheet_days: Also parse five-digit values as spreadsheet serial dates. Off by default,
            because any unrelated number in that range would become a date.
    """
    date_text = col("date_text")
    parts = col("_parts")
    parsed = col("_reading")
    cleaned = regexp_replace(lower(date_text), _NOISE, " ")
    normalized = trim(regexp_replace(cleaned, _SEPARATORS, " "))
    ymd_parts = [
        _reorder_date_parts(parts, pattern, repl) for pattern, repl in _STYLES.values()
    ]
    serial_date = date_add(lit(SPREADSHEET_EPOCH), parts.try_cast("int"))
    candidates = transform(array(*ymd_parts), _parts_to_date)
    if spreadsheet_days:
        candidates = array_append(
            candidates, when(parts.rlike(r"\A[2-7]\d{4}\z"), serial_date)
        )
    matches = zip_with(
        lit([*_STYLES, "spreadsheet"]),
        candidates,
        lambda style, day: when(
            ~day.isNull(), struct(style.alias("style"), day.alias("day"))
        ),
    )
    return (
        export.withColumn("date_text", text.strip(column))
        .withColumn("_parts", when(dates.parse_date(date_text).isNull(), normalized))
        .withColumn("_reading", when(parts.isNotNull(), get(array_compact(matches), 0)))
        .withColumns(
            {
                column: coalesce(parsed.day.cast("string"), column),
                "date_style": parsed.style,
            }
        )
        .drop("_parts", "_reading")
    )


def normalize_date_formats(lines: DataFrame) -> DataFrame:
    """Standardize the ``DATE_FIELDS`` values that :func:`recover_dates` can parse.

    The time is kept without time zone conversion, as it distinguishes otherwise identical postings.
    """
    time_matches = regexp_extract_all(lower("date_text"), lit(_TIME), 0)
    time_of_day = get(transform(time_matches, _format_time), 0)
    for column in [name for name in DATE_FIELDS if name in lines.columns]:
        datetime_text = when(
            isnotnull("date_style"), concat_ws(" ", column, time_of_day)
        )
        lines = recover_dates(lines, column).withColumn(
            column, coalesce(datetime_text, column)
        )
    return lines.drop("date_text", "date_style")


def get_recovered_lines(export: DataFrame, column: str) -> DataFrame:
    """Return only the lines for which :func:`recover_dates` recovered a date."""
    return normalize.require(recover_dates(export, column), ["date_style"])


def _reorder_date_parts(parts: Column, pattern: str, replacement: str) -> Column:
    regex = rf"\A{pattern}\z"
    return when(
        parts.rlike(regex), split(regexp_replace(parts, regex, replacement), " ")
    )


def _parts_to_date(year_month_day: Column) -> Column:
    year, month, day = (year_month_day[index] for index in range(3))
    century = (
        when(length(year) == 4, "")
        .when(year >= str(CENTURY_PIVOT), "19")
        .otherwise("20")
    )
    abbrevs = lit(",".join(name[:3] for name in dates.MONTH_NAMES))
    month_num = coalesce(
        month.try_cast("int"), find_in_set(substring(month, 1, 3), abbrevs)
    )
    iso_date = concat_ws("-", concat(century, year), month_num, day)
    return when(year != "0000", iso_date.try_cast("date"))


def _format_time(time: Column) -> Column:
    hour, minute, second, am_pm = (
        regexp_extract(time, _TIME, group) for group in range(1, 5)
    )
    hours = hour.cast("int")
    hours = (
        when(am_pm == "", hours)
        .when(am_pm == "a", hours % 12)
        .otherwise(hours % 12 + 12)
    )
    return concat_ws(":", hours, minute, lpad(second, 2, "0"))
