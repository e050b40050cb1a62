"""Tests date parsing for a manually maintained ledger against a pure-Python reference parser."""

import re
from contextlib import suppress
from datetime import datetime

from ledgerspark.operators import cleaning
from ledgerspark.queries import quality
from ledgerspark.schemas import LEDGER
from ledgerspark.sources.datasets import read_dataset

WEEKDAY = r"(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*,? +"
TIME_OF_DAY = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?|(?:[01]\d|2[0-3])[0-5]\d[0-5]\d"
TIMEZONE = r"z|utc|[a-z]{2,3}t|[+-]\d\d(?::?\d\d)?"
DATETIME_PATTERN = re.compile(
    rf"(?:{WEEKDAY})?(.+?)(?:(?:t|,? +)(?:{TIME_OF_DAY})(?:\.\d+)?(?: ?[ap]m)?(?: ?(?:{TIMEZONE}))?)?"
)
DATE_FORMAT_TEMPLATES = (
    "%Y {month} %d",
    "{month} %d %Y",
    "%d {month} %Y",
    "{month} %d %y",
    "%d {month} %y",
)
DATE_FORMATS = [
    template.format(month=month)
    for template in DATE_FORMAT_TEMPLATES
    for month in ("%m", "%b", "%B")
]


def parse_reference_date(raw_date):
    match = DATETIME_PATTERN.fullmatch((raw_date or "").strip().lower())
    date_text = (
        re.sub(r"(?<=\d)(?:st|nd|rd|th)| of|(?<=sep)t\b", "", match[1]) if match else ""
    )
    date_text = re.sub(
        r"[-./, ]+", " ", re.sub(r"\A(\d{4})(\d\d)(\d\d)\Z", r"\1 \2 \3", date_text)
    )
    for date_format in DATE_FORMATS:
        with suppress(ValueError):
            parsed = datetime.strptime(date_text, date_format).date()
            is_before_pivot_year = date_format.endswith("y") and parsed.year < 1975
            return parsed.replace(year=parsed.year + 100 * is_before_pivot_year)
    return None


def test_posting_dates_in_common_formats_match_reference_parser(spark, small_data):
    raw_df = read_dataset(spark, small_data, "manual_export")
    standard_dates = dict(
        cleaning.clean_ledger(raw_df).select("line_id", "posting_date").collect()
    )
    rows = (
        cleaning.deduplicate_lines(raw_df, LEDGER)
        .filter("account_code RLIKE '[0-9]'")
        .collect()
    )
    expected = {
        row.line_id: parsed
        for row in rows
        if (parsed := parse_reference_date(row.posting_date))
    }
    actual_df = quality.clean_manual_ledger(spark, small_data).select(
        "line_id", "posting_date"
    )
    assert dict(actual_df.collect()) == {**expected, **standard_dates}
    assert len(expected) > 2 * len(standard_dates)
