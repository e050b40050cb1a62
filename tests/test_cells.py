"""Test cell parsing and normalization. All values, including malformed ones, are synthetic."""

import csv
import io
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark.functions import amounts, dates, names, records, text
from ledgerspark.operators import date_repair, normalize

hypothesis_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def read(spark, transform, cells):
    df = spark.createDataFrame(list(enumerate(cells)), "n int, cell string")
    return [
        row.cell
        for row in sorted(transform(df, ["cell"]).collect(), key=lambda row: row.n)
    ]


def rule_to_transform(rule):
    return lambda df, columns: normalize.apply_rules(df, columns, rule)


def assert_step_outputs(spark, transform, cases):
    assert dict(zip(cases, read(spark, transform, list(cases)), strict=True)) == cases


def test_parses_dates_month_first_and_nulls_invalid_dates(spark):
    july_ninth = [
        "07/09/2023",
        "7/9/2023",
        "09-JUL-2023",
        " july 9, 2023\xa0",
        "2023-7-9 1:2:3",
    ]
    invalid = [
        "02/30/2023",
        "13/13/2023",
        "7/9/23",
        "2023-07-09x",
        "0000-01-01",
        "",
        None,
    ]
    cases = {**dict.fromkeys(july_ninth, date(2023, 7, 9)), **dict.fromkeys(invalid)}
    assert_step_outputs(
        spark, normalize.normalize_dates, {**cases, "19/07/2023": date(2023, 7, 19)}
    )


def test_date_formats_are_configurable(spark):
    parse_day_first = rule_to_transform(
        lambda col: dates.parse_date(col, ["d/M/yyyy", "dd.MM.yyyy"])
    )
    cases = {
        "01/05/2024": date(2024, 5, 1),
        "02.05.2024": date(2024, 5, 2),
        "02x05x2024": None,
    }
    assert_step_outputs(spark, parse_day_first, cases)
    with pytest.raises(ValueError, match="QQ"):
        dates.parse_date(F.col("cell"), ["QQ yyyy"])


def test_recovers_free_form_dates_and_preserves_standard_formats(spark):
    may_third = [
        "3rd of May 2024",
        "Friday, the 3rd of May, 2024",
        "May 3rd '24",
        "2024.05.03",
        "5-3-24",
        "03May2024",
        "2024-May-03",
        "2024-05-03T17:45:00.123+02:00",
        "5/3/2024 at 5:45 PM",
        "20240503 17:45",
        "20240503T101500",
        "3 May 2024 10:15 EST",
        "Fri, 3 May 24, 10:15PMCEST",
    ]
    unchanged = ["5/3/2024", "31st of April 2024", "13.13.24", "5.3.24 25:00"]
    unchanged += ["Mayhem 3 2024", "####", "7", None]
    cases = {
        **dict.fromkeys(may_third, "2024-05-03"),
        **{cell: cell for cell in unchanged},
        "25.12.99": "1999-12-25",
        "1.2.74": "2074-01-02",
        "1.2.75": "1975-01-02",
        "Sept. 9, 2024": "2024-09-09",
        "45415": "45415",
    }
    assert_step_outputs(
        spark, lambda df, _: date_repair.recover_dates(df, "cell"), cases
    )


def test_parses_spreadsheet_serial_dates_when_enabled(spark):
    def recover(df, columns):
        return date_repair.recover_dates(df, *columns, spreadsheet_days=True)

    assert_step_outputs(
        spark,
        recover,
        {"45415": "2024-05-03", "2024.05.03": "2024-05-03", "123": "123"},
    )


def test_normalizes_plain_and_currency_amounts(spark):
    common_cases = {
        **dict.fromkeys(["0", " 0\t", "(5)", "5-", "12 USD", "15d"]),
        **dict.fromkeys(["1_000", "inf", "٣", "$", None]),
        **dict.fromkeys(["1e16", "9999999999999999.995", "1e999999999999"]),
        **dict.fromkeys(["0.00", "$0", "0e50", "1e-999999999", "0.004"], Decimal(0)),
        "-$5": Decimal(-5),
        "1e3": Decimal(1000),
        "-1.005": Decimal("-1.01"),
        "9,999,999,999,999,999.99": Decimal("9999999999999999.99"),
    }
    currency_cases = {"£1 200.50": Decimal("1200.50"), "€1.234,56": Decimal("1.23")}
    assert_step_outputs(
        spark,
        normalize.normalize_amounts,
        {**common_cases, **dict.fromkeys(currency_cases)},
    )
    assert_step_outputs(
        spark, normalize.normalize_currency_amounts, {**common_cases, **currency_cases}
    )


def test_missing_markers_require_exact_untrimmed_match(spark):
    unchanged = {cell: cell for cell in [" NA", "na", " ", "N/A,NA"]}
    assert_step_outputs(
        spark,
        normalize.mark_missing,
        {**dict.fromkeys(text.MISSING_MARKERS), **unchanged},
    )


def test_strip_removes_only_surrounding_whitespace(spark):
    padded = {
        cell: "a" for space in text.WHITE_SPACE for cell in (f"{space}a", f"a{space}")
    }
    unchanged = {
        cell: cell for cell in ["", "!", "~", "a b", "\x00é", "\u200bà", "\x7f", None]
    }
    assert_step_outputs(
        spark,
        rule_to_transform(text.strip),
        {**padded, **unchanged, text.WHITE_SPACE: ""},
    )


def test_title_case_changes_only_letter_case(spark):
    cases = {
        "a_ b_c __ d_": "A_ B_C __ D_",
        "3rd a&b LLP": "3Rd A&B Llp",
        "$1 x\\y": "$1 X\\Y",
    }
    assert_step_outputs(spark, rule_to_transform(text.title_case), cases)


def test_fingerprints_distinguish_field_boundaries_and_nulls(spark):
    long_prefix = "x" * 5000
    rows = [
        ("a,b", "c"),
        ("a", "b,c"),
        ("a", None),
        (None, "a"),
        ("a", ""),
        (None, None),
    ]
    rows += [(long_prefix + "1", ""), (long_prefix + "2", "")]
    df = spark.createDataFrame(rows * 2, "first string, second string")
    assert df.select(text.fingerprint(df.columns)).distinct().count() == len(rows)


def test_normalizes_account_codes(spark):
    assert_step_outputs(
        spark,
        rule_to_transform(text.digits_code),
        {"acc-0400": "0400", "4000.10": "400010", "misc": None},
    )
    assert_step_outputs(
        spark,
        rule_to_transform(text.upper_code),
        {" acc-0400": "ACC-0400", " ": "", None: None},
    )


def test_derives_customer_keys_from_names(spark):
    cases = {
        "A. B. Ltd.": "ab",
        "Ltd": "ltd",
        "Ltd Inc": "ltd",
        "Zinc": "zinc",
        "Öl-3": "öl3",
    }
    assert_step_outputs(
        spark, rule_to_transform(names.customer_key), {**cases, "???": None, None: None}
    )


@hypothesis_settings
@given(
    st.lists(
        st.text("abZéЖ振 _'-3&\t\n\xa0$\\𐐨", max_size=12), min_size=80, max_size=80
    )
)
def test_title_case_capitalises_each_run_of_letters(spark, cells):
    def to_title_case(cell):
        return "".join(
            "".join(run).capitalize() for _, run in groupby(cell.strip(), str.isalpha)
        )

    assert read(spark, normalize.normalize_text, cells) == [
        to_title_case(cell) for cell in cells
    ]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a,"\\\n é', max_size=4), min_size=2, max_size=4), min_size=60
    )
)
def test_split_record_round_trips_csv_writer_output(spark, rows):
    def to_csv_record(cells):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(cells)
        return buffer.getvalue().removesuffix("\r\n")

    split = rule_to_transform(
        lambda col: F.transform(records.split_record(col), records.unquote)
    )
    assert read(spark, split, [to_csv_record(cells) for cells in rows]) == rows


def test_very_long_cells_are_not_truncated(spark):
    record = '"' + 'a"" ' * 200_000 + '",z'
    split = rule_to_transform(
        lambda col: F.transform(records.split_record(col), records.unquote)
    )
    assert read(spark, split, [record]) == [['a" ' * 200_000, "z"]]
    assert read(spark, normalize.normalize_text, ["a-" * 200_000]) == ["A-" * 200_000]


def test_percentages_avoid_double_rounding(spark):
    pairs = [
        ("0.05", "100"),
        ("-0.05", "100"),
        ("499999.99", "1e9"),
        ("2", "3"),
        ("1e20", "0.01"),
    ]
    rows = [(Decimal(part), Decimal(whole)) for part, whole in [*pairs, ("1", "0")]]
    percentages_df = spark.createDataFrame(
        rows, "part decimal(28,2), whole decimal(28,2)"
    ).select(amounts.percent(F.col("part"), F.col("whole")))
    with localcontext() as context:
        context.prec = 60
        expected = [
            (100 * a / b).quantize(Decimal("0.1"), ROUND_HALF_UP) for a, b in rows[:-1]
        ]
    assert [row[0] for row in percentages_df.collect()] == [*expected, None]
