"""Data quality reports on which rows cleaning rejects and how cell values are parsed.

Cell-level reports group identical values first so that each distinct value is parsed once.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    length,
    lit,
    struct,
    when,
)

from ledgerspark.functions import dates, text
from ledgerspark.functions.amounts import or_zero, total
from ledgerspark.functions.postings import STANDARD_ACCOUNTS, AccountCodes, net_flow
from ledgerspark.operators import (
    cleaning,
    date_repair,
    mapped_cleaning,
    mapping,
    normalize,
)
from ledgerspark.operators.skew import join_lookup
from ledgerspark.schemas import LEDGER, LINE_ID, TOTAL_TYPE, BookSchema
from ledgerspark.sources.scratch import materialize

# Rejection reason for each required column that fails to parse.
_PARSE_ERROR_REASONS = {
    "posting_date": "bad_date",
    "invoice_date": "bad_date",
    "account_code": "bad_code",
    "amount_due": "bad_amount",
}


def ingest_profile(raw_df: DataFrame, schema: BookSchema) -> DataFrame:
    """Return a one-row summary counting each export line as blank, duplicate, invalid or clean."""
    grouped_df = (
        normalize.mark_missing(raw_df, schema.cells)
        .groupBy(*schema.cells)
        .agg(F.count("*").alias("lines"))
        .withColumn("blank", _blank_reason(schema).isNotNull())
    )
    line_count = col("lines")
    is_blank = col("blank")
    is_invalid = col("fault").isNotNull()
    return _with_parse_error(grouped_df, schema).agg(
        or_zero(F.sum(line_count)).alias("raw_rows"),
        lit(len(schema.cells)).alias("raw_columns"),
        or_zero(F.sum(when(is_blank, line_count))).alias("blank_rows"),
        or_zero(F.sum(when(~is_blank, line_count - 1))).alias("copy_rows"),
        count_if(~is_blank & is_invalid).alias("invalid_rows"),
        count_if(~is_blank & ~is_invalid).alias("clean_rows"),
    )


def rejected_lines(
    raw_df: DataFrame, schema: BookSchema, *, any_date_style: bool = False
) -> DataFrame:
    """Return every line that cleaning rejects, with its ``reason`` and raw values.

    ``copy_of`` is the line ID of a duplicate's first occurrence, and ``bad_value`` is the value
    that failed to parse.
    """
    lines_df = (
        raw_df.withColumn("raw", struct(*schema.cells))
        .transform(normalize.mark_missing, schema.cells)
        .withColumns(
            {
                "blank": _blank_reason(schema),
                "fingerprint": text.fingerprint(schema.cells),
            }
        )
    )
    duplicates_df = (
        lines_df.groupBy("fingerprint")
        .agg(F.min(LINE_ID).alias("first_line"), F.count("*").alias("lines"))
        .filter("lines > 1")
        .drop("lines")
    )
    validated_df = _with_parse_error(lines_df, schema, any_date_style)
    validated_df = validated_df.select(LINE_ID, "fingerprint", "blank", "fault", "raw")
    is_duplicate = col("blank").isNull() & (col("first_line") < col(LINE_ID))
    classified_df = join_lookup(
        validated_df, duplicates_df, ["fingerprint"], "left"
    ).withColumn(
        "reason", coalesce("blank", when(is_duplicate, "copy"), "fault.reason")
    )
    return normalize.require(classified_df, ["reason"]).select(
        LINE_ID,
        "reason",
        when(is_duplicate, col("first_line")).alias("copy_of"),
        when(col("reason") == col("fault.reason"), col("fault.cell")).alias(
            "bad_value"
        ),
        "raw.*",
    )


def find_recovered_postings(raw_df: DataFrame) -> DataFrame:
    """Return the postings that ``any_date_style`` recovers from a fixed-header ledger.

    Each posting includes its ``date_text`` and the detected date style.
    """
    deduplicated_df = cleaning.deduplicate_lines(raw_df, LEDGER)
    return cleaning.to_postings(
        date_repair.get_recovered_lines(deduplicated_df, "posting_date")
    )


def find_recovered_mapped_postings(mapped_df: DataFrame) -> DataFrame:
    """Like :func:`find_recovered_postings`, but use the mapped cleaning rules.

    Recovered postings that those rules treat as duplicates are excluded.
    """
    recovered_df = materialize(
        date_repair.get_recovered_lines(mapped_df, "posting_date")
    )
    normalized_df = date_repair.normalize_date_formats(
        recovered_df.withColumn("posting_date", col("date_text"))
    )
    unmatched_df = mapped_cleaning.find_unmatched_postings(normalized_df, mapped_df)
    return unmatched_df.join(
        recovered_df.select(LINE_ID, "date_text", "date_style"), LINE_ID
    )


def count_cell_values(*sources: tuple[DataFrame, Sequence[str]]) -> DataFrame:
    """Return the distinct stripped values across the given export columns, with ``cell_count``."""
    cell_dfs = [
        df.select(explode(array(*columns)).alias("cell")) for df, columns in sources
    ]
    stripped = text.strip(text.unless_missing(col("cell"))).alias("text")
    counts_df = (
        reduce(DataFrame.unionByName, cell_dfs)
        .groupBy(stripped)
        .agg(F.count("*").alias("cell_count"))
    )
    return normalize.require(counts_df, ["text"])


def profile_date_parsing(counts_df: DataFrame) -> DataFrame:
    """Parse :func:`count_cell_values` output as dates, adding the day-first date if ambiguous."""
    cell = col("text")
    return counts_df.select(
        cell.alias("date_text"),
        dates.date_form(cell).alias("date_form"),
        dates.parse_date(cell).alias("parsed_date"),
        dates.parse_alternate_date(cell).alias("day_first_date"),
        "cell_count",
    )


def profile_amount_parsing(counts_df: DataFrame) -> DataFrame:
    """Parse :func:`count_cell_values` output with both the plain and currency amount rules.

    ``silently_lost`` flags nonzero amounts, such as ``(500)``, that would be booked as 0.
    """
    cell = col("text")
    is_silently_lost = col("currency_amount").isNull() & cell.rlike("[1-9]")
    return (
        counts_df.withColumns({"plain_amount": cell, "currency_amount": cell})
        .transform(normalize.normalize_amounts, ["plain_amount"])
        .transform(normalize.normalize_currency_amounts, ["currency_amount"])
        .select(
            cell.alias("amount_text"),
            "plain_amount",
            "currency_amount",
            is_silently_lost.alias("silently_lost"),
            "cell_count",
        )
    )


def column_profile(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column's missing, blank and padded cells, distinct values and maximum length.

    Distinct counts are exact and need only one scan: each aggregation rolls up the previous one.
    """
    value, count = col("value"), col("cells")
    raw_counts_df = (
        raw_df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", text.unless_missing(value).alias("value"))
        .agg(F.count("*").alias("cells"))
        .withColumn("stripped", text.strip(value))
    )
    stripped = col("stripped")
    normalized_counts_df = raw_counts_df.groupBy(
        "column_name", text.title_case(stripped).alias("tidy")
    ).agg(
        F.sum(count).alias("cells"),
        F.sum(when(stripped != value, count)).alias("padded"),
        F.count(value).alias("spellings"),
        F.max(length(value)).alias("max_length"),
    )
    # Ensure every column gets a row even when the export is empty.
    columns_df = raw_df.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    is_populated = col("tidy") != ""
    return (
        normalized_counts_df.unionByName(columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            or_zero(F.sum(when(isnull("tidy"), count))).alias("missing_cells"),
            or_zero(F.sum(when(~is_populated, count))).alias("blank_cells"),
            or_zero(F.sum(when(is_populated, col("padded")))).alias("padded_cells"),
            or_zero(F.sum("spellings")).alias("distinct_raw"),
            count_if(is_populated).alias("distinct_tidy"),
            F.max("max_length").alias("max_length"),
        )
    )


def reconcile_cleaning_rules(
    raw_df: DataFrame, accounts: AccountCodes = STANDARD_ACCOUNTS
) -> DataFrame:
    """Compare a ledger export's monthly totals under the fixed-header and mapped cleaning rules."""
    fields = mapping.LEDGER_FIELDS
    conformed_df = mapping.map_columns(
        raw_df, fields, mapping.build_identity_mapping(fields)
    )
    ledgers = {
        "batch": cleaning.clean_ledger(raw_df),
        "mapped": mapped_cleaning.clean_ledger(conformed_df),
    }
    measure_dfs = [
        ledger.select(
            dates.month_start("posting_date").alias("month"),
            when(accounts.is_revenue(), col("credit")).alias(f"{rule_set}_revenue"),
            net_flow().alias(f"{rule_set}_net"),
        )
        for rule_set, ledger in ledgers.items()
    ]

    def compare_totals(measure: str) -> list[Column]:
        batch_total = total(f"batch_{measure}")
        mapped_total = total(f"mapped_{measure}")
        diff = (mapped_total - batch_total).cast(TOTAL_TYPE).alias(f"{measure}_gap")
        return [
            batch_total.alias(f"batch_{measure}"),
            mapped_total.alias(f"mapped_{measure}"),
            diff,
        ]

    row_counts = [
        F.count(f"{rule_set}_net").alias(f"{rule_set}_rows") for rule_set in ledgers
    ]
    return (
        measure_dfs[0]
        .unionByName(measure_dfs[1], allowMissingColumns=True)
        .groupBy("month")
        .agg(*row_counts, *compare_totals("revenue"), *compare_totals("net"))
        .withColumn("month", dates.month_label("month"))
    )


def _blank_reason(schema: BookSchema) -> Column:
    return when(normalize.is_empty(schema.cells), "empty").when(
        normalize.is_blank(schema.critical), "blank_critical"
    )


def _with_parse_error(
    df: DataFrame, schema: BookSchema, any_date_style: bool = False
) -> DataFrame:
    """Add ``fault``: the reason and raw value for the first required column that fails to parse."""
    parse_errors = [
        when(
            isnull(name),
            struct(
                lit(_PARSE_ERROR_REASONS[name]).alias("reason"),
                col(f"unread.{name}").alias("cell"),
            ),
        )
        for name in schema.required
    ]
    df = df.withColumn("unread", struct(*schema.required))
    parsed_df = cleaning.read_required_cells(df, schema, any_date_style)
    return parsed_df.withColumn("fault", coalesce(*parse_errors))
