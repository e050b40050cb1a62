"""Process many firms' uploads in one pass, each with its own headers, mapping and selected accounts.

``uploads`` has one row per upload and ``lines`` one row per CSV record. Each upload's mapping is
resolved once, as column positions, and joined to the records. An upload's records are never
collected into one partition, so one upload may be as large as all the others combined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_size,
    array_union,
    coalesce,
    col,
    count_if,
    explode,
    explode_outer,
    inline,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    try_element_at,
    when,
)

from ledgerspark.functions import records, text
from ledgerspark.functions.amounts import or_zero
from ledgerspark.operators import (
    catalog,
    mapped_cleaning,
    normalize,
    reports,
    summaries,
)
from ledgerspark.operators.dashboard_warnings import UNMATCHED_OVERRIDE, find_warnings
from ledgerspark.operators.date_repair import normalize_date_formats
from ledgerspark.operators.mapping import (
    LEDGER_FIELDS,
    RECEIVABLES_FIELDS,
    UNMAPPED,
    Field,
    match_position,
)
from ledgerspark.operators.skew import join_lookup
from ledgerspark.schemas import LINE_ID

UPLOAD_ID = "upload_id"
LEDGER_FILE = "gl"
RECEIVABLES_FILE = "ar"
FIELDS = {LEDGER_FILE: LEDGER_FIELDS, RECEIVABLES_FILE: RECEIVABLES_FIELDS}

USABLE_VERDICTS = ("ok", "short")
MALFORMED_VERDICTS = ("orphan", "bad_quotes", "too_long")


def can_process() -> Column:
    """Return whether an upload has a revenue account selected, which its dashboard requires."""
    return size(array_compact("revenue_codes")) > 0


def detect_columns(uploads: DataFrame, kind: str) -> DataFrame:
    """Return the source column and match method for each field of each file of the given kind.

    ``matched_by`` is ``override``, ``keyword``, ``fallback`` (an unmatched required field
    defaults to the first column) or ``unmapped``.
    """
    mappings = []
    for field in FIELDS[kind]:
        is_matched = col(field.name).isNotNull()
        position = _resolve_position(kind, field)
        matched_by = (
            when(is_matched & _get_override(kind, field).isNotNull(), "override")
            .when(is_matched, "keyword")
            .when(position.isNotNull(), "fallback")
            .otherwise("unmapped")
        )
        mappings.append(
            struct(
                lit(field.name).alias("field"),
                position.alias("position"),
                try_element_at(_headers(kind), position).alias("header"),
                matched_by.alias("matched_by"),
            )
        )
    files = _with_matches(uploads.filter(_headers(kind).isNotNull()), kind)
    return files.select(UPLOAD_ID, inline(array(*mappings)))


def read_records(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each record and parse the usable ones into one string cell per header.

    The ``verdict`` column is ``orphan`` (no headers for the file), ``blank``, ``bad_quotes``,
    ``too_long``, ``short`` or ``ok``. Absent cells and missing values become null.
    """
    widths = [
        struct(lit(kind).alias("file_kind"), array_size(_headers(kind)).alias("width"))
        for kind in FIELDS
    ]
    files = uploads.select(UPLOAD_ID, inline(array(*widths))).filter("width > 0")
    parsed = _with_verdict(join_lookup(lines, files, [UPLOAD_ID, "file_kind"], "left"))
    cells = transform(sequence(lit(1), "width"), _get_cell)
    is_usable = col("verdict").isin(*USABLE_VERDICTS)
    return parsed.withColumn(
        "cells", when(is_usable, transform(cells, text.unless_missing))
    ).drop("width", "raw_cells")


def validate_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Report each upload's record and column counts, unmatched required fields and readiness."""
    is_usable = col("verdict").isin(*USABLE_VERDICTS)
    conditions = {
        f"{kind}_records": is_usable & (col("file_kind") == kind) for kind in FIELDS
    }
    conditions["unusable_records"] = ~is_usable
    record_counts = (
        read_records(uploads, lines)
        .groupBy(UPLOAD_ID)
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    unmatched = [
        when(_headers(kind).isNotNull() & col(field.name).isNull(), field.name)
        for kind, fields in FIELDS.items()
        for field in fields
        if field.required
    ]
    matched = _with_matches(_with_matches(uploads, LEDGER_FILE), RECEIVABLES_FILE)
    return matched.join(record_counts, UPLOAD_ID, "left").select(
        UPLOAD_ID,
        *[or_zero(name).alias(name) for name in conditions],
        *[array_size(_headers(kind)).alias(f"{kind}_columns") for kind in FIELDS],
        sort_array(array_compact(array(*unmatched))).alias("unmatched_fields"),
        can_process().alias("can_process"),
    )


def conform_records(
    uploads: DataFrame, lines: DataFrame, kind: str, any_date_style: bool = False
) -> DataFrame:
    """Map the usable records of one file kind to canonical fields, leaving values as strings."""
    fields = FIELDS[kind]
    mappings = _with_matches(
        uploads.filter(array_size(_headers(kind)) > 0), kind
    ).select(
        UPLOAD_ID,
        to_date("uploaded_at").alias("uploaded_on"),
        array_size(_headers(kind)).alias("width"),
        *[_resolve_position(kind, field).alias(field.name) for field in fields],
    )
    filtered_lines = lines.filter(col("file_kind") == kind)
    parsed = _with_verdict(join_lookup(filtered_lines, mappings, [UPLOAD_ID]))
    unmapped = [
        when(isnull(field.name), field.name) for field in fields if not field.required
    ]
    conformed = normalize.keep_where(
        parsed, col("verdict").isin(*USABLE_VERDICTS)
    ).select(
        LINE_ID,
        UPLOAD_ID,
        "uploaded_on",
        *[_get_cell(col(field.name)).alias(field.name) for field in fields],
        array(*unmapped).alias(UNMAPPED),
    )
    return normalize_date_formats(conformed) if any_date_style else conformed


def clean_ledgers(
    uploads: DataFrame, lines: DataFrame, any_date_style: bool = False
) -> DataFrame:
    """Clean and deduplicate each upload's postings using its column mapping."""
    conformed = conform_records(uploads, lines, LEDGER_FILE, any_date_style)
    return mapped_cleaning.clean_ledger(conformed, [UPLOAD_ID])


def clean_receivables(
    uploads: DataFrame, lines: DataFrame, any_date_style: bool = False
) -> DataFrame:
    """Clean and deduplicate each upload's invoices, aging them as of the upload date."""
    conformed = conform_records(uploads, lines, RECEIVABLES_FILE, any_date_style)
    group_keys = [UPLOAD_ID, "uploaded_on"]
    return mapped_cleaning.clean_receivables(
        conformed, col("uploaded_on"), group_keys
    ).drop("uploaded_on")


def account_catalogs(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each upload's chart of accounts, with the selected accounts flagged."""
    accounts = catalog.account_catalog(
        conform_records(uploads, lines, LEDGER_FILE), [UPLOAD_ID]
    )
    return with_category_flags(accounts, uploads)


def with_category_flags(accounts: DataFrame, uploads: DataFrame) -> DataFrame:
    """Add ``is_revenue`` and ``is_expense`` based on each upload's selected accounts.

    Including the account code in the join key spreads a large upload across many tasks.
    """
    code = col("account_code")
    selections = uploads.withColumn(
        "account_code", explode(array_union("revenue_codes", "expense_codes"))
    ).select(
        UPLOAD_ID,
        code,
        array_contains("revenue_codes", code).alias("is_revenue"),
        array_contains("expense_codes", code).alias("is_expense"),
    )
    flagged = accounts.join(selections, [UPLOAD_ID, "account_code"], "left")
    return flagged.fillna(False, ["is_revenue", "is_expense"])


def upload_activity(uploads: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Aggregate clean ledgers into activity, flagged using each upload's selected accounts."""
    activity = summaries.aggregate_activity(
        summaries.ledger_activity(ledgers, [UPLOAD_ID]), [UPLOAD_ID]
    )
    flagged = with_category_flags(activity, uploads)
    return summaries.flag_activity(flagged, col("is_revenue"), col("is_expense"))


def upload_exposure(receivables: DataFrame) -> DataFrame:
    """Aggregate clean receivables into exposure by upload."""
    exposure = summaries.invoice_exposure(receivables, by=[UPLOAD_ID])
    return summaries.aggregate_exposure(exposure, [UPLOAD_ID])


def upload_warnings(
    uploads: DataFrame, activity: DataFrame, exposure: DataFrame
) -> DataFrame:
    """Return per-upload warnings for empty dashboard sections and unmatched codes or overrides."""
    codes = explode_outer(array_union("revenue_codes", "expense_codes")).alias(
        "account_code"
    )
    unmatched = [
        when(
            (override != "") & (array_position(_headers(kind), override) == 0),
            field.name,
        )
        for kind, fields in FIELDS.items()
        for field in fields
        for override in [_get_override(kind, field)]
    ]
    subjects = explode(array_compact(array(*unmatched))).alias("subject")
    overrides = uploads.select(
        UPLOAD_ID, lit(UNMATCHED_OVERRIDE).alias("warning"), subjects
    )
    warnings = find_warnings(
        activity, exposure, uploads.select(UPLOAD_ID, codes), [UPLOAD_ID]
    )
    return warnings.unionByName(overrides)


def monthly_trends(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return revenue, its variance, cash flow and the strict rolling average by upload and month."""
    valid_uploads = uploads.filter(can_process())
    activity = upload_activity(valid_uploads, clean_ledgers(valid_uploads, lines))
    monthly = reports.with_variance(
        reports.monthly_totals(activity, [UPLOAD_ID]), [UPLOAD_ID]
    )
    return monthly.select(
        UPLOAD_ID,
        "month",
        "total_revenue",
        "mom_variance",
        "mom_variance_pct",
        "net_cash_flow",
        reports.rolling_average([UPLOAD_ID], strict=True).alias("rolling_3m_avg"),
    )


def _headers(kind: str) -> Column:
    return col(f"{kind}_headers")


def _get_override(kind: str, field: Field) -> Column:
    return col(f"{kind}_overrides.{field.name}")


def _with_matches(uploads: DataFrame, kind: str) -> DataFrame:
    """Add a column per field with the header position matched by its override or keywords."""
    headers = _headers(kind)
    return uploads.withColumns(
        {
            field.name: match_position(field, headers, _get_override(kind, field))
            for field in FIELDS[kind]
        }
    )


def _resolve_position(kind: str, field: Field) -> Column:
    if not field.required:
        return col(field.name)
    return coalesce(field.name, when(array_size(_headers(kind)) > 0, 1))


def _with_verdict(lines: DataFrame) -> DataFrame:
    record = col("csv_text")
    width = col("width")
    num_cells = array_size("raw_cells")
    parse_status = (
        when(width.isNull(), "orphan")
        .when(text.strip(record) == "", "blank")
        .when(~records.is_well_quoted(record, col("raw_cells")), "bad_quotes")
        .when(num_cells > width, "too_long")
        .when(num_cells < width, "short")
        .otherwise("ok")
    )
    return lines.withColumn("raw_cells", records.split_record(record)).withColumn(
        "verdict", parse_status
    )


def _get_cell(position: Column) -> Column:
    return records.unquote(try_element_at("raw_cells", position))
