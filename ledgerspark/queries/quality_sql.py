"""DuckDB reference SQL for the queries in ``quality``."""

from ledgerspark.queries.mapped_sql import (
    CONFORM_LEDGER,
    MERGE_LOOK_ALIKE_POSTINGS,
    mapped_postings,
)
from ledgerspark.queries.terms_sql import (
    CLEAN_POSTINGS,
    DATE_FORMATS,
    RAW_INVOICE_COLUMNS,
    INVOICE_LINES,
    IS_REVENUE,
    RAW_LEDGER_COLUMNS,
    LEDGER_LINES,
    MONTH,
    NET_AMOUNT_EXPR,
    currency_amount,
    digits,
    parse_with_format,
    parse_timestamp,
    plain_amount,
    null_if_missing,
    strip,
    tidy,
    total,
)


def _with_rejection_reason(
    source_sql: str, columns: str, critical_columns: str, *checks: tuple[str, str, str]
) -> str:
    """Build SQL that tags each row with its rejection reason, or NULL if it is accepted.

    Each check is a (reason, column, parse expression) tuple.
    """
    blank_predicate = " AND ".join(
        f"{strip(column)} = ''" for column in critical_columns.split(", ")
    )
    reason_cases = " ".join(
        f"WHEN {parse_expr} IS NULL THEN '{reason}'" for reason, _, parse_expr in checks
    )
    value_cases = " ".join(
        f"WHEN '{reason}' THEN {column}" for reason, column, _ in checks
    )
    return f"""
    SELECT line_id,
           CASE WHEN coalesce({columns}) IS NULL THEN 'empty' WHEN {blank_predicate} THEN 'blank_critical'
                WHEN original < line_id THEN 'copy' {reason_cases} END AS reason,
           if(reason = 'copy', original, NULL) AS copy_of, CASE reason {value_cases} END AS bad_value
    FROM (SELECT *, min(line_id) OVER (PARTITION BY {columns}) AS original FROM ({source_sql}))"""


_VALIDATED_LINES = {
    "gl_export": _with_rejection_reason(
        LEDGER_LINES,
        RAW_LEDGER_COLUMNS,
        "posting_date, account_code, debit, credit",
        ("bad_date", "posting_date", parse_timestamp("posting_date")),
        ("bad_code", "account_code", digits("account_code")),
    ),
    "ar_export": _with_rejection_reason(
        INVOICE_LINES,
        RAW_INVOICE_COLUMNS,
        "invoice_date, customer_name, amount_due",
        ("bad_date", "invoice_date", parse_timestamp("invoice_date")),
        ("bad_amount", "amount_due", plain_amount("amount_due")),
    ),
}
_EXPORT_COLUMNS = {
    "gl_export": RAW_LEDGER_COLUMNS.split(", "),
    "ar_export": RAW_INVOICE_COLUMNS.split(", "),
}

INGEST_PROFILE = " UNION ALL ".join(f"""
    SELECT '{dataset}' AS dataset, count(*) AS raw_rows, {len(_EXPORT_COLUMNS[dataset])} AS raw_columns,
           count(*) FILTER (reason IN ('empty', 'blank_critical')) AS blank_rows,
           count(*) FILTER (reason = 'copy') AS copy_rows,
           count(*) FILTER (reason LIKE 'bad%') AS invalid_rows,
           count(*) FILTER (reason IS NULL) AS clean_rows
    FROM ({validated_sql})""" for dataset, validated_sql in _VALIDATED_LINES.items())

REJECTED_EXPORT_ROWS = " UNION ALL ".join(
    f"SELECT '{dataset}' AS dataset, * FROM ({validated_sql}) WHERE reason IS NOT NULL"
    for dataset, validated_sql in _VALIDATED_LINES.items()
)

EXPORT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{column}' AS column_name,
           count(*) - count(cell) AS missing_cells,
           count(*) FILTER ({strip("cell")} = '') AS blank_cells,
           count(*) FILTER ({strip("cell")} NOT IN ('', cell)) AS padded_cells,
           count(DISTINCT cell) AS distinct_raw,
           count(DISTINCT nullif({tidy("cell")}, '')) AS distinct_tidy,
           max(length(cell))::INT AS max_length
    FROM (SELECT {null_if_missing(column)} AS cell FROM {dataset})"""
    for dataset, columns in _EXPORT_COLUMNS.items()
    for column in columns
)


def _count_cell_values(*columns: str) -> str:
    values_sql = " UNION ALL ".join(
        f"SELECT {null_if_missing(column)} AS cell FROM {column.split('.')[0]}"
        for column in columns
    )
    return f"""
    SELECT {strip("cell")} AS cell_text, count(*) AS cell_count
    FROM ({values_sql}) WHERE cell IS NOT NULL GROUP BY ALL"""


_DATE_FORMAT_CASES = " ".join(
    f"WHEN {parse_with_format('cell_text', fmt)} IS NOT NULL THEN '{fmt}'"
    for fmt in DATE_FORMATS
)
DATE_READINGS = f"""
SELECT cell_text AS date_text, CASE {_DATE_FORMAT_CASES} END AS date_form,
       {parse_timestamp("cell_text")}::DATE AS parsed_date,
       CASE WHEN date_form = 'M/d/yyyy'
            THEN nullif({parse_with_format("cell_text", "d/M/yyyy")}::DATE, parsed_date)
       END AS day_first_date,
       cell_count
FROM ({_count_cell_values("gl_export.posting_date", "ar_export.invoice_date", "ar_export.due_date")})
"""

_AMOUNT_CELLS = _count_cell_values(
    "gl_export.debit",
    "gl_export.credit",
    "nominal_export.charge_value",
    "nominal_export.receipt_value",
)
AMOUNT_READINGS = f"""
SELECT cell_text AS amount_text, {plain_amount("cell_text")} AS plain_amount,
       {currency_amount("cell_text")} AS currency_amount,
       currency_amount IS NULL AND regexp_matches(cell_text, '[1-9]') AS silently_lost, cell_count
FROM ({_AMOUNT_CELLS})
"""

CLEANING_PROFILE_RECONCILIATION = f"""
SELECT month, batch_rows, mapped_rows, batch_revenue, mapped_revenue,
       (mapped_revenue - batch_revenue)::DECIMAL(28,2) AS revenue_gap,
       batch_net, mapped_net, (mapped_net - batch_net)::DECIMAL(28,2) AS net_gap
FROM (
    SELECT {MONTH} AS month,
           count(*) FILTER (NOT mapped) AS batch_rows, count(*) FILTER (mapped) AS mapped_rows,
           {total("credit", f"NOT mapped AND {IS_REVENUE}")} AS batch_revenue,
           {total("credit", f"mapped AND {IS_REVENUE}")} AS mapped_revenue,
           {total(NET_AMOUNT_EXPR, "NOT mapped")} AS batch_net, {total(NET_AMOUNT_EXPR, "mapped")} AS mapped_net
    FROM (SELECT false AS mapped, * FROM ({CLEAN_POSTINGS})
          UNION ALL BY NAME SELECT true AS mapped, * FROM ({MERGE_LOOK_ALIKE_POSTINGS}))
    GROUP BY ALL)
"""

AMBIGUOUS_DATE_REPAIR = f"""
WITH dated AS (
    SELECT line_id, {parse_timestamp("posting_date")}::DATE AS posted,
           {parse_with_format(strip("posting_date"), "M/d/yyyy")}::DATE AS month_first_date,
           {parse_with_format(strip("posting_date"), "d/M/yyyy")}::DATE AS day_first_date,
           coalesce(month_first_date <> day_first_date, false) AS ambiguous,
           try_cast(regexp_extract({strip("transaction_id")}, '^TXN-([0-9]{{1,18}})$', 1) AS BIGINT)
               AS number
    FROM gl_export),
anchors AS (
    SELECT number, arg_min(posted, line_id) AS anchor_date FROM dated
    WHERE number IS NOT NULL AND posted IS NOT NULL AND NOT ambiguous GROUP BY ALL)
SELECT line_id, month_first_date, day_first_date, anchor_date,
       CASE WHEN abs(day_first_date - anchor_date) < abs(month_first_date - anchor_date)
            THEN day_first_date ELSE month_first_date END AS repaired_date
FROM dated ASOF LEFT JOIN anchors ON dated.number >= anchors.number
WHERE ambiguous
"""

_POSTINGS_BY_DATASET = {
    "gl_export": CLEAN_POSTINGS,
    "nominal_export": mapped_postings(CONFORM_LEDGER),
}
_LEDGER_AMOUNTS = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, line_id, '{field}' AS field, {column} AS amount_text,
           coalesce({parse_amount(column)}, 0) AS booked_amount
    FROM {dataset} SEMI JOIN ({_POSTINGS_BY_DATASET[dataset]}) USING (line_id)"""
    for dataset, field, column, parse_amount in [
        ("gl_export", "debit", "debit", plain_amount),
        ("gl_export", "credit", "credit", plain_amount),
        ("nominal_export", "debit", "charge_value", currency_amount),
        ("nominal_export", "credit", "receipt_value", currency_amount),
    ]
)
MISREAD_LEDGER_AMOUNTS = rf"""
SELECT dataset, line_id, field, amount_text,
       coalesce(negation, if(has_comma, 'decimal comma', 'currency')) AS notation, booked_amount,
       {plain_amount("number")} AS intended_amount
FROM (
    SELECT *,
           regexp_replace(
               amount_text, '[$£€\s\pZ]|AUD|CAD|CHF|EUR|GBP|INR|NZD|USD', '', 'gi') AS bare,
           CASE WHEN bare LIKE '(%)' THEN 'brackets' WHEN bare LIKE '%-' THEN 'trailing minus'
           END AS negation,
           CASE negation WHEN 'brackets' THEN '-' || bare[2:-2]
                WHEN 'trailing minus' THEN '-' || bare[:-2] ELSE bare END AS signed,
           regexp_full_match(signed, '-?(\d+|\d\d?\d?(\.\d\d\d)+),\d\d?') AS has_comma,
           if(has_comma, replace(replace(signed, '.', ''), ',', '.'), signed) AS number
    FROM ({_LEDGER_AMOUNTS}))
WHERE intended_amount <> booked_amount
"""
