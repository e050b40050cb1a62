"""DuckDB reference SQL for the queries in ``uploads``."""

from ledgerspark.queries.mapped_sql import catalog, mapped_invoices, mapped_postings
from ledgerspark.queries.terms_sql import (
    IS_OPEN,
    MONTH,
    NET_AMOUNT_EXPR,
    UNPAID_AMOUNT_EXPR,
    flag,
    parse_with_format,
    mean,
    percent,
    null_if_missing,
    strip,
    total,
)

# Maps each field to its (header keyword regex, required flag), grouped by file kind.
_FIELDS = {
    "gl": {
        "posting_date": ("date|txn|trans|posting|entry|period", True),
        "account_code": (r"code|acct|account|gl|ledger|no\.|num", True),
        "debit": (r"debit| dr|dr\.|charge|paid out", True),
        "credit": (r"credit| cr|cr\.|receipt|paid in", True),
        "account_name": ("account name|acc name|account description", False),
        "department": ("dept|department|division|cost centre|branch", False),
    },
    "ar": {
        "invoice_date": ("date", True),
        "customer_name": ("customer|client|debtor|name|party", True),
        "amount_due": ("amount|total|gross", True),
        "amount_paid": ("paid|payment|received|settled", False),
        "status": ("status|state|stage", False),
    },
}
_CELL_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'
_IS_ACCEPTED = "list_count(revenue_codes) > 0"


def _build_detection_query(file_kind: str) -> str:
    field_queries = [
        f"""
        SELECT upload_id, '{field}' AS field, {required} AS required, {file_kind}_headers AS headers,
               {file_kind}_overrides.{field} AS choice, '{keyword_pattern}' AS keywords
        FROM uploads WHERE {file_kind}_headers IS NOT NULL"""
        for field, (keyword_pattern, required) in _FIELDS[file_kind].items()
    ]
    return f"""
    SELECT upload_id, field,
           coalesce(found, if(required AND len(headers) > 0, 1, NULL))::INT AS position,
           headers[position] AS header,
           CASE WHEN position IS NULL THEN 'unmapped' WHEN found IS NULL THEN 'fallback'
                WHEN choice IS NULL THEN 'keyword' ELSE 'override' END AS matched_by
    FROM (
        SELECT *, list_filter(range(1, len(headers) + 1), lambda i: if(
                   choice IS NULL, regexp_matches(lower(headers[i]), keywords), headers[i] = choice
               ))[1] AS found
        FROM ({" UNION ALL ".join(field_queries)}))"""


DETECT_LEDGER_COLUMNS = _build_detection_query("gl")
DETECT_RECEIVABLES_COLUMNS = _build_detection_query("ar")

READ_UPLOAD_RECORDS = f"""
SELECT line_id, upload_id, file_kind,
       CASE WHEN coalesce(width, 0) = 0 THEN 'orphan'
            WHEN {strip("csv_text")} = '' THEN 'blank'
            WHEN NOT regexp_full_match(csv_text || ',', '(?:(?:{_CELL_PATTERN}),)+') THEN 'bad_quotes'
            WHEN len(texts) > width THEN 'too_long'
            WHEN len(texts) < width THEN 'short' ELSE 'ok' END AS verdict,
       CASE WHEN verdict IN ('short', 'ok')
            THEN list_transform(list_resize(texts, width), lambda cell: {null_if_missing("cell")})
       END AS cells
FROM (
    SELECT upload_lines.*,
           len(CASE file_kind WHEN 'gl' THEN gl_headers WHEN 'ar' THEN ar_headers END) AS width,
           list_transform(
               regexp_extract_all(csv_text || ',', '({_CELL_PATTERN}),', 1),
               lambda cell: if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)) AS texts
    FROM upload_lines LEFT JOIN uploads USING (upload_id))
"""

VALIDATE_UPLOADS = f"""
WITH sizes AS (
    SELECT upload_id, count(cells) FILTER (file_kind = 'gl') AS gl,
           count(cells) FILTER (file_kind = 'ar') AS ar, count(*) - count(cells) AS unusable
    FROM ({READ_UPLOAD_RECORDS}) GROUP BY ALL),
unmatched AS (
    SELECT upload_id, list(field ORDER BY field) AS fields
    FROM ({DETECT_LEDGER_COLUMNS} UNION ALL {DETECT_RECEIVABLES_COLUMNS})
    WHERE matched_by IN ('fallback', 'unmapped')
      AND field NOT IN ('account_name', 'department', 'amount_paid', 'status')
    GROUP BY ALL)
SELECT upload_id, coalesce(gl, 0) AS gl_records, coalesce(ar, 0) AS ar_records,
       coalesce(unusable, 0) AS unusable_records,
       len(gl_headers)::INT AS gl_columns, len(ar_headers)::INT AS ar_columns,
       coalesce(fields, []) AS unmatched_fields, {_IS_ACCEPTED} AS can_process
FROM uploads LEFT JOIN sizes USING (upload_id) LEFT JOIN unmatched USING (upload_id)
"""


def _build_conform_query(file_kind: str) -> str:
    position_exprs = [
        f"max(position) FILTER (field = '{field}') AS {field}_at"
        for field in _FIELDS[file_kind]
    ]
    field_exprs = [f"cells[{field}_at] AS {field}" for field in _FIELDS[file_kind]]
    return f"""
    SELECT line_id, places.*, uploaded_at, {", ".join(field_exprs)}
    FROM ({READ_UPLOAD_RECORDS})
    JOIN (SELECT upload_id, {", ".join(position_exprs)} FROM ({_build_detection_query(file_kind)}) GROUP BY ALL) places
        USING (upload_id)
    JOIN uploads USING (upload_id)
    WHERE file_kind = '{file_kind}' AND cells IS NOT NULL"""


CLEAN_UPLOADED_LEDGERS = mapped_postings(
    _build_conform_query("gl"),
    "upload_id,",
    "account_name_at IS NOT NULL",
    "department_at IS NOT NULL",
)

CLEAN_UPLOADED_RECEIVABLES = mapped_invoices(
    f"SELECT * REPLACE (if(status_at IS NULL, 'Open', status) AS status) FROM ({_build_conform_query('ar')})",
    "upload_id,",
    "uploaded_at::DATE",
)

UPLOAD_ACCOUNT_CATALOGS = f"""
SELECT accounts.*, list_contains(revenue_codes, account_code) AS is_revenue,
       list_contains(expense_codes, account_code) AS is_expense
FROM ({catalog(_build_conform_query("gl"), "upload_id,")}) accounts JOIN uploads USING (upload_id)
"""

_MONTHLY_TOTALS = f"""
SELECT upload_id, {MONTH} AS month, count(*) AS postings, {total(NET_AMOUNT_EXPR)} AS net_cash_flow,
       sum(credit) FILTER (credit > 0 AND list_contains(revenue_codes, account_code))::DECIMAL(28,2)
           AS total_revenue,
       {total("debit", "debit > 0 AND list_contains(expense_codes, account_code)")} AS expenses
FROM ({CLEAN_UPLOADED_LEDGERS}) JOIN uploads USING (upload_id) WHERE {_IS_ACCEPTED} GROUP BY ALL
"""

_TRENDS = f"""
SELECT *, (total_revenue - earlier)::DECIMAL(28,2) AS mom_variance,
       {percent("total_revenue - earlier", "earlier")} AS mom_variance_pct,
       {mean("three_months", "3")} AS rolling_3m_avg
FROM (
    SELECT *, lag(total_revenue IGNORE NULLS) OVER months AS earlier,
           net_cash_flow + lag(net_cash_flow) OVER months + lag(net_cash_flow, 2) OVER months
               AS three_months
    FROM ({_MONTHLY_TOTALS}) WINDOW months AS (PARTITION BY upload_id ORDER BY month))
"""

UPLOAD_MONTHLY_TRENDS = f"""
SELECT upload_id, month, total_revenue, mom_variance, mom_variance_pct,
       net_cash_flow, rolling_3m_avg
FROM ({_TRENDS})
"""

UPLOAD_DASHBOARDS = f"""
SELECT upload_id, {total("total_revenue")} AS total_revenue, {total("expenses")} AS total_expenses,
       {total("net_cash_flow")} AS net_cash_flow,
       coalesce(arg_max(mom_variance_pct, month), 0) AS latest_mom_pct,
       coalesce(any_value(owed), 0) AS outstanding_ar,
       any_value(CASE WHEN invoices > 0 THEN {flag("owed")} END) AS ar_flag,
       coalesce(sum(postings), 0)::BIGINT AS posting_count,
       coalesce(any_value(invoices), 0) AS invoice_count
FROM uploads
LEFT JOIN ({_TRENDS}) USING (upload_id)
LEFT JOIN (SELECT upload_id, {total(UNPAID_AMOUNT_EXPR, IS_OPEN)} AS owed, count(*) AS invoices
           FROM ({CLEAN_UPLOADED_RECEIVABLES}) GROUP BY ALL) USING (upload_id)
WHERE {_IS_ACCEPTED} GROUP BY upload_id
"""

UPLOAD_DATE_ORDER = f"""
SELECT upload_id, count(*) - count(day_first) AS month_first_dates,
       count(*) - count(month_first) AS day_first_dates,
       count(*) FILTER (month_first <> day_first) AS ambiguous_dates,
       CASE WHEN month_first_dates + day_first_dates = 0 THEN 'unknown'
            WHEN day_first_dates = 0 THEN 'month first'
            WHEN month_first_dates = 0 THEN 'day first' ELSE 'mixed' END AS date_order
FROM (
    SELECT upload_id, {parse_with_format(strip("posting_date"), "M/d/yyyy")} AS month_first,
           {parse_with_format(strip("posting_date"), "d/M/yyyy")} AS day_first
    FROM ({_build_conform_query("gl")}))
WHERE coalesce(month_first, day_first) IS NOT NULL GROUP BY upload_id
"""

FORGOTTEN_ACCOUNT_TICKS = f"""
WITH accounts AS (
    SELECT *, if(label = account_code, NULL, label[len(account_code) + 4:]) AS account_name
    FROM ({UPLOAD_ACCOUNT_CATALOGS})),
votes AS (
    SELECT own.upload_id, own.account_code, own.account_name, own.record_count,
           count(DISTINCT other.upload_id) FILTER (other.is_revenue) AS revenue,
           count(DISTINCT other.upload_id) FILTER (other.is_expense) AS expense,
           count(DISTINCT other.upload_id) AS uploads_with_account
    FROM accounts own JOIN accounts other ON if(
        own.account_name <> '',
        own.account_name = other.account_name, own.account_code = other.account_code)
    WHERE NOT (own.is_revenue OR own.is_expense) GROUP BY ALL)
SELECT upload_id, account_code, account_name, record_count,
       if(revenue >= expense, 'revenue', 'expense') AS usual_category,
       greatest(revenue, expense) AS uploads_ticking, uploads_with_account
FROM votes WHERE uploads_ticking >= 3 AND uploads_ticking > uploads_with_account / 2
"""

_UNMATCHED_OVERRIDES = " UNION ALL ".join(
    f"""
    SELECT upload_id, 'unmatched_override', '{field}' FROM accepted
    WHERE {file_kind}_overrides.{field} <> ''
      AND NOT list_contains({file_kind}_headers, {file_kind}_overrides.{field})"""
    for file_kind, fields in _FIELDS.items()
    for field in fields
)
UPLOAD_WARNINGS = f"""
WITH accepted AS (SELECT * FROM uploads WHERE {_IS_ACCEPTED}),
postings AS MATERIALIZED ({CLEAN_UPLOADED_LEDGERS}),
ledgers AS (
    SELECT upload_id,
           count(DISTINCT {MONTH})
               FILTER (credit > 0 AND list_contains(revenue_codes, account_code)) AS months,
           count(*) FILTER (debit > 0 AND list_contains(expense_codes, account_code)) AS expenses
    FROM accepted LEFT JOIN postings USING (upload_id) GROUP BY ALL)
SELECT upload_id, 'no_revenue' AS warning, NULL::VARCHAR AS subject FROM ledgers WHERE months = 0
UNION ALL SELECT upload_id, 'no_variance', NULL FROM ledgers WHERE months <= 1
UNION ALL SELECT upload_id, 'no_expenses', NULL FROM ledgers WHERE expenses = 0
UNION ALL SELECT upload_id, 'no_open_invoices', NULL FROM accepted
    ANTI JOIN (SELECT * FROM ({CLEAN_UPLOADED_RECEIVABLES}) WHERE {IS_OPEN}) USING (upload_id)
UNION ALL SELECT DISTINCT upload_id, 'unused_code', account_code
    FROM (SELECT upload_id, unnest(revenue_codes || expense_codes) AS account_code FROM accepted)
    ANTI JOIN postings USING (upload_id, account_code) WHERE account_code IS NOT NULL
UNION ALL {_UNMATCHED_OVERRIDES}
"""
