"""DuckDB reference SQL for the queries in ``steps``."""

from ledgerspark.queries.terms_sql import (
    AS_OF,
    INVOICE_LINES,
    IS_EXPENSE,
    IS_OPEN,
    IS_REVENUE,
    RAW_LEDGER_COLUMNS,
    LEDGER_LINES,
    MONTH,
    NET_AMOUNT_EXPR,
    UNPAID_AMOUNT_EXPR,
    bucket,
    currency_amount,
    digits,
    parse_timestamp,
    plain_amount,
    null_if_missing,
    strip,
    tidy,
)

_LINES = f"SELECT line_id, {RAW_LEDGER_COLUMNS} FROM ({LEDGER_LINES})"
_BALANCE = f"try_cast({UNPAID_AMOUNT_EXPR} AS DECIMAL(18,2)) AS balance_outstanding"
_DAYS_OUTSTANDING_COLUMN = f"({AS_OF} - invoice_date)::INT AS days_outstanding"

DROP_EMPTY_ROWS = f"{_LINES} WHERE list_count([{RAW_LEDGER_COLUMNS}]) > 0"

DROP_BLANK_CRITICAL = f"""
{_LINES} WHERE {strip("posting_date || account_code || debit || credit")} IS DISTINCT FROM ''
"""

DROP_EXACT_COPIES = f"""
{_LINES} QUALIFY row_number() OVER (PARTITION BY {RAW_LEDGER_COLUMNS} ORDER BY line_id) = 1
"""

DROP_MISSING_REQUIRED = f"""
SELECT * FROM (
    SELECT line_id, {parse_timestamp("posting_date")}::DATE AS posting_date,
           {digits("account_code")} AS account_code
    FROM ({LEDGER_LINES}))
WHERE posting_date IS NOT NULL AND account_code IS NOT NULL
"""

NORMALIZE_CURRENCY_AMOUNTS = f"""
SELECT line_id, {currency_amount("charge_value")} AS charge_value,
       {currency_amount("receipt_value")} AS receipt_value
FROM nominal_export
"""

FILL_ZERO_AMOUNTS = f"""
SELECT line_id, coalesce({plain_amount("debit")}, 0) AS debit,
       coalesce({plain_amount("credit")}, 0) AS credit
FROM gl_export
"""

ACCOUNT_CODES_DIGITS = f"""
SELECT line_id, {digits("account_code")} AS account_code FROM ({LEDGER_LINES})
"""

ACCOUNT_CODES_UPPER = f"""
SELECT line_id, upper({strip(null_if_missing("nominal_code"))}) AS account_code FROM nominal_export
"""

NORMALIZE_TEXT = f"""
SELECT line_id, {tidy("account_name")} AS account_name, {tidy("description")} AS description,
       {tidy("department")} AS department, {tidy("notes")} AS notes
FROM ({LEDGER_LINES})
"""

BLANK_TO_NULL = f"""
SELECT line_id, nullif({strip("invoice_number")}, '') AS invoice_number,
       nullif({strip("notes")}, '') AS notes
FROM ({INVOICE_LINES})
"""

NET_AMOUNT = f"""
SELECT posting_id, debit, credit, try_cast({NET_AMOUNT_EXPR} AS DECIMAL(18,2)) AS net_amount FROM gl_postings
"""

POSTING_MONTHS = f"SELECT posting_id, posting_date, {MONTH} AS month FROM gl_postings"
REVENUE_POSTINGS = f"SELECT * FROM gl_postings WHERE {IS_REVENUE}"
EXPENSE_POSTINGS = f"SELECT * FROM gl_postings WHERE {IS_EXPENSE}"
OPEN_INVOICES = f"SELECT * FROM ar_invoices WHERE {IS_OPEN}"
BALANCE_OUTSTANDING = (
    f"SELECT invoice_id, amount_due, amount_paid, {_BALANCE} FROM ar_invoices"
)
DAYS_OUTSTANDING = (
    f"SELECT invoice_id, invoice_date, {_DAYS_OUTSTANDING_COLUMN} FROM ar_invoices"
)
AGING_BUCKET = (
    f"SELECT *, {bucket('days_outstanding')} AS aging_bucket FROM ({DAYS_OUTSTANDING})"
)

INVOICES_IN_TABLE_ORDER = f"""
SELECT invoice_id, invoice_date, invoice_number, customer_name, amount_due, amount_paid,
       {_BALANCE}, due_date, status, {_DAYS_OUTSTANDING_COLUMN}, notes
FROM ar_invoices
"""
