"""DuckDB reference SQL for the queries in ``books``."""

from ledgerspark.queries.terms_sql import (
    CLEAN_INVOICES,
    CLEAN_POSTINGS,
    IS_REVENUE,
    RAW_LEDGER_COLUMNS,
    LEDGER_LINES,
    MONTH,
    NET_AMOUNT_EXPR,
    UNPAID_AMOUNT_EXPR,
    postings,
    total,
)

_SELECT_WITH_ID = (
    "SELECT row_number() OVER (ORDER BY line_id) AS id, * EXCLUDE (line_id)"
)
LOAD_LEDGER_TABLE = f"{_SELECT_WITH_ID} FROM ({CLEAN_POSTINGS})"
LOAD_RECEIVABLES_TABLE = f"{_SELECT_WITH_ID} FROM ({CLEAN_INVOICES})"

REBUILD_AND_VERIFY_BOOKS = f"""
SELECT 'general_ledger' AS table_name, count(*) AS row_count,
       min(posting_date) AS min_date, max(posting_date) AS max_date
FROM ({CLEAN_POSTINGS})
UNION ALL BY NAME
SELECT 'accounts_receivable' AS table_name, count(*) AS row_count FROM ({CLEAN_INVOICES})
"""

_FIRST_ARRIVALS = f"""
SELECT *, CASE WHEN received_at < '2025-11-01' THEN 1 WHEN received_at < '2025-12-01' THEN 2
               ELSE 3 END AS load_number
FROM ({LEDGER_LINES})
QUALIFY row_number() OVER (PARTITION BY {RAW_LEDGER_COLUMNS} ORDER BY load_number, line_id) = 1
"""
APPEND_LEDGER_EXPORTS = f"""
SELECT row_number() OVER (ORDER BY load_number, line_id) AS id, *
FROM ({postings(_FIRST_ARRIVALS, "load_number, line_id")})
"""

_EARLIEST_RECEIVED_LINES = f"SELECT min(received_at) AS arrived, {RAW_LEDGER_COLUMNS} FROM ({LEDGER_LINES}) GROUP BY ALL"
LATE_POSTING_RESTATEMENTS = f"""
SELECT {MONTH} AS month,
       {total("credit", f"{IS_REVENUE} AND NOT late")} AS revenue_at_close,
       {total("credit", IS_REVENUE)} AS final_revenue,
       {total(NET_AMOUNT_EXPR, "NOT late")} AS net_at_close, {total(NET_AMOUNT_EXPR)} AS final_net,
       count(*) FILTER (late) AS late_postings
FROM (SELECT *, arrived >= date_trunc('month', posting_date) + INTERVAL '1 month 5 days' AS late
      FROM ({postings(_EARLIEST_RECEIVED_LINES, "arrived")}))
GROUP BY ALL
"""

UPSERT_RECEIVABLES = f"""
WITH winners AS (
    SELECT * EXCLUDE (update_id, exported_at) FROM ar_updates WHERE invoice_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY invoice_number ORDER BY exported_at DESC, update_id DESC) = 1)
SELECT invoice_id, invoice_date, invoice_number, customer_name, amount_due, amount_paid,
       try_cast({UNPAID_AMOUNT_EXPR} AS DECIMAL(18,2)) AS balance_outstanding, due_date, status, notes, outcome
FROM (
    SELECT *, 'kept' AS outcome FROM ar_invoices ANTI JOIN winners USING (invoice_number)
    UNION ALL BY NAME
    SELECT invoice_id, winners.*, 'updated' AS outcome
    FROM ar_invoices JOIN winners USING (invoice_number)
    UNION ALL BY NAME
    SELECT *, 'inserted' AS outcome,
           (SELECT coalesce(max(invoice_id), 0) FROM ar_invoices)
               + row_number() OVER (ORDER BY invoice_number) AS invoice_id
    FROM winners ANTI JOIN ar_invoices USING (invoice_number))
"""

EXPORT_LEDGER_CSV = "SELECT * FROM gl_postings"

ACCOUNT_TOTALS_BY_SQL = f"""
SELECT account_code, count(*) AS posting_count,
       {total("debit")} AS total_debit, {total("credit")} AS total_credit
FROM gl_postings GROUP BY ALL
"""

JOURNAL_NUMBERS = """
SELECT posting_id, posting_date, row_number() OVER (ORDER BY posting_date, posting_id) AS id
FROM gl_postings
"""

TABLE_ROW_COUNTS = """
SELECT unnest(['gl_postings', 'ar_invoices']) AS table_name,
       unnest([(SELECT count(*) FROM gl_postings), (SELECT count(*) FROM ar_invoices)]) AS row_count
"""

LEDGER_DATE_RANGE = """
SELECT min(posting_date) AS min_date, max(posting_date) AS max_date FROM gl_postings
"""
