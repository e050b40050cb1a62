"""DuckDB reference SQL for the queries in ``receivables``."""

from ledgerspark.queries.reports_sql import CUSTOMER_BALANCES
from ledgerspark.queries.terms_sql import (
    AS_OF,
    IS_OPEN,
    UNPAID_AMOUNT_EXPR,
    bucket,
    total,
)

_AGED_INVOICES = f"""
SELECT *, try_cast({UNPAID_AMOUNT_EXPR} AS DECIMAL(18,2)) AS balance_outstanding,
       ({AS_OF} - invoice_date)::INT AS days_outstanding
FROM ar_invoices
"""

_EXCEPTION_RULES = {
    "overpaid": "amount_paid > 0 AND amount_paid > amount_due",
    "paid_with_balance": "status = 'Paid' AND amount_due > amount_paid",
    "open_without_balance": f"{IS_OPEN} AND amount_due = amount_paid",
    "due_before_invoice": "due_date < invoice_date",
    "stale_open": f"status = 'Open' AND due_date < {AS_OF}",
    "missing_status": "status IS NULL",
    "missing_customer": f"{IS_OPEN} AND customer_name IS NULL",
    "repeated_number": """invoice_number IN (
        SELECT invoice_number FROM ar_invoices GROUP BY ALL HAVING count(*) > 1)""",
}
INVOICE_EXCEPTIONS = " UNION ALL ".join(
    f"""
    SELECT invoice_id, '{issue}' AS issue, invoice_number, balance_outstanding
    FROM ({_AGED_INVOICES}) aged WHERE {predicate}"""
    for issue, predicate in _EXCEPTION_RULES.items()
)

CUSTOMER_AGING_MATRIX = f"""
SELECT customer_name, count(*) AS open_invoices, {total(UNPAID_AMOUNT_EXPR)} AS total_outstanding,
       {total(UNPAID_AMOUNT_EXPR, "days_outstanding <= 30")} AS days_0_30,
       {total(UNPAID_AMOUNT_EXPR, "days_outstanding BETWEEN 31 AND 60")} AS days_31_60,
       {total(UNPAID_AMOUNT_EXPR, "days_outstanding BETWEEN 61 AND 90")} AS days_61_90,
       {total(UNPAID_AMOUNT_EXPR, "days_outstanding > 90")} AS days_over_90,
       max(days_outstanding) AS oldest_days
FROM ({_AGED_INVOICES}) WHERE {IS_OPEN} GROUP BY ALL
"""

COLLECTIONS_WORKLIST = f"""
SELECT invoice_id, customer_name, balance_outstanding, days_outstanding,
       {bucket("days_outstanding")} AS aging_bucket,
       CASE aging_bucket WHEN '0-30 Days' THEN 'none' WHEN '31-60 Days' THEN 'follow up'
            WHEN '61-90 Days' THEN 'chase' ELSE 'at risk' END AS next_action,
       customer_outstanding,
       row_number() OVER (ORDER BY customer_outstanding DESC, customer_name NULLS LAST,
                          invoice_date, invoice_id) AS position
FROM (SELECT *, sum({UNPAID_AMOUNT_EXPR}) OVER (PARTITION BY customer_name)::DECIMAL(28,2) AS customer_outstanding
      FROM ({_AGED_INVOICES}) WHERE {IS_OPEN})
"""

PAST_DUE_AGING = f"""
SELECT {bucket("days_outstanding")} AS aging_bucket,
       CASE WHEN due_date IS NULL THEN 'No Due Date' WHEN due_date >= {AS_OF} THEN 'Not Due'
            ELSE {bucket(f"{AS_OF} - due_date")} END AS past_due_bucket,
       count(*) AS invoice_count, {total(UNPAID_AMOUNT_EXPR)} AS total_outstanding
FROM ({_AGED_INVOICES}) WHERE {IS_OPEN} GROUP BY ALL
"""

RECEIVABLES_CONCENTRATION = f"""
SELECT row_number() OVER ranking AS position, customer_name, total_outstanding,
       sum(total_outstanding) OVER ranking::DECIMAL(28,2) AS cumulative_outstanding,
       cumulative_outstanding::DOUBLE / sum(total_outstanding) OVER () AS cumulative_share,
       5 * (cumulative_outstanding - total_outstanding) < 4 * sum(total_outstanding) OVER ()
           AS in_top_80
FROM ({CUSTOMER_BALANCES}) WHERE total_outstanding > 0
WINDOW ranking AS (ORDER BY total_outstanding DESC, customer_name NULLS LAST)
"""

DAYS_SALES_OUTSTANDING = f"""
SELECT customer_name, {total("amount_due", "days_outstanding <= 89")} AS billed_90d,
       {total(UNPAID_AMOUNT_EXPR, IS_OPEN)} AS total_outstanding,
       if(billed_90d > 0, 90 * total_outstanding::DOUBLE / billed_90d, NULL) AS dso_days,
       sum(debt * days_outstanding)::DOUBLE / sum(debt) AS weighted_age_days
FROM (SELECT *, if({IS_OPEN} AND {UNPAID_AMOUNT_EXPR} > 0, {UNPAID_AMOUNT_EXPR}, NULL) AS debt FROM ({_AGED_INVOICES}))
WHERE days_outstanding >= 0 GROUP BY customer_name
"""

MERGED_CUSTOMER_BALANCES = rf"""
SELECT nullif(array_to_string(
           if(len(runs) > 1 AND runs[-1] IN ('ltd', 'inc', 'llp', 'llc'), runs[:-2], runs), ''), '')
           AS customer_key,
       any_value(customer_name ORDER BY open_invoices DESC, customer_name) AS display_name,
       count(customer_name) AS spelling_count, sum(open_invoices)::BIGINT AS open_invoices,
       {total("total_outstanding")} AS total_outstanding
FROM (SELECT *, regexp_extract_all(lower(customer_name), '[\p{{L}}\p{{Nd}}]+') AS runs
      FROM ({CUSTOMER_BALANCES}))
GROUP BY ALL
"""

INVOICE_STATUS_HISTORY = """
WITH states AS (
    SELECT *, (status, amount_due, amount_paid) AS state
    FROM ar_updates WHERE invoice_number IS NOT NULL
    QUALIFY 1 = row_number()
        OVER (PARTITION BY invoice_number, exported_at ORDER BY update_id DESC)),
changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state)
        OVER (PARTITION BY invoice_number ORDER BY exported_at))
SELECT invoice_number, row_number() OVER versions::INT AS version_number, status, amount_due,
       amount_paid, exported_at AS valid_from, lead(exported_at) OVER versions AS valid_to
FROM changes WINDOW versions AS (PARTITION BY invoice_number ORDER BY exported_at)
"""

# Union the invoice snapshot and its updates into one state history; snapshot rows sort first.
INVOICE_STATES = """
SELECT * FROM (
    SELECT * EXCLUDE (invoice_id), invoice_id AS update_id, '-infinity'::TIMESTAMP AS exported_at
    FROM ar_invoices
    UNION ALL BY NAME SELECT * FROM ar_updates)
WHERE invoice_number IS NOT NULL
"""

MONTH_END_VERSIONS = f"""
SELECT * FROM (
    SELECT *, last_day(unnest(generate_series(
               DATE '2025-12-01', DATE '2026-06-01', INTERVAL 1 MONTH))) AS month_end
    FROM ({INVOICE_STATES}))
WHERE exported_at < month_end + 1
QUALIFY row_number() OVER (
    PARTITION BY invoice_number, month_end ORDER BY exported_at DESC, update_id DESC) = 1
"""

MONTH_END_AGING_HISTORY = f"""
SELECT month_end, {bucket("month_end - invoice_date")} AS aging_bucket, count(*) AS invoice_count,
       {total(UNPAID_AMOUNT_EXPR)} AS total_outstanding
FROM ({MONTH_END_VERSIONS}) WHERE {IS_OPEN} GROUP BY ALL
"""

RECEIVABLES_ROLL_FORWARD = f"""
WITH month_ends AS (
    SELECT owner AS customer_name, month_end, {total(UNPAID_AMOUNT_EXPR, IS_OPEN)} AS owed,
           {total("amount_due")} AS due, {total("amount_paid")} AS paid,
           {total(UNPAID_AMOUNT_EXPR, "status = 'Written Off'")} AS lost
    FROM (
        SELECT *, first_value(customer_name) OVER (
                   PARTITION BY invoice_number ORDER BY month_end DESC) AS owner
        FROM ({MONTH_END_VERSIONS}))
    GROUP BY ALL),
movements AS (
    SELECT customer_name, strftime(month_end, '%Y-%m') AS month,
           lag(owed, 1, 0) OVER months AS opening_balance,
           (due - lag(due, 1, 0) OVER months)::DECIMAL(28,2) AS billed,
           (paid - lag(paid, 1, 0) OVER months)::DECIMAL(28,2) AS collected,
           (lost - lag(lost, 1, 0) OVER months)::DECIMAL(28,2) AS written_off,
           (owed - opening_balance - billed + collected + written_off)::DECIMAL(28,2)
               AS other_changes,
           owed AS closing_balance
    FROM month_ends WINDOW months AS (PARTITION BY customer_name ORDER BY month_end))
SELECT * FROM movements
WHERE month > '2025-12'
  AND [opening_balance, billed, collected, written_off, closing_balance] <> [0, 0, 0, 0, 0]
"""
