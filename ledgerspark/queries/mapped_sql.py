"""DuckDB reference SQL for the queries in ``mapped``."""

from ledgerspark.queries.reports_sql import NO_INVOICES, headline, build_report_queries
from ledgerspark.queries.terms_sql import (
    AS_OF,
    NET_AMOUNT_EXPR,
    UNPAID_AMOUNT_EXPR,
    currency_amount,
    parse_timestamp,
    null_if_missing,
    null_if_missing_columns,
    strip,
    tidy,
)

_IN_CATEGORY_TEMPLATE = "account_code IN (SELECT account_code FROM account_categories WHERE category = '{}')"
IS_SELECTED_REVENUE = f"({_IN_CATEGORY_TEMPLATE.format('revenue')} AND credit > 0)"
IS_SELECTED_EXPENSE = f"({_IN_CATEGORY_TEMPLATE.format('expense')} AND debit > 0)"

_CODE = f"upper({strip('account_code')})"


def mapped_postings(
    source_sql: str,
    group_by: str = "",
    has_name: str = "true",
    has_department: str = "true",
) -> str:
    """Build SQL that applies the mapped cleaning rules to ledger rows in the canonical schema.

    ``group_by`` must be empty or end with a comma.
    """
    columns = "posting_date, account_code, debit, credit, account_name, department"
    return f"""
    SELECT line_id, {group_by} posted::DATE AS posting_date, account_code, debit, credit,
           try_cast({NET_AMOUNT_EXPR} AS DECIMAL(18,2)) AS net_amount, account_name, department
    FROM (
        SELECT min(line_id) AS line_id, {group_by} {parse_timestamp("posting_date")} AS posted,
               if({has_name}, {tidy("account_name")}, {_CODE}) AS account_name,
               {_CODE} AS account_code,
               coalesce({currency_amount("debit")}, 0) AS debit,
               coalesce({currency_amount("credit")}, 0) AS credit,
               if({has_department}, {tidy("department")}, 'General') AS department
        FROM (SELECT * REPLACE ({null_if_missing_columns(columns)}) FROM ({source_sql})) GROUP BY ALL)
    WHERE posted IS NOT NULL"""


def mapped_invoices(source_sql: str, group_by: str = "", as_of: str = AS_OF) -> str:
    """Build SQL that applies the mapped cleaning rules to invoice rows in the canonical schema.

    ``group_by`` must be empty or end with a comma.
    """
    columns = "invoice_date, customer_name, amount_due, amount_paid, status"
    return f"""
    SELECT line_id, {group_by} issued::DATE AS invoice_date, customer_name, amount_due, amount_paid,
           status, try_cast({UNPAID_AMOUNT_EXPR} AS DECIMAL(18,2)) AS balance_outstanding,
           (aged_on - issued::DATE)::INT AS days_outstanding
    FROM (
        SELECT min(line_id) AS line_id, {group_by} {parse_timestamp("invoice_date")} AS issued,
               any_value({as_of}) AS aged_on, {tidy("customer_name")} AS customer_name,
               {currency_amount("amount_due")} AS amount_due,
               coalesce({currency_amount("amount_paid")}, 0) AS amount_paid,
               {tidy("status")} AS status
        FROM (SELECT * REPLACE ({null_if_missing_columns(columns)}) FROM ({source_sql})) GROUP BY ALL)
    WHERE issued IS NOT NULL AND amount_due IS NOT NULL"""


def catalog(source_sql: str, group_by: str = "") -> str:
    """Build SQL that derives the chart of accounts from ledger rows in the canonical schema.

    ``group_by`` must be empty or end with a comma.
    """
    return f"""
    SELECT {group_by} code AS account_code, coalesce(code || ' — ' || {tidy("name")}, code) AS label,
           sum(records) OVER (PARTITION BY {group_by} code)::BIGINT AS record_count
    FROM (
        SELECT {group_by} account_code AS spelling, {_CODE} AS code, {null_if_missing("account_name")} AS name,
               min(line_id) AS first_line, count(*) AS records
        FROM ({source_sql}) WHERE {null_if_missing("account_code")} IS NOT NULL GROUP BY ALL)
    QUALIFY first_line = max(first_line) OVER (PARTITION BY {group_by} code)"""


CONFORM_LEDGER = """
SELECT line_id, entry_date AS posting_date, nominal_code AS account_code, charge_value AS debit,
       receipt_value AS credit, nominal_name AS account_name, branch AS department
FROM nominal_export
"""

CONFORM_RECEIVABLES = """
SELECT issue_date AS invoice_date, party_name AS customer_name, gross_value AS amount_due,
       settled_value AS amount_paid, stage AS status
FROM debtors_export
"""

MAP_REQUIRED_COLUMNS = (
    f"SELECT * EXCLUDE (account_name, department) FROM ({CONFORM_LEDGER})"
)

POSTINGS_WITH_DEFAULTS = f"""
SELECT line_id, upper({strip(null_if_missing("nominal_code"))}) AS account_code,
       account_code AS account_name, 'General' AS department
FROM nominal_export WHERE {parse_timestamp("entry_date")} IS NOT NULL
"""

MERGE_LOOK_ALIKE_POSTINGS = mapped_postings("SELECT * FROM gl_export")

LEDGER_ONLY_DASHBOARD = f"""
WITH ledger AS ({mapped_postings(CONFORM_LEDGER, has_name="false", has_department="false")})
SELECT * EXCLUDE (invoice_count, min_date, max_date)
FROM ({headline("ledger", NO_INVOICES, IS_SELECTED_REVENUE, IS_SELECTED_EXPENSE)})
"""

_UNPAID_LINES = f"""
SELECT 0 AS line_id, * REPLACE ('0.00' AS amount_paid, 'Open' AS status)
FROM ({CONFORM_RECEIVABLES})
"""
AGING_WITH_DEFAULT_FIELDS = f"""
WITH invoices AS ({mapped_invoices(_UNPAID_LINES)}) {build_report_queries(invoices="invoices")["ar_aging"]}
"""

ACCOUNT_CATALOG = f"""
SELECT account_code, label, row_number() OVER (ORDER BY account_code) AS position
FROM ({catalog(CONFORM_LEDGER)})
"""

DISTINCT_ACCOUNT_CODES = (
    f"SELECT account_code FROM ({catalog(CONFORM_LEDGER)}) ORDER BY ALL"
)

_IS_INVALID_DATE = f"{parse_timestamp('cell')} IS NULL"
_IS_INVALID_AMOUNT = f"{currency_amount('cell')} IS NULL AND cell <> '0'"
# Per field: manually derived candidate headers and selected header, plus the invalid-value predicate.
_MAPPING_CHECKS = {
    "nominal_export": [
        ("posting_date", ["entry_date"], "entry_date", _IS_INVALID_DATE),
        ("account_code", ["nominal_code"], "nominal_code", "false"),
        ("debit", ["charge_value"], "charge_value", _IS_INVALID_AMOUNT),
        ("credit", ["receipt_value"], "receipt_value", _IS_INVALID_AMOUNT),
        ("account_name", [], "nominal_name", "false"),
        ("department", ["branch"], "branch", "false"),
    ],
    "debtors_export": [
        (
            "invoice_date",
            ["maturity_date", "issue_date"],
            "issue_date",
            _IS_INVALID_DATE,
        ),
        ("customer_name", ["party_name"], "party_name", "false"),
        ("amount_due", ["gross_value"], "gross_value", _IS_INVALID_AMOUNT),
        ("amount_paid", ["settled_value"], "settled_value", _IS_INVALID_AMOUNT),
        ("status", ["stage"], "stage", "false"),
    ],
}
REVIEW_COLUMN_MAPPINGS = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset, '{field}' AS field, {candidates}::VARCHAR[] AS candidates,
           '{header}' AS header,
           '{"keyword" if candidates == [header] else "override"}' AS matched_by,
           coalesce(sum(cells), 0)::BIGINT AS filled_cells,
           coalesce(sum(cells) FILTER (unreadable), 0)::BIGINT AS unreadable_cells,
           first(cell ORDER BY cells DESC, cell) FILTER (unreadable) AS commonest_unreadable
    FROM (
        SELECT cell, {invalid_predicate} AS unreadable, count(*) AS cells
        FROM (SELECT {strip(null_if_missing(header))} AS cell FROM {dataset})
        WHERE cell <> '' GROUP BY ALL)"""
    for dataset, fields in _MAPPING_CHECKS.items()
    for field, candidates, header, invalid_predicate in fields
)
