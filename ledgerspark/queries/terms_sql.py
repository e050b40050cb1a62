"""DuckDB SQL fragments and expression builders shared by the ``*_sql`` modules.

These are independent of the Spark code, so comparing results exposes bugs in either one.
"""

AS_OF = "DATE '2025-12-31'"
IS_REVENUE = "(account_code IN ('4000', '4100') AND credit > 0)"
IS_EXPENSE = "(account_code IN ('5000', '5100', '5200', '5300', '5400') AND debit > 0)"
IS_OPEN = "status IN ('Open', 'Overdue', 'Partial')"
MONTH = "strftime(posting_date, '%Y-%m')"
NET_AMOUNT_EXPR = "(credit::DECIMAL(20,2) - debit)"
UNPAID_AMOUNT_EXPR = "(amount_due::DECIMAL(20,2) - amount_paid)"

RAW_LEDGER_COLUMNS = (
    "posting_date, transaction_id, account_code, account_name, description, debit, credit, "
    "department, notes"
)
RAW_INVOICE_COLUMNS = "invoice_date, invoice_number, customer_name, amount_due, amount_paid, due_date, status, notes"

_WHITESPACE_CHARS = r"\s\p{Z}\x{0B}\x{85}"
# Maps each date format to its validation regex and strptime format.
DATE_FORMATS = {
    "yyyy-M-d": (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    "M/d/yyyy": (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    "d/M/yyyy": (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    "d-MMM-yyyy": (r"\d\d?-[A-Za-z]{3}-\d{4}", "%d-%b-%Y"),
    "MMMM d, yyyy": (r"[A-Za-z]+ \d\d?, \d{4}", "%B %d, %Y"),
    "MMM d, yyyy": (r"[A-Za-z]{3} \d\d?, \d{4}", "%b %d, %Y"),
    "d MMM yyyy": (r"\d\d? [A-Za-z]{3} \d{4}", "%d %b %Y"),
    "d MMMM yyyy": (r"\d\d? [A-Za-z]+ \d{4}", "%d %B %Y"),
    "yyyy/M/d": (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    "yyyyMMdd": (r"\d{8}", "%Y%m%d"),
    "yyyy-M-d H:m:s": (r"\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?", "%Y-%m-%d %H:%M:%S"),
}


def null_if_missing(cell: str) -> str:
    """Replace missing-value markers with null."""
    return f"""CASE WHEN {cell} NOT IN (
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN {cell} END"""


def null_if_missing_columns(columns: str) -> str:
    """Build a select list applying :func:`null_if_missing` to each column, keeping its name."""
    return ", ".join(
        f"{null_if_missing(column)} AS {column}" for column in columns.split(", ")
    )


def strip(cell: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"regexp_replace({cell}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def tidy(cell: str) -> str:
    """Trim and title-case a string."""
    tokens = rf"regexp_extract_all({strip(cell)}, '\p{{L}}+|\P{{L}}+')"
    title_cased = (
        f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    )
    return f"CASE WHEN {cell} IS NOT NULL THEN coalesce(array_to_string({title_cased}, ''), '') END"


def parse_with_format(text: str, date_format: str) -> str:
    """Parse a trimmed string as a timestamp in the given format, yielding null on failure."""
    pattern, strptime_format = DATE_FORMATS[date_format]
    is_match = f"regexp_full_match({text}, '{pattern}')"
    return f"CASE WHEN {is_match} THEN try_strptime({text}, '{strptime_format}') END"


def parse_timestamp(cell: str) -> str:
    """Parse a timestamp using the first matching format, yielding null if none matches."""
    return f"coalesce({', '.join(parse_with_format(strip(cell), fmt) for fmt in DATE_FORMATS)})"


def plain_amount(cell: str) -> str:
    """Parse an amount, ignoring dollar signs and commas."""
    return _parse_amount(cell, strip(f"regexp_replace({cell}, '[$,]', '', 'g')"))


def currency_amount(cell: str) -> str:
    """Parse an amount, ignoring dollar, pound and euro signs, commas and whitespace."""
    return _parse_amount(
        cell, f"regexp_replace({cell}, '[$,£€{_WHITESPACE_CHARS}]', '', 'g')"
    )


def digits(cell: str) -> str:
    """Remove non-digit characters, yielding null if no digits remain."""
    return f"nullif(regexp_replace({cell}, '[^0-9]', '', 'g'), '')"


def total(amount: str, condition: str = "true") -> str:
    """Sum an amount over the rows matching ``condition``, defaulting to 0."""
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(28,2)"


def percent(numerator: str, denominator: str) -> str:
    """Compute a percentage of a positive denominator, rounded to one decimal place."""
    tenths = _divide_half_up(
        f"(({numerator}) * 100)::HUGEINT * 1000", f"(({denominator}) * 100)::HUGEINT"
    )
    return f"({tenths}::DECIMAL(28,0) * 0.1)::DECIMAL(28,1)"


def mean(amount: str, count: str) -> str:
    """Divide an amount by a count, rounding to the nearest cent."""
    cents = _divide_half_up(f"(({amount}) * 100)::HUGEINT", count)
    return f"({cents}::DECIMAL(28,0) * 0.01)::DECIMAL(28,2)"


def bucket(days: str) -> str:
    """Map days outstanding to an aging bucket."""
    return f"""CASE WHEN {days} > 90 THEN '90+ Days' WHEN {days} > 60 THEN '61-90 Days'
        WHEN {days} > 30 THEN '31-60 Days' ELSE '0-30 Days' END"""


def flag(outstanding: str) -> str:
    """Flag whether an outstanding total exceeds the follow-up threshold."""
    return f"CASE WHEN {outstanding} > 10000 THEN 'Needs follow-up' ELSE 'On track' END"


def _parse_amount(cell: str, cleaned_text: str) -> str:
    return rf"""CASE WHEN {strip(cell)} <> '0'
        AND regexp_full_match({cleaned_text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast({cleaned_text} AS DECIMAL(18,2)) END"""


def _divide_half_up(dividend: str, divisor: str) -> str:
    """Divide by a positive divisor and round to the nearest integer, with ties away from zero."""
    return f"(sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)))"


LEDGER_LINES = f"SELECT line_id, received_at, {null_if_missing_columns(RAW_LEDGER_COLUMNS)} FROM gl_export"
INVOICE_LINES = (
    f"SELECT line_id, {null_if_missing_columns(RAW_INVOICE_COLUMNS)} FROM ar_export"
)


def postings(source_sql: str, passthrough_columns: str = "line_id") -> str:
    """Build a query that cleans fixed-header ledger lines, with pass-through columns first."""
    return f"""
    SELECT {passthrough_columns}, posting_date, transaction_id, account_code, account_name, description,
           debit, credit, try_cast({NET_AMOUNT_EXPR} AS DECIMAL(18,2)) AS net_amount, department, notes
    FROM (
        SELECT {passthrough_columns},
               {parse_timestamp("posting_date")}::DATE AS posting_date,
               nullif({strip("transaction_id")}, '') AS transaction_id,
               {digits("account_code")} AS account_code,
               nullif({tidy("account_name")}, '') AS account_name,
               nullif({tidy("description")}, '') AS description,
               coalesce({plain_amount("debit")}, 0) AS debit,
               coalesce({plain_amount("credit")}, 0) AS credit,
               nullif({tidy("department")}, '') AS department,
               nullif({tidy("notes")}, '') AS notes
        FROM ({source_sql}))
    WHERE posting_date IS NOT NULL AND account_code IS NOT NULL"""


CLEAN_POSTINGS = postings(
    f"SELECT min(line_id) AS line_id, {RAW_LEDGER_COLUMNS} FROM ({LEDGER_LINES}) GROUP BY ALL"
)

CLEAN_INVOICES = f"""
SELECT line_id, invoice_date, invoice_number, customer_name, amount_due, amount_paid,
       try_cast({UNPAID_AMOUNT_EXPR} AS DECIMAL(18,2)) AS balance_outstanding, due_date, status,
       ({AS_OF} - invoice_date)::INT AS days_outstanding, notes
FROM (
    SELECT line_id,
           {parse_timestamp("invoice_date")}::DATE AS invoice_date,
           nullif({strip("invoice_number")}, '') AS invoice_number,
           nullif({tidy("customer_name")}, '') AS customer_name,
           {plain_amount("amount_due")} AS amount_due,
           coalesce({plain_amount("amount_paid")}, 0) AS amount_paid,
           {parse_timestamp("due_date")}::DATE AS due_date,
           nullif({tidy("status")}, '') AS status,
           nullif({tidy("notes")}, '') AS notes
    FROM (SELECT min(line_id) AS line_id, {RAW_INVOICE_COLUMNS} FROM ({INVOICE_LINES}) GROUP BY ALL))
WHERE invoice_date IS NOT NULL AND amount_due IS NOT NULL
"""
