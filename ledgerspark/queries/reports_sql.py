"""DuckDB reference SQL for the queries in ``reports``."""

from ledgerspark.queries.terms_sql import (
    AS_OF,
    IS_EXPENSE,
    IS_OPEN,
    IS_REVENUE,
    MONTH,
    NET_AMOUNT_EXPR,
    UNPAID_AMOUNT_EXPR,
    bucket,
    flag,
    mean,
    percent,
    total,
)


def build_report_queries(
    ledger: str = "gl_postings",
    invoices: str = "ar_invoices",
    as_of: str = AS_OF,
    is_revenue: str = IS_REVENUE,
    is_expense: str = IS_EXPENSE,
    least_months: int = 1,
) -> dict[str, str]:
    """Build each report's SQL. ``least_months`` is the rolling average's minimum window size."""
    revenue_sql = f"""
    SELECT {MONTH} AS month, {total("credit")} AS total_revenue, count(*) AS transaction_count
    FROM {ledger} WHERE {is_revenue} GROUP BY ALL"""
    cash_flow_sql = f"SELECT {MONTH} AS month, {total(NET_AMOUNT_EXPR)} AS net_cash_flow FROM {ledger} GROUP BY ALL"
    variance_expr = "now.total_revenue - earlier.total_revenue"
    return {
        "monthly_revenue": revenue_sql,
        "mom_variance": f"""
            SELECT now.month, now.total_revenue, earlier.total_revenue AS prev_month_revenue,
                   ({variance_expr})::DECIMAL(28,2) AS mom_variance,
                   {percent(variance_expr, "earlier.total_revenue")} AS mom_variance_pct
            FROM ({revenue_sql}) now ASOF LEFT JOIN ({revenue_sql}) earlier ON now.month > earlier.month""",
        "rolling_cashflow": f"""
            SELECT month, net_cash_flow,
                   CASE WHEN len(flows) >= {least_months}
                        THEN {mean("list_sum(flows)", "len(flows)")} END AS rolling_3m_avg
            FROM (SELECT *, list(net_cash_flow) OVER (ORDER BY month ROWS 2 PRECEDING) AS flows
                  FROM ({cash_flow_sql}))""",
        "expense_breakdown": f"""
            SELECT {MONTH} AS month, account_name, {total("debit")} AS total_expense
            FROM {ledger} WHERE {is_expense} GROUP BY ALL""",
        "ar_aging": f"""
            SELECT {bucket(f"{as_of} - invoice_date")} AS aging_bucket, count(*) AS invoice_count,
                   {total(UNPAID_AMOUNT_EXPR)} AS total_outstanding
            FROM {invoices} WHERE {IS_OPEN} GROUP BY ALL""",
        "top_customers": f"""
            SELECT customer_name, count(*) AS open_invoices, {total(UNPAID_AMOUNT_EXPR)} AS total_outstanding
            FROM {invoices} WHERE {IS_OPEN} GROUP BY ALL
            ORDER BY total_outstanding DESC, customer_name NULLS LAST LIMIT 10""",
    }


def union_reports(report_queries: dict[str, str]) -> str:
    """Union the queries from :func:`build_report_queries` into a single query."""
    selects = [
        f"SELECT '{name}' AS report, * FROM ({sql})"
        for name, sql in report_queries.items()
    ]
    return f"""
    SELECT report, month, account_name, aging_bucket, customer_name, total_revenue,
           transaction_count, prev_month_revenue, mom_variance, mom_variance_pct, net_cash_flow,
           rolling_3m_avg, total_expense, invoice_count, open_invoices, total_outstanding
    FROM ({" UNION ALL BY NAME ".join(selects)})"""


def headline(
    ledger: str,
    invoices: str,
    is_revenue: str = IS_REVENUE,
    is_expense: str = IS_EXPENSE,
) -> str:
    """Build the headline KPI query for the given tables."""
    variance_sql = build_report_queries(ledger, is_revenue=is_revenue)["mom_variance"]
    return f"""
    SELECT total_revenue, total_expenses, net_cash_flow,
           coalesce((SELECT mom_variance_pct FROM ({variance_sql}) ORDER BY month DESC LIMIT 1), 0)
               AS latest_mom_pct,
           outstanding_ar, CASE WHEN invoice_count > 0 THEN {flag("outstanding_ar")} END AS ar_flag,
           posting_count, invoice_count, min_date, max_date
    FROM (SELECT {total("credit", is_revenue)} AS total_revenue,
                 {total("debit", is_expense)} AS total_expenses, {total(NET_AMOUNT_EXPR)} AS net_cash_flow,
                 count(*) AS posting_count,
                 min(posting_date) AS min_date, max(posting_date) AS max_date
          FROM {ledger})
    POSITIONAL JOIN
         (SELECT {total(UNPAID_AMOUNT_EXPR, IS_OPEN)} AS outstanding_ar, count(*) AS invoice_count
          FROM {invoices})"""


_REPORTS = build_report_queries()
NO_INVOICES = "(SELECT '' AS status, 0 AS amount_due, 0 AS amount_paid WHERE false)"

MONTHLY_REVENUE = _REPORTS["monthly_revenue"]
MOM_VARIANCE = _REPORTS["mom_variance"]
PUBLISH_REPORTS = union_reports(_REPORTS)

VARIANCE_DIRECTION = f"""
SELECT month, mom_variance, if(mom_variance < 0, 'decline', 'growth') AS direction
FROM ({MOM_VARIANCE}) WHERE mom_variance IS NOT NULL
"""

MONTHLY_NET_CASH_FLOW = (
    f"SELECT month, net_cash_flow FROM ({_REPORTS['rolling_cashflow']})"
)
ROLLING_CASHFLOW_STRICT = build_report_queries(least_months=3)["rolling_cashflow"]
ROLLING_CASHFLOW = f"""
SELECT lenient.*, complete.rolling_3m_avg AS strict_3m_avg
FROM ({_REPORTS["rolling_cashflow"]}) lenient
JOIN ({ROLLING_CASHFLOW_STRICT}) complete USING (month)
"""

EXPENSE_BREAKDOWN = f"""
SELECT *,
       row_number() OVER (ORDER BY month, total_expense DESC, account_name NULLS LAST) AS position
FROM ({_REPORTS["expense_breakdown"]})
"""
EXPENSE_PREVIEW = f"""
SELECT position::INT AS position, month, account_name, total_expense
FROM ({EXPENSE_BREAKDOWN}) WHERE position <= 20
"""

AR_AGING = f"""
SELECT aging_bucket,
       list_position(['0-30 Days', '31-60 Days', '61-90 Days', '90+ Days'], aging_bucket)::INT
           AS bucket_order,
       invoice_count, total_outstanding
FROM ({_REPORTS["ar_aging"]})
"""
ORDERED_AGING = f"{AR_AGING} ORDER BY bucket_order"

CUSTOMER_BALANCES = f"""
SELECT customer_name, count(*) AS open_invoices, {total(UNPAID_AMOUNT_EXPR)} AS total_outstanding
FROM ar_invoices WHERE {IS_OPEN} GROUP BY ALL
"""
TOP_CUSTOMERS = f"""
SELECT row_number() OVER (ORDER BY total_outstanding DESC, customer_name NULLS LAST)::INT
           AS position, *
FROM ({_REPORTS["top_customers"]})
"""

EXECUTIVE_SUMMARY = headline("gl_postings", "ar_invoices")
SUMMARY_WITHOUT_RECEIVABLES = headline("gl_postings", NO_INVOICES)
TOTAL_REVENUE = f"SELECT total_revenue FROM ({EXECUTIVE_SUMMARY})"
TOTAL_EXPENSES = f"SELECT total_expenses FROM ({EXECUTIVE_SUMMARY})"
TOTAL_CASH_FLOW = f"SELECT net_cash_flow FROM ({EXECUTIVE_SUMMARY})"
LATEST_GROWTH = f"SELECT latest_mom_pct FROM ({EXECUTIVE_SUMMARY})"
OUTSTANDING_RECEIVABLES = f"SELECT outstanding_ar, ar_flag FROM ({EXECUTIVE_SUMMARY})"

CASH_FLOW_BRIDGE = f"""
SELECT month, revenue, expenses,
       (revenue_net - revenue)::DECIMAL(28,2) AS revenue_adjustments,
       (expense_net + expenses)::DECIMAL(28,2) AS expense_adjustments,
       (net_cash_flow - revenue_net - expense_net)::DECIMAL(28,2) AS uncategorised_net,
       net_cash_flow
FROM (
    SELECT {MONTH} AS month, {total("credit", IS_REVENUE)} AS revenue,
           {total("debit", IS_EXPENSE)} AS expenses,
           {total(NET_AMOUNT_EXPR, "account_code IN ('4000', '4100')")} AS revenue_net,
           {total(NET_AMOUNT_EXPR, "account_code IN ('5000', '5100', '5200', '5300', '5400')")} AS expense_net,
           {total(NET_AMOUNT_EXPR)} AS net_cash_flow
    FROM gl_postings GROUP BY ALL)
"""

BILLING_REVENUE_RECONCILIATION = f"""
SELECT *, (billed - booked_revenue)::DECIMAL(28,2) AS gap,
       sum(billed - booked_revenue) OVER (ORDER BY month)::DECIMAL(28,2) AS cumulative_gap
FROM (
    SELECT month, coalesce(total_revenue, 0) AS booked_revenue, coalesce(due, 0) AS billed,
           coalesce(invoices, 0) AS invoice_count
    FROM ({MONTHLY_REVENUE}) FULL JOIN (
        SELECT strftime(invoice_date, '%Y-%m') AS month, {total("amount_due")} AS due,
               count(*) AS invoices
        FROM ar_invoices GROUP BY ALL) USING (month))
"""

DEPARTMENT_PROFIT_AND_LOSS = f"""
WITH counted AS (SELECT *, {MONTH} AS month FROM gl_postings WHERE {IS_REVENUE} OR {IS_EXPENSE}),
grains AS (
    SELECT *, unnest(['department_month', 'department', 'month', 'total']) AS grain FROM counted)
SELECT *, (revenue - expenses)::DECIMAL(28,2) AS profit,
       {percent("revenue - expenses", "revenue")} AS margin_pct
FROM (
    SELECT grain, if(contains(grain, 'department'), department, NULL) AS department,
           if(contains(grain, 'month'), month, NULL) AS month,
           {total("credit", IS_REVENUE)} AS revenue, {total("debit", IS_EXPENSE)} AS expenses
    FROM grains GROUP BY ALL)
"""
