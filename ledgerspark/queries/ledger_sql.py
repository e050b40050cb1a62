"""DuckDB reference SQL for the queries in ``ledger``."""

from ledgerspark.queries.terms_sql import (
    IS_EXPENSE,
    IS_REVENUE,
    MONTH,
    NET_AMOUNT_EXPR,
    mean,
    percent,
    total,
)

_NET_AMOUNT = f"try_cast({NET_AMOUNT_EXPR} AS DECIMAL(18,2))"
_MONTH_INDEX = "year(posting_date) * 12 + month(posting_date) - 1"
_DEPARTMENT_REVENUE = f"""
SELECT department, {MONTH} AS month, {_MONTH_INDEX} AS n, {total("credit")} AS revenue
FROM gl_postings WHERE {IS_REVENUE} GROUP BY ALL
"""

TRANSACTION_ID_GAPS = """
SELECT number + 1 AS gap_start, next_used - 1 AS gap_end, next_used - number - 1 AS missing_count
FROM (
    SELECT number, lead(number) OVER (ORDER BY number) AS next_used
    FROM (SELECT DISTINCT try_cast(transaction_id[5:] AS BIGINT) AS number FROM gl_postings
          WHERE regexp_full_match(transaction_id, 'TXN-[0-9]{1,18}')))
WHERE next_used > number + 1
"""

TRANSACTION_ID_CONFLICTS = f"""
SELECT transaction_id, count(*) AS posting_count,
       count(DISTINCT (posting_date, account_code, debit, credit)) AS version_count,
       if(version_count = 1, 'resent', 'conflict') AS verdict,
       max(posting_id) AS latest_posting_id, {total(NET_AMOUNT_EXPR, "posting_id < latest")} AS excess_net
FROM (SELECT *, max(posting_id) OVER (PARTITION BY transaction_id) AS latest FROM gl_postings)
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""

ACCOUNT_NAME_CONFLICTS = f"""
SELECT *,
       first_value(account_name) OVER (
           PARTITION BY account_code ORDER BY posting_count DESC, account_name) AS usual_name,
       count(*) OVER (PARTITION BY account_name) AS codes_with_name
FROM (SELECT account_code, account_name, count(*) AS posting_count, {total("debit")} AS total_debit
      FROM gl_postings WHERE account_name IS NOT NULL GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY account_code) > 1
"""

DUPLICATE_POSTING_SUSPECTS = f"""
SELECT posting_id, lag(posting_id) OVER alike AS earlier_posting_id, account_code,
       {_NET_AMOUNT} AS net_amount,
       (posting_date - lag(posting_date) OVER alike)::INT AS days_apart,
       coalesce(transaction_id = lag(transaction_id) OVER alike, false) AS same_transaction_id
FROM gl_postings WHERE debit <> 0 OR credit <> 0
WINDOW alike AS (
    PARTITION BY account_code, department, debit, credit ORDER BY posting_date, posting_id)
QUALIFY days_apart <= 3
"""

# Iterate over each group's entries in order, accumulating a list of unmatched entries.
REVERSAL_MATCHING = """
WITH RECURSIVE entries AS (
    SELECT account_code, debit + credit AS amount,
           {'id': posting_id, 'posted': posting_date, 'is_debit': debit > 0} AS entry,
           dense_rank() OVER (ORDER BY account_code, department, debit + credit) AS alike,
           row_number() OVER (PARTITION BY account_code, department, debit + credit
                              ORDER BY posting_date, posting_id) AS n
    FROM gl_postings WHERE least(debit, credit) = 0 AND greatest(debit, credit) > 0),
walk AS (
    SELECT alike, n, [entry] AS unpaired, [entry][2] AS partner FROM entries WHERE n = 1
    UNION ALL
    SELECT alike, n,
           if(partner IS NULL, list_append(unpaired, entry),
              list_filter(unpaired, lambda other: other.id <> partner.id)),
           partner
    FROM (
        SELECT entries.alike, entries.n, entry, unpaired,
               list_filter(unpaired, lambda other: other.is_debit <> entry.is_debit
                                               AND entry.posted - other.posted <= 31)[-1] AS partner
        FROM walk JOIN entries ON entries.alike = walk.alike AND entries.n = walk.n + 1))
SELECT entry.id AS reversal_posting_id, partner.id AS original_posting_id, account_code,
       amount::DECIMAL(18,2) AS amount, (entry.posted - partner.posted)::INT AS days_apart
FROM walk JOIN entries USING (alike, n) WHERE partner IS NOT NULL
"""

POSTING_AMOUNT_OUTLIERS = f"""
WITH sized AS (
    SELECT posting_id, account_code, abs({_NET_AMOUNT}) AS amount
    FROM gl_postings WHERE amount > 0),
centred AS (
    SELECT * FROM sized JOIN (
        SELECT account_code, list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount
        FROM sized GROUP BY account_code) USING (account_code)),
spreads AS (
    SELECT account_code,
           list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2]::DECIMAL(18,2)
               AS median_deviation
    FROM centred GROUP BY account_code)
SELECT * FROM centred JOIN spreads USING (account_code)
WHERE median_deviation > 0 AND amount - median_amount > 20 * median_deviation::DECIMAL(28,2)
"""

TRIAL_BALANCE_ROLLUP = f"""
WITH years AS (
    SELECT tier, node, year(posting_date)::INT AS fiscal_year,
           {total("debit")} AS total_debit, {total("credit")} AS total_credit
    FROM (SELECT *, unnest(['account', 'group', 'class']) AS tier,
                 unnest([account_code, account_code[:2], account_code[:1]]) AS node
          FROM gl_postings)
    GROUP BY ALL)
SELECT tier, node, fiscal_year,
       coalesce(sum(total_credit - total_debit) OVER (
           PARTITION BY tier, node ORDER BY fiscal_year
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DECIMAL(28,2) AS opening_balance,
       total_debit, total_credit,
       (opening_balance + total_credit - total_debit)::DECIMAL(28,2) AS closing_balance
FROM years
"""

ACCOUNT_RUNNING_BALANCE = f"""
SELECT posting_id, account_code, posting_date, {_NET_AMOUNT} AS net_amount,
       row_number() OVER account AS entry_number,
       sum({NET_AMOUNT_EXPR}) OVER account::DECIMAL(28,2) AS running_balance
FROM gl_postings WINDOW account AS (PARTITION BY account_code ORDER BY posting_date, posting_id)
"""

ACCOUNT_MONTH_BALANCES = f"""
WITH calendar AS (
    SELECT account_code, department,
           strftime(unnest(generate_series(
               date_trunc('month', min(posting_date)), (SELECT max(posting_date) FROM gl_postings),
               INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM gl_postings GROUP BY account_code, department),
moves AS (
    SELECT calendar.*, count(posting_id) AS posting_count, {total(NET_AMOUNT_EXPR)} AS net_movement
    FROM calendar LEFT JOIN gl_postings p
        ON p.account_code = calendar.account_code AND {MONTH} = calendar.month
        AND p.department IS NOT DISTINCT FROM calendar.department
    GROUP BY ALL)
SELECT account_code, department, month, posting_count,
       (sum(net_movement) OVER series - net_movement)::DECIMAL(28,2) AS opening_balance,
       net_movement, sum(net_movement) OVER series::DECIMAL(28,2) AS closing_balance
FROM moves WINDOW series AS (PARTITION BY account_code, department ORDER BY month)
"""

DAILY_CASH_POSITION = f"""
SELECT *, (max(cash_position) OVER (PARTITION BY department ORDER BY posting_date)
           - cash_position)::DECIMAL(28,2) AS drawdown
FROM (
    SELECT *,
           sum(net_cash_flow) OVER (PARTITION BY department ORDER BY posting_date
               RANGE INTERVAL 29 DAYS PRECEDING)::DECIMAL(28,2) AS trailing_30d,
           sum(net_cash_flow) OVER (PARTITION BY department ORDER BY posting_date)::DECIMAL(28,2)
               AS cash_position
    FROM (SELECT department, posting_date, {total(NET_AMOUNT_EXPR)} AS net_cash_flow
          FROM gl_postings GROUP BY ALL))
"""

REVENUE_YEAR_OVER_YEAR = f"""
WITH monthly AS ({_DEPARTMENT_REVENUE})
SELECT department, month, total_revenue, prior_year_revenue,
       {percent("total_revenue - prior_year_revenue", "prior_year_revenue")} AS yoy_pct,
       ytd_revenue, prior_ytd_revenue
FROM (
    SELECT a.department, a.month, a.revenue AS total_revenue,
           max(b.revenue) FILTER (b.n = a.n - 12) AS prior_year_revenue,
           {total("b.revenue", "b.n // 12 = a.n // 12")} AS ytd_revenue,
           {total("b.revenue", "b.n // 12 = a.n // 12 - 1")} AS prior_ytd_revenue
    FROM monthly a JOIN monthly b
        ON a.department IS NOT DISTINCT FROM b.department AND b.n % 12 <= a.n % 12
    GROUP BY ALL)
"""

REVENUE_DECLINE_STREAKS = f"""
WITH listed AS (
    SELECT *, lag(revenue) OVER months AS earlier, row_number() OVER months AS place,
           count(*) OVER (PARTITION BY department) AS places
    FROM ({_DEPARTMENT_REVENUE}) WINDOW months AS (PARTITION BY department ORDER BY month)),
falls AS (
    SELECT *, place - row_number() OVER (PARTITION BY department ORDER BY month) AS streak
    FROM listed WHERE revenue < earlier)
SELECT department, min(month) AS first_month, max(month) AS last_month,
       count(*)::INT AS decline_months, arg_min(earlier, month) AS revenue_before,
       arg_max(revenue, month) AS revenue_after, max(place) = max(places) AS ongoing
FROM falls GROUP BY department, streak HAVING count(*) >= 3
"""

REVENUE_VARIANCE_DRIVERS = f"""
WITH monthly AS ({_DEPARTMENT_REVENUE}),
steps AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS earlier
    FROM (SELECT DISTINCT month FROM monthly) QUALIFY earlier IS NOT NULL),
changes AS (
    SELECT steps.month, department,
           {total("if(monthly.month = steps.month, revenue, -revenue)")} AS department_variance
    FROM steps JOIN monthly ON monthly.month IN (steps.month, earlier) GROUP BY ALL)
SELECT month,
       row_number() OVER (PARTITION BY month
           ORDER BY abs(department_variance) DESC, department NULLS LAST)::INT AS position,
       department, department_variance,
       sum(department_variance) OVER (PARTITION BY month)::DECIMAL(28,2) AS mom_variance
FROM changes QUALIFY position <= 3
"""

EXPENSE_GROWTH_ALERTS = f"""
SELECT account_code, department, month, total_expense, {mean("earlier", "3")} AS baseline,
       {percent("total_expense", "all_accounts")} AS share_pct
FROM (
    SELECT *, lag(n, 3) OVER months AS third_before,
           sum(total_expense) OVER (months ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS earlier,
           sum(total_expense) OVER (PARTITION BY department, month) AS all_accounts
    FROM (SELECT account_code, department, {MONTH} AS month, {_MONTH_INDEX} AS n,
                 {total("debit")} AS total_expense
          FROM gl_postings WHERE {IS_EXPENSE} GROUP BY ALL)
    WINDOW months AS (PARTITION BY account_code, department ORDER BY n))
WHERE third_before = n - 3 AND 2 * total_expense > earlier
"""

RECURRING_EXPENSES = f"""
SELECT account_code, department, description, debit, min({MONTH}) AS first_month,
       max({MONTH}) AS last_month, count(DISTINCT {MONTH})::INT AS month_count,
       count(*) AS posting_count, {total("debit")} AS total_expense
FROM (
    SELECT *, {_MONTH_INDEX} - dense_rank() OVER (
               PARTITION BY account_code, department, description, debit ORDER BY {MONTH}) AS streak
    FROM gl_postings WHERE {IS_EXPENSE} AND description IS NOT NULL)
GROUP BY account_code, department, description, debit, streak HAVING month_count >= 3
"""

SMOOTHED_CASH_FLOW = f"""
WITH RECURSIVE monthly AS (
    SELECT *, row_number() OVER (PARTITION BY department, account_code ORDER BY month) AS n
    FROM (SELECT department, account_code, {MONTH} AS month, {total(NET_AMOUNT_EXPR)} AS net_cash_flow
          FROM gl_postings GROUP BY ALL)),
smooth AS (
    SELECT *, net_cash_flow::DOUBLE AS smoothed_flow, 0::DOUBLE AS trend FROM monthly WHERE n = 1
    UNION ALL
    SELECT m.*, (s.smoothed_flow + s.trend + m.net_cash_flow) / 2,
           s.trend + (m.net_cash_flow - (s.smoothed_flow + s.trend)) / 8
    FROM smooth s JOIN monthly m ON m.n = s.n + 1 AND m.account_code = s.account_code
        AND m.department IS NOT DISTINCT FROM s.department)
SELECT * EXCLUDE (n) FROM smooth
"""
