"""Default reporting dates and column mapping overrides for the predefined queries."""

from datetime import date

YEAR_END = date(2025, 12, 31)
# The last month end for which invoice updates are reported.
UPDATES_END = date(2026, 6, 30)
# Ledger exports are loaded in three batches. These are the start dates of the second and third.
LOAD_STARTS = (date(2025, 11, 1), date(2025, 12, 1))
# Models are trained on data before these cutoff dates and score the remaining data.
LEDGER_CUT_OFF = date(2025, 7, 1)
INVOICE_CUT_OFF = date(2025, 1, 1)

# Overrides for nominal ledger and debtors headers that keyword matching misses or maps incorrectly.
NOMINAL_OVERRIDES = {"account_name": "nominal_name"}
DEBTORS_OVERRIDES = {"invoice_date": "issue_date"}
