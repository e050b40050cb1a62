"""Models fitted to ledger data: account codes, bad debt, forecasts and anomalies."""
