"""Ledger and receivables analytics on Spark: turn raw exports into clean tables and reports."""

__version__ = "0.1.0"
