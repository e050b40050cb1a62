"""Column types and schemas for the general ledger and accounts receivable."""

from collections.abc import Mapping
from dataclasses import dataclass, field

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
PERCENT_TYPE = "decimal(28,1)"

# Position of a line in its export. Determines which duplicate is kept and how rows are numbered.
LINE_ID = "line_id"


class MissingColumnError(ValueError):
    """Raised when a file or DataFrame is missing a required column."""


@dataclass(frozen=True)
class BookSchema:
    """Schema of an accounting book's fixed-header export and cleaned table.

    Attributes:
        table: Name of the stored table and of the cleaned CSV directory.
        cells: Raw string columns of the export, in file order.
        critical: Columns of which at least one must contain more than whitespace.
        required: Columns that must parse successfully for the row to be kept.
        columns: Cleaned columns and their types, in table order.
        zero_defaults: Amount columns that default to 0 when missing.
        header_aliases: Mapping of alternative lowercase headers to column names.
    """

    table: str
    cells: tuple[str, ...]
    critical: tuple[str, ...]
    required: tuple[str, ...]
    columns: Mapping[str, str]
    zero_defaults: tuple[str, ...]
    header_aliases: Mapping[str, str] = field(default_factory=dict)


LEDGER = BookSchema(
    table="general_ledger",
    cells=(
        "posting_date",
        "transaction_id",
        "account_code",
        "account_name",
        "description",
        "debit",
        "credit",
        "department",
        "notes",
    ),
    critical=("posting_date", "account_code", "debit", "credit"),
    required=("posting_date", "account_code"),
    columns={
        "posting_date": "date",
        "transaction_id": "string",
        "account_code": "string",
        "account_name": "string",
        "description": "string",
        "debit": MONEY_TYPE,
        "credit": MONEY_TYPE,
        "net_amount": MONEY_TYPE,
        "department": "string",
        "notes": "string",
    },
    zero_defaults=("debit", "credit"),
    header_aliases={"date": "posting_date"},
)

RECEIVABLES = BookSchema(
    table="accounts_receivable",
    cells=(
        "invoice_date",
        "invoice_number",
        "customer_name",
        "amount_due",
        "amount_paid",
        "due_date",
        "status",
        "notes",
    ),
    critical=("invoice_date", "customer_name", "amount_due"),
    required=("invoice_date", "amount_due"),
    columns={
        "invoice_date": "date",
        "invoice_number": "string",
        "customer_name": "string",
        "amount_due": MONEY_TYPE,
        "amount_paid": MONEY_TYPE,
        "balance_outstanding": MONEY_TYPE,
        "due_date": "date",
        "status": "string",
        "days_outstanding": "int",
        "notes": "string",
    },
    zero_defaults=("amount_paid",),
)
