"""Column mapping from any accounting system's export headers to the canonical fields.

Each field maps to the leftmost header that equals the user's override or, without an override,
that contains one of the field's keywords. One column may map to several fields.
"""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    lit,
    lower,
    nullif,
    transform,
)

from ledgerspark.functions.text import quote_identifier
from ledgerspark.schemas import LINE_ID, MissingColumnError

log = logging.getLogger(__name__)

# Sentinel override for a field that has no source column.
NOT_IN_FILE = ""
# Column on each conformed line that lists the fields missing from its source file.
UNMAPPED = "unmapped_fields"


@dataclass(frozen=True)
class Field:
    """A canonical field and the header keywords that match it. Keyword spaces are significant."""

    name: str
    keywords: tuple[str, ...]
    required: bool = True

    def candidates(self, headers: Sequence[str]) -> list[str]:
        """Return the headers that contain any of the keywords, in column order."""
        return [
            name
            for name in headers
            if any(word in name.lower() for word in self.keywords)
        ]


LEDGER_FIELDS = (
    Field("posting_date", ("date", "txn", "trans", "posting", "entry", "period")),
    Field("account_code", ("code", "acct", "account", "gl", "ledger", "no.", "num")),
    Field("debit", ("debit", " dr", "dr.", "charge", "paid out")),
    Field("credit", ("credit", " cr", "cr.", "receipt", "paid in")),
    Field(
        "account_name",
        ("account name", "acc name", "account description"),
        required=False,
    ),
    Field(
        "department",
        ("dept", "department", "division", "cost centre", "branch"),
        required=False,
    ),
)

RECEIVABLES_FIELDS = (
    Field("invoice_date", ("date",)),
    Field("customer_name", ("customer", "client", "debtor", "name", "party")),
    Field("amount_due", ("amount", "total", "gross")),
    Field("amount_paid", ("paid", "payment", "received", "settled"), required=False),
    Field("status", ("status", "state", "stage"), required=False),
)


def get_headers(export: DataFrame) -> list[str]:
    """Return the export's column names, excluding ``line_id``."""
    return [name for name in export.columns if name != LINE_ID]


def build_identity_mapping(fields: Sequence[Field]) -> dict[str, str]:
    """Build the mapping for an export whose headers already match the field names."""
    return {field.name: field.name for field in fields}


def unmatched_overrides(
    headers: Sequence[str], overrides: Mapping[str, str]
) -> list[str]:
    """Return the fields whose override matches no header (case-sensitive)."""
    return [
        name for name, header in overrides.items() if header and header not in headers
    ]


def detect_mapping(
    headers: Sequence[str],
    fields: Sequence[Field],
    overrides: Mapping[str, str] | None = None,
    *,
    first_column_fallback: bool = False,
) -> dict[str, str]:
    """Map each field to its source header in an export, omitting unmapped optional fields.

    Raises:
        MissingColumnError: If a required field matches no header. With ``first_column_fallback``
            the field maps to the first column instead, which suits manually reviewed mappings.
    """
    overrides = overrides or {}
    unknown = sorted(set(overrides) - {field.name for field in fields})
    if unknown:
        raise ValueError(f"Overrides name unknown fields: {', '.join(unknown)}")

    for name in unmatched_overrides(headers, overrides):
        log.warning(
            "No header is %r, as chosen for %s: %s",
            overrides[name],
            name,
            list(headers),
        )

    mapping = {}
    for field in fields:
        candidates, override = field.candidates(headers), overrides.get(field.name)
        if override is not None:
            candidates = [header for header in headers if header == override]
        if field.required and first_column_fallback:
            candidates += headers[:1]
        if candidates:
            mapping[field.name] = candidates[0]
        elif field.required:
            raise MissingColumnError(
                f"No column for {field.name} among {list(headers)}"
            )
    return mapping


def match_position(field: Field, headers: Column, override: Column) -> Column:
    """Return the 1-based position of the field's header in an array column, or null if absent."""
    pattern = "|".join(re.escape(keyword) for keyword in field.keywords)
    matches = transform(headers, lambda header: lower(header).rlike(pattern))
    position = coalesce(
        array_position(headers, override), array_position(matches, True)
    )
    return nullif(position.cast("int"), lit(0))


def map_columns(
    export: DataFrame, fields: Sequence[Field], mapping: Mapping[str, str]
) -> DataFrame:
    """Project an export onto the canonical fields, leaving values as strings.

    Unmapped fields are null and listed in ``unmapped_fields``, which distinguishes them from
    missing values in mapped columns. ``line_id`` is preserved if present.
    """
    sources = {name: quote_identifier(header) for name, header in mapping.items()}
    exprs = [
        f"{sources.get(field.name, 'string(NULL)')} AS {field.name}" for field in fields
    ]
    unmapped = [field.name for field in fields if field.name not in mapping]
    id_columns = [LINE_ID] if LINE_ID in export.columns else []
    return export.selectExpr(*id_columns, *exprs).withColumn(
        UNMAPPED, lit(unmapped).cast("array<string>")
    )


def conform(
    export: DataFrame,
    fields: Sequence[Field],
    overrides: Mapping[str, str] | None = None,
    *,
    first_column_fallback: bool = False,
) -> DataFrame:
    """Detect an export's mapping from its headers, then apply it."""
    mapping = detect_mapping(
        get_headers(export),
        fields,
        overrides,
        first_column_fallback=first_column_fallback,
    )
    return map_columns(export, fields, mapping)
