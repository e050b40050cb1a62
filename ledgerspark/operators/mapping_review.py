"""Review an export's column mapping before processing it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from ledgerspark.functions import text
from ledgerspark.functions.amounts import or_zero
from ledgerspark.operators import mapping, normalize
from ledgerspark.operators.date_repair import DATE_FIELDS

AMOUNT_FIELDS = ("debit", "credit", "amount_due", "amount_paid")


def review_mapping(
    dataset: str,
    raw_df: DataFrame,
    fields: Sequence[mapping.Field],
    overrides: Mapping[str, str],
) -> DataFrame:
    """Return one row per field with its column mapping and parse statistics.

    Each row lists the keyword-matched ``candidates``, the selected ``header``, and ``matched_by``:
    ``override``, ``keyword``, ``fallback`` (the first column), or ``unmapped``. To help spot
    incorrect mappings, it also counts ``filled_cells`` and the ``unreadable_cells`` that fail date
    or amount parsing, with the most frequent invalid value in ``commonest_unreadable``.

    Every field is reported, even if a required field is unmapped or the export is empty.
    """
    headers = mapping.get_headers(raw_df)
    column_mapping = mapping.detect_mapping(
        headers, fields, overrides, first_column_fallback=True
    )

    def build_mapping_struct(field: mapping.Field) -> Column:
        header = column_mapping.get(field.name)
        override = overrides.get(field.name)
        candidates = field.candidates(headers)
        match_types = {
            "unmapped": header is None,
            "override": header == override,
            "keyword": override is None and header in candidates,
            "fallback": True,
        }
        return struct(
            lit(field.name).alias("field"),
            lit(candidates).cast("array<string>").alias("candidates"),
            lit(header).cast("string").alias("header"),
            lit(next(filter(match_types.get, match_types))).alias("matched_by"),
        )

    mapping_df = raw_df.sparkSession.range(1).select(
        inline(array(*map(build_mapping_struct, fields)))
    )
    stats_df = _compute_parse_stats(
        mapping.map_columns(raw_df, fields, column_mapping), fields
    )
    return mapping_df.join(stats_df, "field", "left").select(
        lit(dataset).alias("dataset"),
        *mapping_df.columns,
        *[or_zero(name).alias(name) for name in ("filled_cells", "unreadable_cells")],
        "commonest_unreadable",
    )


def _compute_parse_stats(
    mapped_df: DataFrame, fields: Sequence[mapping.Field]
) -> DataFrame:
    """Count the non-empty and unparseable cells of each field.

    Values are grouped first so that each distinct value is parsed once. Fields other than dates
    and amounts keep only their counts.
    """
    cell, count = col("cell"), col("count")
    is_date = col("field").isin(*DATE_FIELDS)
    is_amount = col("field").isin(*AMOUNT_FIELDS)
    is_unparseable = is_date & isnull("day") | is_amount & isnull("amount") & (
        cell != "0"
    )
    return (
        mapped_df.unpivot([], [field.name for field in fields], "field", "cell")
        .transform(normalize.apply_rules, ["cell"], text.unless_missing, text.strip)
        .filter(cell != "")
        .groupBy("field", when(is_date | is_amount, cell).alias("cell"))
        .count()
        .withColumns({"day": when(is_date, cell), "amount": when(is_amount, cell)})
        .transform(normalize.normalize_dates, ["day"])
        .transform(normalize.normalize_currency_amounts, ["amount"])
        .groupBy("field")
        .agg(
            F.sum(count).alias("filled_cells"),
            F.sum(when(is_unparseable, count)).alias("unreadable_cells"),
            F.min(when(is_unparseable, struct(-count, cell))).cell.alias(
                "commonest_unreadable"
            ),
        )
    )
