"""Infer an upload's column mapping from its cell values, independently of its headers."""

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_position,
    avg,
    bool_and,
    bool_or,
    col,
    collect_list,
    count_if,
    get,
    isnotnull,
    length,
    lit,
    log1p,
    posexplode_outer,
    replace,
    size,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from ledgerspark.functions import dates
from ledgerspark.functions.amounts import or_zero
from ledgerspark.operators import normalize
from ledgerspark.operators.uploads import (
    FIELDS,
    LEDGER_FILE,
    UPLOAD_ID,
    detect_columns,
    read_records,
)
from ledgerspark.sources.scratch import materialize

# Class labels for the column classifier. Class 0 is an unmapped column.
ROLES = ("other", *(field.name for fields in FIELDS.values() for field in fields))
MIN_CONFIDENCE = 0.3

# Each pattern yields one feature: the fraction of a column's distinct values that match it.
_VALUE_PATTERNS = {
    "digits": r"\A[0-9]+\z",
    "cents": r"[.,][0-9]{2}\b",
    "money_sign": "[$£€]",
    "letters_and_digits": r"\A\p{L}+[-/]?[0-9]",
    "hyphen": "-",
    "no_digit": r"\A[^0-9]+\z",
}
_FILE_KEYS = [UPLOAD_ID, "file_kind"]


def column_profiles(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute numeric features (``traits``) for each column of each file, from all usable records.

    Some features are relative to the file's other columns: the invoice date is the earlier of two
    date columns, and the debit column usually precedes the credit column.
    """
    cell, count = col("cell"), col("count")
    # Use an outer explode; otherwise Spark adds a filter that re-splits the record for each cell.
    value_counts = (
        normalize.require(read_records(uploads, lines), ["cells"])
        .select(*_FILE_KEYS, posexplode_outer("cells").alias("index", "cell"))
        .transform(normalize.blank_to_null, ["cell"])
        .groupBy(*_FILE_KEYS, (col("index") + 1).alias("position"), cell)
        .count()
        .withColumns({"day": unix_date(dates.parse_date(cell)), "amount": cell})
        .transform(normalize.normalize_currency_amounts, ["amount"])
    )

    def match_rate(condition: Column) -> Column:
        return try_divide(count_if(condition), F.count(cell))

    stats = {
        "filled": F.sum(when(cell.isNotNull(), count)) / F.sum(count),
        "nonzero": F.sum(when(col("amount") != 0, count)) / F.sum(count),
        "variety": F.count(cell) / F.sum(count),
        "dates": match_rate(isnotnull("day")),
        "amounts": match_rate(isnotnull("amount")),
        "length": avg(length(cell)),
        "length_spread": stddev_pop(length(cell)),
        "spaces": avg(length(cell) - length(replace(cell, lit(" ")))),
        "magnitude": avg(log1p(F.abs("amount"))),
        **{
            name: match_rate(cell.rlike(pattern))
            for name, pattern in _VALUE_PATTERNS.items()
        },
    }
    profiles = value_counts.groupBy(*_FILE_KEYS, "position").agg(
        avg("day").alias("mean_day"),
        *[expr.alias(name) for name, expr in stats.items()],
    )
    file_window = Window.partitionBy(*_FILE_KEYS)
    is_money = (col("amounts") > 0.3) & (col("cents") > 0.2)
    mean_day = when(col("dates") > 0.5, col("mean_day"))
    relative_features = [
        col("file_kind") == LEDGER_FILE,
        col("position") / F.max("position").over(file_window),
        count_if(is_money).over(file_window.orderBy("position")),
        count_if(is_money).over(file_window),
        mean_day - F.min(mean_day).over(file_window),
    ]
    features = [
        or_zero(expr.cast("double")) for expr in [*map(col, stats), *relative_features]
    ]
    return profiles.select(*_FILE_KEYS, "position", array(*features).alias("traits"))


def infer_columns_from_values(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the predicted and currently mapped column for each field of each file.

    Trains a random forest on files with user-corrected mappings, since those have been reviewed.
    Headers are not used as features. ``proposed_position`` is null when no candidate reaches
    ``MIN_CONFIDENCE``. ``needs_review`` flags proposals that differ from the current mapping,
    unless the user has overridden that field.
    """
    mappings = materialize(_current_mappings(uploads))
    profiles = materialize(column_profiles(uploads, lines)).withColumn(
        "features", array_to_vector(col("traits"))
    )
    training_data = materialize(_build_training_examples(profiles, mappings))
    if training_data.isEmpty():
        predictions = profiles.withColumn("chances", array(lit(1.0)))
    else:
        model = RandomForestClassifier(numTrees=20, maxDepth=9, seed=1).fit(
            training_data
        )
        predictions = model.transform(profiles).withColumn(
            "chances", vector_to_array(col("probability"))
        )

    # Assign each column only to its most probable field, so no column is proposed twice.
    field_probs = F.slice("chances", 2, len(ROLES))
    role_index = array_position(field_probs, array_max(field_probs)).cast("int")
    best = F.max(struct("confidence", (-col("position")).alias("leftmost")))
    proposals = (
        predictions.select(
            *_FILE_KEYS,
            "position",
            get(lit(list(ROLES)), role_index).alias("field"),
            array_max(field_probs).alias("confidence"),
        )
        .groupBy(*_FILE_KEYS, "field")
        .agg(
            (-best.leftmost).alias("proposed_position"),
            best.confidence.alias("confidence"),
        )
        .filter(col("confidence") >= MIN_CONFIDENCE)
    )
    proposed = col("proposed_position")
    is_mismatch = proposed.isNotNull() & ~proposed.eqNullSafe(col("position"))
    return mappings.join(proposals, [*_FILE_KEYS, "field"], "left").select(
        *_FILE_KEYS,
        "field",
        "matched_by",
        "position",
        proposed,
        try_element_at("headers", proposed).alias("proposed_header"),
        "confidence",
        (is_mismatch & ~col("chosen")).alias("needs_review"),
    )


def _current_mappings(uploads: DataFrame) -> DataFrame:
    """Return the header-based mappings for both file kinds, flagging user overrides."""
    mappings_by_kind = []
    for kind, fields in FIELDS.items():
        overrides = [
            when(isnotnull(f"{kind}_overrides.{f.name}"), f.name) for f in fields
        ]
        files = uploads.select(
            UPLOAD_ID,
            lit(kind).alias("file_kind"),
            col(f"{kind}_headers").alias("headers"),
            array_compact(array(*overrides)).alias("choices"),
        )
        mappings_by_kind.append(detect_columns(uploads, kind).join(files, UPLOAD_ID))
    mappings = mappings_by_kind[0].unionByName(mappings_by_kind[1])
    return mappings.withColumn("chosen", array_contains("choices", col("field")))


def _build_training_examples(profiles: DataFrame, mappings: DataFrame) -> DataFrame:
    """Label the columns of files that have a user override and no unmatched required fields."""
    label = array_position(lit(list(ROLES)), col("field")) - 1
    corrected_files = (
        mappings.groupBy(*_FILE_KEYS)
        .agg(
            (bool_or("chosen") & bool_and(col("matched_by") != "fallback")).alias(
                "sound"
            ),
            collect_list(struct("position", label.alias("label"))).alias("fields"),
        )
        .filter("sound")
    )
    mapped_fields = F.filter("fields", lambda field: field.position == col("position"))
    return (
        profiles.join(corrected_files, _FILE_KEYS)
        .filter(size(mapped_fields) <= 1)
        .select(
            "features",
            or_zero(get(mapped_fields, 0).label).cast("double").alias("label"),
        )
    )
