"""Skew handling for data dominated by a single account, customer or upload."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    try_element_at,
    xxhash64,
)

from ledgerspark.session import get_size_setting_bytes, get_shuffle_partitions
from ledgerspark.sources.scratch import materialize_and_measure

# Sampling only affects which plan is chosen, never the result.
SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
_ROW_OVERHEAD_BYTES = 16
_SALT = "_salt"


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Use a sample to find keys with more than twice the rows of an average shuffle partition.

    Returns a mapping from each hot key's hash to its number of salt buckets. By definition
    there are fewer hot keys than shuffle partitions.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    sample = rows.sample(SAMPLE_FRACTION, seed=0).select(xxhash64(*keys).alias("key"))
    top_keys = (
        sample.rollup("key").count().orderBy(desc("count")).take(num_partitions + 1)
    )
    counts = dict(top_keys)
    avg_partition_rows = counts.pop(None, 0) / num_partitions
    return {
        key: math.ceil(4 * count / avg_partition_rows)
        for key, count in counts.items()
        if count > max(2 * avg_partition_rows, _MIN_SAMPLED_ROWS)
    }


def split_hot_groups(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[DataFrame, bool], DataFrame],
) -> DataFrame:
    """Run ``compute(groups, split)`` separately on regular and hot groups and union the results.

    ``split`` is true only for the hot groups, so regular groups avoid the overhead of splitting.
    """
    hot_keys = find_hot_keys(rows, keys)
    if not hot_keys:
        return compute(rows, False)
    is_hot = xxhash64(*keys).isin(*hot_keys)
    return compute(rows.filter(~is_hot), False).unionByName(
        compute(rows.filter(is_hot), True)
    )


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join facts to a lookup with one row per key, handling skewed join keys.

    The lookup is materialized once and its size estimated. A small lookup is broadcast to avoid
    shuffling the facts. Otherwise hot keys are salted to spread their facts across tasks, and
    only the lookup rows for those keys are replicated.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        match_nulls: Whether to compare join keys with null-safe equality.
    """
    row_bytes = octet_length(struct("*").cast("string")) + _ROW_OVERHEAD_BYTES
    lookup, size = materialize_and_measure(lookup, F.sum(row_bytes))
    if size <= get_size_setting_bytes(
        facts.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    ):
        return _join(facts, broadcast(lookup), keys, how, match_nulls)
    hot_keys = find_hot_keys(facts, keys)
    if not hot_keys:
        return _join(facts, lookup.hint("merge"), keys, how, match_nulls)
    num_buckets = _salt_bucket_count(hot_keys, keys)
    # Derive the salt from the row's values so partitioning is deterministic across task retries.
    salt = pmod(xxhash64(*facts.columns), num_buckets).cast("int")
    replicas = lookup.withColumn(_SALT, explode(sequence(lit(0), num_buckets - 1)))
    salted = facts.withColumn(_SALT, salt)
    return _join(salted, replicas.hint("merge"), [*keys, _SALT], how, match_nulls).drop(
        _SALT
    )


def _salt_bucket_count(hot_keys: dict[int, int], keys: Sequence[str]) -> Column:
    bucket_map = expr(
        "map(" + ", ".join(f"{key}L, {n}" for key, n in hot_keys.items()) + ")"
    )
    return coalesce(try_element_at(bucket_map, xxhash64(*keys)), lit(1))


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    operator = "<=>" if match_nulls else "="
    condition = expr(
        " AND ".join(f"{key} {operator} {alias}" for key, alias in aliases.items())
    )
    return facts.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
