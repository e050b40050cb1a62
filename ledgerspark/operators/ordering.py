"""Distributed row numbers, running totals and previous values for data too large for one task.

A window function processes each window partition in a single task. These operators split the
ordered rows into ranges, process the ranges in parallel, and carry forward one summary row per
range. The sort order must be total within each group, so end it with a unique ID as a tiebreaker.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from ledgerspark.functions.amounts import or_zero
from ledgerspark.session import get_shuffle_partitions
from ledgerspark.sources.scratch import materialize

Order = Sequence[Column | str]

# Distinct 64-bit positions are grouped into blocks of at most 2**14 rows, then into at most 2**25
# sections of at most 2**25 blocks. This bounds the size of every window in number_by_position.
_BLOCK_BITS = 14
_SECTION_BITS = 25


def with_row_ids(
    rows: DataFrame, order_by: Order, output_col: str = "id", after: int = 0
) -> DataFrame:
    """Add consecutive IDs from ``after + 1`` in ``order_by`` order, using one range shuffle."""
    sorted_df = materialize(
        rows.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, regardless of data size.
    sizes_df = sorted_df.groupBy("_slice").agg(
        count("*").alias("count"), F.min("_row").alias("first")
    )
    offset = _preceding_row_count(Window.orderBy("_slice")) - col("first") + 1
    offsets_df = broadcast(sizes_df.select("_slice", offset.alias("_shift")))
    return _assign_row_numbers(sorted_df.join(offsets_df, "_slice"), output_col, after)


def number_by_position(
    rows: DataFrame, position_col: str, output_col: str = "id", after: int = 0
) -> DataFrame:
    """Like :func:`with_row_ids`, but order by a column of unique integers such as line IDs.

    Ranges are derived from the values, so no sampling or checkpoint is needed. The input is
    scanned twice (once for the position column only), so pass a materialized DataFrame.
    """
    # Non-nullable join keys get no inferred null filter, so both uses of sizes_df share one scan.
    blocked_df = rows.withColumn(
        "_block", shiftright(or_zero(position_col), _BLOCK_BITS)
    )
    sizes_df = (
        blocked_df.groupBy("_block")
        .count()
        .withColumn("_section", shiftright("_block", _SECTION_BITS))
    )
    sections_df = (
        sizes_df.groupBy("_section")
        .agg(F.sum("count").alias("count"))
        .select(
            "_section", _preceding_row_count(Window.orderBy("_section")).alias("_start")
        )
    )
    offset_in_section = _preceding_row_count(
        Window.partitionBy("_section").orderBy("_block")
    )
    offsets_df = sizes_df.join(sections_df, "_section").select(
        "_block", (col("_start") + offset_in_section).alias("_shift")
    )
    block_row_number = F.row_number().over(
        Window.partitionBy("_block").orderBy(position_col)
    )
    numbered_df = blocked_df.withColumn("_row", block_row_number).join(
        offsets_df, "_block"
    )
    return _assign_row_numbers(numbered_df, output_col, after).drop("_block")


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    amounts: Mapping[str, Column],
    *,
    split: bool = True,
) -> DataFrame:
    """Add a running total per group, including the current row, for each entry in ``amounts``.

    Args:
        split: Whether to split groups across range partitions. If false, use a plain window.
            :func:`~ledgerspark.operators.skew.split_hot_groups` finds the groups that need it.
    """

    def add(left: Column, right: Column) -> Column:
        return or_zero(left) + or_zero(right)

    preceding_df = _aggregate_preceding_rows(
        rows, keys, order_by, amounts, F.sum, add, split
    )
    return preceding_df.withColumns(
        {name: add(col(name), amount) for name, amount in amounts.items()}
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    *,
    split: bool = True,
) -> DataFrame:
    """Add the last non-null value from the group's preceding rows for each entry in ``values``.

    A struct is never null, so wrapping a value in one returns it from the immediately preceding
    row. See :func:`with_running_totals` for ``split``.
    """
    return _aggregate_preceding_rows(
        rows,
        keys,
        order_by,
        values,
        lambda value: last(value, ignorenulls=True),
        lambda earlier, later: coalesce(later, earlier),
        split,
    )


def _aggregate_preceding_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    values: Mapping[str, Column],
    agg_fn: Callable[[Column], Column],
    merge_fn: Callable[[Column, Column], Column],
    split: bool,
) -> DataFrame:
    """Aggregate preceding rows with ``agg_fn``; ``merge_fn`` combines adjacent partial results."""

    def build_window_aggs(window: WindowSpec) -> dict[str, Column]:
        return {
            name: agg_fn(value).over(_preceding_frame(window))
            for name, value in values.items()
        }

    if not split:
        return rows.withColumns(
            build_window_aggs(Window.partitionBy(*keys).orderBy(*order_by))
        )

    num_partitions = get_shuffle_partitions(rows.sparkSession)
    group_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    partition_window = Window.partitionBy("_slice").orderBy(*keys, *order_by)
    # Range boundaries are sampled, so checkpoint to keep them consistent across both uses.
    # Without repartitionById, the window would hash _slice and assign some tasks several ranges.
    partitioned_df = materialize(
        rows.repartitionByRange(num_partitions, *keys, *order_by)
        .withColumn("_slice", spark_partition_id())
        .repartitionById(num_partitions, "_slice")
        .withColumns(
            {
                **build_window_aggs(group_window),
                "_ends_slice": lead("_slice").over(partition_window).isNull(),
            }
        )
    )

    # Only a partition's last group can continue into the next, so each needs just one carry row.
    group_key = struct(lit(0).alias("_any"), *keys)
    carry_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_aggs = [
        agg_fn(merge_fn(col(name), value)).over(carry_window).alias(name)
        for name, value in values.items()
    ]
    carry_df = partitioned_df.filter("_ends_slice").select(
        lead("_slice").over(Window.orderBy("_slice")).alias("_next"),
        group_key.alias("_group"),
        struct(*carry_aggs).alias("_carry"),
    )
    join_condition = (col("_slice") == col("_next")) & (group_key == col("_group"))
    return (
        partitioned_df.join(broadcast(carry_df), join_condition, "left")
        .withColumns(
            {name: merge_fn(col(f"_carry.{name}"), col(name)) for name in values}
        )
        .drop("_slice", "_ends_slice", "_next", "_group", "_carry")
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _preceding_row_count(window: WindowSpec) -> Column:
    return or_zero(F.sum("count").over(_preceding_frame(window)))


def _assign_row_numbers(df: DataFrame, output_col: str, after: int) -> DataFrame:
    row_number = col("_row") + col("_shift") + after
    return df.withColumn(output_col, row_number).drop("_slice", "_row", "_shift")
