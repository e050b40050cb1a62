"""Approximate aggregations using fixed-size sketches.

Each needs a single scan, and its shuffle size is independent of the row count.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgerspark.functions.dates import month_index, month_label, month_start
from ledgerspark.functions.postings import posting_size
from ledgerspark.schemas import MONEY_TYPE

# 2**14 registers give a standard error of 0.8%.
HLL_BITS = 14
# A KLL sketch of this size has a rank error of about 0.15% of the posting count.
KLL_SIZE = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Tracking this many items keeps the count error within 0.05% of the posting count.
TRACKED_DESCRIPTIONS = 6_000
_COUNT_ERROR = 0.0005
FREQUENT_SHARE = 0.005
# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256
_CENT = Decimal("0.01")


def billed_customers(receivables: DataFrame) -> DataFrame:
    """Estimate distinct customers billed per month, over the trailing twelve months, and to date.

    Builds one HyperLogLog sketch per month and unions them for the longer periods.
    """
    customer_name = col("customer_name")
    # Hash names so that empty strings, which the sketch would otherwise skip, are counted.
    customer_sketch = hll_sketch_agg(
        when(customer_name.isNotNull(), xxhash64(customer_name)), HLL_BITS
    )
    monthly_df = receivables.groupBy(
        month_start("invoice_date").alias("first_day")
    ).agg(count("*").alias("invoice_count"), customer_sketch.alias("sketch"))
    window = Window.orderBy("index")
    sketch_union = hll_union_agg("sketch")
    return monthly_df.withColumn("index", month_index("first_day")).select(
        month_label("first_day").alias("month"),
        "invoice_count",
        hll_sketch_estimate("sketch").alias("month_customers"),
        hll_sketch_estimate(sketch_union.over(window.rangeBetween(-11, 0))).alias(
            "trailing_customers"
        ),
        hll_sketch_estimate(sketch_union.over(window)).alias("customers_to_date"),
    )


def posting_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate posting amount quantiles per account, for setting review thresholds.

    The sketch stores integer cents, so every estimate is an actual posted amount.
    """
    amounts_df = ledger.select("account_code", posting_size().alias("amount")).filter(
        "amount > 0"
    )
    sketches_df = amounts_df.groupBy("account_code").agg(
        count("*").alias("posting_count"),
        kll_sketch_agg_bigint((col("amount") * 100).cast("bigint"), KLL_SIZE).alias(
            "sketch"
        ),
        F.max("amount").alias("max_amount"),
    )
    estimates = [
        (kll_sketch_get_quantile_bigint("sketch", lit(quantile)) * _CENT)
        .cast(MONEY_TYPE)
        .alias(name)
        for name, quantile in QUANTILES.items()
    ]
    return sketches_df.select("account_code", "posting_count", *estimates, "max_amount")


def frequent_descriptions(
    ledger: DataFrame, share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return frequent descriptions (heavy hitters) with their estimated counts.

    ``share`` is the minimum frequency among postings with a non-null description. Every description
    at or above it is returned, and none more than 0.1 percentage points below it is included.
    """
    if share <= 2 * _COUNT_ERROR:
        raise ValueError(
            f"share must be above {2 * _COUNT_ERROR}, the error of the sketch"
        )
    threshold = share - _COUNT_ERROR
    partial_df = (
        ledger.filter(isnotnull("description"))
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(description, {TRACKED_DESCRIPTIONS})").alias(
                "sketch"
            ),
            count("*").alias("postings"),
        )
    )
    # Group by a constant so that an empty ledger, which has no sketches to merge, yields no rows.
    merged_df = partial_df.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {TRACKED_DESCRIPTIONS})").alias("sketch"),
        F.sum("postings").alias("postings"),
    )
    candidates = expr(
        f"approx_top_k_estimate(sketch, {int(1 / (threshold - _COUNT_ERROR)) + 1})"
    )
    return (
        merged_df.select("postings", inline(candidates))
        .filter(col("count") >= col("postings") * threshold)
        .select(col("item").alias("description"), col("count").alias("estimated_count"))
    )
