"""Audit checks on the stored ledger: sequence gaps, duplicates, reversals and outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_get,
    coalesce,
    col,
    count,
    datediff,
    expr,
    get,
    greatest,
    grouping,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    sequence,
    struct,
    when,
)

from ledgerspark.functions.amounts import total
from ledgerspark.functions.postings import net_amount, net_flow, posting_size
from ledgerspark.functions.text import transaction_number
from ledgerspark.operators import normalize
from ledgerspark.operators.ordering import with_previous, with_running_totals
from ledgerspark.operators.skew import find_hot_keys, join_lookup, split_hot_groups
from ledgerspark.schemas import MONEY_TYPE, TOTAL_TYPE
from ledgerspark.sources.scratch import materialize

DUPLICATE_DAYS = 3
REVERSAL_DAYS = 31
OUTLIER_DEVIATIONS = 20

_POSTING_ORDER = ("posting_date", "posting_id")
_WORD_BITS = 64


def transaction_id_gaps(ledger: DataFrame) -> DataFrame:
    """Find ranges of missing transaction numbers between the numbers in use.

    Numbers are packed into 64-bit bitmaps before the shuffle, so a dense sequence shuffles one
    bit per posting.
    """
    number, base = col("number"), col("base")
    numbers = normalize.require(
        ledger.select(transaction_number("transaction_id").alias("number")), ["number"]
    )
    bitmaps = numbers.groupBy((number - number % _WORD_BITS).alias("base")).agg(
        expr(f"bit_or(shiftleft(1L, int(number % {_WORD_BITS})))").alias("bits")
    )
    used_numbers = F.filter(
        sequence(base, base + _WORD_BITS - 1),
        lambda candidate: bit_get("bits", (candidate - base).cast("int")) == 1,
    )
    lagged = with_previous(
        bitmaps, [], ["base"], {"before_word": array_max(used_numbers)}
    )
    previous = coalesce(get("used", col("index") - 1), "before_word")
    return (
        lagged.withColumn("used", used_numbers)
        .select(
            "used", "before_word", posexplode_outer("used").alias("index", "number")
        )
        .select(
            (previous + 1).alias("gap_start"),
            (number - 1).alias("gap_end"),
            (number - previous - 1).alias("missing_count"),
        )
        .filter("missing_count > 0")
    )


def transaction_id_conflicts(ledger: DataFrame) -> DataFrame:
    """Find duplicate transaction ids and classify them as resends or conflicting versions.

    ``excess_net`` is the net cash flow removed by keeping only the latest posting for each id.
    """
    versions = (
        ledger.filter(isnotnull("transaction_id"))
        .groupBy("transaction_id", "posting_date", "account_code", "debit", "credit")
        .agg(count("*").alias("postings"), F.max("posting_id").alias("latest"))
    )
    total_net = F.sum(net_flow() * col("postings").cast("decimal(18,0)"))
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("postings").alias("posting_count"),
            count("*").alias("version_count"),
            when(count("*") == 1, "resent").otherwise("conflict").alias("verdict"),
            F.max("latest").alias("latest_posting_id"),
            (total_net - max_by(net_flow(), "latest"))
            .cast(TOTAL_TYPE)
            .alias("excess_net"),
        )
        .filter("posting_count > 1")
    )


def account_name_conflicts(ledger: DataFrame) -> DataFrame:
    """Find accounts posted under multiple names, with the most frequent name of each.

    These accounts are split across several rows of the expense report.
    """
    name_totals = (
        ledger.dropna(subset=["account_code", "account_name"])
        .groupBy("account_code", "account_name")
        .agg(count("*").alias("posting_count"), total("debit").alias("total_debit"))
        .transform(materialize)
    )
    most_frequent_name = min_by(
        "account_name", struct(-col("posting_count"), "account_name")
    )
    conflicting_accounts = (
        name_totals.groupBy("account_code")
        .agg(when(count("*") > 1, most_frequent_name).alias("usual_name"))
        .dropna()
    )
    codes_per_name = name_totals.groupBy("account_name").agg(
        count("*").alias("codes_with_name")
    )
    conflicts = join_lookup(name_totals, conflicting_accounts, ["account_code"])
    return join_lookup(conflicts, codes_per_name, ["account_name"])


def duplicate_posting_suspects(
    ledger: DataFrame, within_days: int = DUPLICATE_DAYS
) -> DataFrame:
    """Find postings that repeat an account, department and amounts within ``within_days`` days."""
    match_keys = ["account_code", "department", "debit", "credit"]
    id_columns = [*_POSTING_ORDER, "transaction_id"]

    def with_previous_posting(df: DataFrame, split: bool) -> DataFrame:
        lag_values = {"earlier": struct(*id_columns)}
        return with_previous(df, match_keys, _POSTING_ORDER, lag_values, split=split)

    postings = ledger.filter("debit != 0 OR credit != 0").select(
        *match_keys, *id_columns
    )
    lagged = split_hot_groups(postings, match_keys, with_previous_posting)
    same_id = col("transaction_id") == col("earlier.transaction_id")
    return lagged.select(
        "posting_id",
        col("earlier.posting_id").alias("earlier_posting_id"),
        "account_code",
        net_amount().alias("net_amount"),
        datediff("posting_date", "earlier.posting_date").alias("days_apart"),
        coalesce(same_id, lit(False)).alias("same_transaction_id"),
    ).filter(col("days_apart") <= within_days)


def reversal_matching(ledger: DataFrame, within_days: int = REVERSAL_DAYS) -> DataFrame:
    """Match entries one-to-one with their reversals.

    Within an account, department and amount, each entry matches the latest earlier unmatched
    entry on the opposite side, if they are at most ``within_days`` days apart.

    This is LIFO matching without an explicit stack. In a running count of debits (+1) and credits
    (-1), each entry crosses one level. It can only match the previous entry to cross that level,
    since all entries in between are already matched or outside the time limit. Each level's
    entries therefore form runs, split at gaps over the limit, and are matched in consecutive pairs.
    """
    match_keys = ["account_code", "department", "amount"]
    level_keys = [*match_keys, "level"]
    step = col("step")
    running_count = col("height")
    days_apart = col("days_apart")
    is_run_start = days_apart.isNull() | (days_apart > within_days)
    lag_values = {"earlier": struct(*_POSTING_ORDER)}
    run_start_values = {"opening_step": when(is_run_start, step)}

    def match_pairs(df: DataFrame, split: bool) -> DataFrame:
        # Debits and credits alternate within a run, so every second entry is opposite to the first.
        return (
            with_running_totals(
                df, match_keys, _POSTING_ORDER, {"height": step}, split=split
            )
            .withColumn("level", greatest(running_count, running_count - step))
            .transform(
                with_previous, level_keys, _POSTING_ORDER, lag_values, split=split
            )
            .withColumn("days_apart", datediff("posting_date", "earlier.posting_date"))
            .transform(
                with_previous, level_keys, _POSTING_ORDER, run_start_values, split=split
            )
            .filter(~is_run_start & (step != col("opening_step")))
        )

    entries = ledger.filter(
        "(debit > 0 AND credit = 0) OR (credit > 0 AND debit = 0)"
    ).select(
        "account_code",
        "department",
        greatest("debit", "credit").alias("amount"),
        *_POSTING_ORDER,
        when(col("debit") > 0, 1).otherwise(-1).alias("step"),
    )
    return split_hot_groups(entries, match_keys, match_pairs).select(
        col("posting_id").alias("reversal_posting_id"),
        col("earlier.posting_id").alias("original_posting_id"),
        "account_code",
        "amount",
        days_apart,
    )


def lower_medians(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
    *,
    split: bool = True,
) -> DataFrame:
    """Compute each group's exact lower median from non-null values and their ``count``.

    Each group's negated subtotal sorts before its values, whose counts are doubled. The running
    total therefore first becomes non-negative at the median, which avoids a join.
    """
    weight = when(grouping(value) == 1, -F.sum("count")).otherwise(2 * F.sum("count"))
    weighted = counts.groupingSets([[*keys, value], keys], *keys, value).agg(
        weight.alias("weight")
    )
    running = with_running_totals(
        weighted, keys, [value], {"past": col("weight")}, split=split
    )
    return (
        running.filter("past >= 0").groupBy(*keys).agg(F.min(value).alias(output_col))
    )


def posting_amount_outliers(
    ledger: DataFrame, threshold: int = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Find postings over ``threshold`` median absolute deviations above their account's median.

    Both medians are computed from counts per distinct amount, which avoids sorting the postings.
    """
    keys = ["account_code"]
    amount = col("amount")
    median = col("median_amount")
    mad = col("median_deviation")
    postings = ledger.select(
        "posting_id", *keys, posting_size().alias("amount")
    ).filter(amount > 0)
    counts = materialize(postings.groupBy(*keys, amount).count())
    split = bool(find_hot_keys(counts, keys))
    medians = lower_medians(counts, keys, "amount", "median_amount", split=split)
    deviations = join_lookup(counts, medians, keys).withColumn(
        "distance", F.abs(amount - median).cast(MONEY_TYPE)
    )
    account_stats = lower_medians(
        deviations,
        [*keys, "median_amount"],
        "distance",
        "median_deviation",
        split=split,
    )
    joined = join_lookup(postings, account_stats.filter(mad > 0), keys)
    return joined.filter(amount - median > mad * threshold)
