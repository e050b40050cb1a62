"""Rank postings by anomaly score relative to other postings in the same account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    dayofweek,
    desc,
    explode,
    greatest,
    lit,
    log,
    lower,
    posexplode,
    signum,
    size,
    stddev_pop,
    struct,
    when,
)

from ledgerspark.functions.amounts import or_zero
from ledgerspark.functions.postings import net_amount, net_flow
from ledgerspark.functions.text import words
from ledgerspark.operators.ordering import with_row_ids
from ledgerspark.operators.skew import join_lookup
from ledgerspark.sources.scratch import materialize

# Lower bound on the standard deviation of log amounts, for accounts whose amounts barely vary.
MIN_LOG_SPREAD = 0.25

_ACCOUNT = "account_code"


def unusual_posting_scores(ledger: DataFrame) -> DataFrame:
    """Score and rank every posting, most anomalous first, and report the ``main_reason``.

    The ``score`` is a sum of log ratios, each measuring how much rarer the posting is than a
    typical one: its amount under the account's log-normal distribution; its department, side,
    weekday and description against the account's most frequent values; and its account against
    the average account. A description is scored by its most frequent word, so a new supplier's
    name does not raise the score, but a description that belongs to another account does.
    """
    features = _categorical_features()
    postings = ledger.withColumns(
        {"net_amount": net_amount(), "size": log(F.abs(net_flow()))}
    )
    posting_cols = ["posting_id", "posting_date", _ACCOUNT, "net_amount", "size"]
    exploded = postings.select(
        *posting_cols, posexplode(array(*features.values())).alias("habit", "values")
    ).select(*posting_cols, "habit", explode("values").alias("value"))
    rarity_aggs = [
        F.min(when(col("habit") == index, col("rarity"))).alias(name)
        for index, name in enumerate(features)
    ]
    rarities = join_lookup(
        exploded, _compute_rarity_scores(exploded), [_ACCOUNT, "habit", "value"]
    )
    feature_scores = rarities.groupBy(*posting_cols).agg(*rarity_aggs)

    # The log of a zero amount is null, so those postings are caught by the side feature instead.
    z_score = or_zero((col("size") - col("usual_size")) / col("spread"))
    score_components = {
        "amount": z_score * z_score / 2,
        "account": col("account_rarity"),
        **{name: col(name) for name in features},
    }
    reasons = [
        struct(component.alias("surprise"), lit(name).alias("reason"))
        for name, component in score_components.items()
    ]
    scored = join_lookup(
        feature_scores, _compute_account_baselines(postings), [_ACCOUNT]
    ).select(
        "posting_id",
        "posting_date",
        _ACCOUNT,
        "net_amount",
        F.round(sum(score_components.values()), 4).alias("score"),
        greatest(*reasons).reason.alias("main_reason"),
    )
    return with_row_ids(scored, [desc("score"), "posting_id"], "position")


def _categorical_features() -> dict[str, Column]:
    """Map each categorical feature to an array column of its values, never empty or null."""
    tokens = array_distinct(words(lower("description")))
    return {
        "department": array(coalesce("department", lit(""))),
        "side": array(concat_ws("/", signum("debit"), signum("credit"))),
        "timing": array(dayofweek("posting_date").cast("string")),
        "wording": when(size(tokens) > 0, tokens).otherwise(array(lit(""))),
    }


def _compute_rarity_scores(feature_values: DataFrame) -> DataFrame:
    """Compute each value's rarity as ``log(max count / count)`` within its account and feature."""
    counts = materialize(feature_values.groupBy(_ACCOUNT, "habit", "value").count())
    max_counts = counts.groupBy(_ACCOUNT, "habit").agg(F.max("count").alias("most"))
    return counts.join(max_counts, [_ACCOUNT, "habit"]).select(
        _ACCOUNT, "habit", "value", log(col("most") / col("count")).alias("rarity")
    )


def _compute_account_baselines(postings: DataFrame) -> DataFrame:
    account_stats = postings.groupBy(_ACCOUNT).agg(
        count("*").alias("postings"),
        avg("size").alias("usual_size"),
        greatest(stddev_pop("size"), lit(MIN_LOG_SPREAD)).alias("spread"),
    )
    rarity = log(account_stats.agg(avg("postings")).scalar() / col("postings"))
    return account_stats.withColumn("account_rarity", greatest(rarity, lit(0.0)))
