"""Suggest account codes for postings, using naive Bayes on description, department and amount.

The model is an arbitrarily large table of counts by feature (``clue``) and account, and every
account is a candidate for every posting. A common feature, such as the debit/credit side, occurs
with nearly every account, so the full chart of accounts is scored once per *profile*: postings with
the same common features and the same number of known features. A rare feature can only raise the
scores of the few accounts it occurs with, so only those are rescored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    exp,
    explode,
    expm1,
    floor,
    lit,
    log,
    log1p,
    lower,
    pmod,
    sequence,
    signum,
    sort_array,
    struct,
    upper,
    when,
)

from ledgerspark.functions.postings import net_flow
from ledgerspark.functions.text import fingerprint, words
from ledgerspark.operators.skew import join_lookup
from ledgerspark.session import get_shuffle_partitions
from ledgerspark.sources.scratch import materialize, materialize_and_measure

# A feature is common if it occurs with more than this many accounts. Only affects performance.
COMMON_CLUE_ACCOUNTS = 32
# Additive smoothing applied to every (feature, account) count.
SMOOTHING = 0.1

# Constant feature on every posting. It is always common, so each profile joins to all accounts.
_ANY_POSTING = "any posting"
# Accounts are scored in hash buckets so that a common feature does not skew work onto one task.
_SLICES = 32


def suggest_account_codes(history: DataFrame, postings: DataFrame) -> DataFrame:
    """Train on ``history`` and return a ``suggested_code`` and ``confidence`` for each posting.

    Only description, department and amounts are used, so a suggestion that differs from the
    stored code may indicate miscoding. The confidence is the posterior probability over all
    accounts, and ties go to the lowest code. Both columns are null if ``history`` is empty.
    """
    features = history.select(
        explode(_extract_features()).alias("clue"), col("account_code").alias("account")
    )
    counts = materialize(features.groupBy("clue", "account").count())
    featurized = materialize(
        postings.select(
            "posting_id", "account_code", _extract_features().alias("clues")
        )
        .withColumn("case", array_join("clues", ","))
        .withColumn("case", fingerprint(["case"]))
    )
    # Feature sets are small but expensive to score, so fix the partition count to avoid coalescing.
    feature_sets = featurized.select("case", "clues").distinct()
    feature_sets = feature_sets.repartition(
        get_shuffle_partitions(postings.sparkSession), "case"
    )
    predictions = _top_account_per_group(
        _score_candidates(feature_sets, counts), "case"
    ).select(
        "case",
        col("account").alias("suggested_code"),
        F.round(1 / col("weight"), 12).alias("confidence"),
    )
    suggestions = join_lookup(featurized, predictions, ["case"], "left")
    return suggestions.select(
        "posting_id", "account_code", "suggested_code", "confidence"
    )


def _score_candidates(feature_sets: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each feature set against its profile's top account and its rare features' accounts.

    Summing ``weight * exp(score)`` per feature set gives its likelihood over all accounts.
    """
    count, feature = col("count"), col("clue")
    is_common = (F.count("*") > COMMON_CLUE_ACCOUNTS) | (feature == _ANY_POSTING)
    vocab = counts.groupBy("clue").agg(is_common.alias("is_common"))
    vocab, vocab_size = materialize_and_measure(vocab, F.count("*"))
    gains = counts.select("clue", "account", log1p(count / SMOOTHING).alias("gain"))
    accounts = counts.groupBy("account").agg(
        log(F.max(count)).alias("prior"),
        log(SMOOTHING / (F.sum(count) + SMOOTHING * vocab_size)).alias("if_unseen"),
    )
    feature_sets = materialize(
        join_lookup(
            feature_sets.select("case", explode("clues").alias("clue")), vocab, ["clue"]
        )
        .groupBy("case")
        .agg(
            F.count("*").alias("known"),
            sort_array(collect_list(when(col("is_common"), feature))).alias("common"),
            collect_list(when(~col("is_common"), feature)).alias("rare"),
        )
        .withColumn("profile", concat_ws(",", "known", "common"))
        .withColumn("profile", fingerprint(["profile"]))
    )
    top_accounts = _top_account_per_profile(feature_sets, gains, accounts)
    base_scores = join_lookup(
        feature_sets.select("case", "profile"), top_accounts, ["profile"]
    ).drop("profile")
    return base_scores.unionByName(
        _score_rare_feature_accounts(feature_sets, gains, accounts)
    )


def _top_account_per_profile(
    feature_sets: DataFrame, gains: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return :func:`_top_account_per_group` for each profile, using only its common features."""
    common_features = (
        feature_sets.select("profile", "known", "common")
        .distinct()
        .withColumn("slice", explode(sequence(lit(0), lit(_SLICES - 1))))
        .repartition(
            get_shuffle_partitions(feature_sets.sparkSession), "profile", "slice"
        )
        .select("profile", "slice", "known", explode("common").alias("clue"))
    )
    bucketed_gains = gains.withColumn("slice", pmod(F.hash("account"), lit(_SLICES)))
    candidates = (
        join_lookup(common_features, bucketed_gains, ["clue", "slice"])
        .groupBy("profile", "slice", "known", "account")
        .agg(F.sum("gain").alias("gain"), lit(1.0).alias("weight"))
    )
    return _top_account_per_group(
        _top_account_per_group(_with_score(candidates, accounts), "profile", "slice"),
        "profile",
    )


def _score_rare_feature_accounts(
    feature_sets: DataFrame, gains: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute each feature set's full ``score`` for accounts seen with any of its rare features.

    The ``weight`` excludes the likelihood already counted in the profile's top-account row.
    """
    rare_features = feature_sets.select(
        "case", "known", "common", explode("rare").alias("clue")
    )
    rare_gains = materialize(
        join_lookup(rare_features, gains, ["clue"])
        .groupBy("case", "known", "common", "account")
        .agg(F.sum("gain").alias("rise"))
    )
    common_features = rare_gains.select(
        "case", "known", "account", "rise", explode("common").alias("clue")
    )
    candidates = (
        join_lookup(common_features, gains, ["clue", "account"])
        .groupBy("case", "known", "account", "rise")
        .agg((col("rise") + F.sum("gain")).alias("gain"))
        .withColumn("weight", -expm1(-col("rise")))
    )
    return _with_score(candidates, accounts).select(
        "case", "account", "score", "weight"
    )


def _with_score(candidates: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the log ``score``: the baseline with all ``known`` features unseen, plus ``gain``."""
    score = col("prior") + col("known") * col("if_unseen") + col("gain")
    return join_lookup(candidates, accounts, ["account"]).withColumn("score", score)


def _top_account_per_group(scores: DataFrame, *keys: str) -> DataFrame:
    """Return each group's top ``account``, its ``score``, and total ``weight`` relative to it."""
    score_gap = F.max("score").over(Window.partitionBy(*keys)) - col("score")
    return (
        scores.withColumn("behind", score_gap)
        .groupBy(*keys)
        .agg(
            # Round so that equal scores tie regardless of floating-point summation order.
            F.min(struct(F.round("behind", 9), "account")).account.alias("account"),
            F.max("score").alias("score"),
            F.sum(col("weight") * exp(-col("behind"))).alias("weight"),
        )
    )


def _extract_features() -> Column:
    """Return the description and department words, debit/credit side and order of magnitude."""
    side = concat(lit("side "), signum(net_flow()))
    magnitude = concat(lit("size "), floor(log1p(F.abs(net_flow()))))
    # Uppercase department words so they do not collide with the same words in a description.
    tokens = words(lower("description")), words(upper("department"))
    return array_distinct(concat(*tokens, array(side, magnitude, lit(_ANY_POSTING))))
