"""Estimate the probability that invoices stay unpaid, by customer and by aging bucket."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lead,
    lit,
    struct,
    when,
)

from ledgerspark.functions import invoices
from ledgerspark.functions.amounts import or_zero
from ledgerspark.functions.invoices import AGING_BUCKETS
from ledgerspark.functions.names import customer_key
from ledgerspark.operators.invoice_history import INVOICE_KEY
from ledgerspark.operators.skew import join_lookup
from ledgerspark.sources.scratch import materialize

# Number of invoices at which the observed rate of a customer or payment-terms band gets the
# same weight as its prior.
CUSTOMER_CREDIBILITY = 4
TERMS_CREDIBILITY = 200

_CLOSED_STATE = 0
_WRITTEN_OFF_STATE = len(AGING_BUCKETS) + 1


def is_unpaid() -> Column:
    """Return true for open and written-off invoices, false for paid ones, and null otherwise."""
    status = col("status")
    return when(invoices.is_open() | (status == invoices.WRITTEN_OFF), True).when(
        status == invoices.PAID, False
    )


def bad_debt_risk(history: DataFrame, receivables: DataFrame) -> DataFrame:
    """Score each invoice's ``risk`` of staying unpaid, based on the outcomes in ``history``.

    Uses a credibility model: each customer's unpaid rate, grouped by normalized name, is shrunk
    towards the rate for similar payment terms, which is in turn shrunk towards the overall rate.
    New customers get the rate for their payment terms. With no history, the risk is 0.5.
    """
    terms = invoices.bucket_order(datediff("due_date", "invoice_date"))
    exprs = {
        "terms": when(isnotnull("due_date"), terms).otherwise(0),
        "unpaid": is_unpaid(),
    }
    join_key = customer_key("customer_name").alias("customer")
    outcomes = materialize(
        history.withColumns(exprs)
        .groupBy("customer_name", "terms")
        .agg(count("unpaid").alias("seen"), count_if("unpaid").alias("bad"))
    )
    counts = struct(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
    overall_rate = outcomes.agg(
        _credibility_weighted_rate(counts, lit(0.5), 2)
    ).scalar()
    by_terms = outcomes.groupBy("terms").agg(counts.alias("of_terms"))
    by_customer = outcomes.groupBy(join_key).agg(counts.alias("of_customer"))

    # by_terms is safe to broadcast: one row per aging bucket, plus one for missing due dates.
    scored = receivables.withColumns({**exprs, "customer": join_key})
    scored = join_lookup(scored, by_customer, ["customer"], "left").join(
        broadcast(by_terms), "terms", "left"
    )
    terms_rate = _credibility_weighted_rate(
        col("of_terms"), overall_rate, TERMS_CREDIBILITY
    )
    risk = _credibility_weighted_rate(
        col("of_customer"), terms_rate, CUSTOMER_CREDIBILITY
    )
    return scored.select("invoice_id", "unpaid", risk.alias("risk"))


def estimate_write_off_probabilities(versions: DataFrame) -> DataFrame:
    """Estimate the probability of an eventual write-off for each aging bucket.

    Args:
        versions: Successive month-end invoice snapshots, from ``month_end_versions``.

    Spark counts transitions from each aging bucket to any bucket, closed or written off. These
    counts (at most 24) give the roll rates of a Markov chain, which is solved for the probability
    of absorption in the written-off state.
    """
    state = (
        when(invoices.is_open(), invoices.bucket_order(invoices.age(col("month_end"))))
        .when(col("status") == invoices.WRITTEN_OFF, _WRITTEN_OFF_STATE)
        .otherwise(_CLOSED_STATE)
    )
    next_state = lead("origin").over(
        Window.partitionBy(INVOICE_KEY).orderBy("month_end")
    )
    transitions = (
        versions.withColumn("origin", state)
        .withColumn("destination", next_state)
        .where(col("origin").between(1, len(AGING_BUCKETS)) & isnotnull("destination"))
        .groupBy("origin", "destination")
        .agg(count("*").alias("moves"))
    )
    return _solve_roll_rates(transitions)


def _credibility_weighted_rate(
    counts: Column, prior: Column, credibility: int
) -> Column:
    return (or_zero(counts.bad) + prior * credibility) / (
        or_zero(counts.seen) + credibility
    )


def _solve_roll_rates(transitions: DataFrame) -> DataFrame:
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(
            (_WRITTEN_OFF_STATE + 1, _WRITTEN_OFF_STATE + 1), dtype=np.int64
        )
        counts[pdf["origin"], pdf["destination"]] = pdf["moves"]
        totals = counts.sum(axis=1)
        rates = counts / np.maximum(totals, 1)[:, None]

        # States that cannot reach a write-off stay at 0. Excluding them makes the solution unique.
        reachable = np.linalg.matrix_power(
            (counts > 0) | np.eye(_WRITTEN_OFF_STATE + 1, dtype=bool),
            _WRITTEN_OFF_STATE,
        )
        at_risk = np.flatnonzero(reachable[:_WRITTEN_OFF_STATE, _WRITTEN_OFF_STATE])
        coefficients = np.eye(len(at_risk)) - rates[np.ix_(at_risk, at_risk)]
        probabilities = np.zeros(_WRITTEN_OFF_STATE + 1)
        probabilities[at_risk] = np.linalg.solve(
            coefficients, rates[at_risk, _WRITTEN_OFF_STATE]
        )

        origins = np.flatnonzero(totals)
        return pd.DataFrame(
            {
                "aging_bucket": [AGING_BUCKETS[origin - 1] for origin in origins],
                "move_count": totals[origins],
                "write_off_probability": probabilities[origins],
            }
        )

    return transitions.groupBy().applyInPandas(
        solve, "aging_bucket string, move_count bigint, write_off_probability double"
    )
