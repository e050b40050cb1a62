"""Test fuzzy name matching against a brute-force all-pairs comparison. All names are synthetic."""

import random
import re
import string
from collections import Counter
from itertools import combinations, islice, product

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgerspark.operators import customers, similar_names
from ledgerspark.queries import estimates, receivables
from ledgerspark.session import session_settings
from tests.comparison import assert_same_rows, fetch_sql_rows
from tests.helpers import invoices


def runs(name):
    return re.findall(r"[^\W_]+", name.lower())


def all_similar_pairs(names):
    normalized = {name: "".join(runs(name)) for name in names}
    trigrams = {
        name: {t[n : n + 3] for n in range(len(t) - 2)}
        for name, t in normalized.items()
    }
    pairs = combinations(sorted(name for name in names if trigrams[name]), 2)
    jaccard_scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in pairs
    }
    return {pair: score for pair, score in jaccard_scores.items() if score >= 0.7}


def assert_high_recall(rows, names):
    actual = {(a, b): score for a, b, score in rows}
    expected = all_similar_pairs(names)
    assert len(rows) == len(actual) and actual.items() <= expected.items()
    assert len(actual) >= 0.98 * len(expected) > 0
    assert all(pair in actual for pair, score in expected.items() if score == 1)


def is_linked(a, b):
    if a == b:
        return bool(a)
    if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
        return False
    mismatch_index = next(
        (n for n, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), None
    )
    if mismatch_index is None:
        return True
    a, b = a[mismatch_index:], b[mismatch_index:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


@pytest.mark.parametrize("folder", ["tiny_data", "small_data", "awkward_data"])
def test_name_matching_has_high_recall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    names = {
        name
        for (name,) in fetch_sql_rows(data_dir, "SELECT customer_name FROM ar_invoices")
    } - {None}
    assert_high_recall(
        estimates.similar_customer_names(spark, data_dir).collect(), names
    )


def test_distinguishes_names_with_long_common_suffix(spark, as_if_large):
    rng = random.Random(4)
    firms = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(500)]
    names = {f"{firm} International Holdings" for firm in firms}
    names |= {f"{firm[1:]} International Holding" for firm in firms[:150]}
    invoices_df = invoices(spark, *[("2025-01-01", name, 1, "Open") for name in names])
    assert_high_recall(
        similar_names.similar_customer_names(invoices_df).collect(), names
    )


def test_large_near_duplicate_cluster_is_compared_in_tiles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(similar_names, "TILE_NAMES", 30)
    names = {
        f"Brambleton Mills And Weaving Company, Branch {number}"
        for number in range(150)
    }
    invoices_df = invoices(spark, *[("2025-01-01", name, 1, "Open") for name in names])
    assert_high_recall(
        similar_names.similar_customer_names(invoices_df).collect(), names
    )


@pytest.mark.parametrize("folder", ["small_data", "awkward_data"])
def test_identity_groups_match_brute_force(spark, request, as_if_large, folder):
    data_dir = request.getfixturevalue(folder)
    counts, outstanding = Counter(), Counter()
    for name, status, balance in fetch_sql_rows(
        data_dir,
        """SELECT customer_name, status, amount_due - amount_paid
           FROM ar_invoices WHERE customer_name IS NOT NULL""",
    ):
        counts[name] += 1
        outstanding[name] += balance if status in ("Open", "Overdue", "Partial") else 0

    def build_match_key(name):
        words = runs(name)
        has_suffix = len(words) > 1 and words[-1] in ("ltd", "inc", "llp", "llc")
        return "".join(words[:-1] if has_suffix else words)

    keys = {name: build_match_key(name) for name in counts}
    groups = {name: {name} for name in counts}
    for a, b in combinations(counts, 2):
        if is_linked(keys[a], keys[b]):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (
            name,
            min(group, key=lambda n: (-counts[n], n)),
            len(group),
            sum(outstanding[n] for n in group),
        )
        for name, group in groups.items()
    ]
    assert_same_rows(
        receivables.customer_identity_groups(spark, data_dir).collect(), expected
    )


def test_long_names_match_with_single_edit_at_any_position(spark):
    long_name = "".join(random.Random(6).choices(string.ascii_lowercase, k=5000))
    groups = [
        [long_name, long_name[1:], long_name + "1", long_name + "2"],
        [long_name[:-9]],
        [long_name[:64], long_name[:65]],
    ]
    invoices_df = invoices(
        spark, *[("2025-01-01", name, 1, "Open") for group in groups for name in group]
    )
    expected = [
        (name, min(group), len(group), len(group)) for group in groups for name in group
    ]
    assert_same_rows(
        customers.customer_identity_groups(invoices_df).collect(), expected
    )


def test_pairing_case_variants_avoids_partition_skew(spark):
    casings = product(*zip("northwindco", "NORTHWINDCO", strict=True))
    variants = [["".join(letters)] for letters in islice(casings, 1500)]
    names_df = spark.createDataFrame(variants, "customer_name string")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = similar_names.similar_customer_names(names_df)
        partition_sizes = [
            count
            for _, count in pairs_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 1_124_250
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
