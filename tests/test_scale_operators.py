"""Compare operators that distribute large groups across tasks with their single-task equivalents."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, isnull, lit, spark_partition_id, when

from ledgerspark.operators import components, ordering, skew
from tests.comparison import assert_same_rows
from tests.helpers import get_query_plan, values


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about half the keys and most values are null."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, f"k{rng.randrange(40)}"]),
            n,
            n if rng.random() < 0.02 else None,
        )
        for n in rng.sample(range(1200), 1200)
    ]
    return spark.createDataFrame(rows, "key string, n int, value int")


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_partitioned_prefix_scans_match_window_functions(skewed, as_if_large, keys):
    def run_prefix_scans(split):
        sum_columns = {"total": col("value"), "count": lit(1)}
        df = ordering.with_running_totals(skewed, keys, ["n"], sum_columns, split=split)
        lag_columns = {"later": col("value")}
        return ordering.with_previous(
            df, keys, [desc("n")], lag_columns, split=split
        ).collect()

    assert_same_rows(run_prefix_scans(True), run_prefix_scans(False))


def test_running_total_matches_cumulative_sum(skewed, as_if_large):
    totals_df = ordering.with_running_totals(skewed, [], ["n"], {"total": col("n")})
    assert values(totals_df, "total", "n") == list(accumulate(range(1200)))


def test_row_ids_are_consecutive_in_sort_order(skewed, as_if_large):
    numbered_df = ordering.with_row_ids(skewed, [desc("n")], after=10)
    assert values(numbered_df, "id", "n") == list(range(1210, 10, -1))


def test_number_by_position_accepts_any_distinct_integers(spark, as_if_large):
    rng = random.Random(2)
    positions = {-(2**63), 2**63 - 1, *range(16_000, 17_000)}
    positions |= {
        rng.getrandbits(rng.randrange(1, 63)) * sign for sign in [1, -1] * 300
    }
    df = spark.createDataFrame(
        [(position,) for position in positions], "position bigint"
    )
    numbered_df = ordering.number_by_position(df, "position")
    assert values(numbered_df, "id", "position") == list(range(1, len(positions) + 1))


def test_find_hot_keys_returns_only_skewed_keys(spark):
    df = spark.range(300_000).select(
        when(col("id") % 3 > 0, col("id") % 50).alias("key")
    )
    assert len(skew.find_hot_keys(df, ["key"])) == 1
    assert skew.find_hot_keys(df.dropna(), ["key"]) == {}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [True, False])
def test_salted_join_matches_unsalted_join(
    spark, skewed, as_if_large, how, match_nulls
):
    lookup_df = spark.createDataFrame(
        [(None, 0), ("k1", 1), ("k2", 2)], "key string, found int"
    )
    condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if match_nulls
        else skewed.key == lookup_df.key
    )
    joined_df = skew.join_lookup(
        skewed, lookup_df, ["key"], how, match_nulls=match_nulls
    )
    assert "Broadcast" not in get_query_plan(joined_df)
    assert_same_rows(
        joined_df.collect(),
        skewed.join(lookup_df, condition, how).drop(lookup_df.key).collect(),
    )


def test_hot_key_is_distributed_across_partitions(skewed, as_if_large):
    counts_df = skewed.groupBy("key").count()
    joined_df = skew.join_lookup(skewed, counts_df, ["key"], match_nulls=True)
    totals_df = ordering.with_running_totals(
        skewed, ["key"], ["n"], {"total": col("n")}
    )
    for df in (joined_df, totals_df):
        rows = df.withColumn("task", spark_partition_id()).collect()
        assert len({row.task for row in rows if row.key is None}) >= 3


def test_lookup_is_broadcast_only_if_measured_size_is_small(spark, skewed):
    assert "BroadcastHashJoin" in get_query_plan(
        skew.join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    )
    wide_lookup_df = spark.range(20).selectExpr(
        "string(id) AS key", "repeat('x', 1000000) AS text"
    )
    assert "Broadcast" not in get_query_plan(
        skew.join_lookup(skewed, wide_lookup_df, ["key"])
    )


def test_only_hot_groups_are_split(skewed, as_if_large):
    flagged_df = skew.split_hot_groups(
        skewed, ["key"], lambda df, split: df.withColumn("split", lit(split))
    )
    assert_same_rows(
        flagged_df.collect(), skewed.withColumn("split", isnull("key")).collect()
    )


def test_results_are_unchanged_after_shuffle_and_cache_loss(spark, skewed, as_if_large):
    result_dfs = [
        ordering.with_row_ids(skewed, ["n"]),
        ordering.number_by_position(skewed, "n"),
        ordering.with_running_totals(skewed, ["key"], ["n"], {"total": col("n")}),
        skew.join_lookup(
            skewed, skewed.groupBy("key").count(), ["key"], match_nulls=True
        ),
    ]
    initial_results = [df.collect() for df in result_dfs]
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    for df, expected in zip(result_dfs, initial_results, strict=True):
        assert_same_rows(df.collect(), expected)


def test_connected_components_on_chain_and_star_graphs(spark, as_if_large):
    rng = random.Random(3)
    nodes = [f"n{node_id:04}" for node_id in rng.sample(range(700), 700)]
    groups = [nodes[:150], nodes[150:152], nodes[152:]]
    edges = [
        *zip(groups[0], groups[0][1:], strict=False),
        tuple(groups[1]),
        ("alone", "alone"),
    ]
    edges += [(groups[2][0], node) for node in groups[2]]
    components_df = components.connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert_same_rows(components_df.collect(), expected)
