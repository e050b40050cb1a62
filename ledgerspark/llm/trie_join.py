"""Hamming-distance similarity join of 64-bit fingerprints, using a binary trie self-join.

Nodes are traversed in pairs, and a pair is pruned once the number of differing bits in its paths
exceeds the error budget. The budget starts at zero: if the bits are split into ``distance + 1``
blocks, every matching pair has a starting block such that, in cyclic order, the first ``j`` blocks
contain fewer than ``j`` differences (Qin and Xiao, "Pigeonring", VLDB 2018). Building one trie per
starting block, and allowing one more error for each subsequent block, therefore gives no false
negatives.

Spark expands the top levels of the tries until every node pair fits in a task. Each task traverses
the remaining levels and returns a spanning forest of its matches rather than every edge.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    map_from_arrays,
    pmod,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgerspark.llm.arrays import is_run_start
from ledgerspark.llm.tasks import group_by_bucket
from ledgerspark.operators.components import union_find
from ledgerspark.operators.skew import join_lookup
from ledgerspark.sources.scratch import materialize

BITS = 64
MEMBERS_PER_TASK = 1 << 16

# Key of a node pair at a given depth: the trie's rotation, the smaller path, and the paths' XOR.
_PAIR_KEYS = ["rotation", "path", "differences"]
_LEVELS_PER_STEP = 4
_PAIR_BATCH_SIZE = 1 << 17


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, members_per_task: int = MEMBERS_PER_TASK
) -> DataFrame:
    """Return edges ``(one, other)`` with the same components as all pairs within ``max_distance``.

    Args:
        fingerprints: DataFrame with a ``fingerprint`` column of distinct values.
        members_per_task: Target task size. Does not affect the connected components.
    """
    if not 0 <= max_distance < BITS or members_per_task < 2:
        raise ValueError(
            f"distance must be from 0 to {BITS - 1}, and a task must hold a pair"
        )
    budgets = _compute_error_budgets(max_distance)

    def join_bucket(members: pd.DataFrame) -> pd.DataFrame:
        edges = []
        for rotation, group in members.groupby("rotation"):
            leaves = np.unique(group["bits"].to_numpy().view(np.uint64))
            roots = _join_subtrees(
                leaves, _node_pairs(leaves, group), budgets[rotation]
            )
            values = (leaves >> rotation | leaves << BITS - rotation).view(np.int64)
            edges.append(
                np.column_stack([values, values[roots]])[values != values[roots]]
            )
        return pd.DataFrame(np.concatenate(edges), columns=["one", "other"])

    members, n_members = _partition_candidate_pairs(
        fingerprints, budgets, members_per_task
    )
    n_buckets = max(1, math.ceil(n_members / members_per_task))
    bucketed = members.withColumn("lot", pmod(xxhash64(*_PAIR_KEYS), lit(n_buckets)))
    return group_by_bucket(bucketed, "lot", n_buckets).applyInPandas(
        join_bucket, "one bigint, other bigint"
    )


def _compute_error_budgets(max_distance: int) -> dict[int, np.ndarray]:
    """Map each trie's rotation to the cumulative number of bit errors allowed at each depth."""
    starts = np.arange(max_distance + 1) * BITS // (max_distance + 1)
    return {
        int(start): np.searchsorted(
            np.sort((starts - start) % BITS)[1:], np.arange(BITS + 1)
        )
        for start in starts
    }


def _partition_candidate_pairs(
    fingerprints: DataFrame, budgets: dict[int, np.ndarray], max_size: int
) -> tuple[DataFrame, int]:
    """Split node pairs larger than ``max_size``; return member rows and their approximate count."""
    rotated = "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation)"
    members = fingerprints.withColumn(
        "rotation", explode(lit(list(budgets)))
    ).selectExpr("rotation", f"{rotated} AS bits", "0L AS differences")
    depth = BITS // len(budgets)
    completed = []
    n_members = 0
    while True:
        prefix = shiftrightunsigned("bits", BITS - depth)
        path = least(prefix, prefix.bitwiseXOR(col("differences")))
        members = materialize(members).withColumns({"path": path, "depth": lit(depth)})
        has_both = (col("differences") == 0) | (F.min(prefix) != F.max(prefix))
        size = count("*").alias("size")
        is_small = col("size") <= max_size
        pairs = materialize(
            members.groupBy(*_PAIR_KEYS).agg(size, has_both.alias("has_both"))
        )
        small_size_sum = F.sum(when(is_small, col("size")))
        n_small_members, n_oversized = pairs.agg(
            small_size_sum, count_if(~is_small)
        ).first()
        n_members += n_small_members or 0
        if not n_oversized:
            return reduce(DataFrame.unionByName, completed, members), n_members
        oversized = pairs.where(~is_small)
        completed.append(join_lookup(members, oversized, _PAIR_KEYS, "left_anti"))
        members = join_lookup(
            members, oversized.where("has_both"), _PAIR_KEYS, "left_semi"
        )
        levels = min(_LEVELS_PER_STEP, BITS - depth)
        depth += levels
        members = _descend(members, levels).where(
            bit_count("differences") <= _at(budgets, depth)
        )


def _descend(members: DataFrame, levels: int) -> DataFrame:
    """Explode each member into one row per ``levels``-bit extension of the paired node's path."""
    extended_mask = shiftleft("differences", levels).bitwiseOR(col("further"))
    exploded = members.withColumn("further", explode(lit(list(range(1 << levels)))))
    return exploded.select("rotation", "bits", extended_mask.alias("differences"))


def _at(budgets: dict[int, np.ndarray], depth: int) -> Column:
    max_errors = [int(budget[depth]) for budget in budgets.values()]
    return map_from_arrays(lit(list(budgets)), lit(max_errors))[col("rotation")]


def _node_pairs(leaves: np.ndarray, members: pd.DataFrame) -> np.ndarray:
    """Return node pairs as a ``(4, n)`` array of each node's first and last leaf index."""
    pairs = members[["depth", "path", "differences"]].drop_duplicates()
    depth, path, xor_mask = pairs.to_numpy(np.int64).astype(np.uint64).T
    bounds = []
    for node in (path, path ^ xor_mask):
        lower = node << BITS - depth
        upper = (node + 1 << BITS - depth) - 1
        bounds += [
            np.searchsorted(leaves, lower),
            np.searchsorted(leaves, upper, "right") - 1,
        ]
    return np.array(bounds)[:, (bounds[0] <= bounds[1]) & (bounds[2] <= bounds[3])]


def _join_subtrees(
    leaves: np.ndarray, pairs: np.ndarray, budget: np.ndarray
) -> np.ndarray:
    """Join the node pairs and return the smallest leaf index in each leaf's connected component.

    A node is a range of the sorted leaves, located where its first and last leaf diverge. Pairs
    whose leaves are all in one component already are pruned, which keeps dense clusters cheap.
    """
    roots = run_ids = np.arange(len(leaves))
    stack = [pairs]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIR_BATCH_SIZE:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        bounds = leaves[pairs]
        heights = _bit_length(bounds[0::2] ^ bounds[1::2])
        height = heights.max(axis=0)
        errors = np.bitwise_count((bounds[0] ^ bounds[2]) >> height)
        is_uniform = (run_ids[pairs[0::2]] == run_ids[pairs[1::2]]).all(axis=0)
        is_connected = is_uniform & (roots[pairs[0]] == roots[pairs[2]])
        is_candidate = (errors <= budget[BITS - height]) & ~is_connected

        if (is_edge := is_candidate & (height == 0)).any():
            roots = union_find(roots, pairs[0::2, is_edge].T)
            run_ids = np.cumsum(is_run_start(roots))
        if (is_inner := is_candidate & (height > 0)).any():
            higher_first = np.where(
                heights[0] >= heights[1], pairs, pairs[[2, 3, 0, 1]]
            )
            stack.append(
                _split_node_pairs(leaves, higher_first[:, is_inner], height[is_inner])
            )
    return roots


def _split_node_pairs(
    leaves: np.ndarray, pairs: np.ndarray, height: np.ndarray
) -> np.ndarray:
    """Split the first node of each pair into its children. A self-pair produces three pairs."""
    middle = np.searchsorted(leaves, leaves[pairs[1]] >> height - 1 << height - 1)
    left = np.array([pairs[0], middle - 1])
    right = np.array([middle, pairs[1]])
    other = pairs[2:]
    is_self = pairs[0] == pairs[2]
    child_pairs = [
        np.vstack([child, np.where(is_self, child, other)]) for child in (left, right)
    ]
    return np.hstack([*child_pairs, np.vstack([left, right])[:, is_self]])


def _bit_length(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> shift
    return np.bitwise_count(values)
