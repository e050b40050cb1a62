"""Find a graph's connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and no
step collects a node's full adjacency list in one task.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ledgerspark.operators.skew import join_lookup
from ledgerspark.sources.scratch import materialize
from ledgerspark.sources.shipping import ship_package

# Maximum Arrow batches buffered at once for path compression, which bounds memory per task.
_MAX_BUFFERED_BATCHES = 100


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``root``, the smallest node ID in its component.

    Args:
        pairs: Undirected edges, as two columns of node IDs.

    Root nodes have no row of their own in the result.
    """
    id_columns = pairs.columns
    edges = pairs.select(
        greatest(*id_columns).alias("node"), least(*id_columns).alias("root")
    )
    edges = materialize(edges.where("node != root"))
    # Linked names tend to sort close together, so range partitioning colocates most of a component.
    return contract_to_stars(_compress_local_paths(edges.repartitionByRange("root")))


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire edges from a ``node`` to a smaller ``root`` until each component is a star graph."""
    edges = materialize(edges)
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def union_find(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the sets linked by ``edges`` locally and return each index's smallest set member."""
    roots = roots.copy()
    while len(edges := edges[roots[edges[:, 0]] != roots[edges[:, 1]]]):
        np.minimum.at(roots, roots[edges].max(axis=1), roots[edges].min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _compress_local_paths(edges: DataFrame) -> DataFrame:
    """Compress each partition's edges into stars to reduce the number of distributed iterations."""

    def to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            codes, nodes = pd.factorize(
                pd.concat(buffered).to_numpy().ravel(), sort=True
            )
            roots = union_find(np.arange(len(nodes)), codes.reshape(-1, 2))
            non_root_mask = roots != np.arange(len(nodes))
            yield pd.DataFrame(
                {"node": nodes[non_root_mask], "root": nodes[roots[non_root_mask]]}
            )

    ship_package(edges.sparkSession)
    return edges.mapInPandas(to_stars, edges.schema)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    parents = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, parents, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_lookup(edges, _min_neighbours(edges), ["node"])
    return joined.select(child.alias("node"), col("least").alias("root")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether each node has at most one outgoing edge, pointing to a root that has none."""
    nodes = edges.select(posexplode(array("node", "root")).alias("is_root", "end"))
    stats = nodes.groupBy("end").agg(
        count("*").alias("edges"), F.min("is_root").alias("is_root")
    )
    return stats.where("is_root = 0 AND edges > 1").isEmpty()
