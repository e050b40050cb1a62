"""Customer entity resolution across spelling variants of a name."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    isnotnull,
    length,
    lit,
    min_by,
    octet_length,
    overlay,
    sequence,
    sha2,
    struct,
    when,
)

from ledgerspark.functions import invoices, names
from ledgerspark.functions.amounts import total
from ledgerspark.operators.components import connected_components
from ledgerspark.operators.skew import join_lookup
from ledgerspark.sources.scratch import materialize

# Shorter keys are too often within one edit of a different customer's key.
MIN_FUZZY_LENGTH = 8
# Hash longer keys, or the total size of their variants would be quadratic in key length.
_MAX_UNHASHED_KEY_BYTES = 64


def merged_customer_balances(receivables: DataFrame) -> DataFrame:
    """Sum open balances, merging names that differ in case, spacing, punctuation or suffix."""
    name_totals = (
        receivables.filter(invoices.is_open())
        .groupBy("customer_name")
        .agg(
            count("*").alias("invoices"), total(invoices.unpaid_amount()).alias("owed")
        )
    )
    return name_totals.groupBy(
        names.customer_key("customer_name").alias("customer_key")
    ).agg(
        _most_frequent_name().alias("display_name"),
        count("customer_name").alias("spelling_count"),
        F.sum("invoices").alias("open_invoices"),
        total("owed").alias("total_outstanding"),
    )


def build_single_edit_edges(keys_df: DataFrame) -> DataFrame:
    """Build edges that connect all distinct values of ``key`` at edit distance 1.

    Two keys are one edit apart if deleting a character from one gives the other, or if deleting
    the same position from both gives the same text. Keys that share a deletion variant are linked
    to one representative rather than pairwise, so the edge count grows linearly. The alphabet
    size bounds how many keys share a variant. Edges connect the keys' ``node`` values.
    """
    key = col("key")
    node = col("node")
    position = col("position")
    deletion_variant = _node_id(overlay(key, lit(""), position, lit(1)))
    variants = (
        keys_df.filter(length(key) >= MIN_FUZZY_LENGTH)
        .withColumn("position", explode(sequence(lit(0), length(key))))
        .withColumn("variant", when(position == 0, node).otherwise(deletion_variant))
    )
    exact_match_node = F.max(when(position == 0, node)).over(
        Window.partitionBy("variant")
    )
    min_node = F.min(node).over(Window.partitionBy("variant", position))
    return variants.select(
        node, coalesce(exact_match_node, min_node).alias("linked_node")
    )


def customer_identity_groups(receivables: DataFrame) -> DataFrame:
    """Cluster name variants into customer groups and compute each group's open balance.

    Names are linked if their keys are equal, or meet ``MIN_FUZZY_LENGTH`` and are one edit apart.
    Each group is a connected component, named after the member with the most invoices.
    """
    open_amount = when(invoices.is_open(), invoices.unpaid_amount())
    name_totals = materialize(
        receivables.filter(isnotnull("customer_name"))
        .groupBy("customer_name")
        .agg(count("*").alias("invoices"), total(open_amount).alias("owed"))
        .withColumn("key", names.customer_key("customer_name"))
        .withColumn("node", _node_id(col("key")))
    )
    roots = connected_components(
        build_single_edit_edges(name_totals.select("key", "node").distinct())
    )
    # A name with a null key has no letters or digits, so it cannot collide with a real key.
    members = join_lookup(name_totals, roots, ["node"], "left").withColumn(
        "root", coalesce("root", "node", "customer_name")
    )
    groups = members.groupBy("root").agg(
        _most_frequent_name().alias("group_name"),
        count("*").alias("group_size"),
        total("owed").alias("group_outstanding"),
    )
    return join_lookup(members.select("customer_name", "root"), groups, ["root"]).drop(
        "root"
    )


def _node_id(key: Column) -> Column:
    digest = concat(lit("#"), sha2(key, 256))
    return when(octet_length(key) > _MAX_UNHASHED_KEY_BYTES, digest).otherwise(key)


def _most_frequent_name() -> Column:
    name = col("customer_name")
    return min_by(name, when(name.isNotNull(), struct(-col("invoices"), name)))
