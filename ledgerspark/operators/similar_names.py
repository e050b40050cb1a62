"""Fuzzy-match customer names by trigram similarity without an all-pairs comparison.

MinHash locality-sensitive hashing (LSH) buckets the names, and only names that share a bucket are
compared. Recall is 99.7% at the similarity threshold, near 100% for more similar pairs, and
guaranteed for identical trigram sets. All reported similarities are exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ledgerspark.functions.names import compact_name, trigrams
from ledgerspark.operators import normalize
from ledgerspark.operators.skew import join_lookup
from ledgerspark.session import get_shuffle_partitions
from ledgerspark.sources.scratch import materialize, materialize_and_measure

MIN_SIMILARITY_PERCENT = 70
HASHES_PER_BAND = 6
BANDS = 48
# Buckets with more names than this are split before their names are compared.
CROWDED_BUCKET = 64
# Approximate names per tile for buckets that are still too large after prefix filtering.
TILE_NAMES = 256
# Approximate spellings per tile when pairing the original spellings of a normalized name.
TILE_SPELLINGS = 64
# Bands computed per aggregate row; more would exceed codegen size limits.
_BANDS_PER_ROW = 4


def similar_customer_names(receivables: DataFrame) -> DataFrame:
    """Return pairs of distinct names with a trigram Jaccard similarity of at least 0.7."""
    # Hashing is expensive relative to data size, so fix the partition count to prevent coalescing.
    num_partitions = get_shuffle_partitions(receivables.sparkSession)
    spellings_df = materialize(
        receivables.select("customer_name")
        .distinct()
        .withColumn("text", compact_name("customer_name"))
        .transform(normalize.keep_where, length("text") >= 3)
    )
    names_df = (
        spellings_df.select("text").repartition(num_partitions, "text").distinct()
    )
    self_pairs_df = names_df.selectExpr(
        "text AS text_a", "text AS text_b", "1.0D AS similarity"
    )
    similar_df = _verify_candidate_pairs(
        _split_skewed_buckets(materialize(_buckets(names_df)))
    )
    return _expand_spelling_pairs(
        similar_df.unionByName(self_pairs_df), spellings_df, num_partitions
    )


def _expand_spelling_pairs(
    pairs_df: DataFrame, spellings_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Expand normalized name pairs to all original spelling pairs, salting joins to avoid skew."""
    salt_counts_df = spellings_df.groupBy("text").agg(
        ceil(count("*") / TILE_SPELLINGS).alias("pieces")
    )
    hot_keys_df = materialize(salt_counts_df.filter("pieces > 1"))
    num_salts = coalesce("pieces", lit(1))
    salt = pmod(xxhash64("customer_name"), num_salts)
    salted_df = join_lookup(spellings_df, hot_keys_df, ["text"], "left")
    salted_df = salted_df.select("customer_name", "text", salt)
    for side in "ab":
        join_keys = [f"text_{side}", "piece"]
        pairs_df = (
            join_lookup(
                pairs_df,
                hot_keys_df.toDF(join_keys[0], "pieces"),
                join_keys[:1],
                "left",
            )
            .withColumn("piece", explode(sequence(lit(0), num_salts - 1)))
            .repartition(num_partitions, *join_keys)
            .join(salted_df.toDF(side, *join_keys), join_keys)
            .drop("pieces", "piece")
        )
    return pairs_df.filter("text_a != text_b OR a < b").selectExpr(
        "least(a, b) AS name_a", "greatest(a, b) AS name_b", "similarity"
    )


def _buckets(names_df: DataFrame) -> DataFrame:
    """Compute each name's LSH ``bucket`` for every band.

    The input is already partitioned by ``text``, so no shuffle is needed.
    """
    band_hashes = [
        xxhash64(
            *[expr(f"min(xxhash64(gram, {band}, {n}))") for n in range(HASHES_PER_BAND)]
        )
        for band in range(_BANDS_PER_ROW)
    ]
    return (
        names_df.withColumn("gram", explode(trigrams("text")))
        .withColumn("row", explode(sequence(lit(1), lit(BANDS // _BANDS_PER_ROW))))
        .withColumn("gram", xxhash64("gram", "row"))
        .groupBy("text", "row")
        .agg(array(*band_hashes).alias("buckets"))
        .select("text", explode("buckets").alias("bucket"))
    )


def _split_skewed_buckets(buckets_df: DataFrame) -> DataFrame:
    """Split buckets skewed by a common word without losing any similar pair."""
    sizes_df = (
        buckets_df.groupBy("bucket").count().filter(col("count") > CROWDED_BUCKET)
    )
    hot_keys_df, num_hot_keys = materialize_and_measure(sizes_df, count("*"))
    if not num_hot_keys:
        return buckets_df
    flagged_df = join_lookup(buckets_df, hot_keys_df, ["bucket"], "left")
    skewed_df = flagged_df.filter(isnotnull("count"))
    split_df = skewed_df.join(
        _rarest_trigrams(skewed_df.select("text").distinct()), "text"
    ).select("text", xxhash64("bucket", "gram").alias("bucket"))
    return (
        flagged_df.filter(isnull("count"))
        .drop("count")
        .unionByName(_tile_large_buckets(materialize(split_df)))
    )


def _tile_large_buckets(buckets_df: DataFrame) -> DataFrame:
    """Split large buckets into tiles, with one bucket per tile pair, to distribute comparisons."""
    large_buckets_df = (
        buckets_df.groupBy("bucket").count().filter(col("count") > TILE_NAMES)
    )
    num_tiles = coalesce(ceil(col("count") / TILE_NAMES), lit(1))
    tile_id = pmod(xxhash64("text"), num_tiles)
    tile_pair_key = xxhash64(
        "bucket", least(tile_id, "other"), greatest(tile_id, "other")
    )
    return (
        join_lookup(buckets_df, large_buckets_df, ["bucket"], "left")
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .select("text", tile_pair_key.alias("bucket"))
    )


def _rarest_trigrams(names_df: DataFrame) -> DataFrame:
    """Select enough of each name's rarest trigrams to guarantee that similar names share one.

    This is prefix filtering: a similar name can be missing at most 30% of a name's trigrams.
    """
    trigrams_df = names_df.withColumn("gram", explode(trigrams("text")))
    name_window = Window.partitionBy("text")
    rank = row_number().over(name_window.orderBy("count", "gram"))
    in_prefix = (rank - 1) * 100 <= count("*").over(name_window) * (
        100 - MIN_SIMILARITY_PERCENT
    )
    frequencies_df = join_lookup(
        trigrams_df, trigrams_df.groupBy("gram").count(), ["gram"]
    )
    return (
        frequencies_df.withColumn("is_rare", in_prefix)
        .filter("is_rare")
        .select("text", "gram")
    )


def _verify_candidate_pairs(buckets_df: DataFrame) -> DataFrame:
    """Return name pairs that share a bucket and meet the threshold, with their exact similarity."""
    left_df = buckets_df.toDF("text_a", "bucket")
    right_df = buckets_df.toDF("text_b", "bucket")
    candidates_df = (
        left_df.join(right_df.hint("merge"), "bucket")
        .filter("text_a < text_b")
        .drop("bucket")
    )
    intersection_size = col("shared")
    union_size = col("sizes") - col("shared")
    return (
        candidates_df.distinct()
        .withColumns({"a": trigrams("text_a"), "b": trigrams("text_b")})
        .withColumns(
            {"shared": size(array_intersect("a", "b")), "sizes": size("a") + size("b")}
        )
        .transform(
            normalize.keep_where,
            intersection_size * 100 >= union_size * MIN_SIMILARITY_PERCENT,
        )
        .select(
            "text_a", "text_b", (intersection_size / union_size).alias("similarity")
        )
    )
