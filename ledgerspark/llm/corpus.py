"""Corpus table schemas and helpers for reading, hashing and sampling documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    lit,
    log2,
    octet_length,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    xxhash64,
)

from ledgerspark.operators.skew import join_lookup
from ledgerspark.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

_KEY_BYTES = 16
# Each additional hash bucket grows the sample by about 2%, and there are fewer than 2,100 buckets.
_SAMPLE_BUCKETS_PER_DOUBLING = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_bytes() -> Column:
    """Return the UTF-8 byte length of ``text``, or 0 if it is null."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint")


def text_key() -> Column:
    """Hash ``text`` into a 128-bit join and grouping key, treating null as an empty string."""
    return substring(unhex(sha2(coalesce("text", lit("")), 256)), 1, _KEY_BYTES)


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``; false for a null id."""
    assigned_fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return assigned_fold.eqNullSafe(fold)


def sample_texts(
    docs: DataFrame, max_bytes: int, stratum: Column | None = None
) -> DataFrame:
    """Return a deterministic, hash-based sample of whole documents, up to ``max_bytes`` of text.

    The budget is split equally across strata, and a stratum within its quota is included in full.
    To represent every stratum, its first hash bucket (usually one document) is always kept, even
    if that alone exceeds the quota. Null and empty texts are excluded.
    """
    doc_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 1)
    bucketed_df = docs.filter(text_bytes() > 0).select(
        struct("*").alias("document"),
        (lit(0) if stratum is None else stratum).alias("stratum"),
        floor(log2(doc_hash + 1.0) * _SAMPLE_BUCKETS_PER_DOUBLING).alias("draw"),
        text_bytes().alias("size"),
    )
    sizes_df = materialize(
        bucketed_df.groupBy("stratum", "draw").agg(F.sum("size").alias("size"))
    )
    stratum_quota = max_bytes / max(1, sizes_df.select("stratum").distinct().count())
    cumulative_bytes = F.sum("size").over(Window.partitionBy("stratum").orderBy("draw"))
    cutoffs_df = (
        sizes_df.withColumn("so_far", cumulative_bytes)
        .filter((col("so_far") <= stratum_quota) | (col("so_far") == col("size")))
        .groupBy("stratum")
        .agg(F.max("draw").alias("last_draw"))
    )
    joined_df = join_lookup(bucketed_df, cutoffs_df, ["stratum"], match_nulls=True)
    return joined_df.filter("draw <= last_draw").select("document.*")
