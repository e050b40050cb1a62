"""Size-balanced sharding that co-locates identical texts, using Karmarkar-Karp differencing.

Each group of identical texts starts as its own partial partition. The two with the largest spread
are merged, pairing the largest subset of one with the smallest of the other, until one partition
remains (Karmarkar and Karp, "The Differencing Method of Set Partitioning", 1982).

Groups are processed in hash buckets of bounded size. Those too large to balance within a bucket are
assigned first, recursively, and each bucket then offsets its share of the resulting imbalance.
"""

import heapq
import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

from ledgerspark.llm.corpus import text_bytes, text_key
from ledgerspark.llm.tasks import group_by_bucket
from ledgerspark.operators.ordering import with_running_totals
from ledgerspark.operators.skew import join_lookup
from ledgerspark.sources.scratch import materialize

RECORD_HEADER_BYTES = 8
GROUPS_PER_BUCKET = 1 << 14

# A group is heavy if it exceeds this fraction of the bytes one bucket contributes to one shard.
_HEAVY_FRACTION = 1 / 4
# With this many groups per shard in each bucket, at most half of all groups can be heavy.
_MIN_GROUPS_PER_SHARD = 16


def assign_shards(
    docs: DataFrame, num_shards: int, groups_per_lot: int = GROUPS_PER_BUCKET
) -> DataFrame:
    """Build a shard manifest with one row per input row, without shuffling any text.

    The columns are ``doc_id``, ``size`` (the text's UTF-8 bytes plus a record header),
    ``text_crc32``, ``shard``, and ``slot``, the zero-based position in the shard ordered by
    ``doc_id``, nulls first. Null text is treated as empty. Duplicate rows share a shard but get
    distinct slots. A group larger than the target shard size gets its own shard, and some shards
    stay empty if there are too few groups. Other columns are ignored, and the result is independent
    of input order and partitioning.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32")
    assigned = _assign_shard_slots(docs, checksum, num_shards, groups_per_lot)
    return assigned.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, output_dir: str, num_shards: int) -> None:
    """Write full documents and their ``slot`` to a new Parquet directory partitioned by ``shard``.

    Assignments match :func:`assign_shards` and replace any existing ``shard`` or ``slot`` column.
    """
    document = struct("*").alias("document")
    assigned = _assign_shard_slots(
        docs.drop("shard", "slot"), document, num_shards, GROUPS_PER_BUCKET
    )
    assigned.select("document.*", "shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def partition_by_differencing(
    sizes: Sequence[int], loads: Sequence[float]
) -> list[int]:
    """Return the shard index for each size, given the shards' existing ``loads``."""
    num_shards, num_items = len(loads), len(sizes)
    # A subset is (load, root), where the root is its highest index. Shards are indexed after items.
    parent = list(range(num_items + num_shards))

    def make_heap_entry(
        subsets: list[tuple[float, int]],
    ) -> tuple[float, list[tuple[float, int]]]:
        subsets.sort(reverse=True)
        min_load = subsets[-1][0] if len(subsets) == num_shards else 0
        return min_load - subsets[0][0], subsets

    heap = [make_heap_entry([(size, item)]) for item, size in enumerate(sizes)]
    heap.append(
        make_heap_entry([(load, num_items + shard) for shard, load in enumerate(loads)])
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, left), (_, right) = heapq.heappop(heap), heapq.heappop(heap)
        # Empty subsets are implicit, so the largest subsets they would pair with stay unchanged.
        left_unpaired = num_shards - len(right)
        right_unpaired = num_shards - len(left)
        subsets = left[:left_unpaired] + right[:right_unpaired]
        for a, b in zip(
            left[left_unpaired:], reversed(right[right_unpaired:]), strict=True
        ):
            child, root = sorted((a[1], b[1]))
            parent[child] = root
            subsets.append((a[0] + b[0], root))
        heapq.heappush(heap, make_heap_entry(subsets))

    for item in reversed(range(num_items)):
        parent[item] = parent[parent[item]]
    return [shard - num_items for shard in parent[:num_items]]


def _assign_shard_slots(
    docs: DataFrame, payload: Column, num_shards: int, groups_per_lot: int
) -> DataFrame:
    if num_shards < 1:
        raise ValueError("shards must be positive")
    size = (text_bytes() + RECORD_HEADER_BYTES).alias("size")
    rows = materialize(
        docs.select("doc_id", text_key().alias("text_key"), size, payload)
    )
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("size"))
    shard_map = _assign_groups_to_shards(
        groups, num_shards, max(groups_per_lot, _MIN_GROUPS_PER_SHARD * num_shards)
    )
    assigned = join_lookup(rows, shard_map.drop("size"), ["text_key"])
    numbered = with_running_totals(
        assigned, ["shard"], ["doc_id", "text_key"], {"slot": lit(1)}
    )
    return numbered.withColumn("slot", col("slot") - 1)


def _assign_groups_to_shards(
    groups: DataFrame, num_shards: int, groups_per_lot: int
) -> DataFrame:
    groups = materialize(groups)
    num_groups, total_bytes = groups.agg(count("*"), F.sum("size")).first()
    num_buckets = math.ceil(num_groups / groups_per_lot)
    if num_buckets <= 1:
        return _partition_buckets(groups, 1, [0] * num_shards)

    is_heavy = col("size") > _HEAVY_FRACTION * total_bytes / (num_buckets * num_shards)
    heavy_groups = materialize(
        _assign_groups_to_shards(groups.filter(is_heavy), num_shards, groups_per_lot)
    )
    loads = dict(heavy_groups.groupBy("shard").agg(F.sum("size")).collect())
    light_bytes = total_bytes - sum(loads.values())
    load_ratios = [loads.get(shard, 0) / light_bytes for shard in range(num_shards)]
    return heavy_groups.unionByName(
        _partition_buckets(groups.filter(~is_heavy), num_buckets, load_ratios)
    )


def _partition_buckets(
    groups: DataFrame, num_buckets: int, load_ratios: Sequence[float]
) -> DataFrame:
    """Assign groups to shards independently within each hash bucket.

    ``load_ratios`` holds each shard's existing bytes divided by the total bytes in ``groups``.
    """

    def partition_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.select(["text_key", "size"]).sort_by("text_key")
        sizes = bucket["size"].to_pylist()
        bucket_bytes = sum(sizes)
        shard_ids = partition_by_differencing(
            sizes, [bucket_bytes * ratio for ratio in load_ratios]
        )
        return bucket.append_column("shard", pa.array(shard_ids, pa.int32()))

    bucketed = groups.withColumn("lot", pmod(xxhash64("text_key"), lit(num_buckets)))
    output_schema = "text_key binary, size bigint, shard int"
    return group_by_bucket(bucketed, "lot", num_buckets).applyInArrow(
        partition_bucket, output_schema
    )
