"""Test partitioning by differencing, shard balance and co-location of duplicates."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerspark.llm import queries, sharding
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text


def read_shard_bytes(manifest):
    """Return sorted shard sizes in bytes, asserting that each shard's slots are contiguous."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(sizes.values())


@pytest.mark.parametrize(
    "sizes, loads, expected",
    [
        ([8, 7, 6, 5, 4], [0, 0], [14, 16]),
        ([8, 7, 6, 5, 4], [0, 0, 0], [8, 11, 11]),
        ([5, 5, 5, 5], [0, 10, 0], [10, 10, 10]),
        ([3], [0, 0, 0], [0, 0, 3]),
        ([3, 4], [0], [7]),
    ],
)
def test_differencing_produces_expected_loads(sizes, loads, expected):
    added_loads = np.bincount(
        sharding.partition_by_differencing(sizes, loads), sizes, len(loads)
    )
    assert sorted(added_loads + loads) == expected


def test_balances_shards_and_colocates_duplicates(spark, small_data, small_texts):
    manifest = queries.shard_manifest(spark, small_data).collect()
    sizes = read_shard_bytes(manifest)
    assert (
        len(manifest) == len(small_texts)
        and len(sizes) == 24
        and sizes[-1] < 1.001 * sizes[0]
    )
    assert len({(small_texts[r.doc_id], r.shard) for r in manifest}) == len(
        {*small_texts.values()}
    )


@pytest.mark.parametrize("copies, fits", [(600, True), (3000, False)])
def test_balancing_compensates_for_skewed_duplicate_group(
    spark, as_if_large, copies, fits
):
    docs_df = documents(
        spark,
        [generate_text(n, 3 + n % 37) for n in range(3000)]
        + [generate_text(0, 20)] * copies,
    )
    manifest = sharding.assign_shards(docs_df, 4, groups_per_lot=200).collect()
    *other_sizes, max_size = read_shard_bytes(manifest)
    assert len({row.shard for row in manifest if row.doc_id >= 3000}) == 1
    assert other_sizes[-1] < 1.002 * other_sizes[0]
    assert (
        max_size < 1.002 * other_sizes[0]
        if fits
        else max_size == copies * (len(generate_text(0, 20)) + 8)
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    manifest = sharding.assign_shards(odd_docs, 24).collect()
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in make_edge_case_rows()]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded_docs
    ]
    assert sort_rows(row[:3] for row in manifest) == sort_rows(expected)
    assert len(read_shard_bytes(manifest)) == len({data for _, data in encoded_docs})
    assert sharding.assign_shards(no_docs, 24).collect() == []


def test_written_shards_match_manifest(spark, odd_docs, tmp_path):
    sharding.write_shards(odd_docs.repartition(5), str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    columns = ["doc_id", "shard", "slot"]
    manifest_df = sharding.assign_shards(odd_docs, 3)
    actual, expected = (
        sort_rows(df.select(columns).collect()) for df in (written_df, manifest_df)
    )
    assert actual == expected
    assert sort_rows(row[:5] for row in written_df.collect()) == sort_rows(
        make_edge_case_rows()
    )
