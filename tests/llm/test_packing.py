"""Tests for sequence packing: document reconstruction, tier layout and step load balancing."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from ledgerspark.llm import packing, queries
from ledgerspark.llm.queries import PACKING_TOKENIZER
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows, generate_text
from tests.llm.test_tokens import reference_token_ids


def pack(docs, **options):
    return packing.pack_documents(docs, PACKING_TOKENIZER, 2, **options)


def group_pieces(pieces, group_by, order_by):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[order_by]):
        groups[piece[group_by]].append(piece)
    return groups


def decode_token_ids(pieces):
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()


@pytest.fixture(scope="module")
def pieces(small_docs):
    return pack(small_docs, lot_bytes=1 << 20).collect()


def test_pieces_reconstruct_every_document(pieces, small_texts):
    by_document = group_pieces(pieces, "doc_id", "start")
    assert by_document.keys() == small_texts.keys()
    for doc_id, doc_pieces in by_document.items():
        assert decode_token_ids(doc_pieces) == [
            *reference_token_ids(small_texts[doc_id], PACKING_TOKENIZER),
            2,
        ]
        bounds = [*(piece.start for piece in doc_pieces), doc_pieces[0].doc_tokens]
        assert bounds == list(
            accumulate((piece.length for piece in doc_pieces), initial=0)
        )


def test_sequences_are_contiguous_with_at_most_one_underfilled_per_batch(pieces):
    num_underfilled = 0
    for sequence in group_pieces(pieces, "sequence_id", "offset").values():
        *offsets, length = accumulate((piece.length for piece in sequence), initial=0)
        assert (
            offsets == [piece.offset for piece in sequence]
            and length <= sequence[0].tier
        )
        num_underfilled += length < sequence[0].tier
    assert num_underfilled <= 3
    assert {piece.tier for piece in pieces} == {1024, 2048, 4096}


def test_steps_are_load_balanced_across_devices(pieces):
    total_max_cost = total_mean_cost = 0
    for step_pieces in group_pieces(pieces, "step_id", "device").values():
        device_batches = group_pieces(step_pieces, "device", "offset").values()
        assert (
            len({piece.tier for piece in step_pieces}) == 1 and len(device_batches) <= 8
        )
        assert all(
            sum(piece.length for piece in batch) <= 4096 for batch in device_batches
        )
        costs = [sum(piece.length**2 for piece in batch) for batch in device_batches]
        total_max_cost = total_max_cost + max(costs)
        total_mean_cost = total_mean_cost + np.mean(costs)
    assert total_max_cost < 1.2 * total_mean_cost


def test_packing_is_independent_of_partitioning(pieces, small_docs):
    assert sorted(
        pack(small_docs.repartition(5), lot_bytes=1 << 20).collect()
    ) == sorted(pieces)


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_rows_are_distributed_evenly_across_tasks(spark, hot_id):
    hot_text = generate_text(0, 40)
    rows = [(hot_id, hot_text)] * 301 + [
        (doc_id, generate_text(doc_id, 40)) for doc_id in range(10, 610)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    packed = (
        pack(docs, lot_bytes=1 << 16).withColumn("task", spark_partition_id()).collect()
    )

    hot_pieces = [piece for piece in packed if piece.doc_id == hot_id]
    assert Counter(decode_token_ids(hot_pieces)) == Counter(
        [*reference_token_ids(hot_text, PACKING_TOKENIZER), 2] * 301
    )
    copies_per_task = Counter(piece.task for piece in hot_pieces if piece.start == 0)
    assert len(copies_per_task) == len({piece.task for piece in packed}) > 4
    assert max(copies_per_task.values()) - min(copies_per_task.values()) <= 1
    repacked = pack(docs.repartition(3), lot_bytes=1 << 16).collect()
    assert sort_rows(repacked) == sort_rows(piece[:-1] for piece in packed)


def test_gaps_are_filled_from_shorter_tiers_and_splitting_is_last_resort():
    packed = packing.pack_tiers([13, 11, 4, 3, 3, 2], tiers=[4, 16])
    lengths = {
        tier: [[p.length for p in sequence] for sequence in packed[tier]]
        for tier in packed
    }
    assert lengths == {16: [[13, 3], [11, 4, 1]], 4: [[3, 1]]}


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 32)))
def test_pack_tiers_leaves_at_most_one_sequence_underfilled(lengths):
    packed = packing.pack_tiers(lengths, [4, 8, 32])
    all_pieces = [
        piece
        for sequences in packed.values()
        for sequence in sequences
        for piece in sequence
    ]
    covered = sorted(
        (row, start + i) for length, row, start in all_pieces for i in range(length)
    )
    assert covered == [
        (row, i) for row, length in enumerate(lengths) for i in range(length)
    ]
    gaps = [
        tier - sum(p.length for p in sequence)
        for tier in packed
        for sequence in packed[tier]
    ]
    assert min(gaps, default=0) >= 0 and np.count_nonzero(gaps) <= 1


def test_assembled_sequences_are_padded_to_tier_length(spark):
    pieces_df = pack(documents(spark, ["a b", None]), tiers=[8])
    sequence = packing.assemble_sequences(pieces_df, pad_id=7).first()
    assert sequence.lengths == [3, 1]
    assert decode_token_ids([sequence]) == [
        *reference_token_ids("a b", PACKING_TOKENIZER),
        2,
        2,
        7,
        7,
        7,
        7,
    ]


def test_packed_pieces_query_returns_token_id_checksums(spark, small_data, small_texts):
    for row in queries.packed_pieces(spark, small_data).filter("doc_id < 50").collect():
        ids = np.array(
            [*reference_token_ids(small_texts[row.doc_id], PACKING_TOKENIZER), 2], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length])


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    actual = Counter(
        (p.doc_id, token)
        for p in pack(odd_docs).collect()
        for token in decode_token_ids([p])
    )
    expected = Counter(
        (n, token)
        for n, text, *_ in make_edge_case_rows()
        for token in [*reference_token_ids(text, PACKING_TOKENIZER), 2]
    )
    assert sort_rows(actual.items()) == sort_rows(expected.items())
    assert pack(no_docs).collect() == []
