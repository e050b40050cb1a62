"""Pack documents into training sequences of several context sizes.

Based on Yao et al., "Hierarchical Balance Packing" (2025). Each document is assigned to the shortest
tier that fits it, so short texts avoid the cost of long-context attention. Tiers are packed longest
first, gaps are filled from shorter tiers, and sequences of similar attention cost are grouped into
steps to balance the load across devices.

Texts are tokenized once and their ids shuffled once, into size-bounded buckets (the ``lot`` column)
that are packed independently. Long documents are chunked before the shuffle to spread them over
many buckets. Duplicate rows are collapsed into a count, which is divided among the buckets.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from ledgerspark.llm import pretokens
from ledgerspark.llm.arrays import (
    as_binary,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from ledgerspark.llm.corpus import text_bytes
from ledgerspark.llm.tasks import arrow_schema, blocks, group_by_bucket, sanitise_text
from ledgerspark.llm.token_ids import encoder_for
from ledgerspark.operators.skew import join_lookup
from ledgerspark.sources.scratch import materialize_and_measure
from ledgerspark.sources.shipping import ship_package

_ENCODED_SCHEMA = (
    "doc_id bigint, start bigint, doc_tokens bigint, ids binary, copies bigint"
)
_PACKED_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, tier int, step_id bigint, device int, ids binary"
)
# Per-document overhead added to the text size, so that buckets of tiny documents stay bounded.
_DOCUMENT_BYTES = 256


class Piece(NamedTuple):
    """A slice of ``length`` token ids from input ``row``, starting at offset ``skip``."""

    length: int
    row: int
    skip: int


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    tiers: Sequence[int] = (1024, 2048, 4096),
    devices: int = 8,
    lot_bytes: int = 16 << 20,
) -> DataFrame:
    """Pack documents, returning one row per piece with its sequence and training step.

    A document is its token ids followed by ``end_id``, so a null or empty text yields only that id.
    Every token of every input row, including duplicates, appears in exactly one piece. Every
    sequence fills its tier, except the last of each bucket. Other columns are ignored, and the
    result does not depend on input order or partitioning. Duplicate texts are spread across
    buckets, even if their ``doc_id`` is the same or null.

    Args:
        tokenizer: Path to the JSON file of a byte-level BPE tokenizer.
        tiers: The context sizes, in tokens.
        devices: Number of devices per step. Each has a token budget equal to the longest tier.
        lot_bytes: Target bytes of text packed by one task.

    Returns:
        ``doc_id``; the piece's ``start`` and ``length`` within ``doc_tokens``; its ``sequence_id``
        and ``offset``; the sequence's ``tier``, ``step_id`` and ``device``; and ``ids``, as
        little-endian unsigned 32-bit integers.
    """
    if not tiers or min(*tiers, devices) < 1:
        raise ValueError("tiers and devices must be positive")
    definition = pretokens.read_definition(tokenizer)
    id_type = np.promote_types(
        encoder_for(definition).id_type, np.min_scalar_type(end_id)
    )
    total_bytes = docs.agg(F.sum(text_bytes() + _DOCUMENT_BYTES)).first()[0]
    num_buckets = math.ceil((total_bytes or 1) / lot_bytes)
    schema = arrow_schema(_PACKED_SCHEMA)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket_id = bucket["lot"][0].as_py()
        bucket = bucket.sort_by([(name, "ascending") for name in bucket.column_names])
        data, offsets = get_bytes_and_offsets(bucket["ids"].combine_chunks())
        ids = data.view(id_type)
        offsets = offsets // id_type.itemsize
        rows = np.repeat(np.arange(len(bucket)), bucket["copies"].to_numpy())
        placements = _assign_placements(
            pack_tiers(np.diff(offsets)[rows].tolist(), tiers), devices
        )
        length, copy_idx, skip, sequence, offset, tier, step, device = np.array(
            list(placements)
        ).T
        row = rows[copy_idx]
        starts = offsets[row] + skip
        pieces = [
            ids[start:end] for start, end in zip(starts, starts + length, strict=True)
        ]
        columns = {
            "doc_id": bucket["doc_id"].take(row),
            "start": bucket["start"].to_numpy()[row] + skip,
            "length": length,
            "doc_tokens": bucket["doc_tokens"].take(row),
            "sequence_id": sequence * num_buckets + bucket_id,
            "offset": offset,
            "tier": tier,
            "step_id": step * num_buckets + bucket_id,
            "device": device,
            "ids": as_binary(
                np.concatenate(pieces, dtype="<u4"), lengths_to_offsets(length)
            ),
        }
        return pa.table(columns).cast(schema)

    encoded = _encode(
        _deduplicate_with_counts(docs), definition, id_type.type(end_id), max(tiers)
    )
    return group_by_bucket(
        _assign_buckets(encoded, num_buckets), "lot", num_buckets
    ).applyInArrow(pack_bucket, _PACKED_SCHEMA)


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to its tier and the piece ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    unpadded = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    group_cols = ["sequence_id", "tier", "step_id", "device"]
    ids = rpad(unpadded, 4 * col("tier"), lit(pad_id.to_bytes(4, "little"))).alias(
        "ids"
    )
    lengths = col("pieces.length").alias("lengths")
    return (
        pieces.groupBy(*group_cols).agg(sorted_pieces).select(*group_cols, lengths, ids)
    )


def pack_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack rows into sequences, keyed by tier. No row may be longer than the longest tier.

    Each sequence is filled greedily with the longest pieces that fit, from its own tier and then
    from shorter ones. If no whole piece fits a gap, the shortest remaining piece is split to fill it.
    """
    sizes = sorted(set(tiers))
    queues: list[list[Piece]] = [[] for _ in sizes]

    def enqueue(piece: Piece) -> None:
        insort(queues[bisect_left(sizes, piece.length)], piece)

    def build_sequence(level: int) -> list[Piece]:
        sequence, remaining = [], sizes[level]
        for queue in reversed(queues[: level + 1]):
            while num_candidates := bisect_left(queue, (remaining + 1,)):
                sequence.append(queue.pop(num_candidates - 1))
                remaining -= sequence[-1].length
        if remaining and any(queues):
            length, row, skip = next(filter(None, queues)).pop(0)
            sequence.append(Piece(remaining, row, skip))
            enqueue(Piece(length - remaining, row, skip + remaining))
        return sequence

    for piece in sorted(Piece(length, row, 0) for row, length in enumerate(lengths)):
        enqueue(piece)
    sequences: dict[int, list[list[Piece]]] = {size: [] for size in sizes}
    for level in reversed(range(len(sizes))):
        while queues[level]:
            sequences[sizes[level]].append(build_sequence(level))
    return sequences


def _assign_placements(
    sequences: dict[int, list[list[Piece]]], devices: int
) -> Iterator[tuple[int, ...]]:
    """Yield each piece with its sequence, offset, tier, step and device.

    Each step takes sequences of one tier with similar attention cost and assigns them to devices
    round-robin, reversing direction every round to balance the load.
    """
    sequence_id = step = 0
    for tier, tier_sequences in sequences.items():
        per_step = devices * (max(sequences) // tier)
        by_cost = sorted(
            tier_sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
        )
        for start in range(0, len(by_cost), per_step):
            for position, pieces in enumerate(by_cost[start : start + per_step]):
                round_idx, slot = divmod(position, devices)
                device = devices - 1 - slot if round_idx % 2 else slot
                offset = 0
                for piece in pieces:
                    yield *piece, sequence_id, offset, tier, step, device
                    offset += piece.length
                sequence_id += 1
            step += 1


def _deduplicate_with_counts(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and text, counting ``copies``. Only texts with duplicate ids are shuffled."""
    rows = docs.select(
        "doc_id", sanitise_text("text").alias("text"), expr("1L AS copies")
    )
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    duplicate_ids, num_duplicate_ids = materialize_and_measure(
        duplicate_ids, count("*")
    )
    if not num_duplicate_ids:
        return rows
    unique, duplicates = (
        join_lookup(rows, duplicate_ids, ["doc_id"], how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(
        duplicates.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    )


def _assign_buckets(encoded: DataFrame, num_buckets: int) -> DataFrame:
    """Distribute each chunk's copies round-robin across buckets, starting at its hash bucket."""
    first_bucket = pmod(
        xxhash64("doc_id", "start", "doc_tokens", "ids"), lit(num_buckets)
    )
    bucket_offsets = F.sequence(lit(0), least("copies", lit(num_buckets)) - 1)
    bucket_copies = expr(f"(copies - turn - 1) div {num_buckets} + 1")
    return (
        encoded.withColumn("turn", explode(bucket_offsets))
        .withColumns(
            {"lot": (first_bucket + col("turn")) % num_buckets, "copies": bucket_copies}
        )
        .drop("turn")
    )


def _encode(
    docs: DataFrame, definition: str, end_id: np.integer, max_length: int
) -> DataFrame:
    """Tokenize documents into chunks of at most ``max_length`` ids, using the dtype of ``end_id``."""
    ship_package(docs.sparkSession)
    definition_bc = docs.sparkSession.sparkContext.broadcast(definition)
    schema = arrow_schema(_ENCODED_SCHEMA)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], pretokens.BLOCK_BYTES):
                ids, offsets = encoder_for(definition_bc.value).encode(
                    batch["text"][block]
                )
                ids = np.insert(
                    ids.astype(end_id.dtype, copy=False), offsets[1:], end_id
                )
                doc_tokens = np.diff(offsets) + 1
                chunk_counts = -(-doc_tokens // max_length)
                row = np.repeat(np.arange(len(doc_tokens)), chunk_counts)
                start = (
                    concat_ranges(np.zeros_like(doc_tokens), chunk_counts) * max_length
                )
                chunk_offsets = np.append(
                    lengths_to_offsets(doc_tokens)[row] + start, len(ids)
                )
                doc_ids, copies = (
                    batch[name][block].take(row) for name in ("doc_id", "copies")
                )
                columns = [
                    doc_ids,
                    start,
                    doc_tokens[row],
                    as_binary(ids, chunk_offsets),
                    copies,
                ]
                yield pa.record_batch(columns, schema.names).cast(schema)

    return docs.mapInArrow(encode_batches, _ENCODED_SCHEMA)
