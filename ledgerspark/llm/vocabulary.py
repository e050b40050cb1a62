"""Encode a corpus as blocks of word ids, with no limit on vocabulary size.

Texts are split on ASCII whitespace, with A-Z lowercased. Each text is followed by an end token,
represented by the empty string. Ids start at 1 in descending frequency order, so most are small.
Words are deduplicated within each block and only these per-block dictionaries are joined to the
vocabulary, which avoids hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, desc, inline, lit, posexplode

from ledgerspark.llm.arrays import from_varints, to_varints
from ledgerspark.llm.tasks import arrow_schema, blocks, sanitise_text
from ledgerspark.llm.words import split_at_spaces
from ledgerspark.operators.ordering import with_row_ids
from ledgerspark.sources.folders import UniqueFolder
from ledgerspark.sources.scratch import (
    new_work_folder,
    get_shared_folder,
    materialize_and_release_shuffles,
)
from ledgerspark.sources.shipping import ship_package

UNKNOWN_ID = 0
BLOCK_BYTES = 8 << 20
VOCABULARY_SCHEMA = "word string, count bigint, id bigint"

_BLOCK_SCHEMA = "block bigint, doc_id array<bigint>, length array<bigint>, trains array<boolean>, ids binary"
_LOCAL_VOCAB_BLOCK_SCHEMA = f"{_BLOCK_SCHEMA}, word array<string>, count array<bigint>"
# Most tokens have small ids, so their counts come from a lookup table instead of a binary search.
_ID_LOOKUP_TABLE_SIZE = 1 << 16


@dataclass(frozen=True)
class EncodedCorpus:
    """Id-encoded texts and their vocabulary of ``word``, training ``count`` and ``id``.

    Each row of ``blocks`` holds its documents' ``doc_id``, ``length`` and ``trains`` as arrays,
    and all their ``ids`` as varints. Rows are bucketed by ``block``, so scoring never shuffles them.
    """

    blocks: DataFrame
    vocabulary: DataFrame


@dataclass(frozen=True)
class WordCounts:
    """Run-length encoded word counts. Ids are sorted by count, so each distinct count is one run.

    ``N`` tokens have fewer than ``sqrt(2 N)`` distinct counts, which makes this safe to broadcast.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "WordCounts":
        """Build the word counts from a vocabulary DataFrame."""
        runs = vocabulary.groupBy("count").agg(F.min("id").alias("first"), F.count("*"))
        counts, first_ids, n_words = (
            c.to_numpy() for c in runs.toArrow().sort_by("first").columns
        )
        totals = int(counts @ n_words), int(n_words.sum())
        return cls(np.append(UNKNOWN_ID, first_ids), np.append(0, counts), *totals)

    def at(self, ids: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of each id in the training texts."""
        counts = self._table.take(ids, mode="clip")
        rare = np.flatnonzero(ids >= _ID_LOOKUP_TABLE_SIZE)
        counts[rare] = self._search(ids.take(rare))
        return counts

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return Laplace-smoothed probabilities, treating all unknown words as one extra word."""
        return (counts + 1) / (self.tokens + self.distinct + 1)

    @cached_property
    def _table(self) -> np.ndarray:
        return self._search(np.arange(_ID_LOOKUP_TABLE_SIZE))

    def _search(self, ids: np.ndarray) -> np.ndarray:
        return self.counts.take(np.searchsorted(self.first_ids, ids, "right") - 1)


def encode_corpus(
    docs: DataFrame,
    training: Column | None = None,
    vocabulary: DataFrame | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> EncodedCorpus:
    """Encode each row's full text as ids, treating null as empty and ignoring other columns.

    Args:
        training: Predicate selecting the training rows (default: all). Unseen words are unknown.
        vocabulary: A fitted model's vocabulary, used to encode new texts for that model.
    """
    spark = docs.sparkSession
    is_training = lit(True) if training is None else training.eqNullSafe(True)
    texts = docs.select(
        "doc_id", sanitise_text("text").alias("text"), is_training.alias("trains")
    )
    # Materialize each step so that only one step's shuffle files are on disk at a time.
    staging = UniqueFolder(spark, f"{get_shared_folder(spark)}/encoding")
    dict_encoded = materialize_and_release_shuffles(
        _dictionary_encode_blocks(texts, block_bytes), f"{staging.location}/spelt"
    )
    if vocabulary is None:
        words = dict_encoded.select(inline(arrays_zip("word", "count"))).filter(
            "count > 0"
        )
        counts = words.groupBy("word").agg(F.sum("count").alias("count"))
        counts = materialize_and_release_shuffles(counts, f"{staging.location}/counts")
        ranked = with_row_ids(counts, [desc("count"), "word"])
        vocabulary = materialize_and_release_shuffles(
            ranked, new_work_folder(spark, "vocabulary")
        )

    words = dict_encoded.select("block", posexplode("word").alias("position", "word"))
    id_map = words.join(vocabulary, "word").select("block", "position", "id")
    id_map = materialize_and_release_shuffles(
        id_map, f"{staging.location}/known"
    ).groupBy("block")
    cogrouped = dict_encoded.drop("word", "count").groupBy("block").cogroup(id_map)
    remapped = cogrouped.applyInArrow(_remap_token_ids, _BLOCK_SCHEMA)
    encoded = materialize_and_release_shuffles(
        remapped, new_work_folder(spark, "ids"), bucket_by="block"
    )
    staging.remove()
    return EncodedCorpus(encoded, vocabulary)


def _dictionary_encode_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Encode texts as blocks whose ``ids`` index into a per-block word dictionary."""
    ship_package(texts.sparkSession)
    schema = arrow_schema(_LOCAL_VOCAB_BLOCK_SCHEMA)

    def encode_block(block_index: int, docs: pa.RecordBatch) -> pa.RecordBatch:
        words, offsets = split_at_spaces(docs["text"])
        encoded = words.dictionary_encode()
        local_vocab = pa.concat_arrays([pa.array([""], words.type), encoded.dictionary])
        local_ids = np.insert(encoded.indices.to_numpy() + 1, offsets[1:], 0)
        lengths = np.diff(offsets) + 1
        is_training = np.repeat(docs["trains"].to_numpy(zero_copy_only=False), lengths)
        counts = np.bincount(local_ids[is_training], minlength=len(local_vocab))
        columns = [
            pa.array([TaskContext.get().partitionId() << 32 | block_index]),
            *map(_to_singleton_list, (docs["doc_id"], lengths, docs["trains"])),
            to_varints(local_ids, np.array([0, len(local_ids)])),
            *map(_to_singleton_list, (local_vocab, counts)),
        ]
        return pa.record_batch(columns, schema.names).cast(schema)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in blocks(batch["text"], block_bytes)
        )
        yield from map(encode_block, count(), chunks)

    return texts.mapInArrow(encode_partition, _LOCAL_VOCAB_BLOCK_SCHEMA)


def _remap_token_ids(block: pa.Table, known: pa.Table) -> pa.Table:
    local_ids, offsets = from_varints(block["ids"].combine_chunks())
    local_to_global = np.full(local_ids.max() + 1, UNKNOWN_ID)
    local_to_global[known["position"].to_numpy()] = known["id"].to_numpy()
    remapped = to_varints(local_to_global.take(local_ids), offsets).cast(
        block["ids"].type
    )
    return block.drop_columns("ids").append_column("ids", remapped)


def _to_singleton_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
