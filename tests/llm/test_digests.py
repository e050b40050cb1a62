"""Tests for digest feature selection against brute force, and for similarity of edited texts."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerspark.llm import digests
from ledgerspark.llm.arrays import mix64
from tests.helpers import values
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def get_byte_windows(text):
    data = text.encode().ljust(32, b"\xff")
    return [data[start : start + 32] for start in range(len(data) - 31)]


def compute_entropy_class(window):
    terms = [
        count * math.log2(count) / 160 * 1023 * 256
        for count in Counter(window).values()
    ]
    return sum(map(round, terms)) // 256


def reference_digest(text, entropy_ranks):
    windows = get_byte_windows(text)
    ranked = [
        (entropy_ranks[compute_entropy_class(window)], pos)
        for pos, window in enumerate(windows)
    ]
    votes = Counter(
        min(ranked[max(start, 0) : start + 32])[1] for start in range(-31, len(ranked))
    )
    features = list(
        dict.fromkeys(windows[pos] for pos in sorted(votes) if votes[pos] >= 8)
    )
    bloom_filters = np.zeros((math.ceil(len(features) / 128), 2048), bool)
    for i, feature in enumerate(features):
        hash_value = np.zeros(1, np.uint64)
        for word in np.frombuffer(feature, "<u8"):
            hash_value = mix64(hash_value + word + 1)
        bloom_filters[
            i // 128, [int(hash_value[0]) >> 11 * k & 2047 for k in range(5)]
        ] = True
    return np.packbits(bloom_filters).tobytes()


@pytest.fixture(scope="module")
def rarity(small_docs):
    return digests.fit_entropy_ranks(small_docs)


def test_entropy_ranks_follow_window_frequencies(spark):
    texts = [generate_text(1, 400), generate_text(2, 300), "short", "=" * 100]
    counts = Counter(
        compute_entropy_class(window)
        for text in texts
        for window in get_byte_windows(text)
    )
    rarest_first = np.argsort(
        digests.fit_entropy_ranks(documents(spark, texts))
    ).tolist()
    informative_counts = [counts[entropy] for entropy in rarest_first if entropy < 800]
    assert informative_counts == sorted(informative_counts) and rarest_first[
        -1
    ] == compute_entropy_class(b"=" * 32)


def test_digests_match_reference_regardless_of_partitioning(spark, rarity):
    texts = [generate_text(1, 2500), "", "é" * 16, "short", "ab" * 300]
    texts += [generate_text(num_words, num_words) for num_words in range(5, 60)]
    for num_partitions in (1, 7):
        digests_df = digests.fingerprint_documents(
            documents(spark, texts).repartition(num_partitions), rarity
        )
        assert values(digests_df, "digest", "doc_id") == [
            reference_digest(text, rarity) for text in texts
        ]


def test_similarity_tracks_fraction_of_shared_text(spark, rarity):
    text = generate_text(1, 3000)
    unrelated = generate_text(2, 3000)
    edits = [
        text[:prefix_len] + unrelated[prefix_len:]
        for prefix_len in (13_000, 10_000, 5_000)
    ]
    docs = documents(
        spark, [text, "A new start. " + text, *edits, unrelated, "short", None]
    )
    similarity = digests.digest_similarity(
        digests.digest("text", rarity), digests.digest(lit(text), rarity)
    )
    scores = values(docs.withColumn("near", similarity), "near", "doc_id")
    assert scores[0] == 1 and scores[-3:] == [0, 0, 0]
    assert scores[1:5] == pytest.approx([1, 13 / 15, 10 / 15, 5 / 15], abs=0.1)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    digests_df = digests.fingerprint_documents(
        odd_docs, digests.fit_entropy_ranks(odd_docs)
    )
    null_digest = lit(None).cast("binary")
    similarity_df = digests_df.select(
        "*",
        *[
            digests.digest_similarity("digest", other)
            for other in ("digest", null_digest)
        ],
    )
    assert [row[2:] for row in similarity_df.collect()] == [(1, None)] * len(
        make_edge_case_rows()
    )
    by_id = dict(digests_df.collect())
    assert by_id[0] == by_id[1] != by_id[2] and by_id[8] == by_id[9] != by_id[10]
    assert (
        digests.fingerprint_documents(
            no_docs, digests.fit_entropy_ranks(no_docs)
        ).collect()
        == []
    )
