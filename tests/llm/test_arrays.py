"""Tests for the array helpers against pure Python reference results."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm.arrays import rank_rows
from ledgerspark.llm.vocabulary import WordCounts

# Low cardinality produces duplicate rows; large values force up to four sort passes.
VALUES = st.sampled_from([0, 1, 2**20, 2**20 + 1, 2**62, 2**63 - 1])


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(VALUES, VALUES, VALUES)))
def test_rank_rows_matches_sort_order(rows):
    first_indices, ranks = rank_rows(np.array(rows, np.int64).reshape(-1, 3).T)
    distinct = sorted(set(rows))
    assert first_indices.tolist() == [rows.index(row) for row in distinct]
    assert ranks.tolist() == [distinct.index(row) for row in rows]


def test_word_count_lookup_for_frequent_and_rare_ids():
    first_ids = np.array([0, 1, 65_535, 65_536, 65_537])
    counts = np.array([0, 9, 5, 3, 1])
    expected = np.repeat(counts, np.diff(first_ids, append=70_000))
    word_counts = WordCounts(first_ids, counts, int(expected.sum()), len(expected) - 1)
    assert word_counts.at(np.arange(70_000)).tolist() == expected.tolist()
