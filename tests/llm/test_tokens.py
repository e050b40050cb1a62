"""Test prefix token counts and token IDs against the `tokenizers` library."""

import os
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerspark.llm import queries, token_counts
from ledgerspark.llm.pretokens import read_definition
from ledgerspark.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from ledgerspark.llm.token_ids import Encoder
from tests.helpers import values
from tests.llm.corpora import documents, sort_rows, make_edge_case_rows

FRAGMENTS = [
    *"axXlvers1!.=é\u0301ÉİΣßǅ中😀\x00'",
    *" \n\t\x0b\x1c\x85\xa0\u2003\u180e\u3000",
    *["the", "  ", "'ll", "'re", "'s", "23", "aaaa", "----"],
    *["<|", "<|endoftext|>", "<|startoftext|>"],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@cache
def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def built(factory, name):
    return factory(read_definition(name))


def reference_token_ids(text, name=COUNTING_TOKENIZER):
    return library(name).encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_prefix_counts_match_reference_tokenizer(texts):
    prefix_counts = built(token_counts.PrefixCounter, COUNTING_TOKENIZER).tables(
        pa.array(texts)
    )
    for text, counts in zip(texts, prefix_counts, strict=True):
        assert counts.tolist() == [
            len(reference_token_ids(text[:end])) for end in range(len(text) + 1)
        ]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, database=None, max_examples=300)
@given(TEXTS)
def test_token_ids_match_reference_tokenizer(name, texts):
    ids, offsets = built(Encoder, name).encode(pa.array(texts))
    actual = [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [reference_token_ids(text, name) for text in texts]


def test_document_token_counts_match_reference_tokenizer(
    spark, small_data, small_texts
):
    rows = queries.document_token_counts(spark, small_data).collect()
    assert len(rows) == len(small_texts)
    for row in rows:
        text = small_texts[row.doc_id]
        num_tokens = len(reference_token_ids(text))
        assert row[1:4] == (len(text.encode()), num_tokens, num_tokens > 1024)
        if row.over_limit:
            assert (
                len(reference_token_ids(text[: row.fit_chars]))
                == row.fit_tokens
                <= 1024
            )
            assert len(reference_token_ids(text[: row.fit_chars + 1])) > 1024


def test_truncation_keeps_longest_fit_when_shorter_prefix_exceeds_budget(spark):
    text = "An understanding of it"
    assert (
        len(reference_token_ids("An understandi"))
        > 2
        == len(reference_token_ids("An understanding"))
    )
    counts_df = token_counts.with_prefix_counts(
        documents(spark, [text, "", None]), COUNTING_TOKENIZER
    )
    truncated_df = counts_df.withColumn("cut", token_counts.truncate_to_token_budget(2))
    assert values(truncated_df, "cut", "doc_id") == ["An understanding", "", None]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    actual = token_counts.count_tokens(odd_docs, COUNTING_TOKENIZER, 0).collect()
    expected = [
        (n, len((text or "").encode()), len(reference_token_ids(text)))
        for n, text, *_ in make_edge_case_rows()
    ]
    assert sort_rows(row[:3] for row in actual) == sort_rows(expected)
    assert token_counts.count_tokens(no_docs, COUNTING_TOKENIZER, 5).collect() == []


def test_prefix_counting_rejects_normalizing_tokenizer(no_docs):
    with pytest.raises(ValueError, match="byte for byte"):
        token_counts.count_tokens(no_docs, PACKING_TOKENIZER, 5)
