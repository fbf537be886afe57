"""Test BPE encoding against tiktoken and check that decoding restores the original bytes."""

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from dockpulse.llm.bpe import decode_documents, encode_documents, merge_word
from dockpulse.llm.queries import MULTILINGUAL_VOCABULARY
from dockpulse.llm.vocabulary import (
    SPLIT_PATTERN,
    read_ranks,
    text_encoder,
    vocabulary_file,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, sort_records, generate_text
from tests.rows import collect_records


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_file(MULTILINGUAL_VOCABULARY)


@pytest.fixture(scope="module")
def ranks(vocabulary):
    return read_ranks(vocabulary)


@pytest.fixture(scope="module")
def encode(ranks):
    return text_encoder(ranks).encode_ordinary


@given(
    text=st.text(st.characters(max_codepoint=0x58F)) | st.text("aeht n'", max_size=60)
)
def test_merge_word_matches_tiktoken(ranks, encode, text):
    words = regex.findall(SPLIT_PATTERN, text)
    assert [
        token for word in words for token in merge_word(word.encode(), ranks)
    ] == encode(text)


@pytest.mark.parametrize("block_bytes", [1, 2000, 1 << 20])
def test_encoding_and_round_trip_are_independent_of_block_size(
    spark, vocabulary, encode, block_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(12_000, 0),
        *[generate_text(count, count) for count in range(40)],
    ]
    rows = [*enumerate(texts), (3, "one"), (3, "one"), (3, "another"), (None, "no id")]
    input_df = documents(spark, rows, ids=1, block=2, row=3)
    encoded_df = encode_documents(input_df, vocabulary, block_bytes=block_bytes)
    expected = sort_records((doc_id, encode(text or "")) for doc_id, text in rows)
    assert collect_records(encoded_df, "doc_id", "ids") == expected
    decoded = collect_records(
        decode_documents(encoded_df, vocabulary), "doc_id", "content"
    )
    assert decoded == sort_records(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_unknown_ids_decode_to_the_replacement_character(spark, vocabulary, ranks):
    rows = [(1, [ranks[b"a"], 999_999, None, -1], 0), (2, None, 0), (3, [], 0)]
    encoded_df = spark.createDataFrame(
        rows, "doc_id long, ids array<int>, position int"
    )
    decoded = collect_records(
        decode_documents(encoded_df, vocabulary), "doc_id", "content"
    )
    assert decoded == [
        (1, ("a" + "\N{REPLACEMENT CHARACTER}" * 3).encode()),
        (2, b""),
        (3, b""),
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    encoded_df = encode_documents(documents(spark, []), vocabulary)
    assert decode_documents(encoded_df, vocabulary).isEmpty()
