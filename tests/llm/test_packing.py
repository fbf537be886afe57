"""Test that packed sequences match the tokenizers library's token IDs and need little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockpulse.llm import queries
from dockpulse.llm.packing import HarmonicClasses, pack_sequences, piece_index
from dockpulse.llm.vocabulary import read_ranks, vocabulary_file
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.rows import collect_records


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_file(queries.PACKING_VOCABULARY)


def pack_and_get_lengths(size_classes, lengths):
    pieces = (
        piece for length in lengths for piece in size_classes.cut(0, np.zeros(length))
    )
    return [
        [len(piece.ids) for piece in sequence] for sequence in size_classes.fill(pieces)
    ]


def test_class_k_sequence_is_emitted_after_k_pieces():
    size_classes = HarmonicClasses(capacity=100, count=4, max_slack=1)
    sequences = pack_and_get_lengths(size_classes, [34, 30, 160, 26, 50, 33, 21, 7])
    assert sequences == [[100], [60], [34, 50], [30, 26, 33], [21, 7]]


def test_piece_exceeding_max_slack_is_split_to_fill_smaller_slot():
    pieces = HarmonicClasses().cut(0, np.zeros(2048 + 1500))
    assert [len(piece.ids) for piece in pieces] == [2048, 1024, 476]


@given(
    st.lists(st.integers(1, 300)),
    st.integers(1, 100),
    st.integers(1, 30),
    st.floats(0, 1),
)
def test_preserves_token_count_and_respects_capacity(
    lengths, capacity, class_count, max_slack
):
    sequences = pack_and_get_lengths(
        HarmonicClasses(capacity, class_count, max_slack), lengths
    )
    assert sum(map(sum, sequences)) == sum(lengths)
    assert all(0 < sum(sequence) <= capacity for sequence in sequences)


def test_documents_can_be_reconstructed_from_sequences(spark, vocabulary):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, 0),
        *[generate_text(rng.randint(1, 900), seed) for seed in range(400)],
    ]
    input_df = documents(spark, enumerate(texts), pieces=1, sequence_id=2)
    sequences = collect_records(
        pack_sequences(input_df, vocabulary, end_id=1, pad_id=7)
    )

    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence["token_ids"], "<u4").tolist(), 0
        for piece in sequence["pieces"]:
            assert piece["offset"] == offset
            offset += piece["length"]
            pieces_by_doc[piece["doc_id"]][piece["start"]] = ids[
                piece["offset"] : offset
            ]
        assert offset == sequence["n_tokens"] and ids[offset:] == [7] * (2048 - offset)

    tokenizer = Tokenizer.from_file(str(vocabulary))
    tokenizer.encode_special_tokens = True
    for doc_id, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [
            token for _, ids in sorted(pieces_by_doc[doc_id].items()) for token in ids
        ] == expected
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert np.mean([sequence["n_tokens"] for sequence in sequences]) > 0.96 * 2048


def test_packs_duplicate_rows_and_rows_with_null_id(spark, vocabulary):
    input_df = documents(spark, [(1, None), (1, None), (None, "")])
    pieces = collect_records(
        piece_index(pack_sequences(input_df, vocabulary, 1)), "doc_id", "ids_crc32"
    )
    checksum = zlib.crc32(b"\x01\0\0\0")
    assert Counter(pieces) == {(1, checksum): 2, (None, checksum): 1}


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_sequences(documents(spark, []), vocabulary, 1).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_ranks(vocabulary_file("word_bpe_49k.json"))
