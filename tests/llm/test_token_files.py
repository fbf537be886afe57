"""Test block-wise document boundary detection against a sequential scan of each file."""

import numpy as np
import pytest

from dockpulse.llm.token_files import count_document_tokens
from tests.rows import collect_records

SEPARATOR = 256


def expected_document_spans(name, tokens):
    spans, start = [], 0
    for pos, token in enumerate(tokens):
        if token == SEPARATOR:
            spans.append((name, len(spans), start, pos - start, True))
            start = pos + 1
    return spans + [(name, len(spans), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


def scan_token_records(spark, folder, *options):
    counts_df = count_document_tokens(spark, str(folder), SEPARATOR, *options)
    result_df = counts_df.selectExpr(
        "substring_index(path, '/', -1) AS name", *counts_df.columns[1:]
    )
    return collect_records(result_df, *result_df.columns)


@pytest.mark.parametrize(
    "token_type, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 1000)]
)
def test_document_spans_are_independent_of_block_size(
    spark, tmp_path, token_type, block_tokens
):
    files = {
        "mixed 1.bin": np.random.default_rng(1)
        .choice([0, 1, 1, 0, SEPARATOR], 300)
        .tolist(),
        "long.bin": [1, SEPARATOR, *[0, 1] * 200, SEPARATOR],
        "only separators.bin": [SEPARATOR] * 15,
        "same again.bin": [SEPARATOR] * 15,
        "unended.bin": [5] * 21,
        "empty.bin": [],
    }
    for name, tokens in files.items():
        trailing_byte = b"\x01" * (name == "long.bin")
        (tmp_path / name).write_bytes(
            np.array(tokens, token_type).tobytes() + trailing_byte
        )
    expected = sorted(
        row
        for name, tokens in files.items()
        for row in expected_document_spans(name, tokens)
    )
    assert scan_token_records(spark, tmp_path, token_type, block_tokens) == expected


def test_empty_folder_returns_no_documents(spark, tmp_path):
    assert scan_token_records(spark, tmp_path) == []
