"""Test SuperMinHash against the published algorithm and groups against all-pairs comparison."""

import random
import re
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from dockpulse.llm import minhash, near_duplicates, queries
from dockpulse.llm.batches import splitmix64
from dockpulse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.compare import assert_same_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    sort_records,
    generate_text,
    words,
)
from tests.rows import collect_records

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def shingles(text):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_near_duplicates(rows, threshold_percent):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = len(shingle_sets[left] | shingle_sets[right])
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    component_ids = {doc_id: min(group) for doc_id, group in groups.items()}
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id in component_ids.items()
    )


def replace_words(base_words, positions, suffix):
    return " ".join(
        f"edit{suffix}" if pos in positions else word
        for pos, word in enumerate(base_words)
    )


def signature_without_early_stop(elements, slot_count):
    signature = [2**64 - 1] * slot_count
    for element in elements.tolist():
        permutation = list(range(slot_count))
        rng_states = [
            (element + 0x9E3779B97F4A7C15 * (rank + 1)) % 2**64
            for rank in range(slot_count)
        ]
        draws = splitmix64(np.array(rng_states, np.uint64))
        for rank, (draw, fraction) in enumerate(
            zip(draws.tolist(), splitmix64(draws).tolist())
        ):
            swap_index = rank + ((draw >> 32) * (slot_count - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 48 | fraction >> 16
            )
    return signature


def test_early_stopping_does_not_change_signatures(monkeypatch):
    monkeypatch.setattr(minhash, "_SHUFFLED_ELEMENTS", 64)
    shingle_sets = minhash.shingle_sets(
        pa.array([generate_text(count, count) for count in (0, 2, 9, 40, 400)]), 5
    )
    expected = [
        signature_without_early_stop(elements, 32) for elements in shingle_sets.each()
    ]
    assert minhash.super_minhash(shingle_sets, 32).tolist() == expected


def test_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    texts = [
        " ".join(f"w{trial}_{index}" for index in range(start, start + 60))
        for trial in range(400)
        for start in (0, 20)
    ]
    signatures = minhash.super_minhash(minhash.shingle_sets(pa.array(texts), 1), 128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


@pytest.fixture(scope="module")
def corpus():
    """Build exact and near duplicates, long texts, a chain, a shared passage and borderline pairs."""
    rng = random.Random(1)
    base_words = words(100, 1)
    chain_words = words(400, 2)
    passage = generate_text(70, 3)
    unique_words = [f"u{index}" for index in range(24)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[generate_text(count, 5) for count in (60_000, 55_000)],
        *[
            generate_text(30, 4),
            generate_text(30, 4).replace("k", "K").replace(" ", "\n "),
        ]
        * 20,
        *[
            replace_words(base_words, rng.sample(range(100), rng.randint(1, 3)), suffix)
            for suffix in range(170)
        ],
        *[" ".join(chain_words[start : start + 150]) for start in range(0, 200, 9)],
        *[
            f"{passage} {generate_text(rng.randint(3, 30), seed)}"
            for seed in range(100, 140)
        ],
        *[" ".join(unique_words[:count]) for count in (24, 21, 18)],
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity, cell_documents",
    [
        (SimilarityConfig(percent=85), 128),
        (SimilarityConfig(bands=12, band_slots=1), 3),
    ],
    ids=["usual bands", "crowded buckets in tiny cells"],
)
def test_groups_match_brute_force(
    spark, as_if_large, monkeypatch, corpus, similarity, cell_documents
):
    monkeypatch.setattr(near_duplicates, "CELL_DOCUMENTS", cell_documents)
    input_df = documents(
        spark, corpus, component=1, bucket=2, n_shingles=3, text_hash=4
    )
    actual = collect_records(near_duplicate_groups(input_df, similarity), *COLUMNS)
    assert actual == brute_force_near_duplicates(corpus, similarity.percent)


def test_query_matches_reference_sql(spark, tiny_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tiny_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.NEAR_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.near_duplicates(spark, tiny_dir), expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(60, 1)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (None, text),
        (5, None),
        (6, ""),
        (7, ""),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows, row="mine", text_hash=9))
    expected = [(3, text), (None, text), (5, None), (6, ""), (7, "")]
    assert collect_records(deduped_df, *deduped_df.columns) == sort_records(
        (*row, "mine", 9) for row in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
