"""Test approximate nearest neighbour search against brute-force distances."""

import math

import numpy as np
import pyarrow as pa
import pytest

from dockpulse.llm import neighbors
from dockpulse.llm.neighbors import ForestConfig, build_index, search_index
from tests.rows import collect_records

COLUMNS = ("query_id", "rank", "vec_id", "score")


def embeddings(spark, vectors):
    values = pa.array(list(vectors), pa.list_(pa.float32()))
    table = pa.table({"vec_id": np.arange(len(values)), "embedding": values})
    return spark.createDataFrame(table).selectExpr("*", "1 AS shard", "2 AS vector")


def recall(results, vectors):
    hits = 0
    for query_id, _, vec_id, score in results:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        assert score == pytest.approx(distances[vec_id], rel=1e-12)
        hits += distances[vec_id] <= np.partition(distances, 10)[10]
    return hits / (10 * math.ceil(len(vectors) / 100))


def test_recall_on_random_unit_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(8000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = embeddings(spark, vectors)
    results = collect_records(
        search_index(build_index(df), df.filter("vec_id % 100 = 0")), *COLUMNS
    )
    assert recall(results, vectors) >= 0.95


def test_clustered_vectors_need_few_candidates_across_shards_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbors, "QUERIES_PER_BLOCK", 8)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))[rng.integers(60, size=3000)]
    vectors = (centres + rng.normal(scale=0.2, size=centres.shape)).astype(np.float32)
    df = embeddings(spark, vectors)
    index_df = build_index(df, ForestConfig(trees=6, leaf_rows=16, shard_rows=1000))
    result_df = search_index(index_df, df.filter("vec_id % 100 = 0"), candidates=80)
    assert (
        index_df.count() == 3
        and recall(collect_records(result_df, *COLUMNS), vectors) >= 0.95
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 8))
    vectors[::3] = vectors[0]
    df = embeddings(spark, vectors)
    result_df = search_index(
        build_index(df), df.filter("vec_id = 6"), k=4, candidates=400
    )
    assert collect_records(result_df, "vec_id", "score") == [
        (0, 0),
        (3, 0),
        (9, 0),
        (12, 0),
    ]


def test_ignores_invalid_vectors_and_deduplicates_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 1, 1],
    ]
    df = embeddings(spark, [[1, 1], [4, 5], [1, 2], *invalid_vectors])
    df = df.union(df).union(df.selectExpr("NULL", *df.columns[1:]))
    result_df = search_index(
        build_index(df), df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2)")
    )
    assert collect_records(result_df, *COLUMNS) == [(0, 1, 2, 1), (0, 2, 1, 5)]


def test_preserves_double_precision_with_minimum_leaf_size(spark):
    rows = [(vec_id, [1 + vec_id * 2.0**-40, 0.0]) for vec_id in range(300)]
    rows.append((300, [1.0, -0.0]))
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    index_df = build_index(df, ForestConfig(trees=3, leaf_rows=2))
    result_df = search_index(index_df, df.filter("vec_id = 0"), k=3, candidates=10)
    assert collect_records(result_df, *COLUMNS) == [
        (0, 1, 300, 0),
        (0, 2, 1, 2.0**-40),
        (0, 3, 2, 2.0**-39),
    ]


def test_empty_input_returns_no_neighbors(spark):
    df = embeddings(spark, [])
    assert search_index(build_index(df), df).isEmpty()
