"""Approximate nearest neighbour search using random projection forests.

Vectors are hash-partitioned into shards of bounded size, with one forest per shard. Each tree
recursively splits its vectors at the median of a random projection. A query traverses all trees of
a forest best-first, using a shared priority queue to pick the cell closest to the query. Candidates
from the visited leaves are ranked by exact distance, and the top results of all shards are merged.
"""

import heapq
import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.batches import list_array
from dockpulse.llm.corpus import shuffle_partitions
from dockpulse.storage.workspace import materialize

# Each forest is replicated once per query block, so blocks are sized comparably to a forest.
QUERIES_PER_BLOCK = 16_384
_FOREST_COLUMNS = (
    "dimensions int, shard long, depth int, vec_ids array<long>, vector_of array<int>, "
    "vectors {vector_type}, poles array<int>, offsets array<double>, leaf_order binary"
)


@dataclass(frozen=True)
class ForestConfig:
    """Index settings: trees per forest, maximum leaf size, target shard size and random seed."""

    trees: int = 64
    leaf_rows: int = 32
    shard_rows: int = 8192
    seed: int = 0

    def __post_init__(self):
        if self.trees < 1 or self.leaf_rows < 2 or self.shard_rows < 1:
            raise ValueError(
                "a forest needs a tree, a row, and room for two rows in a leaf"
            )


class _Forest(NamedTuple):
    """A forest of complete binary trees. The root is node 1; node n has children 2n and 2n + 1.

    ``vectors`` is deduplicated, and ``vector_of`` maps each entry of ``vec_ids`` to its vector.
    ``planes`` stores a unit normal followed by its offset per tree and internal node, root first.
    ``leaf_order`` stores each tree's vector indices, ordered by leaf.
    """

    depth: int
    vec_ids: np.ndarray
    vector_of: np.ndarray
    vectors: np.ndarray
    planes: np.ndarray
    leaf_order: np.ndarray


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, nonzero vector. Preserve float32 to halve shuffle size."""
    is_float32 = vectors.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    ).select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.size(vector).alias("dimensions"),
    )


def _assign_shards(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """Return ``rows`` with a hash shard column (about ``size`` rows each), and the shard count."""
    n_shards = max(math.ceil(rows.count() / size), 1)
    return (
        rows.withColumn(name, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n_shards))),
        n_shards,
    )


def _to_ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and the corresponding matrix of vectors."""
    rows = rows.sort_by("vec_id")
    vectors = pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
    return rows["vec_id"].to_numpy(), vectors


def _cell_boundaries(count: int, level: int) -> np.ndarray:
    """Return the start offset of each cell at ``level``, followed by the end offset ``count``."""
    return np.arange(2**level + 1) * count >> level


def _hyperplane_normals(vectors: np.ndarray, poles: np.ndarray) -> np.ndarray:
    """Return the normalized difference of each pair of distinct vectors indexed by ``poles``."""
    normals = vectors[poles[..., 0]] - vectors[poles[..., 1]]
    normals /= np.abs(normals).max(axis=-1, keepdims=True)
    return normals / np.linalg.norm(normals, axis=-1, keepdims=True)


def _index_dtype(count: int) -> np.dtype:
    """Return the smallest little-endian integer dtype that can hold ``count``."""
    return np.min_scalar_type(count).newbyteorder("<")


def _build_tree(
    vectors: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a tree level by level, splitting each cell on the axis through two of its vectors.

    Returns each internal node's sampled vector pair (poles) and split offset, and the leaf order.
    """
    order = np.arange(len(vectors))
    poles = np.zeros((2**depth - 1, 2), np.int32)
    offsets = np.zeros(2**depth - 1)
    for level in range(depth):
        nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
        bounds = _cell_boundaries(len(vectors), level)
        sizes = np.diff(bounds)
        first_pole = rng.integers(sizes)
        second_pole = (first_pole + rng.integers(1, sizes)) % sizes
        poles[nodes] = order[bounds[:-1] + [first_pole, second_pole]].T
        cells = zip(
            np.split(order, bounds[1:-1]), _hyperplane_normals(vectors, poles[nodes])
        )
        projected = np.concatenate(
            [np.einsum("ij,j", vectors[cell], axis) for cell, axis in cells]
        )
        sort_indices = np.lexsort((projected, np.repeat(np.arange(len(sizes)), sizes)))
        order = order[sort_indices]
        projected = projected[sort_indices]
        midpoints = _cell_boundaries(len(vectors), level + 1)[1::2]
        offsets[nodes] = (projected[midpoints - 1] + projected[midpoints]) / 2
    return poles, offsets, order


def _build_forest(rows: pa.Table, shape: ForestConfig) -> pa.Table:
    vec_ids, vectors = _to_ids_and_matrix(rows)
    vectors, vector_indices = np.unique(vectors, axis=0, return_inverse=True)
    depth = max(math.ceil(math.log2(len(vectors) / shape.leaf_rows)), 0)
    rng = np.random.default_rng([shape.seed, rows["shard"][0].as_py()])
    vectors64 = vectors.astype(float)
    poles, offsets, orders = zip(
        *(_build_tree(vectors64, depth, rng) for _ in range(shape.trees))
    )
    arrays = {
        "vec_ids": vec_ids,
        "vector_of": vector_indices.astype(np.int32),
        "vectors": vectors,
        "poles": poles,
        "offsets": offsets,
    }
    return pa.table(
        {
            "dimensions": rows["dimensions"][:1],
            "shard": rows["shard"][:1],
            "depth": pa.array([depth], pa.int32()),
            **{
                name: list_array(np.ravel(a), [np.size(a)])
                for name, a in arrays.items()
            },
            "leaf_order": [np.array(orders, _index_dtype(len(vectors))).tobytes()],
        }
    )


def build_index(vectors: DataFrame, shape: ForestConfig = ForestConfig()) -> DataFrame:
    """Build a materialized index of ``vectors`` (``vec_id``, ``embedding``), one forest per row.

    Skips rows with a null id and vectors that are null, zero, or contain a null or non-finite
    component. Duplicate rows are indexed once. Each vector dimensionality gets separate forests.
    """
    rows, _ = _assign_shards(_filter_valid_vectors(vectors), "shard", shape.shard_rows)
    shards = rows.distinct().repartition(
        shuffle_partitions(rows), "dimensions", "shard"
    )
    schema = _FOREST_COLUMNS.format(vector_type=dict(rows.dtypes)["vector"])
    return materialize(
        shards.groupBy("dimensions", "shard").applyInArrow(
            lambda shard: _build_forest(shard, shape), schema
        )
    )


def _read_forest(row: pa.Table) -> _Forest:
    def flatten(name: str) -> np.ndarray:
        return pc.list_flatten(row[name]).to_numpy()

    depth = row["depth"][0].as_py()
    vectors = flatten("vectors").astype(float).reshape(-1, row["dimensions"][0].as_py())
    indices = np.frombuffer(row["leaf_order"][0].as_py(), _index_dtype(len(vectors)))
    leaf_order = indices.astype(np.intp).reshape(-1, len(vectors))
    node_shape = len(leaf_order), 2**depth - 1
    normals = _hyperplane_normals(vectors, flatten("poles").reshape(*node_shape, 2))
    planes = np.concatenate(
        [normals, flatten("offsets").reshape(*node_shape, 1)], axis=-1
    )
    return _Forest(
        depth, flatten("vec_ids"), flatten("vector_of"), vectors, planes, leaf_order
    )


def _find_candidates(forest: _Forest, query: np.ndarray, budget: int) -> np.ndarray:
    """Return a mask of about ``budget`` vectors from the lowest-cost leaves across all trees."""
    depth = forest.depth
    planes = forest.planes
    leaf_order = forest.leaf_order
    first_leaf, count = 2**depth, len(forest.vectors)
    point = np.append(query, -1)
    seen = np.zeros(count, bool)
    remaining = min(budget, count)
    # A cell's cost is the sum of squared distances to the hyperplanes separating it from the query.
    queue = [(0.0, tree, 1) for tree in range(len(planes))]
    while remaining > 0:
        cost, tree, node = heapq.heappop(queue)
        while node < first_leaf:
            margin = float(point.dot(planes[tree, node - 1]))
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
        leaf = node - first_leaf
        members = leaf_order[tree, leaf * count >> depth : (leaf + 1) * count >> depth]
        remaining -= len(members) - np.count_nonzero(seen[members])
        seen[members] = True
    return seen


def _nearest_in_shard(
    forest: _Forest, query_id: int, query: np.ndarray, k: int, budget: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and exact distances of the ``k`` nearest candidates."""
    is_candidate = _find_candidates(forest, query, budget)
    diffs = forest.vectors[is_candidate]
    diffs -= query
    vector_distances = np.zeros(len(is_candidate))
    vector_distances[is_candidate] = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
    id_mask = is_candidate[forest.vector_of] & (forest.vec_ids != query_id)
    vec_ids = forest.vec_ids[id_mask]
    distances = vector_distances[forest.vector_of[id_mask]]
    cutoff = np.partition(distances, k)[k] if len(distances) > k else math.inf
    within_cutoff = np.flatnonzero(distances <= cutoff)
    top_k = within_cutoff[np.argsort(distances[within_cutoff], kind="stable")[:k]]
    return vec_ids[top_k], distances[top_k]


def _search_forests(
    forests: pa.Table, queries: pa.Table, k: int, budget: int
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(forests) or not len(queries):
        return schema.empty_table()
    find_nearest = partial(_nearest_in_shard, _read_forest(forests), k=k, budget=budget)
    query_ids, vectors = _to_ids_and_matrix(queries)
    vec_ids, scores = zip(*map(find_nearest, query_ids, vectors.astype(float)))
    row_query_ids = np.repeat(
        query_ids, [len(neighbor_ids) for neighbor_ids in vec_ids]
    )
    return pa.table(
        [row_query_ids, np.concatenate(vec_ids), np.concatenate(scores)], schema=schema
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 10, candidates: int = 4000
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per row of ``queries`` (``vec_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score`` (exact Euclidean distance).
    Ties are broken by the smaller id, and the query's own id is excluded. ``candidates`` is the
    number of vectors ranked per query and shard. The default targets unstructured vectors, the
    worst case; clustered vectors reach the same recall with far fewer candidates.

    Queries that would be invalid for indexing return no rows. If fewer than ``k`` indexed vectors
    match a query's dimensionality, all of them are returned.
    """
    query_df, n_blocks = _assign_shards(
        _filter_valid_vectors(queries), "block", QUERIES_PER_BLOCK
    )
    n_shards = index.agg(F.zeroifnull(F.max("shard")) + 1).first()[0]
    keys = ["dimensions", "shard", "block"]

    def replicate_and_group(rows: DataFrame, name: str, count: int):
        replicated = rows.withColumn(
            name, F.expr(f"explode(sequence(0L, {count - 1}))")
        )
        return replicated.repartition(shuffle_partitions(rows), *keys).groupBy(*keys)

    search = partial(_search_forests, k=k, budget=max(candidates, k + 1))
    hits = (
        replicate_and_group(index, "block", n_blocks)
        .cogroup(replicate_and_group(query_df.distinct(), "shard", n_shards))
        .applyInArrow(
            lambda forests, block: search(forests, block),
            "query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
