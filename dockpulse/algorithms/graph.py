"""Distributed connected components using per-partition union-find."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.algorithms.skew import salted_left_join
from dockpulse.storage.workspace import materialize


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each non-root node in a partition's edges to the smallest node in its local component."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[column] for column in ("node", "component") for batch in batches]
    )
    nodes = endpoints.unique().sort()
    edges = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.record_batch(
        {"node": nodes.take(non_roots), "component": nodes.take(root[non_roots])}
    )


def _build_forest(edges: DataFrame) -> DataFrame:
    """Collect each node's per-partition roots as ``targets``, with the smallest as ``component``."""
    return materialize(
        edges.mapInArrow(_union_find, edges.schema)
        .groupBy("node")
        .agg(F.collect_set("component").alias("targets"))
        .withColumn("component", F.array_min("targets"))
    )


def _has_converged(forest: DataFrame) -> bool:
    """Return whether every node has exactly one target and that target is a root."""
    endpoints = forest.selectExpr(
        "stack(2, node, size(targets), 0, component, 0, 1) AS (id, out, into)"
    )
    role_counts = endpoints.groupBy("id").agg(
        (F.sum("out") + F.max("into")).alias("roles")
    )
    return role_counts.filter("roles > 1").count() == 0


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Link each node and its other targets to its grandparent, or to its parent if that is a root.

    A node's parent is its smallest target. Both sides of the join are read directly from files, so
    Spark can split skewed partitions when many nodes share a parent.
    """
    parents = forest.select("node", "component").toDF("component", "onward")
    return forest.join(parents, "component", "left").selectExpr(
        "explode(array_append(array_remove(targets, component), node)) AS node",
        "coalesce(onward, component) AS component",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, given ``edges`` as two columns of node ids.

    A component's id is its smallest node, which is omitted from the result. Union-find and path
    compression alternate until convergence, like the small-star and large-star steps of Kiveris et
    al. ("Connected components in MapReduce and beyond", 2014). Each iteration shortens paths by a
    constant factor.
    """
    forest = _build_forest(edges.toDF("node", "component").filter("node != component"))
    while not _has_converged(forest):
        forest = _build_forest(_compress_paths(forest))
    return forest.select("node", "component")


def with_component(
    df: DataFrame, components: DataFrame, node_col: str, spread_by: str
) -> DataFrame:
    """Add the ``component`` of each row's node, defaulting to the node's own id if unmatched."""
    labelled = salted_left_join(
        df, components.toDF(node_col, "component"), [node_col], spread_by
    )
    return labelled.withColumn("component", F.coalesce("component", node_col))
