"""Cluster near-duplicate documents using SuperMinHash, LSH banding, verification and union-find.

Documents with identical shingle sets are deduplicated first. Documents whose signatures match on a
band share a bucket, and are linked if their full sets meet the Jaccard similarity threshold.
Buckets are never expanded into all pairs:

1. Each bucket is split into cells of bounded size, and its first document, the pivot, is replicated
   to every cell. A task verifies a cell and merges its documents by union-find. This resolves a
   near-duplicate cluster of any size with a few comparisons per member.
2. In a multi-cell bucket, a member outside the pivot's component is unresolved (``is_stray``). It
   probes a growing number of other cells until it joins that component or has probed them all.
   Before probing, documents are pruned if too few of their shingles occur in other components, as
   is the case when they only share a passage.

The resulting components are the same as those from comparing all pairs in every bucket.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.algorithms.graph import connected_components
from dockpulse.algorithms.skew import prefilter_by_keys, salted_left_join
from dockpulse.llm.batches import list_array, releasing_memory, slice_by_text_bytes
from dockpulse.llm.corpus import null_to_empty, filter_shared_keys, select_texts
from dockpulse.llm.minhash import band_keys, shingle_sets, super_minhash
from dockpulse.storage.workspace import materialize

Counts = TypeVar("Counts", Column, np.ndarray)

# Approximate maximum number of documents and shingles per cell when a bucket is split.
CELL_DOCUMENTS = 128
CELL_SHINGLES = 1 << 20
# Per-pass growth factor for the total number of cells an unresolved document has probed.
PROBE_GROWTH_FACTOR = 32
_ROW_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are near duplicates if their sets of ``shingle_words``-word shingles have a
    Jaccard similarity of at least ``percent``. A pair with similarity s shares no bucket with a
    probability of about (1 - s ** ``band_slots``) ** ``bands``. With the defaults, this false
    negative rate is 1 in 190,000 at 80% similarity and 1 in 170 million at 85%.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 40
    band_slots: int = 6

    def holds(self, overlap: Counts, size: Counts, other_size: Counts) -> Counts:
        """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)


@releasing_memory
def _compute_sketches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        signatures = super_minhash(sets, similarity.bands * similarity.band_slots)
        keys = band_keys(signatures, similarity.bands).view(np.int64)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets.each()]
        is_unlinkable = (sets.sizes == 0) | batch["doc_id"].is_null().to_numpy(False)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "n_shingles": sets.sizes,
                "set_hash": pa.array(digests, pa.binary(), mask=is_unlinkable),
                "buckets": list_array(
                    keys.ravel(), np.full(len(batch), similarity.bands)
                ),
            }
        )


@releasing_memory
def _compute_shingle_sets(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_by_text_bytes(batches):
        sets = shingle_sets(batch["text"], width)
        shingles = list_array(sets.elements.view(np.int64), sets.sizes)
        yield batch.select(["doc_id", "seats"]).append_column("shingles", shingles)


def _deduplicate_by_set_hash(sketches: DataFrame) -> DataFrame:
    """Return the first row for each non-null ``set_hash``."""
    first_row = F.min(F.struct(*_ROW_KEYS, "n_shingles", "buckets")).alias("first")
    representatives = (
        sketches.filter("set_hash IS NOT NULL").groupBy("set_hash").agg(first_row)
    )
    return materialize(representatives.select("set_hash", "first.*"))


def _find_candidates(
    representatives: DataFrame, texts: DataFrame, width: int
) -> DataFrame:
    """Return the documents that share a bucket, with their ``shingles`` and bucket memberships.

    Each membership in ``seats`` holds a ``bucket``, its ``pivot``, its ``last`` document and its
    number of ``cells``, a power of two. Buckets that match on the latter three usually have the
    same members, so they share cells.
    """
    entries = representatives.select(
        *_ROW_KEYS, "n_shingles", F.explode("buckets").alias("bucket")
    )
    min_cells_sql = f"least(greatest(size / {CELL_DOCUMENTS}, shingles / {CELL_SHINGLES}, 1), size / 2)"
    n_cells = F.expr(f"shiftleft(1L, int(ceil(log2({min_cells_sql}))))")
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(
            F.min("doc_id").alias("pivot"),
            F.max("doc_id").alias("last"),
            F.count("*").alias("size"),
            F.sum("n_shingles").alias("shingles"),
        )
        .filter("size > 1")
        .select("bucket", "pivot", "last", n_cells.alias("cells"))
    )
    memberships = materialize(
        prefilter_by_keys(entries, shared_buckets, "bucket")
        .join(shared_buckets, "bucket")
        .groupBy(*_ROW_KEYS)
        .agg(F.collect_list(F.struct(*shared_buckets.columns)).alias("seats"))
    )
    candidates = (
        prefilter_by_keys(texts, memberships, "doc_id")
        .dropDuplicates(_ROW_KEYS)
        .join(memberships, _ROW_KEYS)
    )
    schema = memberships.selectExpr(
        "doc_id", "seats", "CAST(NULL AS array<long>) AS shingles"
    ).schema
    return materialize(
        candidates.mapInArrow(partial(_compute_shingle_sets, width=width), schema)
    )


def _find_component_roots(
    sets: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """For each set in a cell, return the smallest index in its connected component.

    Each iteration compares one set with all others. Members of the largest component are skipped,
    since any edge leaving that component is found from its other endpoint.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    starts = np.cumsum(sizes) - sizes
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    roots = np.arange(len(sets))
    visited = np.zeros(len(sets), bool)
    while len(
        pending := np.flatnonzero(~visited & (roots != np.bincount(roots).argmax()))
    ):
        current = pending[0]
        in_set = np.zeros(len(vocabulary), bool)
        in_set[shingle_ids[starts[current] : starts[current] + sizes[current]]] = True
        overlap = np.add.reduceat(in_set[shingle_ids], starts, dtype=np.int64)
        matched_roots = roots[similarity.holds(overlap, sizes, sizes[current])]
        roots[np.isin(roots, matched_roots)] = matched_roots.min()
        visited[current] = True
    return roots


@releasing_memory
def _verify_cells(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    rows = (
        (cell, doc_id, shingles.values.to_numpy())
        for batch in batches
        for cell, doc_id, shingles in zip(
            batch["cell"].to_pylist(), batch["doc_id"].to_pylist(), batch["shingles"]
        )
    )
    edges = [np.zeros((2, 0), np.int64)]
    for _, members in groupby(rows, itemgetter(0)):
        _, doc_ids, sets = zip(*members)
        edges.append(
            np.stack(
                [doc_ids, np.take(doc_ids, _find_component_roots(sets, similarity))]
            )
        )
    yield pa.record_batch(
        list(np.concatenate(edges, axis=1)), names=["node", "component"]
    )


def _find_verified_edges(
    assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare documents within their assigned ``cells`` and return the verified edges."""
    return (
        assignments.select(
            F.explode(F.array_distinct("cells")).alias("cell"), "doc_id", "shingles"
        )
        .repartition("cell")
        .sortWithinPartitions("cell", "doc_id")
        .mapInArrow(
            partial(_verify_cells, similarity=similarity), "node long, component long"
        )
    )


def _cells_at_offsets(seat: Column, steps: Column) -> Column:
    """Return the keys of the bucket's cells at offsets ``steps`` from the document's home cell."""
    home_index = F.pmod(F.xxhash64("doc_id"), seat["cells"])
    bucket_key = seat["pivot"], seat["last"], seat["cells"]
    return F.transform(
        steps, lambda step: F.xxhash64(*bucket_key, (home_index + step) % seat["cells"])
    )


def _home_cells(seat: Column) -> Column:
    max_offset = F.when(F.col("doc_id") == seat["pivot"], seat["cells"] - 1).otherwise(
        0
    )
    return _cells_at_offsets(seat, F.sequence(F.lit(0).cast("long"), max_offset))


def _find_unresolved_buckets(
    memberships: DataFrame, components: DataFrame
) -> DataFrame | None:
    """Return memberships of unresolved buckets, if any, with ``component`` and ``is_stray``."""
    labelled = materialize(
        memberships.select("doc_id", "bucket", "pivot", "last", "cells")
        .join(components.toDF("doc_id", "component"), "doc_id", "left")
        .join(components.toDF("pivot", "home"), "pivot", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
        .withColumn("is_stray", F.col("component") != F.coalesce("home", "pivot"))
    )
    unresolved = labelled.filter("is_stray")
    if unresolved.count() == 0:
        return None
    return labelled.join(
        materialize(unresolved.select("bucket").distinct()), "bucket", "left_semi"
    )


def _filter_linkable_members(
    memberships: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep memberships of documents that share enough shingles with other components to match."""
    labelled_docs = candidates.join(
        memberships.select("doc_id", "component").distinct(), "doc_id"
    )
    shingles = materialize(labelled_docs.drop("seats")).select(
        "doc_id",
        "component",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    linkable = (
        filter_shared_keys(shingles, "shingle", owner="component")
        .groupBy("doc_id", "size")
        .count()
        .filter(similarity.holds(F.col("count"), F.col("size"), F.col("count")))
    )
    return materialize(memberships.join(linkable, "doc_id", "left_semi"))


def _assign_probe_cells(
    memberships: DataFrame, candidates: DataFrame, steps: range
) -> DataFrame:
    """Assign members to their home cell, and unresolved ones also to cells at offsets ``steps``."""
    membership = F.struct("pivot", "last", "cells")
    probe_offsets = F.sequence(
        F.lit(steps.start).cast("long"), F.least("cells", F.lit(steps.stop)) - 1
    )
    offsets = F.when(F.col("is_stray"), F.array_append(probe_offsets, 0)).otherwise(
        F.array(F.lit(0))
    )
    cells = F.flatten(F.collect_list(_cells_at_offsets(membership, offsets))).alias(
        "cells"
    )
    return candidates.join(memberships.groupBy("doc_id").agg(cells), "doc_id")


def _resolve_components(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    initial_assignments = candidates.withColumn(
        "cells", F.flatten(F.transform("seats", _home_cells))
    )
    components = connected_components(
        _find_verified_edges(initial_assignments, similarity)
    )
    memberships = candidates.select("doc_id", F.inline("seats"))
    steps = range(1, PROBE_GROWTH_FACTOR)
    while (memberships := memberships.filter(F.col("cells") > steps.start)).count():
        if (memberships := _find_unresolved_buckets(memberships, components)) is None:
            break
        memberships = _filter_linkable_members(memberships, candidates, similarity)
        if memberships.filter("is_stray").count() == 0:
            break
        edges = _find_verified_edges(
            _assign_probe_cells(memberships, candidates, steps), similarity
        )
        components = connected_components(components.union(edges))
        steps = range(steps.stop, steps.stop * PROBE_GROWTH_FACTOR)
    return components


def _assign_components(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_shingles`` and ``component`` for each input row."""
    texts = select_texts(documents).withColumn("text_hash", F.xxhash64("text"))
    sketches = materialize(
        texts.mapInArrow(
            partial(_compute_sketches, similarity=similarity),
            "doc_id long, text_hash long, n_shingles long, set_hash binary, buckets array<long>",
        )
    )
    representatives = _deduplicate_by_set_hash(sketches)
    components = _resolve_components(
        _find_candidates(representatives, texts, similarity.shingle_words), similarity
    )
    set_components = representatives.join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    ).select("set_hash", F.coalesce("component", "doc_id").alias("component"))
    rows = salted_left_join(
        sketches.drop("buckets"), set_components, ["set_hash"], spread_by="doc_id"
    )
    return rows.withColumn("component", F.coalesce("component", "doc_id"))


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row of ``documents`` (``doc_id``, ``text``) to a near-duplicate group.

    Returns ``doc_id``; ``n_shingles``; ``component_id``, the smallest id in the document's
    connected component; and ``kept``, which is true for the document with that id.

    A text that is null or has no words has no shingles and is never matched. A row with a null id
    is never matched either; it is kept and has a null component. Duplicate rows get the same
    result, and rows that share an id share that id's edges.
    """
    return _assign_components(documents, similarity).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per group, with all its columns. Identical rows are also deduplicated."""
    duplicate_keys = (
        _assign_components(documents, similarity)
        .filter("component != doc_id")
        .select(*_ROW_KEYS)
    )
    keyed_docs = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
        F.struct("*").alias("row"),
    )
    distinct_docs = keyed_docs.dropDuplicates(_ROW_KEYS)
    return distinct_docs.join(
        materialize(duplicate_keys), _ROW_KEYS, "left_anti"
    ).select("row.*")
