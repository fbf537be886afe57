"""Corpus-wide line deduplication by exact match or bounded edit distance.

Two lines within k edits become equal once at most k characters are deleted from each (Bocek, Hunt
and Stiller, "Fast similarity search in large dictionaries", 2007). Lines are therefore joined on
the hashes of their deletion variants, and the resulting pairs are verified by edit distance.

Three optimizations reduce the cost without losing any matches:

- Variants are generated only for the first occurrence of a line. The rest are exact duplicates.
- Lines within k edits share one of k + 1 segments. A line that shares no segment with another
  cannot match, so it is filtered out before variants are generated.
- Lines that produce a variant by deleting the same positions are interchangeable as matches, so
  the earliest represents them all. This avoids an all-pairs join on clusters of similar lines.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.algorithms.skew import prefilter_by_keys, salted_left_join
from dockpulse.llm.batches import releasing_memory, splitmix64
from dockpulse.llm.corpus import filter_shared_keys, shuffle_partitions
from dockpulse.storage.workspace import materialize

_DOCUMENT_KEYS = ["doc_order", "text_hash"]
_POSITION_KEYS = [*_DOCUMENT_KEYS, "line_no"]
_CONTENT_KEYS = ["line_hash", "line_check"]
_MAX_DOC_ORDER = 2**63 - 1
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_VARIANTS_PER_BATCH = 1 << 18


def _with_document_keys(documents: DataFrame) -> DataFrame:
    """Select the keys that order and identify a document, its ``text`` and the original ``row``."""
    return documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ORDER)).alias(
            "doc_order"
        ),
        F.xxhash64("text").alias("text_hash"),
        "text",
        F.struct("*").alias("row"),
    )


def _explode_lines(keyed_docs: DataFrame) -> DataFrame:
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    return keyed_docs.select(*_DOCUMENT_KEYS, numbered_lines).filter(
        F.col("line").rlike(r"(?U)\S")
    )


def _segment_keys(max_edits: int) -> Column:
    """Build blocking keys such that any two lines within ``max_edits`` share at least one.

    The keys hash the line's own segments and every substring that could match a shifted segment of
    a line of equal or shorter length (Li et al., "Pass-Join", 2011).
    """
    n_segments, keys = max_edits + 1, []
    for length_diff in range(n_segments):
        for segment in range(n_segments):
            length = f"(n_chars - {length_diff})"
            start, end = (
                f"int(bigint({length}) * {i} div {n_segments})"
                for i in (segment, segment + 1)
            )
            keys += [
                f"xxhash64({length}, {segment}, substr(line, {start} + {shift} + 1, {end} - {start}))"
                for shift in range(-segment, segment + 1)
                if abs(length_diff - shift) <= max_edits - segment
            ]
    return F.array(*map(F.expr, keys))


def _hash_lines(
    keyed_docs: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    """Return each line's position, 128-bit content hash and segment keys, without its text."""
    needs_segments = (F.col("n_chars") >= min_near_chars) & F.lit(max_edits > 0)
    return (
        _explode_lines(keyed_docs)
        .withColumn("n_chars", F.length("line"))
        .select(
            *_POSITION_KEYS,
            F.xxhash64("line").alias("line_hash"),
            F.xxhash64("n_chars", "line").alias("line_check"),
            F.when(needs_segments, _segment_keys(max_edits)).alias("segments"),
        )
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Return the positions of all but the first occurrence of each line."""
    groups = lines.groupBy(*_CONTENT_KEYS).agg(
        F.min(F.struct(*_POSITION_KEYS)).alias("first"), F.count("*").alias("copies")
    )
    duplicate_groups = materialize(groups.filter("copies > 1").drop("copies"))
    candidates = prefilter_by_keys(lines, duplicate_groups, "line_hash").select(
        *_POSITION_KEYS, *_CONTENT_KEYS, F.xxhash64(*_POSITION_KEYS).alias("spread")
    )
    joined = salted_left_join(
        candidates, duplicate_groups, _CONTENT_KEYS, spread_by="spread"
    )
    return joined.filter(F.struct(*_POSITION_KEYS) != F.col("first")).select(
        *_POSITION_KEYS
    )


def _find_candidate_lines(keyed_docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the first position and text of each line sharing a segment with a different line."""
    segments = lines.select(
        *_POSITION_KEYS, *_CONTENT_KEYS, F.explode("segments").alias("segment")
    )
    first_positions = materialize(
        filter_shared_keys(segments, "segment", owner="line_hash")
        .groupBy(*_CONTENT_KEYS)
        .agg(F.min(F.struct(*_POSITION_KEYS)).alias("first"))
        .select("first.*", "line_hash")
    )
    texts = _explode_lines(prefilter_by_keys(keyed_docs, first_positions, "doc_order"))
    texts = prefilter_by_keys(
        texts.withColumn("line_hash", F.xxhash64("line")), first_positions, "line_hash"
    )
    candidates = texts.distinct().join(
        first_positions, [*_POSITION_KEYS, "line_hash"], "left_semi"
    )
    repartitioned = candidates.repartition(shuffle_partitions(candidates), "line_hash")
    return materialize(
        repartitioned.select(
            F.struct(*_POSITION_KEYS).alias("place"), "line_hash", "line"
        )
    )


def _deletion_hashes(symbols: np.ndarray) -> np.ndarray:
    """Return the polynomial hash of each single-deletion variant, then of the full sequence."""
    powers = np.cumprod(np.full(len(symbols) + 1, _HASH_BASE))
    prefix_sums = np.cumulative_sum(symbols * powers[1:], include_initial=True)
    shifted_sums = np.cumulative_sum(symbols * powers[:-1], include_initial=True)
    return np.append(
        prefix_sums[:-1] + (shifted_sums[-1] - shifted_sums[1:]), prefix_sums[-1]
    )


def deletion_variants(
    line: str, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield hashes of the variants with up to ``max_edits`` deletions and of the deleted positions.

    All but the last deletion are enumerated. The last is vectorized over all later positions.
    """
    symbols = splitmix64(
        np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64) + 1
    )
    gap_hashes = np.append(
        splitmix64(np.arange(1, len(line) + 1, dtype=np.uint64)), np.uint64(0)
    )
    for n_deleted in range(max_edits):
        for deleted in map(list, combinations(range(len(line)), n_deleted)):
            variants = _deletion_hashes(np.delete(symbols, deleted))
            gaps = np.delete(gap_hashes, deleted) + gap_hashes[deleted].sum()
            tail = slice(deleted[-1] - n_deleted + 1, -1) if deleted else slice(None)
            yield variants[tail], gaps[tail]


@releasing_memory
def _iter_variant_batches(
    batches: Iterable[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    def build_batch(line_keys: pa.RecordBatch, buffer: list[tuple]) -> pa.RecordBatch:
        row_indices, variants, gaps = map(np.concatenate, zip(*buffer))
        with_variants = line_keys.take(row_indices).append_column(
            "variant", variants.view(np.int64)
        )
        return with_variants.append_column("gaps", gaps.view(np.int64))

    for batch in batches:
        line_keys, buffer, n_buffered = batch.drop_columns("line"), [], 0
        for row_index, line in enumerate(batch["line"].to_pylist()):
            for variants, gaps in deletion_variants(line, max_edits):
                buffer.append((np.full(len(variants), row_index), variants, gaps))
                n_buffered += len(variants)
                if n_buffered >= _VARIANTS_PER_BATCH:
                    yield build_batch(line_keys, buffer)
                    buffer, n_buffered = [], 0
        if buffer:
            yield build_batch(line_keys, buffer)


def within_edits(one: str, other: str, max_edits: int) -> bool:
    """Check whether the edit distance is at most ``max_edits``, in time linear in line length."""
    if one == other or not max_edits or abs(len(one) - len(other)) > max_edits:
        return one == other
    prefix_len = len(commonprefix([one, other]))
    return any(
        within_edits(
            one[prefix_len + skip :], other[prefix_len + other_skip :], max_edits - 1
        )
        for skip, other_skip in ((1, 1), (1, 0), (0, 1))
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of candidates that are within ``max_edits`` of an earlier candidate."""

    @F.arrow_udf("boolean")
    def is_near_duplicate(lines: pa.Array, other_lines: pa.Array) -> pa.Array:
        is_match = partial(within_edits, max_edits=max_edits)
        return pa.array(
            map(is_match, lines.to_pylist(), other_lines.to_pylist()), pa.bool_()
        )

    schema = candidates.drop("line").schema.add("variant", "long").add("gaps", "long")
    variants = candidates.mapInArrow(
        partial(_iter_variant_batches, max_edits=max_edits), schema
    )
    shared_variants = materialize(
        filter_shared_keys(variants, "variant", owner="line_hash")
    )
    representatives = shared_variants.groupBy("variant", "gaps").agg(
        F.min("place").alias("earlier")
    )
    pairs = materialize(
        shared_variants.join(representatives.drop("gaps"), "variant")
        .filter("earlier < place")
        .select("place", "earlier")
        .distinct()
    )
    texts = candidates.select("place", "line")
    joined = salted_left_join(
        pairs, texts.toDF("earlier", "earlier_line"), ["earlier"], "place"
    )
    return (
        joined.join(texts, "place")
        .filter(is_near_duplicate("line", "earlier_line"))
        .select("place.*")
    )


def _with_deduplicated_text(
    documents: DataFrame, max_edits: int, min_near_chars: int
) -> DataFrame:
    """Return each original ``row``, its ``removed_lines`` indices and its deduplicated ``text``."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    keyed_docs = _with_document_keys(documents)
    lines = materialize(_hash_lines(keyed_docs, max_edits, min_near_chars))
    near_duplicates = _find_near_duplicates(
        _find_candidate_lines(keyed_docs, lines), max_edits
    )
    duplicates_by_doc = materialize(
        _find_exact_duplicates(lines)
        .unionByName(near_duplicates)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines"))
    )
    removed_indices = F.coalesce("removed_lines", F.array().cast("array<int>"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed_lines"
    )
    text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    return (
        keyed_docs.drop("text")
        .join(duplicates_by_doc, _DOCUMENT_KEYS, "left")
        .select(
            "row",
            removed_indices.alias("removed_lines"),
            F.split("row.text", "\n").alias("lines"),
        )
        .select("row", "removed_lines", text.alias("text"))
    )


def remove_duplicate_lines(
    documents: DataFrame, max_edits: int = 1, min_near_chars: int = 20
) -> DataFrame:
    """Remove exact and near-duplicate lines across ``documents`` (``doc_id``, ``text``).

    Returns each row's ``doc_id``, its remaining ``text`` and the zero-based indices of its
    ``removed_lines``. Lines are split on line feeds and ordered by ``doc_id``, then line number.
    A line is removed if any earlier line, retained or not, equals it or, when both have at least
    ``min_near_chars`` code points, is within ``max_edits`` insertions, deletions and substitutions.
    A line of n characters generates O(n ** ``max_edits``) variants.

    Blank lines and null texts are preserved. Rows with a null id sort last, and ties on id are
    broken by text hash. Duplicate rows count as one occurrence and get the same result.
    """
    deduplicated = _with_deduplicated_text(documents, max_edits, min_near_chars)
    return deduplicated.select("row.doc_id", "text", "removed_lines")


def drop_duplicate_lines(
    documents: DataFrame, max_edits: int = 1, min_near_chars: int = 20
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_duplicate_lines``, preserving all input columns.

    Documents that become blank as a result are dropped.
    """
    deduplicated = _with_deduplicated_text(documents, max_edits, min_near_chars)
    should_keep = (F.size("removed_lines") == 0) | F.col("text").rlike(r"(?U)\S")
    updated_row = F.col("row").withField("text", F.col("text")).alias("row")
    return deduplicated.filter(should_keep).select(updated_row).select("row.*")
