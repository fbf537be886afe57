"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with a separator id after each document. Files are
split into blocks that are scanned for separators in parallel. A document can span many blocks, so a
prefix scan over per-block summaries gives each block the number of preceding documents and the end
offset of the last one.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.algorithms.ordering import (
    cumulative_max,
    total,
    with_preceding_aggregates,
)
from dockpulse.llm.batches import list_array
from dockpulse.llm.corpus import shuffle_partitions
from dockpulse.sources.file_tasks import open_file
from dockpulse.sources.files import list_source_files
from dockpulse.storage.workspace import materialize

BLOCK_TOKENS = 1 << 22
_BLOCKS_PER_SLICE = 16


def _split_into_blocks(files: DataFrame, width: int, block_tokens: int) -> DataFrame:
    """Return one row per block, with its token range ``[first, end)`` and the file token count."""
    file_sizes = files.selectExpr("path", f"size_bytes div {width} AS file_tokens")
    block_starts = F.sequence(
        F.lit(0).cast("long"), F.col("file_tokens") - 1, F.lit(block_tokens)
    )
    return (
        file_sizes.filter("file_tokens > 0")
        .withColumn("first", F.explode(block_starts))
        .withColumn("end", F.least(F.col("first") + block_tokens, "file_tokens"))
        .repartition(shuffle_partitions(files), "path", "first")
    )


def _find_document_ends(
    batches: Iterable[pa.RecordBatch], separator_id: int, token_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document end offsets, relative to its file. EOF also ends a document."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        start = block["first"]
        end = block["end"]
        width = token_type.itemsize
        with open_file(block["path"]) as file:
            tokens = np.frombuffer(
                file.read_at((end - start) * width, start * width), token_type
            )
        doc_ends = start + np.flatnonzero(tokens == separator_id) + 1
        is_truncated = end == block["file_tokens"] and bool(tokens[-1] != separator_id)
        doc_ends = np.append(doc_ends, end) if is_truncated else doc_ends
        yield pa.record_batch(
            {
                "path": [block["path"]],
                "first": [start],
                "ends": list_array(doc_ends, [len(doc_ends)]),
                "is_cut_off": [is_truncated],
            }
        )


def count_document_tokens(
    spark: SparkSession,
    path: str,
    separator_id: int,
    token_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in the token file, directory or glob at ``path``.

    Returns one row per document: the file ``path``; ``document``, its 0-based index in that file;
    its ``start`` token offset; ``n_tokens``, excluding the separator; and ``is_terminated``.
    ``token_type`` is the NumPy dtype of a token id.

    Consecutive separators produce an empty document. Tokens after a file's last separator form an
    unterminated document. Empty files and trailing bytes shorter than one token id are ignored.
    """
    dtype = np.dtype(token_type)
    blocks = _split_into_blocks(
        list_source_files(spark, path), dtype.itemsize, block_tokens
    )
    doc_ends = blocks.mapInArrow(
        partial(_find_document_ends, separator_id=separator_id, token_type=dtype),
        "path string, first long, ends array<long>, is_cut_off boolean",
    )
    sliced = doc_ends.withColumn(
        "slice", F.expr(f"first div {block_tokens * _BLOCKS_PER_SLICE}")
    )
    with_offsets = with_preceding_aggregates(
        materialize(sliced.filter("size(ends) > 0")),
        ["path"],
        ["first"],
        documents_before=total(F.size("ends")),
        previous_end=cumulative_max(F.array_max("ends")),
    )
    spans = F.transform(
        "ends",
        lambda end, index: F.struct(
            (F.col("documents_before") + index).alias("document"),
            F.coalesce(F.get("ends", index - 1), "previous_end", F.lit(0)).alias(
                "start"
            ),
            end.alias("end"),
            (~F.col("is_cut_off") | (index < F.size("ends") - 1)).alias(
                "is_terminated"
            ),
        ),
    )
    return with_offsets.select("path", F.inline(spans)).selectExpr(
        "path",
        "document",
        "start",
        "end - start - int(is_terminated) AS n_tokens",
        "is_terminated",
    )
