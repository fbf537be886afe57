"""Byte-level BPE tokenization that encodes each distinct word in the corpus only once.

Documents are grouped into blocks. Each block is split into words and dictionary-encoded as its
distinct words plus an index for each position. The distinct words of all blocks are
hash-partitioned, so identical words are colocated and encoded once. Their token ids are joined
back to the blocks and restored to document order. A word is shuffled once per block regardless of
its frequency, so common words do not cause data skew.
"""

import heapq
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain, groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.batches import (
    list_array,
    releasing_memory,
    slice_by_size,
    slice_by_text_bytes,
)
from dockpulse.llm.corpus import shuffle_partitions, select_texts
from dockpulse.llm.vocabulary import SPLIT_PATTERN, Ranks, read_ranks

BLOCK_BYTES = 32 << 20
_SLICE_BYTES = 2 << 20
_BUCKETS_PER_PARTITION = 4
_WORD_CACHE_SIZE = 1 << 19
_WORDS_PER_BATCH = 1 << 16
_TOKENS_PER_BATCH = 1 << 19
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class _Slice(NamedTuple):
    """A batch of documents with per-document word counts and dictionary-encoded words."""

    doc_ids: pa.Array
    word_counts: np.ndarray
    words: pa.DictionaryArray


class _Block(NamedTuple):
    """Slices that share one dictionary of ``words``, with the hash bucket of each word.

    The ``key`` is the first row's id followed by a digest of all rows.
    """

    key: bytes
    slices: list[_Slice]
    words: pa.Array
    buckets: np.ndarray


def merge_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word as token ids by repeatedly merging the lowest-rank pair, leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = (
        (ranks.get(word[start : start + 2]), start, start + 2)
        for start in range(size - 1)
    )
    heap = sorted(pair for pair in pairs if pair[0] is not None)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = token_ends[start]
        if not 0 < middle < end or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if (
            end < size
            and (rank := ranks.get(word[start : token_ends[end]])) is not None
        ):
            heapq.heappush(heap, (rank, start, token_ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(token_ends) if end]


def _split_phrases(text: str) -> pa.Array:
    """Split text before each space that follows a Latin, Greek or Cyrillic letter or visible ASCII.

    No split pattern match spans such a boundary, so each phrase can be pretokenized independently.
    """
    text_bytes = text.encode()
    codes = np.frombuffer(b"\0\0" + text_bytes, np.uint8)
    after_ascii = (codes[1:-1] > 0x20) & (codes[1:-1] < 0x7F)
    after_two_byte_char = (codes[:-2] > 0xC2) & (codes[:-2] < 0xE0)
    boundaries = np.flatnonzero(
        (codes[2:] == 0x20) & (after_ascii | after_two_byte_char)
    )
    offsets = np.concatenate([[0], boundaries, [len(text_bytes)]], dtype=np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text_bytes)]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def _pretokenize(doc_ids: pa.Array, texts: list[str]) -> _Slice:
    """Split texts into words, preserving order. The pattern runs once per distinct phrase."""
    phrases_by_doc = list(map(_split_phrases, texts))
    phrases = pa.concat_arrays(phrases_by_doc).dictionary_encode()
    matches = map(
        regex.compile(SPLIT_PATTERN).findall, phrases.dictionary.to_numpy(False)
    )
    phrase_words = pa.array(matches, pa.list_(pa.binary()))
    words = phrase_words.flatten().dictionary_encode()
    word_indices = pa.ListArray.from_arrays(phrase_words.offsets, words.indices).take(
        phrases.indices
    )
    doc_ends = word_indices.offsets.to_numpy()[
        np.cumsum(list(map(len, phrases_by_doc)))
    ]
    ordered_words = pa.DictionaryArray.from_arrays(
        word_indices.flatten(), words.dictionary
    )
    return _Slice(doc_ids, np.diff(doc_ends, prepend=0), ordered_words)


def _build_block(key: bytes, slices: list[_Slice], buckets: int) -> _Block:
    unified = (
        pa.chunked_array([doc_slice.words for doc_slice in slices])
        .unify_dictionaries()
        .chunks
    )
    words = unified[0].dictionary
    word_batches = (
        words.slice(i, _WORDS_PER_BATCH) for i in range(0, len(words), _WORDS_PER_BATCH)
    )
    word_bytes = chain.from_iterable(batch.to_numpy(False) for batch in word_batches)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, word_bytes), np.uint32, len(words))
    slices[:] = (
        doc_slice._replace(words=chunk) for doc_slice, chunk in zip(slices, unified)
    )
    return _Block(key, slices, words, hashes % buckets)


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int, buckets: int
) -> Iterator[_Block]:
    pending = slice_by_text_bytes(batches, size=min(size, _SLICE_BYTES))
    for first_batch in pending:
        slices = []
        digest = xxhash.xxh3_128()
        remaining_bytes = size
        for batch in chain([first_batch], pending):
            doc_ids = batch["doc_id"].to_pylist()
            texts = batch["text"].to_pylist()
            for doc_id, text in zip(doc_ids, texts):
                digest.update(f"{doc_id} {len(text)} {text}".encode())
            slices.append(_pretokenize(pa.array(doc_ids, pa.int64()), texts))
            if (remaining_bytes := remaining_bytes - batch.nbytes) <= 0:
                break
        yield _build_block(
            first_batch["row"][0].as_py().to_bytes(8) + digest.digest(), slices, buckets
        )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers by byte plane; the high-order planes are mostly zero and compress well."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return len(values).to_bytes(8) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress_ints(payload: bytes) -> np.ndarray:
    planes = pa.decompress(payload[8:], 4 * int.from_bytes(payload[:8]), "zstd")
    return np.frombuffer(
        np.frombuffer(planes, np.uint8).reshape(4, -1).T.tobytes(), "<u4"
    )


@releasing_memory
def _iter_bucket_words(blocks: Iterable[_Block]) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct words, grouped by hash bucket and kept in dictionary order."""
    for block in blocks:
        bucket_ids, bucket_sizes = np.unique(
            block.buckets.astype(np.int64), return_counts=True
        )
        words = list_array(
            block.words.take(np.argsort(block.buckets, kind="stable")), bucket_sizes
        )
        keys = pa.repeat(block.key, len(bucket_ids))
        yield pa.record_batch({"block": keys, "bucket": bucket_ids, "words": words})


@releasing_memory
def _iter_slice_layouts(blocks: Iterable[_Block]) -> Iterator[pa.RecordBatch]:
    """Yield each slice's document ids and word indices. A block's first slice adds its buckets."""
    for block in blocks:
        for slice_index, (doc_ids, word_counts, words) in enumerate(block.slices):
            buckets = None if slice_index else _compress_ints(block.buckets)
            yield pa.record_batch(
                {
                    "block": [block.key],
                    "part": [slice_index],
                    "buckets": pa.array([buckets], pa.binary()),
                    "doc_ids": list_array(doc_ids, [len(doc_ids)]),
                    "word_counts": list_array(
                        word_counts.astype(np.int32), [len(doc_ids)]
                    ),
                    "positions": [_compress_ints(words.indices.to_numpy())],
                }
            )


def _encode_words(
    batches: Iterable[pa.RecordBatch], ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    encode = lru_cache(_WORD_CACHE_SIZE)(partial(merge_word, ranks=ranks.value))
    for batch in slice_by_size(
        batches, "words", pc.list_value_length, _WORDS_PER_BATCH
    ):
        words = batch["words"].flatten().dictionary_encode()
        ids = pa.array(
            map(encode, words.dictionary.to_numpy(False)), _TOKEN_IDS_TYPE
        ).take(words.indices)
        word_counts = batch["words"].value_lengths().to_numpy()
        end_offsets = ids.offsets.to_numpy()[np.cumsum(word_counts)]
        yield pa.record_batch(
            {
                "block": batch["block"],
                "bucket": batch["bucket"],
                "id_counts": list_array(ids.value_lengths(), word_counts),
                "ids": list_array(ids.flatten(), np.diff(end_offsets, prepend=0)),
            }
        )


def _ids_by_word(
    encoded_rows: list[pa.RecordBatch], buckets: np.ndarray
) -> pa.ListArray:
    """Reorder a block's per-word token ids from bucket order to dictionary order."""
    ids, counts = (
        pa.chunked_array(
            [row[name].flatten() for row in encoded_rows], pa.int32()
        ).to_numpy()
        for name in ("ids", "id_counts")
    )
    if len(counts) != len(buckets):
        raise RuntimeError(
            "the documents differed between two reads; store them before encoding"
        )
    return list_array(ids, counts).take(np.argsort(np.argsort(buckets, kind="stable")))


@releasing_memory
def _reassemble_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge-join each block's encoded word lists to its slices, which must be sorted after them."""
    rows = (batch.slice(index, 1) for batch in batches for index in range(len(batch)))
    for _, block_rows in groupby(rows, lambda row: row["block"][0].as_py()):
        encoded_rows = []
        for row in block_rows:
            if not row["part"][0].is_valid:
                encoded_rows.append(row)
                continue
            if row["buckets"][0].is_valid:
                ids_by_word = _ids_by_word(
                    encoded_rows, _decompress_ints(row["buckets"][0].as_py())
                )
            ordered_ids = ids_by_word.take(
                _decompress_ints(row["positions"][0].as_py())
            )
            doc_ends = ordered_ids.offsets.to_numpy()[
                np.cumsum(row["word_counts"].flatten())
            ]
            ids = list_array(ordered_ids.flatten(), np.diff(doc_ends, prepend=0))
            yield pa.record_batch({"doc_id": row["doc_ids"].flatten(), "ids": ids})


def encode_documents(
    documents: DataFrame, vocabulary_path: str | Path, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``), returning ``doc_id`` and token ``ids``.

    Each split pattern match is encoded independently, without special tokens. Null or empty text
    yields an empty array. Duplicate rows and rows with a null id are encoded normally, and a block
    grows to fit an oversized text. ``documents`` is scanned twice, which is cheaper than
    materializing its words; if the scans differ, the job fails rather than mixing their results.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary_path))
    num_partitions = shuffle_partitions(documents)
    to_blocks = partial(
        _iter_blocks, size=block_bytes, buckets=num_partitions * _BUCKETS_PER_PARTITION
    )

    sorted_texts = select_texts(documents).sortWithinPartitions("doc_id", "text")
    texts = sorted_texts.withColumn("row", F.monotonically_increasing_id())
    layouts = texts.mapInArrow(
        lambda batches: _iter_slice_layouts(to_blocks(batches)),
        "block binary, part long, buckets binary, doc_ids array<long>, word_counts array<int>, "
        "positions binary",
    )
    word_lists = texts.mapInArrow(
        lambda batches: _iter_bucket_words(to_blocks(batches)),
        "block binary, bucket long, words array<binary>",
    )
    encoded_words = word_lists.repartition(num_partitions, "bucket").mapInArrow(
        partial(_encode_words, ranks=ranks),
        "block binary, bucket long, id_counts array<int>, ids array<int>",
    )
    # Block keys start with the source partition id; partitioning on it distributes blocks evenly.
    source_partition_id = F.expr("int(conv(hex(substring(block, 1, 4)), 16, 10)) >> 1")
    return (
        encoded_words.unionByName(layouts, allowMissingColumns=True)
        .repartitionById(num_partitions, source_partition_id)
        .sortWithinPartitions("block", F.asc_nulls_first("part"), "bucket")
        .mapInArrow(_reassemble_documents, "doc_id long, ids array<int>")
    )


def token_table(vocabulary_path: str | Path) -> pa.RecordBatch:
    """Build a lookup table from ``token_id`` to ``token_bytes``."""
    ranks = read_ranks(vocabulary_path)
    ids = pa.array(ranks.values(), pa.int32())
    return pa.record_batch({"token_id": ids, "token_bytes": list(ranks)})


@releasing_memory
def _decode_batches(
    batches: Iterable[pa.RecordBatch], table: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Explode a batch's ids, left-join the token table, and concatenate each row's bytes."""
    for batch in slice_by_size(batches, "ids", pc.list_value_length, _TOKENS_PER_BATCH):
        token_indices = pc.index_in(batch["ids"].flatten(), table.value["token_id"])
        tokens = (
            table.value["token_bytes"].take(token_indices).fill_null(_UNKNOWN_TOKEN)
        )
        row_tokens = list_array(
            tokens, batch["ids"].value_lengths().fill_null(0).to_numpy()
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "content": pc.binary_join(row_tokens, b"")}
        )


def decode_documents(encoded_docs: DataFrame, vocabulary_path: str | Path) -> DataFrame:
    """Decode ``encoded_docs`` (``doc_id``, ``ids``), returning ``doc_id`` and binary ``content``.

    The token table is bounded by the vocabulary size, so it is broadcast for a map-side join. Null
    or empty arrays decode to empty bytes. A null or out-of-vocabulary id decodes to U+FFFD.
    """
    table = encoded_docs.sparkSession.sparkContext.broadcast(
        token_table(vocabulary_path)
    )
    df = encoded_docs.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return df.mapInArrow(
        partial(_decode_batches, table=table), "doc_id long, content binary"
    )
