"""Harmonic bin packing of tokenized documents into fixed-length training sequences.

A piece belongs to size class k if it fits in a sequence k times but not k + 1 times. A class-k
sequence is closed once it holds k pieces (Lee and Lee, "A simple on-line bin-packing algorithm",
1985). This needs only one open sequence per class and no coordination between tasks, so documents
are tokenized and packed within their input partition, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dockpulse.llm.batches import releasing_memory, slice_by_text_bytes
from dockpulse.llm.corpus import select_texts
from dockpulse.llm.vocabulary import read_ranks, text_encoder

TOKEN_TYPE = np.dtype("<u4")
_TOKENS_PER_BATCH = 1 << 20
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = pa.schema(
    {
        "token_ids": pa.binary(),
        "n_tokens": pa.int64(),
        "pieces": pa.list_(pa.struct({name: pa.int64() for name in _PIECE_FIELDS})),
    }
)


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass(frozen=True)
class HarmonicClasses:
    """Size classes for packing pieces into sequences of ``capacity`` tokens.

    Pieces too short for the first ``count`` classes are packed together using next-fit. A piece
    that would leave more than ``max_slack`` of its slot empty is split to fill a slot of the next
    class exactly. With ``max_slack=1``, only documents longer than a sequence are split.
    """

    capacity: int = 2048
    count: int = 20
    max_slack: float = 0.1

    def __post_init__(self):
        if self.capacity < 1 or self.count < 1 or not 0 <= self.max_slack <= 1:
            raise ValueError(
                "capacity and count must be positive, and max_slack from 0 to 1"
            )

    def next_cut(self, remaining: int) -> int:
        """Return the length of the next piece of a document with ``remaining`` tokens left."""
        if remaining >= self.capacity:
            return self.capacity
        size_class = self.capacity // remaining
        slot_size = self.capacity // size_class
        if (
            size_class > self.count
            or slot_size - remaining <= self.max_slack * slot_size
        ):
            return remaining
        return self.capacity // (size_class + 1)

    def cut(self, doc_id: int | None, ids: np.ndarray) -> Iterator[Piece]:
        """Split a document's token ids into pieces, preserving order."""
        start = 0
        while start < len(ids):
            end = start + self.next_cut(len(ids) - start)
            yield Piece(doc_id, start, len(ids), ids[start:end].astype(TOKEN_TYPE))
            start = end

    def fill(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack pieces into sequences, yielding each sequence as soon as it is complete."""
        open_sequences = defaultdict(list)
        short_pieces, free_space = [], self.capacity
        for piece in pieces:
            size_class = self.capacity // len(piece.ids)
            if size_class <= self.count:
                open_sequences[size_class].append(piece)
                if len(open_sequences[size_class]) == size_class:
                    yield open_sequences.pop(size_class)
                continue
            if len(piece.ids) > free_space:
                yield short_pieces
                short_pieces, free_space = [], self.capacity
            short_pieces.append(piece)
            free_space -= len(piece.ids)
        yield from self._merge_unfinished(sum(open_sequences.values(), short_pieces))

    def _merge_unfinished(self, pieces: list[Piece]) -> list[list[Piece]]:
        """Pack the few leftover pieces using first-fit decreasing."""
        sequences, space = [], []
        for piece in sorted(pieces, key=lambda piece: -len(piece.ids)):
            index = next(
                (i for i, free in enumerate(space) if free >= len(piece.ids)),
                len(space),
            )
            if index == len(space):
                sequences.append([])
                space.append(self.capacity)
            sequences[index].append(piece)
            space[index] -= len(piece.ids)
        return sequences


def _build_sequence_row(pieces: list[Piece], capacity: int, pad_id: int) -> dict:
    token_ids = np.full(capacity, pad_id, TOKEN_TYPE)
    piece_metadata, offset = [], 0
    for doc_id, start, doc_tokens, ids in pieces:
        token_ids[offset : offset + len(ids)] = ids
        piece_metadata.append((doc_id, start, len(ids), doc_tokens, offset))
        offset += len(ids)
    return {
        "token_ids": token_ids.tobytes(),
        "n_tokens": offset,
        "pieces": piece_metadata,
    }


def pack_sequences(
    documents: DataFrame,
    vocabulary: str | Path,
    end_id: int,
    pad_id: int = 0,
    classes: HarmonicClasses = HarmonicClasses(),
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``text``), append ``end_id`` to each, and pack them.

    Returns one row per sequence: a unique ``sequence_id``; ``token_ids``, padded to capacity and
    encoded as little-endian uint32; ``n_tokens``, excluding padding; and ``pieces``. Each piece
    records its ``doc_id``, ``start`` offset in the document, ``length``, document token count
    (``doc_tokens``) and ``offset`` in the sequence.

    All rows are packed, including duplicates and rows with a null id. Null or empty text produces
    only ``end_id``, long documents fill whole sequences first, and empty input produces no rows.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def iter_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = text_encoder(ranks.value)
        for batch in slice_by_text_bytes(batches):
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            ):
                yield from classes.cut(
                    doc_id, np.append(encoder.encode_to_numpy(text), end_id)
                )

    @releasing_memory
    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = classes.fill(iter_pieces(batches))
        rows = (
            _build_sequence_row(pieces, classes.capacity, pad_id)
            for pieces in sequences
        )
        while batch_rows := list(
            islice(rows, 1 + _TOKENS_PER_BATCH // classes.capacity)
        ):
            yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)

    # Sort within partitions so that packing is deterministic across task retries.
    sorted_docs = select_texts(documents).sortWithinPartitions("doc_id", "text")
    sequences = sorted_docs.mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def piece_index(sequences: DataFrame) -> DataFrame:
    """Return one row per piece in ``sequences``, with its position, token ids and their CRC-32."""
    width = TOKEN_TYPE.itemsize
    ids = F.expr(
        f"substring(token_ids, int(offset) * {width} + 1, int(length) * {width})"
    )
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("token_ids"),
    )
