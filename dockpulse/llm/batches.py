"""Helpers for the steps that work on Arrow batches inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


def slice_by_size(
    batches: Iterable[pa.RecordBatch],
    column: str,
    measure: Callable[[pa.Array], pa.Array],
    size: int,
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose ``column`` measures about ``size``, to bound a step's memory.

    A row is never cut, so a slice can exceed the size by one row.
    """
    for batch in batches:
        lengths = measure(batch[column]).fill_null(0).to_numpy()
        starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)[1]
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def slice_by_text_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text."""
    return slice_by_size(batches, column, pc.binary_length, size)


def releasing_memory(step: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """A task's ``step``, after which Arrow gives back the memory that it freed.

    Workers outlive tasks, and would otherwise hold one stage's peak through all later stages.
    """

    @wraps(step)
    def run(*arguments, **options) -> Iterator:
        yield from step(*arguments, **options)
        pa.default_memory_pool().release_unused()

    return run


def list_array(values: np.ndarray | pa.Array, lengths: Iterable[int]) -> pa.ListArray:
    """Consecutive runs of ``values``, of the given lengths, as one list each."""
    offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit integers, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
