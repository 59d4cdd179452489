"""Split a task's Arrow batches into chunks to bound memory usage."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays for a chunk of text take roughly 20x its size.
CHUNK_BYTES = 2 << 20


def release_memory() -> None:
    """Return freed memory to the OS so that an idle worker does not retain it between tasks."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizer allocate with malloc, and glibc retains freed heap memory below any block still in use.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def chunk_by_size(sizes: np.ndarray, target_size: int = CHUNK_BYTES) -> list[slice]:
    """Split all rows into contiguous slices. A slice may exceed ``target_size`` by less than its last row's size."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with roughly ``CHUNK_BYTES`` of data in the ``text`` column."""
    for batch in batches:
        for chunk_slice in chunk_by_size(byte_lengths(batch["text"])):
            yield batch[chunk_slice]
    release_memory()


def apply_in_chunks(func: Callable[..., np.ndarray], *columns: pa.Array) -> pa.Array:
    """Apply ``func`` to string columns one chunk at a time. It must return one number per row."""
    sizes = sum(map(byte_lengths, columns))
    results = [
        func(*(column[chunk_slice] for column in columns))
        for chunk_slice in chunk_by_size(sizes)
    ]
    release_memory()
    return pa.array(np.concatenate(results))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch rows so that no group spans batches, yielding each batch with its group slices.

    The input must be sorted by the numeric ``keys``. Each group is buffered in memory, so the caller
    must bound the group size.
    """
    pending_group = None
    for batch in batches:
        combined = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        key_columns = [combined[key].to_numpy() for key in keys]
        key_changed = np.any(
            [column[1:] != column[:-1] for column in key_columns], axis=0
        )
        starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        if len(starts) > 1:
            yield combined[: starts[-1]], [
                slice(start, stop) for start, stop in pairwise(starts)
            ]
        pending_group = combined[starts[-1] :]
    if pending_group:
        yield pending_group, [slice(0, len(pending_group))]
