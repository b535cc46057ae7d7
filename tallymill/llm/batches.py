"""Helpers for processing Arrow batches and NumPy arrays within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**21


def iter_chunk_slices(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that divide ``texts`` into chunks of about ``target_bytes``. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    for start, stop in pairwise(find_run_offsets(end_offsets // target_bytes).tolist()):
        yield slice(start, stop)
    release_memory()


def groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct key. The key columns must be numeric and the input sorted by them."""
    buffer, current_key = [], None
    for batch in batches:
        key_arrays = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise(find_run_offsets(*key_arrays).tolist()):
            key = [key_array[start] for key_array in key_arrays]
            if buffer and key != current_key:
                yield _concat_and_clear(buffer)
            buffer.append(batch[start:stop])
            current_key = key
    if buffer:
        yield _concat_and_clear(buffer)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Otherwise even an idle worker retains its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def get_parent_indices(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from offsets and values without copying the values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> np.ndarray:
    """Flatten an array of numeric lists into a NumPy array."""
    return lists.flatten().to_numpy(zero_copy_only=False)


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def _concat_and_clear(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the input list to avoid keeping two copies in memory."""
    combined = pa.concat_batches(batches)
    batches.clear()
    return combined
