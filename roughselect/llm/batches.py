"""Executor-side helpers for processing partitions of any size in bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

Item = TypeVar("Item")

_ROWS_PER_BATCH = 256


def values(column: pa.Array | pa.ChunkedArray) -> Iterator:
    """Yield the values of an Arrow column as Python objects, converting in small batches."""
    for start in range(0, len(column), _ROWS_PER_BATCH):
        yield from column.slice(start, _ROWS_PER_BATCH).to_pylist()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a partition as tuples."""
    for batch in batches:
        yield from zip(*map(values, batch.columns))


def batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Batch consecutive ``items``, yielding each batch once its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of concatenated items, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def explode_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's item index and position in that item, given the item lengths."""
    starts = offsets(lengths)
    item_idx = np.repeat(np.arange(len(lengths)), lengths)
    return item_idx, np.arange(starts[-1]) - starts[item_idx]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_true_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
