"""Helpers for grouping and aggregating the rows of an Arrow batch within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Use keys directly as array indices when that needs at most this many slots per row.
_SLOTS_PER_ROW = 4


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the indices and the distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def assign_slots(keys: np.ndarray, n_keys: int) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`numbered` for keys in ``0..n_keys-1``, but unused keys may also get a slot."""
    return (
        (keys, np.arange(n_keys))
        if n_keys <= _SLOTS_PER_ROW * len(keys)
        else numbered(keys)
    )


def sum_by_position(
    positions: np.ndarray, size: int, weights: np.ndarray | int
) -> np.ndarray:
    """Return the exact sum of the integer ``weights`` at each of ``size`` positions."""
    sums = np.zeros(size, np.int64)
    np.add.at(sums, positions, weights)
    return sums


def sum_by_key(
    keys: np.ndarray, n_keys: int, weights: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``weights`` by key in ``0..n_keys-1``. Return keys and sums, omitting zero sums."""
    positions, slot_keys = assign_slots(keys, n_keys)
    sums = sum_by_position(positions, len(slot_keys), weights)
    nonzero_slots = np.flatnonzero(sums != 0)
    return slot_keys[nonzero_slots], sums[nonzero_slots]


def flatten_list_column(table: pa.Table, column: str) -> pa.Array:
    """Concatenate all lists in ``column`` into one flat array."""
    return table[column].combine_chunks().flatten()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of at least ``min_rows``. The last may be smaller."""
    buffer, n_buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered_rows += len(batch)
        if n_buffered_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, n_buffered_rows = [], 0
    if n_buffered_rows:
        yield pa.Table.from_batches(buffer)
