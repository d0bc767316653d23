"""Content-defined bucket keys for partitioning a suffix sort across tasks.

A suffix's *window* is its first ``window`` bytes, and its *anchor* is the substring of the window
with the smallest hash, the leftmost on a tie (a minimizer; Roberts et al., 2004). Equal windows
have the same anchor at the same offset. Adjacent windows usually share an anchor, so a text reduces
to a small number of *runs*: consecutive suffixes with the same anchor.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from roughselect.llm.batches import batch_by_size, offsets, run_start_mask

TILE_BYTES = 4096
# ``start`` and ``end`` bound the run's suffixes in ``text``; ``at`` is the anchor's offset.
RUN_DTYPE = np.dtype(
    [(field, np.int64) for field in ("text", "start", "end", "at", "key")]
)

_HASH_BASE = 0x9E3779B97F4A7C15
_CACHED_BYTES = 1 << 15


class AnchorFinder:
    """Finds anchor runs in texts, in batches of tiles. No run crosses a multiple of ``TILE_BYTES``."""

    def __init__(self, window: int, anchor: int):
        self.window, self.anchor = window, anchor
        capacity = _CACHED_BYTES + TILE_BYTES + window
        self._powers = np.cumprod(np.full(capacity, _HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(capacity, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._rebase = inverse_powers * np.uint64(_HASH_BASE)
        self._places = np.arange(capacity, dtype=np.uint64)
        self._place_bits = np.uint64((1 << capacity.bit_length()) - 1)

    def runs(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return ``RUN_DTYPE`` records covering all suffixes with a full window, in order."""
        tiles = (
            (index, start, text[start : start + TILE_BYTES + self.window - 1])
            for index, text in enumerate(texts)
            for start in range(0, len(text) - self.window + 1, TILE_BYTES)
        )
        batches = batch_by_size(tiles, lambda tile: len(tile[2]), _CACHED_BYTES)
        return np.concatenate(
            [np.empty(0, RUN_DTYPE), *map(self._runs_of_tiles, batches)]
        )

    def _runs_of_tiles(self, tiles: list[tuple[int, int, bytes]]) -> np.ndarray:
        text_indices, tile_starts, contents = zip(*tiles)
        bounds = offsets(list(map(len, contents)))
        hashes = self._anchor_hashes(np.frombuffer(b"".join(contents), np.uint8))
        sort_keys = hashes & ~self._place_bits | self._places[: len(hashes)]
        minimizers = _sliding_minimum(sort_keys, self.window - self.anchor + 1)

        limits = bounds[1:] - self.window + 1
        is_run_start = run_start_mask(minimizers)
        is_run_start[bounds[:-1]] = is_run_start[limits[:-1]] = True
        starts = np.flatnonzero(is_run_start)
        tile_idx = np.searchsorted(bounds, starts, "right") - 1
        shift = (tile_starts - bounds[:-1])[tile_idx]
        anchor_pos = (minimizers[starts] & self._place_bits).astype(np.int64)

        runs = np.empty(len(starts), RUN_DTYPE)
        runs["text"], runs["key"] = np.array(text_indices)[tile_idx], hashes[
            anchor_pos
        ].view(np.int64)
        runs["start"], runs["at"] = starts + shift, anchor_pos + shift
        runs["end"] = np.append(starts[1:], len(minimizers)) + shift
        return runs[starts < limits[tile_idx]]

    def _anchor_hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        sums = prefix_sums[self.anchor :] - prefix_sums[: -self.anchor]
        return sums * self._rebase[: len(sums)]


def _sliding_minimum(array: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        array = np.minimum(array[:-step], array[step:])
        covered += step
    return array
