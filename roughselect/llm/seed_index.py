"""In-memory index for matching texts against benchmark items within a single task.

A *seed* is an n-gram of ``min_match`` tokens. Every tile consists of seeds, so greedy string tiling
runs only on items that are sufficiently covered by the seeds they share with the text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import chain, repeat

import numpy as np

from roughselect.llm.batches import offsets
from roughselect.llm.tiling import find_greedy_tiles

SEED_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_TOKEN_RE = re.compile(r"\w+")


def tokenize(data: bytes) -> list[str]:
    """Split UTF-8 text into case-folded runs of word characters."""
    return _TOKEN_RE.findall(data.decode(errors="replace").casefold())


class SeedIndex:
    """Build side of the seed join, holding the item tokens and their seeds sorted by hash."""

    def __init__(self, items: Sequence[tuple], min_match: int, min_coverage: float):
        self.min_match = min_match
        self.min_coverage = min_coverage
        self.item_ids = [item_id for item_id, _ in items]
        words = dict.fromkeys(word for _, data in items for word in tokenize(data))
        self.vocabulary = {word: token_id for token_id, word in enumerate(words, 1)}
        self.tokens, self.bounds = self._encode([data for _, data in items])
        positions, hashes = self._seeds(self.tokens)
        order = np.argsort(hashes)
        self.seed_hashes = hashes[order]
        self.seed_places = positions[order]
        self.seed_items = np.searchsorted(self.bounds, self.seed_places, "right") - 1
        # A prefilter on the top hash bits rejects most probes without a binary search.
        n_bits = len(hashes).bit_length() + 4
        self.shift = np.uint64(64 - n_bits)
        self.occupied = np.zeros(1 << n_bits, bool)
        self.occupied[hashes >> self.shift] = True

    def matches(self, texts: Sequence[bytes]) -> list[list[tuple]]:
        """Return the ID, coverage and tiles of every matching item for each text."""
        tokens, bounds = self._encode(texts)
        positions, hashes = self._seeds(tokens)
        passes_filter = self.occupied[hashes >> self.shift]
        positions, hashes = positions[passes_filter], hashes[passes_filter]
        low, high = (
            np.searchsorted(self.seed_hashes, hashes, side)
            for side in ("left", "right")
        )
        text_indices = np.searchsorted(bounds, positions, "right") - 1

        hits: list[dict] = [defaultdict(list) for _ in texts]
        joined = np.stack(
            [text_indices, low, high, positions - bounds[text_indices]], 1
        )[low < high]
        for text_idx, range_start, range_end, position in joined.tolist():
            hits[text_idx][range_start, range_end].append(position)
        return [
            self._tile_items(tokens[start:], text_hits)
            for start, text_hits in zip(bounds, hits)
        ]

    def _candidates(self, seed_ranges: Collection[tuple[int, int]]) -> Sequence[int]:
        """Return the items for which the seeds in these index ranges reach ``min_coverage``."""
        if not seed_ranges:
            return []
        starts = np.concatenate(
            [self.seed_places[start:end] for start, end in seed_ranges]
        )
        covered = np.unique(starts[:, None] + np.arange(self.min_match))
        item_indices = np.searchsorted(self.bounds, covered, "right") - 1
        items, n_covered = np.unique(item_indices, return_counts=True)
        lengths = self.bounds[items + 1] - self.bounds[items] - 1
        return items[n_covered / lengths >= self.min_coverage]

    def _tile_items(
        self, tokens: np.ndarray, hits: dict[tuple, list[int]]
    ) -> list[tuple]:
        """Return the matches for one text. ``hits`` maps index ranges to positions in the text."""
        matches = []
        for item in self._candidates(hits):
            pattern = self.tokens[self.bounds[item] : self.bounds[item + 1] - 1]
            starts = np.concatenate(
                [
                    positions
                    for span, positions in hits.items()
                    if item in self.seed_items[slice(*span)]
                ]
            )
            # Tiles only span tokens covered by seeds, so collapse each gap to a single sentinel
            # token that never matches.
            covered = np.unique(starts[:, None] + np.arange(self.min_match))
            positions = np.union1d(covered, starts + self.min_match)
            text = np.where(np.isin(positions, covered), tokens[positions], 0)
            tiles = find_greedy_tiles(pattern.tolist(), text.tolist(), self.min_match)
            coverage = sum(tile.length for tile in tiles) / len(pattern)
            if coverage >= self.min_coverage:
                spans = [
                    (start, int(positions[idx]), length)
                    for start, idx, length in sorted(tiles)
                ]
                matches.append((self.item_ids[item], coverage, spans))
        return matches

    def _encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and text offsets. ID 0 marks unknown words and the end of each text."""
        words = [[*tokenize(text), ""] for text in texts]
        token_ids = map(self.vocabulary.get, chain.from_iterable(words), repeat(0))
        return np.fromiter(token_ids, np.uint32), offsets(list(map(len, words)))

    def _seeds(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of every n-gram of ``min_match`` in-vocabulary tokens."""
        count = max(0, len(tokens) - self.min_match + 1)
        hashes = np.zeros(count, np.uint64)
        in_vocabulary = np.ones(count, bool)
        for offset in range(self.min_match):
            hashes = (hashes + tokens[offset : offset + count]) * SEED_HASH_BASE
            in_vocabulary &= tokens[offset : offset + count] > 0
        return np.flatnonzero(in_vocabulary), hashes[in_vocabulary]
