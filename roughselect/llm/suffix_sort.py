"""Task-local suffix sorting using a mergesort with prefix-hash comparisons.

Polynomial prefix hashes give the hash of any substring in constant time. A binary search over them
finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order. The
result is verified against the raw bytes, and the sort is retried with a new base if a hash
collision made it incorrect.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from roughselect.llm.batches import run_start_mask

MERSENNE_31 = (1 << 31) - 1
_VERIFY_BATCH_BYTES = 1 << 20


class SuffixComparer:
    """Vectorized comparison of suffixes of ``text`` on their first ``depth`` bytes."""

    def __init__(self, text: np.ndarray, depth: int, base: int, modulus: int):
        self.text = text
        self.depth = depth
        self.modulus = modulus
        powers = np.ones(1, np.int64)
        while len(powers) < len(text):
            powers = np.concatenate(
                [powers, powers * pow(base, len(powers), modulus) % modulus]
            )
        self.powers = powers[: len(text)]
        self.prefixes = np.concatenate(
            [[0], np.cumsum(text * self.powers % modulus) % modulus]
        )

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair. Hash collisions can only overestimate it."""
        left_prefix_hash = self.prefixes[left]
        right_prefix_hash = self.prefixes[right]
        # Each hash includes a factor of base**start, so cross-multiply to make them comparable.
        left_scale = self.powers[right]
        right_scale = self.powers[left]
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self.depth.bit_length())):
            candidate_lcp = np.minimum(lcp + (1 << bit), self.depth)
            hash_diff = (
                self.prefixes[left + candidate_lcp] - left_prefix_hash
            ) * left_scale
            hash_diff -= (
                self.prefixes[right + candidate_lcp] - right_prefix_hash
            ) * right_scale
            lcp = np.where(hash_diff % self.modulus == 0, candidate_lcp, lcp)
        return lcp

    def in_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix is less than or equal to its right suffix."""
        compare_offset = np.minimum(self.common_extension(left, right), self.depth - 1)
        return self.text[left + compare_offset] <= self.text[right + compare_offset]

    def confirms(self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray) -> bool:
        """Check against the raw bytes that every pair is in order and has the given ``lcp``."""
        windows = sliding_window_view(self.text, self.depth)
        batch_size = max(1, _VERIFY_BATCH_BYTES // self.depth)
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            mismatches = windows[left[batch]] != windows[right[batch]]
            if (
                np.where(mismatches.any(1), mismatches.argmax(1), self.depth)
                != lcp[batch]
            ).any():
                return False
        compare_offset = np.minimum(lcp, self.depth - 1)
        return bool(
            (
                self.text[left + compare_offset] <= self.text[right + compare_offset]
            ).all()
        )


def sort_suffixes(
    text: bytes,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    modulus: int = MERSENNE_31,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array for the suffixes of ``text`` at ``starts``.

    Suffixes are ordered by bucket and then by their first ``depth`` bytes; each must be at least
    that long. The LCP array holds each suffix's common prefix length with its predecessor in the
    same bucket.
    """
    bucket_order = np.argsort(buckets, kind="stable")
    is_bucket_start = run_start_mask(buckets[bucket_order])
    non_first_indices = np.flatnonzero(~is_bucket_start)
    lcp = np.zeros(len(starts), np.int64)
    for attempt in count():
        base = int(np.random.default_rng(attempt).integers(2, modulus))
        comparer = SuffixComparer(np.frombuffer(text, np.uint8), depth, base, modulus)
        suffixes = _mergesort(starts[bucket_order], is_bucket_start, comparer)
        left = suffixes[non_first_indices - 1]
        right = suffixes[non_first_indices]
        lcp[non_first_indices] = comparer.common_extension(left, right)
        if comparer.confirms(left, right, lcp[non_first_indices]):
            return suffixes, lcp


def _mergesort(
    suffixes: np.ndarray, is_bucket_start: np.ndarray, comparer: SuffixComparer
) -> np.ndarray:
    """Sort each bucket with a bottom-up mergesort, vectorized across all merges of a level."""
    indices = np.arange(len(suffixes))
    index_in_bucket = indices - np.maximum.accumulate(
        np.where(is_bucket_start, indices, 0)
    )
    for level in range(int(index_in_bucket.max(initial=0)).bit_length()):
        width = 1 << level
        in_right_run = index_in_bucket & width != 0
        right_suffixes = suffixes[in_right_run]
        rank = index_in_bucket[in_right_run] % width
        # Binary search for each right-run suffix's insertion point in the full run to its left.
        high = indices[in_right_run] - rank
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            sorts_after = comparer.in_order(suffixes[middle], right_suffixes[active])
            low[active[sorts_after]] = middle[sorts_after] + 1
            high[active[~sorts_after]] = middle[~sorts_after]
        # The running maximum keeps the result a permutation even after a hash collision.
        from_right = np.zeros(len(suffixes), bool)
        from_right[np.maximum.accumulate(low) + rank] = True
        merged = np.empty_like(suffixes)
        merged[from_right], merged[~from_right] = (
            right_suffixes,
            suffixes[~in_right_run],
        )
        suffixes = merged
    return suffixes
