"""Longest common subsequence (LCS) of two integer sequences in linear space (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the ascending indices in ``left`` of a longest common subsequence with ``right``."""
    common = set(left).intersection(right)
    positions = [pos for pos, value in enumerate(left) if value in common]
    left_common = [left[pos] for pos in positions]
    right_common = [value for value in right if value in common]
    if left_common == right_common:
        return positions
    return [
        positions[index]
        for index in _align(np.array(left_common), np.array(right_common), 0)
    ]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    min_len = min(len(left), len(right))
    prefix_len = int(np.append(left[:min_len] != right[:min_len], True).argmax())
    matched = list(range(offset, offset + prefix_len))
    left = left[prefix_len:]
    right = right[prefix_len:]
    offset = offset + prefix_len
    if not len(left) or not len(right):
        return matched
    if len(left) == 1:
        return [*matched, offset] if left[0] in right else matched
    mid = len(left) // 2
    lengths = (
        _lcs_lengths(left[:mid], right)
        + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split = int(lengths.argmax())
    first_half = _align(left[:mid], right[:split], offset)
    return matched + first_half + _align(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(np.where(right == value, row[:-1] + 1, row[1:]))
    return row
