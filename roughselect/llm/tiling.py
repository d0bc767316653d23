"""Greedy string tiling of two token sequences with running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_HASH_BASE = 1_000_000_007
_HASH_MODULUS = (1 << 61) - 1


class Tile(NamedTuple):
    """A contiguous token span that matches between a pattern and a text."""

    pattern_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest match between unmarked tokens, down to ``min_length``.

    Tiles never overlap and may appear in any order, so reordered passages still match. Ties are
    broken by earliest position in the pattern, then in the text. Tokens are positive; 0 never
    matches and is also used to mask marked tokens.
    """
    pattern, text = list(pattern), list(text)
    tiles: list[Tile] = []
    max_length = min(len(pattern), len(text))
    while max_length := _find_longest_match_length(
        pattern, text, min_length, max_length
    ):
        for tile in _iter_matches(pattern, text, max_length):
            tiles.append(tile)
            pattern[tile.pattern_start : tile.pattern_start + max_length] = [
                0
            ] * max_length
            text[tile.text_start : tile.text_start + max_length] = [0] * max_length
        max_length -= 1
    return tiles


def _find_longest_match_length(
    pattern: list[int], text: list[int], low: int, high: int
) -> int:
    """Return the longest match length between ``low`` and ``high`` inclusive, or 0 if none."""
    best = 0
    while low <= high:
        length = (low + high) // 2 if best else low
        if next(_iter_matches(pattern, text, length), None):
            best, low = length, length + 1
        else:
            high = length - 1
    return best


def _iter_matches(pattern: list[int], text: list[int], length: int) -> Iterator[Tile]:
    """Yield hash matches, lazily verifying that their tokens are still equal and unmarked."""
    starts_by_hash = defaultdict(list)
    for start, hash_value in _iter_rolling_hashes(text, length):
        starts_by_hash[hash_value].append(start)
    for start, hash_value in list(_iter_rolling_hashes(pattern, length)):
        if hash_value in starts_by_hash and all(
            tokens := pattern[start : start + length]
        ):
            for text_start in starts_by_hash[hash_value]:
                if text[text_start : text_start + length] == tokens:
                    yield Tile(start, text_start, length)
                    break


def _iter_rolling_hashes(tokens: list[int], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of ``length`` unmarked tokens."""
    outgoing_weight = pow(_HASH_BASE, length, _HASH_MODULUS)
    hash_value = n_unmarked = 0
    for index, token in enumerate(tokens):
        if not token:
            hash_value = n_unmarked = 0
            continue
        n_unmarked += 1
        outgoing_term = (
            tokens[index - length] * outgoing_weight if n_unmarked > length else 0
        )
        hash_value = (hash_value * _HASH_BASE + token - outgoing_term) % _HASH_MODULUS
        if n_unmarked >= length:
            yield index - length + 1, hash_value
