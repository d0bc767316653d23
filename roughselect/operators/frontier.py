"""Candidate generation and pruning for the search over a feature block's subsets.

A subset *qualifies* if its score meets the threshold. The score is monotonic: dropping a feature
never increases it, so a subset can qualify only if all of its supersets do.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterable

from roughselect.functions.feature_sets import FeatureSet, feature_set, generate_subsets

# Fixed overhead dominates a pass with few candidates. Narrow blocks are therefore scored in a
# single pass. For wider blocks, each pass after the first batches as many subset sizes as fit
# within an increasing candidate budget.
_NARROW_BLOCK_WIDTH = 4
_CANDIDATE_BUDGETS = (64, 256, 1024)


class Frontier:
    """Generate a block's candidate subsets top-down, pruning those that cannot qualify.

    Top-down search is slow when there are so few rows that most subsets tie. With
    ``smallest_only``, the frontier then also searches bottom-up, expanding whichever side has fewer
    candidates next, and stops at the smallest size that has a qualifying subset.
    """

    def __init__(
        self, block: FeatureSet, include_full: bool = False, smallest_only: bool = False
    ) -> None:
        self.block = block
        self.smallest_only = smallest_only
        max_size = len(block) if include_full else len(block) - 1
        self.upper = generate_subsets(block, [max_size]) if max_size > 0 else []
        self.lower_size = 1
        self.removable: set[int] = set()
        self.climbing = False
        self.passes = 0

    @property
    def done(self) -> bool:
        return not self.upper or len(self.upper[0]) < self.lower_size

    def offer(self) -> list[FeatureSet]:
        """Return the candidate subsets to score in the next pass."""
        required = set(self.block) - self.removable
        self.lower_size = max(self.lower_size, len(required) if self.passes else 1)
        budget = self._allowance()
        self.passes += 1

        def count_lower_level() -> int:
            return math.comb(len(self.removable), self.lower_size - len(required))

        has_many_ties = self.smallest_only and 2 ** len(self.removable) > budget
        self.climbing = has_many_ties and count_lower_level() < len(self.upper)
        if self.climbing:
            candidates: list[FeatureSet] = []
            while not candidates or (
                not self.done and len(candidates) + count_lower_level() <= budget
            ):
                extras = generate_subsets(
                    self.removable, [self.lower_size - len(required)]
                )
                candidates += [feature_set([*required, *extra]) for extra in extras]
                self.lower_size += 1
            return candidates

        candidates = list(self.upper)
        while (next_level := self._enclosed(self.upper)) and len(candidates) + len(
            next_level
        ) <= budget:
            candidates += next_level
            self.upper = next_level
        return candidates

    def learn(self, qualifying_sets: Collection[FeatureSet]) -> None:
        """Update the frontier with the candidates that qualified in the last pass."""
        if self.climbing:
            if qualifying_sets:
                self.upper = []
            return
        for subset in qualifying_sets:
            self.removable |= set(self.block) - set(subset)
        self.upper = self._enclosed(
            subset for subset in self.upper if subset in qualifying_sets
        )

    def _allowance(self) -> float:
        if len(self.block) <= _NARROW_BLOCK_WIDTH:
            return math.inf
        return (len(self.block) + 1, *_CANDIDATE_BUDGETS)[
            min(self.passes, len(_CANDIDATE_BUDGETS))
        ]

    def _enclosed(self, level: Iterable[FeatureSet]) -> list[FeatureSet]:
        """Return the non-empty sets whose immediate supersets in the block are all in ``level``."""
        counts = Counter(
            subset
            for superset in level
            for subset in generate_subsets(superset, [len(superset) - 1])
        )
        return [
            subset
            for subset, n in counts.items()
            if subset and n == len(self.block) - len(subset)
        ]
