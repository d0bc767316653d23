"""Feature selection on a decision table: settings, single runs, and workflows built on them."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched
from operator import add
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from roughselect.errors import SettingsError
from roughselect.functions.feature_sets import FeatureSet, feature_set
from roughselect.functions.literals import create_literal_df
from roughselect.operators.blocks import (
    DEFAULT_SEED,
    Block,
    split_into_blocks,
    distribute_leftover_features,
)
from roughselect.operators.decision_table import DecisionTable
from roughselect.operators.encoding import DEFAULT_BUCKETS
from roughselect.operators.ensemble import (
    BLOCKS_PER_PASS,
    find_block_reducts,
    intersect_selections,
    union_reducts,
    with_surviving_features,
)
from roughselect.operators.measures import collect_pos_counts
from roughselect.operators.search import count_candidates

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Settings:
    """Configuration for a feature selection run.

    Attributes:
        n_blocks: Number of blocks per iteration. More blocks are narrower and cheaper to search,
            but are more likely to separate interacting features. 0 is treated as 1.
        n_iterations: Number of feature shuffles. A feature must be selected in all of them.
        n_buckets: Number of equal-width bins for each numeric feature.
        seed: Random seed for the shuffles and for breaking ties between reducts.
        remainder: Whether features that do not fill a block are dropped from the iteration,
            and therefore from the selection, or distributed across the blocks.
        include_full: Whether a block may keep all its features. Otherwise at least one is removed.
    """

    n_blocks: int = 1
    n_iterations: int = 10
    n_buckets: int = DEFAULT_BUCKETS
    seed: int = DEFAULT_SEED
    remainder: Literal["drop", "spread"] = "drop"
    include_full: bool = False

    def __post_init__(self) -> None:
        if self.n_blocks == 0:
            object.__setattr__(self, "n_blocks", 1)

    def check(self, n_features: int, max_width: int | None = None) -> None:
        """Raise ``SettingsError`` if the settings are invalid for ``n_features`` features."""
        for name in ("n_blocks", "n_iterations", "n_buckets"):
            if getattr(self, name) < 1:
                raise SettingsError(
                    f"{name} must be positive, not {getattr(self, name)}"
                )
        if self.remainder not in ("drop", "spread"):
            raise SettingsError(
                f"remainder must be 'drop' or 'spread', not {self.remainder!r}"
            )
        width = n_features // self.n_blocks
        error_prefix = (
            f"{n_features} features in {self.n_blocks} blocks make blocks of {width}"
        )
        if not count_candidates(width, self.include_full):
            raise SettingsError(f"{error_prefix}, which is too few to choose from")
        if max_width is not None and width > max_width:
            raise SettingsError(f"{error_prefix}, more than the {max_width} allowed")

    def plan(
        self, n_features: int, iterations: Iterable[int] | None = None
    ) -> list[Block]:
        """Return the blocks for the given iterations, or for all iterations by default."""
        self.check(n_features)
        width, n_leftover = divmod(n_features, self.n_blocks)
        if n_leftover and self.remainder == "drop":
            log.warning(
                "%d of %d features do not fill one of the %d blocks and are dropped in each "
                "iteration; remainder='spread' would keep them",
                n_leftover,
                n_features,
                self.n_blocks,
            )
        features, plan = range(n_features), []
        for iteration in range(self.n_iterations) if iterations is None else iterations:
            blocks, leftover = split_into_blocks(
                features, self.n_blocks, width, self.seed, iteration
            )
            plan += (
                distribute_leftover_features(blocks, leftover)
                if self.remainder == "spread"
                else blocks
            )
        return plan


@dataclass(frozen=True)
class Selection:
    """The result of a run: how many iterations selected each feature, and the elapsed time."""

    settings: Settings
    votes: Sequence[int]
    seconds: float

    @property
    def features(self) -> FeatureSet:
        """The features selected in every iteration, in ascending order. May be empty."""
        required_votes = self.settings.n_iterations
        return tuple(
            feature
            for feature, votes in enumerate(self.votes)
            if votes == required_votes
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with columns ``feature``, ``votes`` and ``selected``."""
        required_votes = self.settings.n_iterations
        rows = [
            (feature, votes, votes == required_votes)
            for feature, votes in enumerate(self.votes)
        ]
        return create_literal_df(
            spark, rows, "feature int, votes int, selected boolean"
        )


def iteration_selections(
    table: DecisionTable, plan: Sequence[Block], include_full: bool = False
) -> DataFrame:
    """Search the blocks in ``plan`` and return the ``selection`` for each iteration."""
    return union_reducts(find_block_reducts(table, plan, include_full), plan)


def count_votes(selections_df: DataFrame, n_features: int) -> list[int]:
    """Count how many iterations selected each feature, for a single seed."""
    votes_df = intersect_selections(selections_df, n_features).select(
        "feature", "votes"
    )
    return [votes for _, votes in sorted(votes_df.collect())]


def select(
    table: DecisionTable,
    settings: Settings = Settings(),
    blocks_per_pass: int = BLOCKS_PER_PASS,
) -> Selection:
    """Run the block ensemble on a decision table.

    Iterations are planned and searched in batches of about ``blocks_per_pass`` blocks and their
    votes are accumulated, so memory use does not grow with the number of iterations.
    """
    start_time = time.monotonic()
    settings.check(table.n_features)
    votes = [0] * table.n_features
    iterations_per_pass = max(1, blocks_per_pass // settings.n_blocks)
    for iterations in batched(range(settings.n_iterations), iterations_per_pass):
        plan = settings.plan(table.n_features, iterations)
        selections_df = iteration_selections(table, plan, settings.include_full)
        votes = list(map(add, votes, count_votes(selections_df, table.n_features)))
    return Selection(settings, votes, time.monotonic() - start_time)


def select_recursively(
    table: DecisionTable, max_features: int, width: int, seed: int = DEFAULT_SEED
) -> list[FeatureSet]:
    """Repeat block selection on the remaining features until at most ``max_features`` are left.

    Features that do not fill a block are kept unsearched. Returns the features left after each pass.
    """
    if not 2 <= width <= max_features + 1:
        raise SettingsError(
            f"blocks must hold 2 to {max_features + 1} features to get down to {max_features}"
        )
    remaining, history = table.all_features, []
    while len(remaining) > max_features:
        plan, leftover = split_into_blocks(
            remaining, len(remaining) // width, width, seed, len(history)
        )
        selected = iteration_selections(table, plan).first().selection
        remaining = feature_set([*selected, *leftover])
        history.append(remaining)
    return history


def information_loss(table: DecisionTable, plan: Sequence[Block]) -> DataFrame:
    """Score each iteration's selection and the running intersection against the full feature set."""
    steps = [
        (row.iteration, tuple(row.selection), tuple(row.surviving))
        for row in with_surviving_features(iteration_selections(table, plan)).collect()
    ]
    feature_sets = [
        table.all_features,
        *(features for _, *pair in steps for features in pair),
    ]
    pos_counts = collect_pos_counts(table, feature_sets)
    baseline = pos_counts[table.all_features]
    rows = [
        (
            iteration,
            len(selected),
            pos_counts[selected],
            len(surviving),
            pos_counts[surviving],
            baseline - pos_counts[surviving],
        )
        for iteration, selected, surviving in steps
    ]
    schema = (
        "iteration bigint, n_picked int, picked_pos bigint, "
        "n_surviving int, surviving_pos bigint, loss bigint"
    )
    return create_literal_df(table.spark, rows, schema)
