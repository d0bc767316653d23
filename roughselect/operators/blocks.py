"""Split the features of a wide table into blocks small enough for exhaustive search.

Features are shuffled by the MD5 hash of the seed, iteration and feature index, so runs are
reproducible across environments and adding iterations does not change earlier ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import FeatureSet
from roughselect.functions.literals import nested_literal
from roughselect.plans.bounds import collect_settings

DEFAULT_SEED = 42


class Block(NamedTuple):
    """One block of one iteration, with its features in shuffled order."""

    seed: int
    iteration: int
    block: int
    features: FeatureSet


def shuffle_features(features: Iterable[int], seed: int, iteration: int) -> FeatureSet:
    """Shuffle the features deterministically for the given seed and iteration."""

    def hash_feature(feature: int) -> str:
        key = f"{seed}:{iteration}:{feature}"
        return hashlib.md5(key.encode(), usedforsecurity=False).hexdigest()

    return tuple(sorted(features, key=hash_feature))


def split_into_blocks(
    features: Iterable[int], n_blocks: int, block_size: int, seed: int, iteration: int
) -> tuple[list[Block], FeatureSet]:
    """Return ``n_blocks`` blocks of ``block_size`` shuffled features, and the leftover features."""
    shuffled = shuffle_features(features, seed, iteration)
    blocks = [
        Block(
            seed,
            iteration,
            block,
            shuffled[block * block_size : (block + 1) * block_size],
        )
        for block in range(n_blocks)
    ]
    return blocks, shuffled[n_blocks * block_size :]


def distribute_leftover_features(
    blocks: Sequence[Block], leftover: FeatureSet
) -> list[Block]:
    """Distribute the leftover features across the blocks round-robin."""
    return [
        block._replace(features=block.features + leftover[index :: len(blocks)])
        for index, block in enumerate(blocks)
    ]


def read_plan(plan_df: DataFrame, seed: int = DEFAULT_SEED) -> list[Block]:
    """Read user-defined blocks from rows of ``iteration``, ``block`` and ``features``."""
    rows = collect_settings(plan_df, "blocks")
    return sorted(
        {Block(seed, row.iteration, row.block, tuple(row.features)) for row in rows}
    )


def with_blocks(
    df: DataFrame, plan: Sequence[Block], index_col: str = "set_id"
) -> DataFrame:
    """Add ``iteration`` and ``block`` columns by looking up ``index_col`` in ``plan``."""
    block_ids = [{"iteration": block.iteration, "block": block.block} for block in plan]
    block_id = nested_literal(
        block_ids, "array<struct<iteration:bigint,block:bigint>>"
    )[F.col(index_col)]
    return df.withColumns(
        {"iteration": block_id["iteration"], "block": block_id["block"]}
    )
