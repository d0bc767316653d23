"""Block ensemble: pick one reduct per block, union per iteration, intersect across iterations.

The iteration is a column rather than a driver loop, so all iterations share one Spark job and,
in most cases, one scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import FeatureSet, join_with_commas, feature_set
from roughselect.functions.literals import nested_literal, create_literal_df
from roughselect.operators.blocks import Block
from roughselect.operators.decision_table import DecisionTable, KeyedRows
from roughselect.operators.measures import compute_dependency, with_complement
from roughselect.operators.search import (
    count_candidates,
    find_top_subsets,
    filter_reducts,
)

ITERATION = ["seed", "iteration"]
BLOCK = [*ITERATION, "block"]
_BLOCK_SCHEMA = "seed bigint, iteration bigint, block bigint"
_BLOCKS_PER_SCAN = 128
# Longer plans are searched in several passes to bound the size of literals and collected results.
BLOCKS_PER_PASS = 4096


def get_distinct_blocks(plan: Sequence[Block]) -> list[FeatureSet]:
    """Return the feature sets in ``plan``, deduplicated so that each is searched only once."""
    return sorted({feature_set(block.features) for block in plan})


def get_narrow_blocks(spark: SparkSession, plan: Sequence[Block]) -> DataFrame:
    """Return the blocks in ``plan`` with too few features to have a candidate proper subset."""
    narrow_blocks = [
        (*block, "too_narrow")
        for block in plan
        if not count_candidates(len(block.features))
    ]
    return create_literal_df(
        spark, narrow_blocks, f"{_BLOCK_SCHEMA}, features array<int>, reason string"
    )


def find_block_reducts(
    table: DecisionTable, plan: Sequence[Block], include_full: bool = False
) -> DataFrame:
    """Find all reducts of every block in ``plan`` and mark one per block as ``picked``."""

    def search_batch(batch: Sequence[Block]) -> DataFrame:
        return find_reducts_from_classes(
            compute_plan_classes(table, batch), batch, include_full
        )

    return reduce(
        DataFrame.union, map(search_batch, list(batched(plan, BLOCKS_PER_PASS)) or [()])
    )


def compute_plan_classes(table: DecisionTable, plan: Sequence[Block]) -> KeyedRows:
    """Compute the classes of the feature sets returned by :func:`get_distinct_blocks`."""
    # Wider tables are more expensive to rescan, so process more blocks per scan.
    blocks_per_scan = max(_BLOCKS_PER_SCAN, 3 * table.n_features)
    blocks = get_distinct_blocks(plan)
    return table.suited_to(blocks).keyed(blocks, blocks_per_scan).merged()


def find_reducts_from_classes(
    block_classes: KeyedRows, plan: Sequence[Block], include_full: bool = False
) -> DataFrame:
    """Like :func:`find_block_reducts`, given the classes of :func:`get_distinct_blocks`."""
    blocks = get_distinct_blocks(plan)
    reducts = find_top_subsets(
        block_classes, blocks, include_full=include_full, smallest_only=True
    )
    blocks_by_features: dict[FeatureSet, list[Block]] = {
        features: [] for features in blocks
    }
    for block in plan:
        blocks_by_features[feature_set(block.features)].append(block)
    return mark_picked_reducts(
        _explode_block_uses(reducts, "block_id", list(blocks_by_features.values()))
    )


def find_complement_block_reducts(
    table: DecisionTable, plan: Sequence[Block]
) -> DataFrame:
    """Like :func:`find_block_reducts`, but rank by ``complement`` (least informative first).

    No subset is less informative than its individual features, so only single features are scored.
    """
    eligible_blocks = [block for block in plan if count_candidates(len(block.features))]
    features = feature_set(
        feature for block in eligible_blocks for feature in block.features
    )
    scores = with_complement(
        compute_dependency(table, [(feature,) for feature in features]), table
    )
    block_groups = [
        [block for block in eligible_blocks if feature in block.features]
        for feature in features
    ]
    return mark_picked_reducts(
        filter_reducts(
            _explode_block_uses(scores, "set_id", block_groups), BLOCK, "complement"
        )
    )


def _explode_block_uses(
    rows: DataFrame, index_col: str, block_groups: Sequence[Sequence[Block]]
) -> DataFrame:
    block_keys = [
        [dict(zip(BLOCK, block)) for block in blocks] for blocks in block_groups
    ]
    literal = nested_literal(block_keys, f"array<array<struct<{_BLOCK_SCHEMA}>>>")
    return rows.select(F.inline(literal[F.col(index_col)]), "*").drop(index_col)


def mark_picked_reducts(reducts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``picked``, true for one reduct per block, chosen uniformly by a deterministic hash."""
    tie_breaker = F.md5(F.concat_ws(":", *BLOCK, join_with_commas("subset")))
    block_window = Window.partitionBy(*by, *BLOCK).orderBy(tie_breaker)
    return reducts.withColumn("picked", F.row_number().over(block_window) == 1)


def union_reducts(reducts: DataFrame, plan: Sequence[Block]) -> DataFrame:
    """Return each iteration's ``selection``: the sorted union of its picked reducts, or empty."""
    iterations = sorted({(block.seed, block.iteration, ()) for block in plan})
    empty_subsets = create_literal_df(
        reducts.sparkSession,
        iterations,
        "seed bigint, iteration bigint, subset array<int>",
    )
    picked = (
        reducts.where("picked").select(*ITERATION, "subset").unionByName(empty_subsets)
    )
    if len(plan) <= BLOCKS_PER_PASS:
        picked = picked.coalesce(1)
    feature_union = F.array_sort(F.array_distinct(F.flatten(F.collect_list("subset"))))
    return picked.groupBy(*ITERATION).agg(feature_union.alias("selection"))


def intersect_selections(selections: DataFrame, n_features: int) -> DataFrame:
    """Compute ``votes``, ``first_miss`` and ``selected`` for each seed and feature.

    A feature is selected if it appears in the selection of every iteration.
    """
    feature = F.explode(nested_literal(list(range(n_features)), "array<int>"))
    in_selection = F.array_contains("selection", F.col("feature"))
    return (
        selections.withColumn("feature", feature)
        .groupBy("seed", "feature")
        .agg(
            F.count_if(in_selection).cast("int").alias("votes"),
            F.min(F.when(~in_selection, F.col("iteration"))).alias("first_miss"),
            F.bool_and(in_selection).alias("selected"),
        )
    )


def with_surviving_features(selections: DataFrame) -> DataFrame:
    """Add ``surviving``: the features selected in the current and all previous iterations."""
    numbered = selections.withColumn(
        "n_iterations",
        F.row_number().over(Window.partitionBy("seed").orderBy("iteration")),
    )
    votes = F.row_number().over(
        Window.partitionBy("seed", "feature").orderBy("iteration")
    )
    exploded = numbered.withColumn("feature", F.explode_outer("selection"))
    with_votes = exploded.withColumn("votes", votes)
    unanimous_feature = F.when(
        F.col("votes") == F.col("n_iterations"), F.col("feature")
    )
    surviving = F.array_sort(F.collect_list(unanimous_feature))
    return with_votes.groupBy(*ITERATION, "selection").agg(surviving.alias("surviving"))
