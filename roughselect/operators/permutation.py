"""Permutation test for feature selection: rerun the same search on randomly permuted labels.

A high-cardinality feature splits rows into small equivalence classes, which can have a single label
by chance. Such a feature is also selected on permuted labels, whereas an informative one is not.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import feature_set, exclude_features
from roughselect.functions.literals import nested_literal, create_literal_df
from roughselect.operators.blocks import Block
from roughselect.operators.decision_table import DecisionTable
from roughselect.operators.ensemble import (
    BLOCKS_PER_PASS,
    compute_plan_classes,
    get_distinct_blocks,
    find_reducts_from_classes,
)
from roughselect.operators.measures import score_classes
from roughselect.operators.search import CANDIDATES_PER_JOB
from roughselect.operators.selection import Settings
from roughselect.plans.numbering import number_rows
from roughselect.plans.reuse import cached, checkpoint, map_concurrently


def permute_labels(
    table: DecisionTable, n_runs: int, key: str = "row_id"
) -> list[DecisionTable]:
    """Return ``n_runs`` copies of an unweighted table, each with its labels permuted.

    In run ``r`` (1-based), the i-th row ordered by the MD5 of ``r:key`` takes the label of the i-th
    row ordered by the unique ``key``. Both orderings use range sorts and are joined on position.
    """
    table = table.packed()
    labels_df = number_rows(table.rows.select(key, "label"), [key], "position").drop(
        key
    )
    runs = [str(run) for run in range(1, n_runs + 1)]
    replicated_df = table.rows.withColumn(
        "run", F.explode(nested_literal(runs, "array<string>"))
    )
    sort_hash = F.unhex(F.md5(F.concat_ws(":", "run", key))).alias("draw")
    hashed_df = replicated_df.select("run", sort_hash, "features", "n_rows")
    numbered_df = number_rows(hashed_df, ["draw"], "position", within="run").drop(
        "draw"
    )
    permuted_df = checkpoint(
        numbered_df.join(labels_df.hint("merge"), "position").drop("position")
    )
    return [
        table.with_rows(permuted_df.where(F.col("run") == run).drop("run"))
        for run in runs
    ]


def run_permutation_test(
    table: DecisionTable, settings: Settings, n_runs: int
) -> DataFrame:
    """Count each feature's ``votes`` on the true labels (``run_no`` 0) and on each permutation.

    ``contribution`` is the total score lost by removing the feature from every selected subset
    that contains it.
    """
    plan = settings.plan(table.n_features)
    table = table.packed()
    tables = [table, *permute_labels(table, n_runs)]

    def count_votes(run: int) -> list[tuple]:
        votes, contributions = Counter(), Counter()
        for batch in batched(plan, BLOCKS_PER_PASS):
            for feature, loss in _compute_picked_feature_losses(
                tables[run], batch, settings.include_full
            ):
                votes[feature] += 1
                contributions[feature] += loss
        required_votes = settings.n_iterations
        return [
            (run, f, votes[f], votes[f] == required_votes, contributions[f])
            for f in table.all_features
        ]

    rows = chain.from_iterable(
        map_concurrently(table.spark, count_votes, range(len(tables)))
    )
    schema = "run_no int, feature int, votes int, selected boolean, contribution bigint"
    return create_literal_df(table.spark, rows, schema)


def _compute_picked_feature_losses(
    table: DecisionTable, plan: Sequence[Block], include_full: bool
) -> list[tuple[int, int]]:
    """Return each feature of each block's selected subset, with the score lost by removing it.

    The table is scanned once: the search and the losses are rolled up from the same block classes.
    """
    block_ids = {
        features: block_id
        for block_id, features in enumerate(get_distinct_blocks(plan))
    }
    block_id_by_key = {
        block[:3]: block_ids[feature_set(block.features)] for block in plan
    }
    classes = compute_plan_classes(table, plan)
    with cached(classes.rows):
        selected_reducts = (
            find_reducts_from_classes(classes, plan, include_full)
            .where("picked")
            .collect()
        )
        ablations = [
            (
                f,
                (
                    block_id_by_key[row.seed, row.iteration, row.block],
                    exclude_features(row.subset, f),
                ),
                row.pos_count,
            )
            for row in selected_reducts
            for f in row.subset
        ]
        ablated_scores = {}
        for batch in batched(
            sorted({candidate for _, candidate, _ in ablations}), CANDIDATES_PER_JOB
        ):
            scores = score_classes(classes.rolled_up(batch)).select(
                "set_id", "pos_count"
            )
            ablated_scores |= {
                batch[set_id]: count for set_id, count in scores.collect()
            }
    return [
        (feature, score - ablated_scores[candidate])
        for feature, candidate, score in ablations
    ]
