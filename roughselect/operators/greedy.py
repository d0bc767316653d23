"""Greedy searches for tables that are too wide for exhaustive search.

Each step runs one Spark job that scores all of its candidates on a packed, deduplicated copy of the
table. Only one score per candidate is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import (
    FeatureSet,
    feature_set,
    generate_subsets,
    exclude_features,
)
from roughselect.functions.literals import nested_literal
from roughselect.operators.bins import Bins
from roughselect.operators.decision_table import DecisionTable, unique_label_or_null
from roughselect.operators.extensions import NO_FEATURE, compute_extension_scores
from roughselect.operators.measures import (
    count_confused_pairs,
    collect_pos_counts,
    score_classes,
)
from roughselect.plans.joins import lookup_join
from roughselect.plans.parallelism import n_cores, repartition_aggregate
from roughselect.plans.reuse import cached, checkpoint

# Fixed overhead dominates a job's runtime up to roughly this many class keys per core.
_CHEAP_KEYS_PER_CORE = 150_000
_MAX_LOOKAHEAD = 6
_CONFLICT = -(2**63)


class ForwardStep(NamedTuple):
    """A feature added by forward selection and the resulting score."""

    feature: int
    pos_count: int


class EliminationStep(NamedTuple):
    """A feature tested by backward elimination and the score without it."""

    feature: int
    pos_without: int
    kept: bool


class Cut(NamedTuple):
    """A selected bin edge and the number of differently labelled pairs not yet separated."""

    feature: int
    edge: float
    pairs_left: int


@contextmanager
def _cached_compact_table(table: DecisionTable) -> Iterator[DecisionTable]:
    compact_table = table.packed().compacted()
    with cached(compact_table.rows):
        yield compact_table


def _cheap_key_limit(table: DecisionTable) -> int:
    return _CHEAP_KEYS_PER_CORE * n_cores(table.rows)


def forward_selection(table: DecisionTable) -> list[ForwardStep]:
    """Add the best feature (lowest index on ties) until the score matches that of all features."""

    def choose_by_pos_count(
        remaining_table: DecisionTable, current: FeatureSet
    ) -> ForwardStep:
        best = min(
            _score_candidate_features(remaining_table, current),
            key=lambda row: (-row.pos_count, row.feature),
        )
        return ForwardStep(best.feature, best.pos_count)

    with _cached_compact_table(table) as compact_table:
        return _add_features_greedily(compact_table, choose_by_pos_count)


def _score_candidate_features(table: DecisionTable, current: FeatureSet) -> list[Row]:
    """Score ``current`` extended by each remaining ``feature``, shuffling the rows only once."""
    scores = compute_extension_scores(table, [current], table.all_features)
    return scores.where(F.col("feature") != NO_FEATURE).collect()


def _add_features_greedily(
    table: DecisionTable,
    choose_feature: Callable[[DecisionTable, FeatureSet], ForwardStep],
) -> list[ForwardStep]:
    """Add features selected by ``choose_feature`` until the score matches that of all features.

    A row in the positive region stays there as features are added. Once such rows are the majority
    they are filtered out, so later steps, which have many classes, scan only the boundary region.
    """
    score_bounds = sorted(
        score_classes(table.classes([(), table.all_features])).collect()
    )
    if not score_bounds:
        return []
    n_rows = score_bounds[0].n_rows
    pos_count = score_bounds[0].pos_count
    target = score_bounds[1].pos_count
    current: FeatureSet = ()
    steps, n_excluded = [], 0
    while pos_count < target:
        n_boundary = n_rows - pos_count
        n_positive = pos_count - n_excluded
        if (
            n_positive > n_boundary
            and n_positive * table.n_features > _cheap_key_limit(table)
        ):
            table = _get_boundary_rows(table, current)
            n_excluded = pos_count
        feature, step_pos_count = choose_feature(table, current)
        current = (*current, feature)
        pos_count = n_excluded + step_pos_count
        steps.append(ForwardStep(feature, pos_count))
    return steps


def _get_boundary_rows(table: DecisionTable, features: FeatureSet) -> DecisionTable:
    keyed = table.keyed([features])
    boundary_keys = (
        keyed.merged().rows.where(F.col("label").isNull()).select(*keyed.codes)
    )
    rows = lookup_join(keyed.rows, boundary_keys, keyed.codes, "left_semi")
    return table.with_rows(checkpoint(rows.drop(*keyed.key)))


def backward_elimination(table: DecisionTable) -> list[EliminationStep]:
    """Test each feature once, from last to first, and drop it if the score does not decrease.

    Features are processed in groups. A row that is in the positive region without the whole group
    stays there in each of the group's trials, so a large table is shuffled once per group and only
    its boundary rows are rescored. When there are few of those, a single job scores every possible
    outcome of several trials.
    """
    current, steps = table.all_features, []
    with _cached_compact_table(table) as compact_table:
        n_distinct, n_rows = _count_rows_and_weight(compact_table)
        target = collect_pos_counts(compact_table, [current])[current]
        for group in batched(table.all_features[::-1], _MAX_LOOKAHEAD):
            remaining_table, n_remaining, remaining_weight = (
                compact_table,
                n_distinct,
                n_rows,
            )
            if _lookahead_depth(compact_table, n_distinct) < len(group):
                remaining_table = _get_boundary_rows(
                    compact_table, feature_set({*current} - {*group})
                )
                n_remaining, remaining_weight = _count_rows_and_weight(remaining_table)
            for batch in batched(group, _lookahead_depth(compact_table, n_remaining)):
                removal_sets = generate_subsets(batch, range(1, len(batch) + 1))
                sets = [
                    feature_set({*current} - {*removed}) for removed in removal_sets
                ]
                pos_counts = collect_pos_counts(remaining_table, sets)
                for feature in batch:
                    score = (
                        n_rows
                        - remaining_weight
                        + pos_counts[exclude_features(current, feature)]
                    )
                    steps.append(EliminationStep(feature, score, kept=score < target))
                    if not steps[-1].kept:
                        current = exclude_features(current, feature)
    return steps


def _count_rows_and_weight(table: DecisionTable) -> tuple[int, int]:
    """Return the table's row count and its total weight (the sum of ``n_rows``)."""
    n_distinct, n_rows = table.rows.agg(F.count("*"), F.sum("n_rows")).first()
    return n_distinct, n_rows or 0


def _lookahead_depth(table: DecisionTable, n_distinct: int) -> int:
    """Return how many trials one job can cheaply score in full on ``n_distinct`` rows."""
    return max(1, (_cheap_key_limit(table) // max(1, n_distinct)).bit_length())


def find_greedy_reduct(table: DecisionTable) -> FeatureSet:
    """Find a small, non-redundant feature set with the same score as all features.

    Each step evaluates every remaining feature and adds the one that leaves the fewest confused
    pairs, breaking ties by lowest index. This heuristic also works in the early steps, where every
    ``pos_count`` is near 0. Redundant features are then pruned. Rows that conflict on all features
    only need to be distinguished from the positive region, so they share one sentinel label.
    """
    table = table.packed()
    resolved_label = F.coalesce(unique_label_or_null().cast("long"), F.lit(_CONFLICT))
    distinct_df = repartition_aggregate(
        table.rows.groupBy("features").agg(resolved_label.alias("label"))
    )
    with cached(distinct_df.withColumn("n_rows", F.lit(1).cast("long"))) as rows:
        distinct_table = table.with_rows(rows)
        steps = _add_features_greedily(distinct_table, _choose_by_fewest_confused_pairs)
        return feature_set(
            _prune_redundant_features(
                distinct_table, tuple(step.feature for step in steps)
            )
        )


def _choose_by_fewest_confused_pairs(
    table: DecisionTable, current: FeatureSet
) -> ForwardStep:
    best = min(
        _score_candidate_features(table, current),
        key=lambda row: (row.pairs_confused, row.feature),
    )
    return ForwardStep(best.feature, best.pos_count)


def _prune_redundant_features(table: DecisionTable, features: FeatureSet) -> FeatureSet:
    """Drop redundant features. A required feature stays required, so it is never retested."""
    candidates = features
    while candidates:
        scores = collect_pos_counts(
            table,
            [
                features,
                *(exclude_features(features, feature) for feature in candidates),
            ],
        )
        candidates = tuple(
            f
            for f in candidates
            if scores[exclude_features(features, f)] == scores[features]
        )
        if candidates:
            features, candidates = (
                exclude_features(features, candidates[0]),
                candidates[1:],
            )
    return features


def select_cuts(records: DataFrame, candidate_bins: Bins, max_cuts: int) -> list[Cut]:
    """Greedily select the edges of ``candidate_bins`` that separate the most remaining pairs.

    Ties are broken by lowest feature index, then lowest edge. Each edge is treated as a binary
    feature. The records are scanned once and aggregated into counts per cell of the grid formed by
    all candidate edges.
    """
    cuts = [
        (feature, k)
        for feature, edges in enumerate(candidate_bins.edges)
        for k in range(len(edges))
    ]
    if not cuts:
        return []
    cell_counts = records.groupBy(candidate_bins.codes().alias("cell"), "label").count()
    above_cut_flags = F.transform(
        nested_literal(cuts, "array<array<int>>"),
        lambda cut: F.col("cell")[cut[0]] > cut[1],
    ).cast("array<int>")
    binarized_df = cell_counts.select(
        above_cut_flags.alias("features"), "label", F.col("count").alias("n_rows")
    )
    table = DecisionTable.of(binarized_df, len(cuts), [(0, 1)] * len(cuts)).packed()
    table = table.with_rows(checkpoint(table.rows))

    selected_ids: FeatureSet = ()
    selected_cuts: list[Cut] = []
    while len(selected_cuts) < max_cuts:
        # List the current selection first so it wins the tie when no cut reduces the pair count.
        sets = [
            selected_ids,
            *(
                (*selected_ids, cut)
                for cut in table.all_features
                if cut not in selected_ids
            ),
        ]
        best = (
            count_confused_pairs(table, sets).sort("pairs_confused", "set_id").first()
        )
        if best is None or best.set_id == 0:
            break
        selected_ids = sets[best.set_id]
        feature, k = cuts[selected_ids[-1]]
        selected_cuts.append(
            Cut(feature, candidate_bins.edges[feature][k], int(best.pairs_confused))
        )
    return selected_cuts
