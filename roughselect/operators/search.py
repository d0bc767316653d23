"""Exact subset search within blocks of features.

A *reduct* is a candidate with the highest score and, among those, the fewest features.

Dropping a feature never increases ``pos_count``. A block's best score is therefore reached by one
of its largest candidates, and a smaller one can match it only if all of its candidate supersets do.
The search runs top-down from the largest candidates and prunes where that fails, which usually
means scoring about ``m`` of a block's ``2^m`` subsets. The table is scanned once to compute the
equivalence classes of the full blocks; every subset is rolled up from those.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roughselect.errors import SettingsError
from roughselect.functions.feature_sets import FeatureSet, feature_set, generate_subsets
from roughselect.functions.literals import nested_literal, create_literal_df
from roughselect.operators.decision_table import DecisionTable, KeyedRows
from roughselect.operators.frontier import Frontier
from roughselect.operators.measures import (
    weighted_count_if,
    score_classes,
    with_subsets,
)
from roughselect.plans.parallelism import fits_one_task, estimate_num_tasks
from roughselect.plans.reuse import cached, checkpoint

# Default limit for operators that must enumerate every subset. Pruned searches have no limit.
MAX_CANDIDATES = 1 << 22
# Caps the size of each job's literal and collected result. More candidates take more jobs.
CANDIDATES_PER_JOB = 1 << 15
_HOMES_PER_TASK = 64

Candidate = tuple[int, FeatureSet]


def count_candidates(width: int, include_full: bool = False) -> int:
    """Count the non-empty subsets of a block, excluding the full block unless ``include_full``."""
    return max(0, 2**width - (1 if include_full else 2))


def check_candidate_limit(n_candidates: int, limit: int = MAX_CANDIDATES) -> None:
    """Raise ``SettingsError`` if a search could have to score more than ``limit`` candidates."""
    if n_candidates > limit:
        raise SettingsError(
            f"the search has up to 2^{n_candidates.bit_length()} candidates, more than the "
            f"{limit:,} allowed; use more blocks, so that each has fewer features"
        )


def is_reduct(within: Sequence[str], score_col: str = "pos_count") -> Column:
    """Return whether a scored candidate is a reduct of its group, keyed by columns ``within``."""
    window = Window.partitionBy(*within).orderBy(F.desc(score_col), "n_features")
    return F.rank().over(window) == 1


def filter_reducts(
    scores: DataFrame, within: Sequence[str], score_col: str = "pos_count"
) -> DataFrame:
    """Return the reducts of each group of scored candidates, including all ties."""
    return (
        scores.withColumn("_reduct", is_reduct(within, score_col))
        .where("_reduct")
        .drop("_reduct")
    )


def find_top_subsets(
    block_classes: KeyedRows,
    blocks: Sequence[FeatureSet],
    *,
    include_full: bool = False,
    within_pct: int = 100,
    smallest_only: bool = False,
) -> DataFrame:
    """Return the candidates that reach ``within_pct`` percent of their block's best score.

    ``block_classes`` are the classes of ``blocks``, and ``block_id`` is an index into that list.
    With ``smallest_only``, only the smallest candidates are returned; at 100% these are the
    reducts. One score per evaluated candidate is collected to the driver, in bounded batches.
    """
    top_scores_by_block: list[dict[FeatureSet, int]] = [{} for _ in blocks]
    best_scores = [0] * len(blocks)

    def evaluate_candidates(candidates: Sequence[Candidate]) -> set[Candidate]:
        scored_candidates = []
        for batch in batched(candidates, CANDIDATES_PER_JOB):
            scores = score_classes(block_classes.rolled_up(batch)).select(
                "set_id", "pos_count"
            )
            scored_candidates += [
                (count, batch[set_id]) for set_id, count in scores.collect()
            ]
        accepted = set()
        for count, (block_id, subset) in sorted(scored_candidates, reverse=True):
            best_scores[block_id] = max(best_scores[block_id], count)
            if count > 0 and 100 * count >= within_pct * best_scores[block_id]:
                top_scores_by_block[block_id][subset] = count
                accepted.add((block_id, subset))
        return accepted

    with cached(block_classes.rows):
        _advance_frontiers(
            [Frontier(block, include_full, smallest_only) for block in blocks],
            evaluate_candidates,
        )

    records = []
    for block_id, (block, subset_scores) in enumerate(zip(blocks, top_scores_by_block)):
        if not subset_scores:
            # The best score is 0, so every candidate ties without having to be scored.
            sizes = range(1, len(block) + include_full)
            subset_scores = dict.fromkeys(
                generate_subsets(block, sizes[:1] if smallest_only else sizes), 0
            )
        min_size = min(map(len, subset_scores), default=0)
        records += [
            (block_id, subset, len(subset), count)
            for subset, count in subset_scores.items()
            if len(subset) == min_size or not smallest_only
        ]
    schema = "block_id int, subset array<int>, n_features int, pos_count bigint"
    spark = block_classes.rows.sparkSession
    batches = list(batched(records, CANDIDATES_PER_JOB)) or [()]
    return reduce(
        DataFrame.union, (create_literal_df(spark, batch, schema) for batch in batches)
    )


def search_table(
    table: DecisionTable,
    *,
    include_full: bool = False,
    within_pct: int = 100,
    smallest_only: bool = False,
) -> DataFrame:
    """Run :func:`find_top_subsets` on a single block containing all features."""
    return find_top_subsets(
        table.packed().classes([table.all_features]),
        [table.all_features],
        include_full=include_full,
        within_pct=within_pct,
        smallest_only=smallest_only,
    )


def find_approximate_reducts(
    table: DecisionTable, targets_pct: Sequence[int]
) -> DataFrame:
    """Find the smallest subsets that retain each ``target_pct`` of the full feature set's score."""
    if not all(0 < target <= 100 for target in targets_pct):
        raise SettingsError(f"targets must lie in 1..100, not {list(targets_pct)}")
    top_subsets = search_table(table, include_full=True, within_pct=min(targets_pct))
    full_count = F.max("pos_count").over(Window.partitionBy("block_id"))
    qualifying_subsets = (
        top_subsets.withColumn("full_count", full_count)
        .withColumn("target_pct", F.explode(nested_literal(targets_pct, "array<int>")))
        .where(100 * F.col("pos_count") >= F.col("target_pct") * F.col("full_count"))
    )
    min_size = F.min("n_features").over(Window.partitionBy("target_pct"))
    return (
        qualifying_subsets.withColumn("fewest", min_size)
        .where("n_features = fewest")
        .drop("fewest")
    )


def irreducible_reducts(table: DecisionTable) -> DataFrame:
    """Return every set that reaches the full score while no non-empty proper subset of it does."""
    lossless_subsets = search_table(table, include_full=True)
    unused_features = F.array_except(
        nested_literal(table.all_features, "array<int>"), "subset"
    )
    supersets = lossless_subsets.withColumn("spare", F.explode(unused_features)).select(
        F.array_sort(F.array_append("subset", F.col("spare"))).alias("subset")
    )
    return lossless_subsets.join(supersets, "subset", "left_anti")


def find_reducts_per_group(table: DecisionTable, by: Sequence[str]) -> DataFrame:
    """Find the reducts of each ``by`` group among the proper subsets of all features.

    The group is part of the class key, so a large group is spread over all tasks. Scores stay
    distributed regardless of the number of groups; only the subsets tied for a group's best score
    are collected.
    """
    if table.n_features < 2:
        raise SettingsError("a search needs at least two features")
    blocks = [table.all_features]
    classes = table.packed().classes(blocks, by)
    vectors = classes.rows.select(
        *by, F.array(*classes.codes).alias("features"), "label", "n_rows"
    )
    deduplicated_table = DecisionTable(vectors, classes.fields)
    top_subsets: DataFrame | None = None

    def evaluate_candidates(candidates: Sequence[Candidate]) -> set[Candidate]:
        nonlocal top_subsets
        has_best_score = F.col("pos_count") == F.max("pos_count").over(
            Window.partitionBy(*by)
        )
        for batch in batched(candidates, CANDIDATES_PER_JOB):
            is_small = fits_one_task(deduplicated_table.size * len(batch))
            chunks = [batch] if is_small else batched(batch, (len(batch) + 1) // 2)
            scores = reduce(
                DataFrame.union,
                (
                    _score_overlapping_candidates(deduplicated_table, chunk, by)
                    for chunk in chunks
                ),
            )
            if top_subsets is not None:
                scores = scores.unionByName(top_subsets)
            top_subsets = checkpoint(
                scores.withColumn("_tied", has_best_score).where("_tied").drop("_tied")
            )
        return {
            (0, tuple(row.subset))
            for row in top_subsets.select("subset").distinct().collect()
        }

    with cached(classes.rows):
        _advance_frontiers([Frontier(table.all_features)], evaluate_candidates)
    return filter_reducts(top_subsets, by)


def _score_overlapping_candidates(
    table: DecisionTable, candidates: Sequence[Candidate], by: Sequence[str]
) -> DataFrame:
    """Score ``candidates`` in each group, shuffling the rows only once where possible.

    Rows that differ in a feature common to all candidates never share a class, so partitioning by
    those features keeps each class within one task. This is skipped if skew would overload a task.
    """
    subsets = [subset for _, subset in candidates]
    n_keys = table.size * len(subsets)
    if not fits_one_task(n_keys):
        common_fields = [
            table.fields[feature] for feature in set(subsets[0]).intersection(*subsets)
        ]
        codes = [
            F.col("features")[index].bitwiseAND(mask) for index, mask in common_fields
        ]
        n_tasks = estimate_num_tasks(table.rows, n_keys)
        partition_key = F.pmod(
            F.xxhash64(F.lit(0), *by, *codes), F.lit(n_tasks * _HOMES_PER_TASK)
        )
        bucketed_df = table.rows.withColumn("_home", partition_key)
        (max_bucket_size,) = (
            bucketed_df.groupBy("_home").count().agg(F.max("count")).first()
        )
        if fits_one_task(max_bucket_size * len(subsets)):
            repartitioned_table = table.with_rows(
                bucketed_df.repartition(n_tasks, "_home")
            )
            classes = repartitioned_table.classes(subsets, [*by, "_home"])
            return _with_candidates(score_classes(classes, by), candidates)
    return _with_candidates(
        score_classes(table.sliced_classes(subsets, by), by), candidates
    )


def _advance_frontiers(
    frontiers: Sequence[Frontier],
    evaluate_candidates: Callable[[Sequence[Candidate]], Container[Candidate]],
) -> None:
    """Advance the frontiers of all blocks together, with one Spark job for each pass."""
    while unfinished := [
        i for i, frontier in enumerate(frontiers) if not frontier.done
    ]:
        subsets_by_block = {i: frontiers[i].offer() for i in unfinished}
        accepted = evaluate_candidates(
            [(i, subset) for i in subsets_by_block for subset in subsets_by_block[i]]
        )
        for i, subsets in subsets_by_block.items():
            frontiers[i].learn(
                {subset for subset in subsets if (i, subset) in accepted}
            )


def all_subset_classes(
    table: DecisionTable,
    blocks: Sequence[FeatureSet] | None = None,
    *,
    include_full: bool = False,
    by: Sequence[str] = (),
    limit: int = MAX_CANDIDATES,
) -> tuple[KeyedRows, list[Candidate]]:
    """Return the equivalence classes of every candidate of ``blocks``, and the candidate list.

    ``blocks`` defaults to a single block of all features. The roll-up takes two steps: first every
    subset of one half of a block, each combined with the entire other half, then the subsets of
    that other half. Each class of the block is thus replicated ``2^(m/2)`` times rather than
    ``2^m`` times before it is merged with others.
    """
    widths = [table.n_features] if blocks is None else map(len, blocks)
    check_candidate_limit(
        sum(count_candidates(width, include_full) for width in widths), limit
    )
    if blocks is None:
        table, blocks = table.packed(), [table.all_features]

    intermediate_ids: dict[Candidate, int] = {}
    candidates, final_rollups = [], []
    for block_id, block in enumerate(blocks):
        # Low-cardinality features are dropped last, since dropping them merges the fewest classes.
        deferred_features = sorted(block, key=lambda f: table.fields[f].n_bits)[
            : len(block) // 2
        ]
        for subset in generate_subsets(block, range(1, len(block) + include_full)):
            parent_id = intermediate_ids.setdefault(
                (block_id, feature_set([*subset, *deferred_features])),
                len(intermediate_ids),
            )
            candidates.append((block_id, subset))
            final_rollups.append((parent_id, subset))
    classes = table.classes(blocks, by).spread().rolled_up(list(intermediate_ids), by)
    return classes.rolled_up(final_rollups, by), candidates


def _with_candidates(scores: DataFrame, candidates: Sequence[Candidate]) -> DataFrame:
    block_ids = nested_literal([block_id for block_id, _ in candidates], "array<int>")
    scores_with_subsets = with_subsets(scores, [subset for _, subset in candidates])
    return scores_with_subsets.withColumn("block_id", block_ids[F.col("set_id")]).drop(
        "set_id"
    )


def score_all_subsets(
    table: DecisionTable,
    blocks: Sequence[FeatureSet] | None = None,
    *,
    include_full: bool = False,
    by: Sequence[str] = (),
    limit: int = MAX_CANDIDATES,
) -> DataFrame:
    """Score every candidate enumerated by :func:`all_subset_classes`."""
    classes, candidates = all_subset_classes(
        table, blocks, include_full=include_full, by=by, limit=limit
    )
    return _with_candidates(score_classes(classes, by), candidates)


def variable_precision_reducts(
    table: DecisionTable, majority_pct: int, limit: int = MAX_CANDIDATES
) -> DataFrame:
    """Return the best proper subsets of each size, using a score that tolerates label noise.

    ``tolerant_count`` counts all rows of the classes whose majority label covers at least
    ``majority_pct`` percent of the class. Adding a feature can lower it, so no subset can be pruned.
    """
    class_label_counts, candidates = all_subset_classes(
        table, by=["label"], limit=limit
    )
    classes = class_label_counts.rows.groupBy(*class_label_counts.key).agg(
        F.sum("n_rows").alias("n_rows"), F.max("n_rows").alias("majority")
    )
    meets_threshold = 100 * F.col("majority") >= majority_pct * F.col("n_rows")
    scores = classes.groupBy("set_id").agg(
        weighted_count_if(meets_threshold).alias("tolerant_count")
    )
    is_best_overall = is_reduct(["block_id"], "tolerant_count")
    ranked_df = _with_candidates(scores, candidates).withColumn(
        "is_reduct", is_best_overall
    )
    return filter_reducts(ranked_df, ["block_id", "n_features"], "tolerant_count")
