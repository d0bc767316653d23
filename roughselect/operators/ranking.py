"""Univariate feature ranking, the usual alternative to subset search."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import feature_set
from roughselect.functions.literals import create_literal_df
from roughselect.operators.decision_table import DecisionTable
from roughselect.operators.measures import collect_pos_counts
from roughselect.plans.reuse import cached

_PREFIXES_PER_PASS = 8


def information_gain(table: DecisionTable, decimals: int = 9) -> DataFrame:
    """Compute each ``feature``'s ``info_gain``: its mutual information with the label, in bits.

    The gain is a signed sum of ``n log n`` over the joint counts, the code and label marginals and
    the grand total. Rounding masks summation-order error, so that equally good features tie.
    """
    joint_counts = table.classes(
        [(feature,) for feature in table.all_features], by=["label"]
    ).rows
    grouping_sets = [
        ["set_id", *cols] for cols in (["key_0", "label"], ["key_0"], ["label"], [])
    ]
    counts = joint_counts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("n_rows").alias("n")
    )
    sign = F.when(F.isnull("key_0") == F.isnull("label"), 1).otherwise(-1)
    gain = F.round(F.sum(sign * F.col("n") * F.log2("n")) / F.max("n"), decimals)
    return counts.groupBy(F.col("set_id").alias("feature")).agg(gain.alias("info_gain"))


def compute_prefix_scores(
    table: DecisionTable, ranked_features: Sequence[int]
) -> list[int]:
    """Return the score of each non-empty prefix of ``ranked_features``.

    Scores are non-decreasing, so once a prefix reaches the full score, longer ones need no scan.
    """
    prefixes = [
        feature_set(ranked_features[:end]) for end in range(1, len(ranked_features) + 1)
    ]
    full_count = collect_pos_counts(table, [feature_set(ranked_features)])[
        feature_set(ranked_features)
    ]
    scores: list[int] = []
    for batch in batched(prefixes, _PREFIXES_PER_PASS):
        if full_count in scores:
            break
        scores += collect_pos_counts(table, batch).values()
    return scores + [full_count] * (len(ranked_features) - len(scores))


def rank_by_gain(table: DecisionTable) -> DataFrame:
    """Rank features by descending gain, then by index, with the prefix score at each rank.

    ``kept`` marks the shortest prefix that reaches the score of the full feature set.
    """
    table = table.packed()
    with cached(table.rows):
        gains = dict.fromkeys(table.all_features, 0.0) | dict(
            information_gain(table).collect()
        )
        ranked_features = sorted(gains, key=lambda feature: (-gains[feature], feature))
        scores = compute_prefix_scores(table, ranked_features)
    n_selected = scores.index(scores[-1]) + 1
    rows = [
        (feature, gains[feature], rank, score, rank <= n_selected)
        for rank, (feature, score) in enumerate(zip(ranked_features, scores), 1)
    ]
    schema = "feature int, info_gain double, place int, pos_count bigint, kept boolean"
    return create_literal_df(table.spark, rows, schema)
