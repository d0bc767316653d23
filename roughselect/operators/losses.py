"""Leave-one-out feature losses: how much the score decreases when each feature is dropped.

With only one feature dropped, nearly every row is its own equivalence class, so scoring those sets
directly would shuffle the table once per feature. Instead, features are processed in groups, and
the distinct rows are shuffled once per group, keyed by the features *outside* it. Partitions with
a single label cannot be affected by the group and are filtered out, which usually removes most
rows. The rest are already co-located and are regrouped for each feature without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import FeatureSet
from roughselect.functions.literals import nested_literal
from roughselect.operators.decision_table import (
    DecisionTable,
    KeyedRows,
    unique_label_or_null,
)
from roughselect.operators.measures import weighted_count_if, score_classes

# Bounds the window partition size: only about a million distinct rows can differ in this many bits.
MAX_GROUP_BITS = 20


def compute_feature_losses(table: DecisionTable, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``pos_without`` and ``loss`` for each ``feature`` and ``by`` group."""
    table = table.packed()
    distinct_rows = table.classes([table.all_features], by).checkpointed()

    feature_col = F.explode(nested_literal(table.all_features, "array<int>")).alias(
        "feature"
    )
    partial_dfs = [
        score_classes(distinct_rows, by).select(
            "*", feature_col, F.lit(0).alias("loss")
        )
    ]
    groups, wide_features = _group_features(table)
    if groups:
        partial_dfs.append(
            _aggregate_losses(
                _find_conflicting_rows(distinct_rows, groups, by),
                by,
                together=["outside"],
            )
        )
    if wide_features:
        exploded_df = distinct_rows.rows.withColumn(
            "feature", F.explode(nested_literal(wide_features, "array<int>"))
        )
        partial_dfs.append(_aggregate_losses(distinct_rows.with_rows(exploded_df), by))

    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_dfs
    )
    return combined_df.groupBy(*by, "feature").agg(
        F.max("n_rows").alias("n_rows"),
        (F.max("pos_count") - F.sum("loss")).alias("pos_without"),
        F.sum("loss").alias("loss"),
    )


def _group_features(table: DecisionTable) -> tuple[list[FeatureSet], list[int]]:
    """Return feature groups of at most ``MAX_GROUP_BITS`` bits, and features too wide to group."""
    groups: list[FeatureSet] = []
    wide_features, used_bits = [], 0
    for feature, field in enumerate(table.fields):
        bits = field.n_bits
        if bits > MAX_GROUP_BITS:
            wide_features.append(feature)
        elif groups and used_bits + bits <= MAX_GROUP_BITS:
            groups[-1] += (feature,)
            used_bits += bits
        else:
            groups.append((feature,))
            used_bits = bits
    return groups, wide_features


def _build_exclusion_masks(
    distinct_rows: KeyedRows, groups: Sequence[FeatureSet]
) -> Column:
    """Build, for each group, the bitmasks that select all features outside it."""
    all_features = set(range(len(distinct_rows.fields)))
    masks = [distinct_rows.masks(0, all_features - set(group)) for group in groups]
    return nested_literal(masks, "array<array<bigint>>")


def _find_conflicting_rows(
    distinct_rows: KeyedRows, groups: Sequence[FeatureSet], by: Sequence[str]
) -> KeyedRows:
    """For each ``feature``, return the rows with a label conflict once its whole group is dropped.

    The result is partitioned by ``outside``, a hash of the features outside the group. A hash
    collision only retains extra rows.
    """
    group_masks = F.posexplode(_build_exclusion_masks(distinct_rows, groups)).alias(
        "group", "masks"
    )
    partition_key = F.xxhash64(*by, "group", *distinct_rows.masked_codes("masks"))
    window = Window.partitionBy("outside")
    labels_differ = F.min("label").over(window) != F.max("label").over(window)
    has_conflict = labels_differ | F.bool_or(F.col("label").isNull()).over(window)
    return distinct_rows.with_rows(
        distinct_rows.rows.select("*", group_masks)
        .withColumn("outside", partition_key)
        .withColumn("contested", has_conflict)
        .where("contested")
        .withColumn(
            "feature",
            F.explode(nested_literal(groups, "array<array<int>>")[F.col("group")]),
        )
    )


def _aggregate_losses(
    exploded_rows: KeyedRows, by: Sequence[str], together: Sequence[str] = ()
) -> DataFrame:
    """Count the rows that leave the positive region when their ``feature`` is dropped.

    Adding the ``together`` columns to the grouping key lets Spark reuse a partitioning on them.
    """
    masks = _build_exclusion_masks(
        exploded_rows, [(feature,) for feature in range(len(exploded_rows.fields))]
    )
    return (
        exploded_rows.rows.withColumn("masks", masks[F.col("feature")])
        .groupBy(*by, *together, "feature", *exploded_rows.masked_codes("masks"))
        .agg(
            weighted_count_if(F.col("label").isNotNull()).alias("n_rows"),
            unique_label_or_null().alias("label"),
        )
        .groupBy(*by, "feature")
        .agg(weighted_count_if(F.col("label").isNull()).alias("loss"))
    )
