"""Pairwise feature metrics: synergy in predicting the label, and redundancy between features.

The number of pairs depends only on the number of columns. Each row updates one counter per pair
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import FeatureSet, generate_subsets
from roughselect.operators.decision_table import DecisionTable
from roughselect.operators.measures import weighted_count_if, with_subsets
from roughselect.plans.joins import lookup_join
from roughselect.plans.reuse import checkpoint


def feature_pairs(table: DecisionTable) -> list[FeatureSet]:
    """Return all pairs of the table's features, each in ascending order."""
    return generate_subsets(table.all_features, [2])


def _with_pair_features(classes: DataFrame, pairs: list[FeatureSet]) -> DataFrame:
    renamed_df = with_subsets(classes, pairs).withColumnsRenamed(
        {"key_0": "code_a", "key_1": "code_b"}
    )
    return renamed_df.withColumns(
        {"feature_a": F.col("subset")[0], "feature_b": F.col("subset")[1]}
    )


def compute_pair_synergy(table: DecisionTable) -> DataFrame:
    """Compute ``pos_count`` and ``joint_only`` for each feature pair.

    ``joint_only`` counts rows whose label is determined by the pair but by neither feature alone.
    """
    pairs = feature_pairs(table.plain())
    single_classes = table.classes(generate_subsets(table.all_features, [1])).rows
    certain_codes = checkpoint(
        single_classes.where(F.col("label").isNotNull()).select("set_id", "key_0")
    )
    classes = _with_pair_features(table.classes(pairs).rows, pairs)
    for side in "ab":
        join_keys = [f"feature_{side}", f"code_{side}"]
        flags_df = certain_codes.toDF(*join_keys).withColumn(
            f"settled_{side}", F.lit(True)
        )
        classes = lookup_join(classes, flags_df, join_keys, "left")
    is_certain = F.col("label").isNotNull()
    is_joint_only = (
        is_certain & F.col("settled_a").isNull() & F.col("settled_b").isNull()
    )
    return classes.groupBy("feature_a", "feature_b").agg(
        weighted_count_if(is_certain).alias("pos_count"),
        weighted_count_if(is_joint_only).alias("joint_only"),
    )


def compute_redundancy(table: DecisionTable) -> DataFrame:
    """For each ordered pair, count the rows where ``given_feature`` determines ``target_feature``.

    The target is ``redundant`` if this holds for all rows. Both directions are derived from the
    same counts.
    """
    pairs = feature_pairs(table.plain())
    both_directions = F.expr(
        "stack(2, feature_a, feature_b, code_a, feature_b, feature_a, code_b) "
        "AS (given_feature, target_feature, given_code)"
    )
    given_codes = (
        _with_pair_features(table.classes(pairs).rows, pairs)
        .select(both_directions, "n_rows")
        .groupBy("given_feature", "target_feature", "given_code")
        .agg(F.sum("n_rows").alias("n_rows"), (F.count("*") == 1).alias("fixes_target"))
    )
    return given_codes.groupBy("given_feature", "target_feature").agg(
        weighted_count_if(F.col("fixes_target")).alias("n_determined"),
        F.bool_and("fixes_target").alias("redundant"),
    )
