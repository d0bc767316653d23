"""Projections of a decision table onto subsets of its features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.functions.arrays import take
from roughselect.functions.feature_sets import FeatureSet
from roughselect.operators.decision_table import DecisionTable, validate_feature_indices
from roughselect.operators.measures import with_subsets


def project_features(
    df: DataFrame, features: Sequence[int], n_features: int
) -> DataFrame:
    """Select the given indices from the ``features`` array column, in the given order."""
    validate_feature_indices(features, n_features)
    return df.withColumn("features", take(F.col("features"), features))


def project_blocks(table: DecisionTable, blocks: Sequence[FeatureSet]) -> DataFrame:
    """Build a weighted decision table per block: ``set_id``, ``codes``, ``label``, ``n_rows``."""
    counts = table.plain().classes(blocks, by=["label"])
    codes = F.slice(F.array(*counts.codes), 1, F.col("n_features")).cast("array<int>")
    counts_with_subsets = with_subsets(counts.rows, blocks)
    return counts_with_subsets.select("set_id", codes.alias("codes"), "label", "n_rows")
