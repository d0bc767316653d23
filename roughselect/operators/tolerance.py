"""Dependency under the tolerance relation, where a missing value matches any code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.errors import SettingsError
from roughselect.functions.binning import MISSING_CODE
from roughselect.functions.feature_sets import FeatureSet
from roughselect.functions.literals import nested_literal
from roughselect.operators.decision_table import DecisionTable, unique_label_or_null
from roughselect.plans.bounds import collect_settings
from roughselect.plans.joins import lookup_join
from roughselect.plans.reuse import checkpoint

_PATTERN_BITS = 63


def tolerant_dependency(table: DecisionTable, features: FeatureSet) -> DataFrame:
    """Return each label's ``n_rows`` and its strict and tolerant positive region counts.

    ``strict_count`` treats -1 as an ordinary code. ``tolerant_count`` counts a row only if all
    compatible rows share its label. Rows are compatible if they agree wherever both have a value.

    Compatibility is not transitive, so it has no equivalence classes. For a given pair of
    missingness patterns, however, it reduces to equality on the features present in both. Each
    strict class is therefore projected once per distinct pattern, the projections are aggregated,
    and an equi-join finds the conflicts.
    """
    if len(features) > _PATTERN_BITS:
        raise SettingsError(
            f"a pattern of known values holds at most {_PATTERN_BITS} features"
        )
    classes_by_label = table.plain().classes([features], by=["label"]).checkpointed()
    code_cols = classes_by_label.codes
    present_mask = sum(
        (F.col(code) != MISSING_CODE).cast("long") * (1 << i)
        for i, code in enumerate(code_cols)
    )
    classes_df = checkpoint(
        classes_by_label.merged().rows.withColumn("pattern", present_mask)
    )
    pattern_rows = collect_settings(
        classes_df.select("pattern").distinct(), "patterns of known values"
    )
    patterns = [row.pattern for row in pattern_rows]

    shared_mask = F.col("pattern").bitwiseAND(F.col("other_pattern"))
    masked_codes = {
        f"seen_{i}": F.getbit(shared_mask, F.lit(i)) * F.col(code)
        for i, code in enumerate(code_cols)
    }
    other_pattern = F.explode(nested_literal(patterns, "array<bigint>"))
    projections_df = classes_df.withColumn("other_pattern", other_pattern).withColumns(
        masked_codes
    )
    compatible_labels_df = projections_df.groupBy(
        F.col("other_pattern").alias("pattern"),
        F.col("pattern").alias("other_pattern"),
        *masked_codes,
    ).agg(unique_label_or_null().alias("their_label"))

    is_consistent = F.col("label").isNotNull()
    conflicts_df = lookup_join(
        projections_df.where(is_consistent),
        compatible_labels_df,
        ["pattern", "other_pattern", *masked_codes],
        "left_semi",
        ~F.col("their_label").eqNullSafe(F.col("label")),
    )
    conflicting_classes_df = conflicts_df.select(
        *code_cols, "label", "n_rows"
    ).distinct()
    counts_df = (
        classes_by_label.rows.selectExpr(
            "label", "n_rows", "0 AS strict_count", "0 AS tolerant_count"
        )
        .union(
            classes_df.where(is_consistent).selectExpr("label", "0", "n_rows", "n_rows")
        )
        .union(conflicting_classes_df.selectExpr("label", "0", "0", "-n_rows"))
    )
    return counts_df.groupBy("label").agg(
        *(F.sum(name).alias(name) for name in counts_df.columns[1:])
    )
