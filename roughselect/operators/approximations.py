"""Row-level equivalence classes and rough-set approximations.

The operators aggregate by class and join the result back to the rows. A window partitioned by
class would be more concise, but is prone to skew: the largest class would run in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import FeatureSet
from roughselect.operators.decision_table import DecisionTable, unique_label_or_null
from roughselect.operators.measures import with_class_size
from roughselect.plans.joins import lookup_join


def indiscernibility_classes(
    table: DecisionTable, features: FeatureSet, id_col: str
) -> DataFrame:
    """Add ``class_id`` (minimum row ID) and ``class_size``, grouping rows by ``features``."""
    keyed = table.suited_to([features]).keyed([features])
    return _with_class_id_and_size(keyed.rows, keyed.codes, id_col).drop(*keyed.key)


def decision_classes(table: DecisionTable, id_col: str) -> DataFrame:
    """Add ``class_id`` (minimum row ID) and ``class_size``, grouping rows by label."""
    return _with_class_id_and_size(table.rows, ["label"], id_col)


def _with_class_id_and_size(
    df: DataFrame, key_cols: Sequence[str], id_col: str
) -> DataFrame:
    classes_df = df.groupBy(*key_cols).agg(
        F.min(id_col).alias("class_id"), F.sum("n_rows").alias("class_size")
    )
    return lookup_join(df, classes_df, key_cols)


def lower_approximation(
    table: DecisionTable, features: FeatureSet, id_col: str
) -> DataFrame:
    """Return rows whose class under ``features`` has a single label, with their ``class_id``."""
    keyed = table.suited_to([features]).keyed([features])
    classes_df = keyed.rows.groupBy(*keyed.codes).agg(
        F.min(id_col).alias("class_id"), unique_label_or_null().alias("label")
    )
    pure_classes_df = classes_df.where(F.col("label").isNotNull()).drop("label")
    return lookup_join(keyed.rows, pure_classes_df, keyed.codes).drop(*keyed.key)


def rough_membership(table: DecisionTable, features: FeatureSet) -> DataFrame:
    """Add ``class_size`` and ``membership``, the fraction of the row's class with its label."""
    keyed = table.suited_to([features]).keyed([features])
    label_counts_df = with_class_size(keyed.merged(by=["label"]))
    join_keys = [*keyed.codes, "label"]
    membership = (F.col("n_rows") / F.col("class_size")).alias("membership")
    membership_df = label_counts_df.select(*join_keys, "class_size", membership)
    return lookup_join(keyed.rows, membership_df, join_keys).drop(*keyed.key)


def find_conflicting_classes(table: DecisionTable, id_col: str) -> DataFrame:
    """Return label statistics for classes that have multiple labels under the full feature set.

    ``top_label`` is the most frequent label, the lowest on ties. ``n_dissenting`` counts the rows
    with any other label.
    """
    keyed = table.packed().keyed([table.all_features])
    label_counts_df = keyed.rows.groupBy(*keyed.codes, "label").agg(
        F.sum("n_rows").alias("n_rows"), F.min(id_col).alias("class_id")
    )
    classes_df = label_counts_df.groupBy(*keyed.codes).agg(
        F.min("class_id").alias("class_id"),
        F.sum("n_rows").alias("n_rows"),
        F.count("*").cast("int").alias("n_labels"),
        F.min_by("label", F.struct(-F.col("n_rows"), "label")).alias("top_label"),
        (F.sum("n_rows") - F.max("n_rows")).alias("n_dissenting"),
    )
    return classes_df.where(F.col("n_labels") > 1).drop(*keyed.codes)
