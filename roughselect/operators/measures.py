"""Measures of how well feature sets determine the label.

The main measure is ``pos_count``, the size of the positive region: the rows whose equivalence class
has a single label. Each function scores a list of sets in one query plan and identifies each set by
``set_id``, its index in that list.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import FeatureSet, feature_set
from roughselect.functions.literals import nested_literal
from roughselect.operators.decision_table import DecisionTable, KeyedRows
from roughselect.operators.extensions import NO_FEATURE, compute_extension_scores
from roughselect.plans.joins import lookup_join

PAIR_COUNT_TYPE = "decimal(38,0)"


def score_classes(classes: KeyedRows, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_classes``, ``n_rows`` and ``pos_count`` per feature set and ``by`` group."""
    return classes.rows.groupBy(*by, "set_id").agg(
        F.count("*").alias("n_classes"),
        F.sum("n_rows").alias("n_rows"),
        weighted_count_if(F.col("label").isNotNull()).alias("pos_count"),
    )


def weighted_count_if(condition: Column, weight: str = "n_rows") -> Column:
    """Return an aggregate that sums ``weight`` over rows matching ``condition`` (0 if none do)."""
    return F.sum(F.when(condition, F.col(weight)).otherwise(0))


def with_subsets(scores: DataFrame, sets: Sequence[FeatureSet]) -> DataFrame:
    """Add ``subset``, the features of each ``set_id``, and its size ``n_features``."""
    subset_df = scores.withColumn(
        "subset", nested_literal(sets, "array<array<int>>")[F.col("set_id")]
    )
    return subset_df.withColumn("n_features", F.size("subset"))


def compute_dependency(
    table: DecisionTable, sets: Sequence[FeatureSet], by: Sequence[str] = ()
) -> DataFrame:
    """Score ``sets`` and add ``gamma``, the fraction of rows in the positive region."""
    scores = score_classes(table.suited_to(sets).sliced_classes(sets, by), by)
    return with_subsets(scores, sets).withColumn(
        "gamma", F.col("pos_count") / F.col("n_rows")
    )


def collect_pos_counts(
    table: DecisionTable, sets: Iterable[FeatureSet]
) -> dict[FeatureSet, int]:
    """Collect each set's ``pos_count`` to the driver so a search can choose its next step."""
    unique_sets = list(dict.fromkeys(sets))
    scores = score_classes(table.suited_to(unique_sets).sliced_classes(unique_sets))
    counts = dict(scores.select("set_id", "pos_count").collect())
    return {
        features: counts.get(set_id, 0) for set_id, features in enumerate(unique_sets)
    }


def with_complement(scores: DataFrame, table: DecisionTable) -> DataFrame:
    """Add ``complement``: the rows outside each label's lower approximation, summed over labels.

    It decreases as ``pos_count`` increases, so maximising it finds the least informative sets.
    """
    n_labels = table.rows.select("label").distinct().count()
    return scores.withColumn(
        "complement", n_labels * F.col("n_rows") - F.col("pos_count")
    )


def score_extensions(
    table: DecisionTable, current: FeatureSet, pool: Iterable[int] | None = None
) -> DataFrame:
    """Return the extended subset, its score and ``gain`` for each ``feature`` not in ``current``.

    Candidate features come from ``pool``, which defaults to all features in the table.
    """
    return score_set_extensions(
        table, [current], table.all_features if pool is None else pool
    )


def score_set_extensions(
    table: DecisionTable, sets: Sequence[FeatureSet], pool: Iterable[int]
) -> DataFrame:
    """Compute :func:`score_extensions` for multiple sets, identified by ``set_id``."""
    sets, pool = list(map(feature_set, sets)), feature_set(pool)
    extended_sets = [
        feature_set([*current, feature]) for current in sets for feature in pool
    ]
    scores = compute_extension_scores(
        table.suited_to([*sets, *extended_sets]), sets, pool
    )
    # Each window partition holds one score per feature plus the base set's, which is the minimum.
    gain = F.col("pos_count") - F.min("pos_count").over(Window.partitionBy("set_id"))
    extensions_df = scores.withColumn("gain", gain).where(
        F.col("feature") != NO_FEATURE
    )
    current = nested_literal(sets, "array<array<int>>")[F.col("set_id")]
    subset = F.sort_array(F.array_append(current, F.col("feature")))
    return extensions_df.select(
        "set_id",
        "n_classes",
        "n_rows",
        "pos_count",
        subset.alias("subset"),
        F.size(subset).alias("n_features"),
        (F.col("pos_count") / F.col("n_rows")).alias("gamma"),
        "feature",
        "gain",
    )


def approximation_quality(
    table: DecisionTable, sets: Sequence[FeatureSet]
) -> DataFrame:
    """Compute the lower and upper approximation sizes and their ratio for each set and label."""
    label_counts = table.suited_to(sets).sliced_classes(sets, by=["label"])
    class_size_df = with_class_size(label_counts)
    approximation_df = class_size_df.groupBy("set_id", "label").agg(
        weighted_count_if(F.col("n_rows") == F.col("class_size")).alias("n_lower"),
        F.sum("class_size").alias("n_upper"),
    )
    lower, upper = F.col("n_lower"), F.col("n_upper")
    return approximation_df.withColumns(
        {"n_boundary": upper - lower, "accuracy": lower / upper}
    )


def with_class_size(label_counts: KeyedRows) -> DataFrame:
    """Add ``class_size`` to per-label class counts. Each window partition has one row per label."""
    class_size = F.sum("n_rows").over(Window.partitionBy(*label_counts.key))
    return label_counts.rows.withColumn("class_size", class_size)


def count_confused_pairs(table: DecisionTable, sets: Sequence[FeatureSet]) -> DataFrame:
    """Compute each set's ``pairs_confused``: row pairs that share a class but differ in label.

    Pairs are never materialized. A class of ``n`` rows, ``n_l`` of them with label ``l``, has
    ``(n^2 - sum of n_l^2) / 2`` such pairs. The result also includes ``pos_count``.
    """
    label_counts = table.suited_to(sets).sliced_classes(sets, by=["label"])
    size = F.col("n_rows").cast("decimal(18,0)")
    classes = label_counts.rows.groupBy(*label_counts.key).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(size * size).alias("alike"),
        F.count("*").alias("n_labels"),
    )
    is_mixed = F.col("n_labels") > 1
    ordered_pairs = F.coalesce(
        F.sum(F.when(is_mixed, size * size - F.col("alike"))), F.lit(0)
    )
    return classes.groupBy("set_id").agg(
        (ordered_pairs / 2).cast(PAIR_COUNT_TYPE).alias("pairs_confused"),
        weighted_count_if(~is_mixed).alias("pos_count"),
    )


def discernibility(table: DecisionTable, sets: Sequence[FeatureSet]) -> DataFrame:
    """Extend :func:`count_confused_pairs` with ``pairs_discerned``, the pairs a set separates."""
    baseline = count_confused_pairs(table, [()]).first()
    total_pairs = F.lit(baseline.pairs_confused if baseline else 0).cast(
        PAIR_COUNT_TYPE
    )
    discerned_pairs = (total_pairs - F.col("pairs_confused")).cast(PAIR_COUNT_TYPE)
    return count_confused_pairs(table, sets).withColumn(
        "pairs_discerned", discerned_pairs
    )


def cross_validate(
    table: DecisionTable, sets: Sequence[FeatureSet], fold: Column, n_folds: int
) -> DataFrame:
    """Count covered and correct held-out rows for each set and ``fold`` in ``0..n_folds-1``.

    A row is covered if its class has exactly one label in the training folds, and correct if that
    label matches its own. Folds are pivoted into columns, so the table is grouped only once.
    """
    folds = range(n_folds)
    table = table.suited_to(sets)
    keyed = table.with_rows(table.rows.withColumn("fold", fold)).keyed(sets)
    label_counts = keyed.rows.groupBy(*keyed.key, "label").agg(
        F.sum("n_rows").alias("n_rows"),
        *(weighted_count_if(F.col("fold") == k).alias(f"in_{k}") for k in folds),
    )

    def build_fold_metrics(k: int) -> Column:
        in_training = F.col("n_rows") > F.col(f"in_{k}")
        is_covered = (F.count_if(in_training) == 1).cast("int")
        return F.struct(
            F.lit(k).alias("fold"),
            F.sum(f"in_{k}").alias("n_rows"),
            (is_covered * F.sum(f"in_{k}")).alias("n_covered"),
            (is_covered * weighted_count_if(in_training, f"in_{k}")).alias("n_correct"),
        )

    classes = label_counts.groupBy(*keyed.key).agg(
        F.array(*map(build_fold_metrics, folds)).alias("outcomes")
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("n_rows", "n_covered", "n_correct")
    ]
    fold_metrics = classes.select("set_id", F.inline("outcomes")).where(
        F.col("n_rows") > 0
    )
    return fold_metrics.groupBy("set_id", "fold").agg(*sum_exprs)


def local_and_global_dependency(
    table: DecisionTable, features: FeatureSet, by: str
) -> DataFrame:
    """Count each group's rows in the group-level and in the table-level positive region."""
    local_classes = table.classes([features], by=[by]).checkpointed()
    global_pos_classes = local_classes.merged().rows.where(F.col("label").isNotNull())
    global_pos_flags = global_pos_classes.select(
        *local_classes.key, F.lit(True).alias("certain_everywhere")
    )
    return (
        lookup_join(local_classes.rows, global_pos_flags, local_classes.key, "left")
        .groupBy(by)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            weighted_count_if(F.col("certain_everywhere")).alias("global_pos"),
            weighted_count_if(F.col("label").isNotNull()).alias("local_pos"),
        )
    )
