"""Jobs that compute equivalence classes, rough set approximations and dependency measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import FeatureSet, join_with_commas
from roughselect.jobs.datasets import (
    coded_rows,
    load_coded_table,
    load_inspection_table,
    load_candidates,
    load_reading_records,
)
from roughselect.operators import approximations, measures, neighborhoods, tolerance
from roughselect.plans.parallelism import spread

# Inspection features used in production: temperature, vibration, clearance and alarm.
DEPLOYED_FEATURES = (0, 1, 3, 4)


def indiscernibility_classes(
    spark: SparkSession, data_dir: str, features: FeatureSet = (0, 3, 6, 12, 20)
) -> DataFrame:
    """Assign each encoded row to its equivalence class: the rows with equal ``features`` values."""
    rows = approximations.indiscernibility_classes(
        coded_rows(spark, data_dir), features, "row_id"
    )
    return rows.select("row_id", "class_id", "class_size")


def decision_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each encoded row to its decision class: the rows with the same label."""
    rows = approximations.decision_classes(coded_rows(spark, data_dir), "row_id")
    return rows.select("row_id", "label", "class_id", "class_size")


def lower_approximation(
    spark: SparkSession, data_dir: str, features: FeatureSet = (0, 1, 3, 6, 8, 12)
) -> DataFrame:
    """Return the encoded rows whose label is uniquely determined by ``features``."""
    rows = approximations.lower_approximation(
        coded_rows(spark, data_dir), features, "row_id"
    )
    return rows.select("row_id", "label", "class_id")


def dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid candidate's positive region size and dependency degree."""
    candidates = load_candidates(spark, data_dir)
    scores = candidates.attach(
        measures.compute_dependency(load_coded_table(spark, data_dir), candidates.sets)
    )
    subset = join_with_commas("subset").alias("subset")
    return scores.select("candidate_id", subset, "n_classes", "pos_count", "gamma")


def complement_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid candidate, sum the row counts outside each label's lower approximation."""
    table = load_coded_table(spark, data_dir)
    candidates = load_candidates(spark, data_dir)
    scores = measures.with_complement(
        measures.compute_dependency(table, candidates.sets), table
    )
    return candidates.attach(scores).select("candidate_id", "complement")


def approximation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lower and upper approximation sizes and accuracy per valid candidate and label."""
    candidates = load_candidates(spark, data_dir)
    quality = measures.approximation_quality(
        load_coded_table(spark, data_dir), candidates.sets
    )
    return candidates.attach(quality).select(
        "candidate_id", "label", "n_lower", "n_upper", "n_boundary", "accuracy"
    )


def discernibility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the row pairs with different labels that each valid candidate distinguishes.

    This can rank candidates even when their dependency degree is 0.
    """
    candidates = load_candidates(spark, data_dir)
    counts = measures.discernibility(load_coded_table(spark, data_dir), candidates.sets)
    return candidates.attach(counts).select(
        "candidate_id", "pairs_discerned", "pairs_confused"
    )


def cross_validate_candidates(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Evaluate how well each valid candidate's consistent classes predict held-out folds."""
    candidates = load_candidates(spark, data_dir)
    fold = F.pmod("row_id", F.lit(n_folds))
    counts = measures.cross_validate(
        load_coded_table(spark, data_dir), candidates.sets, fold, n_folds
    )
    return candidates.attach(counts).select(
        "candidate_id", "fold", "n_rows", "n_covered", "n_correct"
    )


def conflicting_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of inspections with identical features but different labels.

    No feature subset can resolve these conflicts, so they set an upper bound on every score.
    """
    table = load_inspection_table(
        spark, data_dir, keep=["inspection_id"], text_labels=True
    )
    return approximations.find_conflicting_classes(table, "inspection_id")


def rough_membership(
    spark: SparkSession, data_dir: str, features: FeatureSet = DEPLOYED_FEATURES
) -> DataFrame:
    """For each inspection, compute the fraction of its equivalence class with the same label.

    Low membership in a large class suggests a mislabelled row that makes the class inconsistent.
    """
    table = load_inspection_table(
        spark, data_dir, keep=["inspection_id"], text_labels=True
    )
    membership_df = approximations.rough_membership(table, features)
    return membership_df.select(
        "inspection_id", "label", "class_size", "membership"
    ).distinct()


def dependency_per_machine(
    spark: SparkSession, data_dir: str, features: FeatureSet = DEPLOYED_FEATURES
) -> DataFrame:
    """Count each machine's inspections in the per-machine and global positive regions."""
    table = load_inspection_table(spark, data_dir, keep=["machine_id"])
    return measures.local_and_global_dependency(table, features, "machine_id")


def missing_value_dependency(
    spark: SparkSession, data_dir: str, features: FeatureSet = (0, 2, 3, 6, 10, 12)
) -> DataFrame:
    """Count each label's positive region rows under strict and tolerant matching.

    Strict matching treats a missing value as its own code; tolerant matching as a wildcard.
    """
    return tolerance.tolerant_dependency(coded_rows(spark, data_dir), features)


def neighborhood_dependency(
    spark: SparkSession,
    data_dir: str,
    radii: Sequence[float] = (3.25, 0.505, 0.325, 0.0025),
) -> DataFrame:
    """Count inspections with no differently labelled neighbor within ``radii`` of their raw readings.

    Compare this with the score of the binned readings to measure the information lost by binning.
    """
    return neighborhoods.neighborhood_dependency(
        spread(load_reading_records(spark, data_dir)), radii
    )
