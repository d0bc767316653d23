"""Single-pass estimates for planning a search, with shuffle size independent of table size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughselect.errors import SettingsError
from roughselect.functions.feature_sets import FeatureSet
from roughselect.functions.literals import nested_literal
from roughselect.functions.numbers import finite_or_null
from roughselect.operators.bins import Bins, explode_feature_values
from roughselect.operators.decision_table import (
    DecisionTable,
    KeyedRows,
    validate_feature_indices,
)
from roughselect.operators.measures import weighted_count_if
from roughselect.plans.joins import lookup_join
from roughselect.plans.reuse import checkpoint

# 2^14 HyperLogLog registers have a standard error of about 0.8%.
_SKETCH_BITS = 14
_MERGE_FAN_IN = 512
# Limits the rank error of each approximate bin edge to 0.1% of the values.
_QUANTILE_ACCURACY = 1000
_MAX_NOMINATIONS = 1_000_000


def _estimate_distinct_counts(rows: DataFrame, hashes: Sequence[Column]) -> DataFrame:
    """Return ``n_filled`` and a distinct count ``estimate`` for each ``position`` in ``hashes``.

    The sketches are merged in two stages, so that no task has to read one from every other task.
    """
    agg_exprs = [
        F.struct(
            F.count(value).alias("n"),
            F.hll_sketch_agg(value, _SKETCH_BITS).alias("sketch"),
        )
        for value in hashes
    ]
    summaries = (
        F.array(*agg_exprs)
        .cast("array<struct<n:bigint,sketch:binary>>")
        .alias("summaries")
    )
    partial_sketches = rows.groupBy(F.spark_partition_id() % _MERGE_FAN_IN).agg(
        summaries
    )
    return (
        partial_sketches.select(F.posexplode("summaries").alias("position", "summary"))
        .groupBy("position")
        .agg(
            F.sum("summary.n").alias("n_filled"),
            F.hll_sketch_estimate(F.hll_union_agg("summary.sketch")).alias("estimate"),
        )
    )


def estimate_class_counts(
    table: DecisionTable, feature_sets: Sequence[FeatureSet]
) -> DataFrame:
    """Estimate the class count ``est_classes`` per ``set_id``. Feature sets must be non-empty."""
    validate_feature_indices(
        {feature for features in feature_sets for feature in features}, table.n_features
    )
    hash_args = [
        ", ".join(f"features[{feature}]" for feature in features)
        for features in feature_sets
    ]
    estimates = _estimate_distinct_counts(
        table.plain().rows, [F.expr(f"xxhash64({args})") for args in hash_args]
    )
    return estimates.selectExpr("position AS set_id", "estimate AS est_classes")


def estimate_cardinalities(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count ``n_filled`` and cardinality ``est_values``."""
    hashes = [F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in columns]
    name = nested_literal(columns, "array<string>")[F.col("position")].alias(
        "column_name"
    )
    return _estimate_distinct_counts(rows, hashes).select(
        name, "n_filled", F.col("estimate").alias("est_values")
    )


def fit_quantile_bins(
    records: DataFrame, n_features: int, n_buckets: int
) -> tuple[Bins, list[int]]:
    """Return approximately equal-frequency bins and each feature's count of finite values."""
    if n_buckets < 2:
        raise SettingsError(f"quantile bins need at least two buckets, not {n_buckets}")
    value = finite_or_null(F.col("value"))
    probabilities = [k / n_buckets for k in range(1, n_buckets)]
    feature_stats = explode_feature_values(records, n_features).groupBy("feature")
    feature_stats = feature_stats.agg(
        F.percentile_approx(value, probabilities, _QUANTILE_ACCURACY), F.count(value)
    )
    edges = [[] for _ in range(n_features)]
    counts = [0] * n_features
    for feature, quantiles, n_finite in feature_stats.collect():
        edges[feature], counts[feature] = quantiles or [], n_finite
    return Bins(edges), counts


def estimate_dependency(
    table: DecisionTable,
    feature_sets: Sequence[FeatureSet],
    row_id: str,
    error: float,
    failure_prob: float = 1e-6,
) -> DataFrame:
    """Estimate ``est_gamma`` per ``set_id``, all within ``error`` with confidence ``1 - failure_prob``.

    Scoring only a sample would overestimate gamma, since a class looks pure when its conflicting
    rows are not sampled. Here the sample only provides candidate classes, which are checked for
    label conflicts against the full table. The estimate is then an unbiased proportion of
    independent draws, so Hoeffding's bound gives the sample size regardless of table size and skew.
    ``row_id`` must be unique.
    """
    sample_size = math.ceil(
        math.log(2 * max(1, len(feature_sets)) / failure_prob) / (2 * error**2)
    )
    table = table.suited_to(feature_sets)
    is_sampled = (
        F.pmod(F.xxhash64(row_id), F.lit(max(1, table.rows.count()))) < sample_size
    )
    sample = table.with_rows(checkpoint(table.rows.where(is_sampled)))
    # Process the sets in batches to keep the candidate classes small enough to broadcast.
    batch_size = max(1, _MAX_NOMINATIONS // sample_size)
    batches = []
    for offset in range(0, max(1, len(feature_sets)), batch_size):
        estimates = _estimate_positive_fraction(
            table, sample, feature_sets[offset : offset + batch_size]
        )
        batches.append(estimates.withColumn("set_id", F.col("set_id") + offset))
    return reduce(DataFrame.union, batches)


def _estimate_positive_fraction(
    table: DecisionTable, sample: DecisionTable, feature_sets: Sequence[FeatureSet]
) -> DataFrame:
    def with_class_hash(keyed: KeyedRows) -> DataFrame:
        return keyed.rows.withColumn("class_hash", F.xxhash64(*keyed.key))

    sampled_classes = checkpoint(
        with_class_hash(sample.classes(feature_sets)).withColumnRenamed(
            "label", "drawn_label"
        )
    )
    is_pure_in_sample = F.col("drawn_label").isNotNull()
    candidates = sampled_classes.where(is_pure_in_sample).select(
        "class_hash", "drawn_label"
    )
    label_differs = F.col("label") != F.col("drawn_label")
    rows = with_class_hash(table.keyed(feature_sets))
    conflicting_rows = lookup_join(
        rows, candidates, ["class_hash"], "left_semi", label_differs
    )
    impure_classes = conflicting_rows.select(
        "class_hash", F.lit(True).alias("refuted")
    ).distinct()
    positive_fraction = weighted_count_if(
        is_pure_in_sample & F.col("refuted").isNull()
    ) / F.sum("n_rows")
    verified_classes = lookup_join(
        sampled_classes, impure_classes, ["class_hash"], "left"
    )
    return verified_classes.groupBy("set_id").agg(positive_fraction.alias("est_gamma"))
