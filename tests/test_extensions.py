"""Single-feature extensions must be scored exactly without duplicating rows per feature."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roughselect.operators import extensions, measures
from tests import brute_force
from tests.support import decision_table, count_shuffled_rows, tuples


def brute_force_scores(rows, subset):
    classes = brute_force.classes(rows, subset).values()
    n_ordered_conflicts = sum(
        n * (len(labels) - n) for labels in classes for n in Counter(labels).values()
    )
    return (
        len(classes),
        len(rows),
        brute_force.pos_count(rows, subset),
        n_ordered_conflicts // 2,
    )


@pytest.mark.parametrize("packed", [False, True])
def test_large_and_small_classes_are_scored_exactly(spark, monkeypatch, packed):
    monkeypatch.setattr(extensions, "_ROWS_PER_GROUP", 20)
    rng = random.Random(1)
    cardinalities = (2, 40, 3, 2**30, 2**30, 1)
    rows = [
        ([rng.randrange(n) - 1 for n in cardinalities], rng.randrange(3))
        for _ in range(150)
    ]
    rows += [([0, 7, code % 3, code % 5, -1, -1], code % 3) for code in range(90)]
    table = decision_table(spark, rows)
    table = table.with_rows(
        table.rows.withColumn("label", F.col("label").cast("string"))
    )
    feature_sets = [(), (0,), (1,), (1, 2), (3, 4)]
    candidate_features = table.all_features
    scores_df = extensions.compute_extension_scores(
        table.packed() if packed else table, feature_sets, candidate_features
    )
    assert tuples(scores_df) == [
        (
            set_id,
            feature,
            *brute_force_scores(rows, {*base_set, feature} - {extensions.NO_FEATURE}),
        )
        for set_id, base_set in enumerate(feature_sets)
        for feature in (extensions.NO_FEATURE, *candidate_features)
        if feature not in base_set
    ]


def test_rows_are_not_shuffled_once_per_candidate_feature(spark):
    rows = [([i, *[i % 3] * 19], i % 2) for i in range(1000)]
    table = decision_table(spark, rows)
    n_shuffled = count_shuffled_rows(
        spark, lambda: measures.score_extensions(table, (0,)).collect()
    )
    assert n_shuffled < 5 * len(rows)
