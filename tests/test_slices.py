"""Tests for scoring feature sets whose combined equivalence classes are too large for one task."""

from roughselect import DecisionTable
from roughselect.functions.feature_sets import generate_subsets
from roughselect.operators import measures
from tests import brute_force
from tests.support import max_shuffled_rows_per_task, tuples


def test_shuffled_rows_per_task_stay_within_limit(spark, small_tasks):
    codes_expr = ", ".join(f"pmod(hash(id, {feature}), 20)" for feature in range(5))
    df = spark.range(6000, numPartitions=1)
    df = df.selectExpr(f"array({codes_expr}) AS features", "int(id % 3) AS label")
    table = DecisionTable.of(df, 5)
    subsets = generate_subsets(range(5), [0, 1, 3, 4, 5])
    pos_counts = {}
    max_rows = max_shuffled_rows_per_task(
        spark, lambda: pos_counts.update(measures.collect_pos_counts(table, subsets))
    )
    rows = tuples(df)
    assert max_rows <= small_tasks
    assert pos_counts == {
        subset: brute_force.pos_count(rows, subset) for subset in subsets
    }
