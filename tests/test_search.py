"""Tests that pruned searches return exactly the same results as exhaustive search."""

import random

import pytest
from hypothesis import given
from pyspark.sql import functions as F

from roughselect import SettingsError
from roughselect.jobs.searches import exhaustive_reducts, score_subsets
from roughselect.operators import search
from tests import brute_force
from tests.strategies import few_examples, tables
from tests.support import decision_table, tuples

XOR_ROWS = [([0, 0], 0), ([0, 1], 1), ([1, 0], 1), ([1, 1], 0)]


def test_full_block_is_candidate_only_with_include_full(spark):
    table = decision_table(spark, XOR_ROWS)
    proper_subsets_df = search.search_table(table, smallest_only=True)
    assert tuples(proper_subsets_df, "subset", "pos_count") == [((0,), 0), ((1,), 0)]
    full_block_df = search.search_table(table, smallest_only=True, include_full=True)
    assert tuples(full_block_df, "subset", "pos_count") == [((0, 1), 4)]


@pytest.mark.parametrize(
    ("include_full", "within_pct"), [(False, 100), (True, 100), (True, 60)]
)
@few_examples
@given(rows=tables(n_features=9))
def test_find_top_subsets(spark, include_full, within_pct, rows):
    blocks = [tuple(range(9)), (0, 1, 2, 3, 4), (7, 8), (5,)]
    classes = decision_table(spark, rows).classes(blocks)
    result_df = search.find_top_subsets(
        classes, blocks, include_full=include_full, within_pct=within_pct
    )
    expected = []
    for block_id, block in enumerate(blocks):
        scores = brute_force.scored_subsets(rows, block, include_full)
        threshold = within_pct * max(scores.values(), default=0)
        expected += [
            (block_id, subset, n)
            for subset, n in scores.items()
            if 100 * n >= threshold
        ]
    assert tuples(result_df, "block_id", "subset", "pos_count") == sorted(expected)


@pytest.mark.parametrize("include_full", [False, True])
def test_reducts_of_wide_block_with_few_rows(spark, include_full):
    rng = random.Random(11)
    rows = [
        ([rng.randrange(6) for _ in range(12)], rng.randrange(3)) for _ in range(25)
    ]
    table = decision_table(spark, rows)
    result_df = search.search_table(
        table, include_full=include_full, smallest_only=True
    )
    expected = brute_force.find_reducts(rows, range(12), include_full)
    assert [subset for (subset,) in tuples(result_df, "subset")] == expected


@few_examples
@given(tables(n_features=6, min_rows=15))
def test_reducts_per_group(spark, rows):
    table = decision_table(spark, rows)
    grouped_table = table.with_rows(table.rows.withColumn("plant", F.col("row_id") % 3))
    expected = [
        (plant, subset)
        for plant in range(3)
        for subset in brute_force.find_reducts(rows[plant::3], range(6))
    ]
    assert (
        tuples(
            search.find_reducts_per_group(grouped_table, ["plant"]), "plant", "subset"
        )
        == expected
    )


@few_examples
@given(tables(n_features=5))
def test_irreducible_reducts(spark, rows):
    scores = brute_force.scored_subsets(rows, range(5), include_full=True)
    lossless = [
        subset for subset, score in scores.items() if score == max(scores.values())
    ]
    expected = [
        (s,) for s in sorted(lossless) if not any(set(t) < set(s) for t in lossless)
    ]
    assert (
        tuples(search.irreducible_reducts(decision_table(spark, rows)), "subset")
        == expected
    )


@pytest.mark.parametrize("n_features", [1, 2, 5])
def test_score_all_subsets(spark, n_features):
    rng = random.Random(n_features)
    rows = [
        ([rng.randrange(2 + f) for f in range(n_features)], i % 2) for i in range(20)
    ]
    scores_df = search.score_all_subsets(decision_table(spark, rows), include_full=True)
    expected = brute_force.scored_subsets(rows, range(n_features), include_full=True)
    assert dict(tuples(scores_df, "subset", "pos_count")) == expected


def test_finds_known_reduct_of_line_items(spark, small_data, medium_data):
    assert tuples(exhaustive_reducts(spark, small_data)) == [("0,1,2,3,4", 5, 5660)]
    assert tuples(exhaustive_reducts(spark, medium_data)) == [("0,1,2,3,4", 5, 32703)]


def test_rejects_search_with_too_many_candidates(spark, small_data):
    wide_table = decision_table(spark, [([0] * 40, 0)])
    with pytest.raises(SettingsError, match="use more blocks"):
        search.score_all_subsets(wide_table)
    with pytest.raises(SettingsError, match="253 allowed"):
        score_subsets(spark, small_data, max_candidates=253)
