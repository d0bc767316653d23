"""Tests for equivalence classes and measures, using hand-checked tables and property tests."""

import math
import random
from decimal import Decimal

import pytest
from hypothesis import given

from roughselect import DecisionTable, InputError, SettingsError
from roughselect.functions.feature_sets import generate_subsets
from roughselect.functions.literals import create_literal_df
from roughselect.operators import approximations, measures
from roughselect.operators.candidates import Candidates
from roughselect.operators.losses import compute_feature_losses
from roughselect.operators.neighborhoods import neighborhood_dependency
from roughselect.operators.projections import project_features
from roughselect.operators.tolerance import tolerant_dependency
from tests import brute_force
from tests.strategies import few_examples, tables
from tests.support import decision_table, tuples

# The textbook influenza table: headache, muscle pain, temperature. Rows 1 and 4 conflict.
INFLUENZA_ROWS = [
    ([0, 1, 1], 1),
    ([1, 0, 1], 1),
    ([1, 1, 2], 1),
    ([0, 1, 0], 0),
    ([1, 0, 1], 0),
    ([0, 1, 2], 1),
]


def test_scores_and_complements(spark):
    table = decision_table(spark, INFLUENZA_ROWS)
    subsets = generate_subsets(range(3), [1, 2])
    scores_df = measures.with_complement(
        measures.compute_dependency(table, subsets), table
    )
    assert tuples(scores_df, "subset", "pos_count", "complement") == [
        ((0,), 0, 12),
        ((0, 1), 1, 11),
        ((0, 2), 4, 8),
        ((1,), 0, 12),
        ((1, 2), 4, 8),
        ((2,), 3, 9),
    ]


def test_classes_and_lower_approximations(spark):
    table = decision_table(spark, INFLUENZA_ROWS)
    classes_df = approximations.indiscernibility_classes(table, (0, 2), "row_id")
    assert [class_id for _, class_id in tuples(classes_df, "row_id", "class_id")] == [
        0,
        1,
        2,
        3,
        1,
        5,
    ]
    lower_df = approximations.lower_approximation(table, (0, 2), "row_id")
    assert tuples(lower_df, "label", "row_id") == [(0, 3), (1, 0), (1, 2), (1, 5)]


@few_examples
@given(tables(n_features=4))
def test_scores_match_brute_force_with_and_without_packing(spark, rows):
    subsets = generate_subsets(range(4), range(5))
    expected = {subset: brute_force.pos_count(rows, subset) for subset in subsets}
    table = decision_table(spark, rows)
    assert measures.collect_pos_counts(table, subsets) == expected
    assert measures.collect_pos_counts(table.packed().compacted(), subsets) == expected


def test_multiple_scans_match_single_scan(spark):
    table = decision_table(spark, INFLUENZA_ROWS)
    subsets = generate_subsets(range(3), range(4))
    assert tuples(table.keyed(subsets, sets_per_scan=3).rows) == tuples(
        table.keyed(subsets).rows
    )


def test_packing_rejects_null_codes(spark):
    with pytest.raises(InputError, match="feature 1 has null codes"):
        decision_table(spark, [([0, None], 0)]).packed()


def test_packing_is_exact_for_wide_tables_and_extreme_codes(spark):
    rng = random.Random(3)
    domains = [[7], [0, 1], [-1, 6], [-(2**31), -1, 2**31 - 1], [1000, 1016]] * 30
    base = [domain[0] for domain in domains]
    rows = [(base, 0)]
    rows += [
        ([*base[:f], rng.choice(d), *base[f + 1 :]], f) for f, d in enumerate(domains)
    ]
    subsets = [
        tuple(range(150)),
        *(tuple(rng.sample(range(150), 70)) for _ in range(5)),
    ]
    expected = {subset: brute_force.pos_count(rows, subset) for subset in subsets}
    assert measures.collect_pos_counts(decision_table(spark, rows), subsets) == expected


@pytest.mark.parametrize(
    "spacing", [1, 300, 2**29], ids=["one_group", "several", "key_like"]
)
@few_examples
@given(rows=tables(n_features=4))
def test_feature_losses(spark, spacing, rows):
    rows = [
        ([a, b * spacing, 5, c * spacing, d * spacing], label)
        for (a, b, c, d), label in rows
    ]
    full_score = brute_force.pos_count(rows, range(5))
    scores = [
        brute_force.pos_count(rows, set(range(5)) - {feature}) for feature in range(5)
    ]
    expected = [
        (feature, len(rows), score, full_score - score)
        for feature, score in enumerate(scores)
    ]
    assert tuples(compute_feature_losses(decision_table(spark, rows))) == expected


def test_pair_counts_are_exact_beyond_64_bits(spark):
    weight = 10**12 + 1
    rows = [([0], 0, weight), ([0], 1, weight), ([1], 1, weight + 2)]
    weighted_df = create_literal_df(
        spark, rows, "features array<int>, label int, n_rows bigint"
    )
    counts = measures.discernibility(DecisionTable.of(weighted_df, 1), [(0,)]).first()
    assert counts.pairs_confused == Decimal(weight * weight)
    assert counts.pairs_discerned == Decimal(weight * (weight + 2))


def test_rejects_out_of_range_feature_indices(spark):
    table = decision_table(spark, INFLUENZA_ROWS)
    with pytest.raises(SettingsError, match="outside"):
        project_features(table.rows, [0, 3], 3)
    with pytest.raises(SettingsError, match="outside"):
        measures.compute_dependency(table, [(-1,)])


def test_skips_invalid_candidates_with_reason(spark):
    feature_lists = [[1, 0], [0, 1], None, [], [0, None], [3], [-1], [1, 1]]
    schema = "candidate_id bigint, list_name string, features array<int>"
    candidate_rows = [(i, "a", features) for i, features in enumerate(feature_lists)]
    candidates = Candidates.screen(create_literal_df(spark, candidate_rows, schema), 3)
    assert candidates.sets == [(0, 1)]
    assert tuples(candidates.skipped, "candidate_id", "reason") == [
        (2, "no_features"),
        (3, "no_features"),
        (4, "null_index"),
        (5, "out_of_range"),
        (6, "out_of_range"),
        (7, "repeated_index"),
    ]


def test_tolerance_relation_is_not_transitive(spark):
    rows = [([0, 0], 0), ([-1, 0], 0), ([1, 0], 1), ([1, 1], 1)]
    assert tuples(tolerant_dependency(decision_table(spark, rows), (0, 1))) == [
        (0, 2, 2, 1),
        (1, 2, 2, 1),
    ]


@pytest.mark.parametrize("witnesses", [3, 64])
def test_neighborhood_dependency_is_exact_on_skewed_data(spark, witnesses):
    rng = random.Random(5)
    # Two dense clusters about a radius apart, a grid with steps of exactly a radius, and outliers.
    rows = [([rng.gauss(0, 0.02), rng.gauss(0, 0.02)], "a") for _ in range(150)]
    rows += [([rng.gauss(1.07, 0.02), rng.gauss(0.3, 0.02)], "b") for _ in range(150)]
    grid = [[rng.randint(5, 14) * 1.0, rng.randint(0, 9) * 0.3] for _ in range(50)]
    rows += [(point, rng.choice("aaab")) for point in grid]
    rows += [
        ([1e300, 0.0], "a"),
        ([1.5e300, 0.0], "b"),
        ([-9.0, 0.0], "c"),
        ([-9.0, -0.0], "a"),
    ]
    rows += [([30.0, 30.0], "c")] * 100
    invalid_rows = [
        ([math.nan, 0.0], "b"),
        ([0.0, math.inf], "b"),
        ([0.0], "b"),
        ([0.0, 0.0], None),
    ]
    records_df = create_literal_df(
        spark, rows + invalid_rows, "reals array<double>, label string"
    )
    result_df = neighborhood_dependency(records_df, [1.0, 0.3], witnesses)
    assert tuples(result_df) == brute_force.neighborhood_dependency(rows, [1.0, 0.3])


def test_floating_point_codes_are_compared_without_rounding(spark):
    equal_groups = (
        ["0.0", "-0.0"],
        ["NaN", None],
        ["0.1"],
        ["0.10000000000000002"],
        ["inf"],
        ["-inf"],
    )
    rows = [
        ([text, "1"], label)
        for group in equal_groups
        for label, text in enumerate(group)
    ]
    string_df = create_literal_df(
        spark, [*rows, (None, 0), ([], 1)], "features array<string>, label int"
    )
    with pytest.raises(InputError, match="array of codes"):
        DecisionTable.of(string_df, 2)
    table = DecisionTable.of(
        string_df.selectExpr("cast(features AS array<double>)", "label"), 2
    )
    for variant in (table, table.packed()):
        scores_df = measures.compute_dependency(variant, [(0,), (0, 1)])
        assert tuples(scores_df, "set_id", "n_classes", "pos_count") == [
            (0, 6, 4),
            (1, 7, 4),
        ]


def test_score_extensions_uses_given_feature_pool(spark):
    table = decision_table(spark, INFLUENZA_ROWS)
    before, after = (
        brute_force.pos_count(INFLUENZA_ROWS, subset) for subset in ([1], [1, 2])
    )
    extensions_df = measures.score_extensions(table, (1,), pool=[2, 1])
    assert tuples(extensions_df, "feature", "pos_count", "gain") == [
        (2, after, after - before)
    ]
