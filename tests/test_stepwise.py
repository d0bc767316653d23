"""Test stepwise searches and covering rules against brute-force implementations."""

import hashlib
import math
import random
from collections import Counter

import pytest
from hypothesis import example, given

from roughselect.jobs import rules as rule_jobs
from roughselect.jobs import stepwise
from roughselect.jobs.datasets import READINGS
from roughselect.jobs.datasets_sql import SPECTRA
from roughselect.operators import greedy, rules
from tests import brute_force
from tests.strategies import few_examples, tables
from tests.support import (
    read_coded_rows,
    decision_table,
    read_rows,
    count_shuffled_rows,
    run_sql,
    tuples,
)

SINGLE_LABEL_ROWS = [([0, 1, 0, 1, 0], 1), ([1, 1, 0, 0, 0], 1)]
CONFLICTING_ROWS = [([0] * 5, 0), ([0] * 5, 1), ([1] * 5, 0), ([1] * 5, 2)]
PARITY_ROWS = [
    ([a, b, c, 0, a], a ^ b ^ c) for a in (0, 1) for b in (0, 1) for c in (0, 1)
]


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-table path: prune positive-region rows and run one trial per job."""
    monkeypatch.setattr(greedy, "_CHEAP_KEYS_PER_CORE", 0)


def enumerate_steps(steps):
    return [(step_number, *step) for step_number, step in enumerate(steps, start=1)]


def read_coded_spectra(data_dir):
    coded = run_sql(f"WITH {SPECTRA} SELECT codes, label FROM decisions", data_dir)
    return [(row["codes"], row["label"]) for row in coded.to_pylist()]


def assert_irreducible(rows, subset, n_features):
    score = brute_force.pos_count(rows, range(n_features))
    assert brute_force.pos_count(rows, subset) == score
    assert all(
        brute_force.pos_count(rows, set(subset) - {feature}) < score
        for feature in subset
    )


@pytest.mark.usefixtures("as_if_large")
@few_examples
@given(tables(n_features=5))
@example(SINGLE_LABEL_ROWS)
@example(CONFLICTING_ROWS)
@example(PARITY_ROWS)
def test_greedy_searches(spark, rows):
    table = decision_table(spark, rows)
    assert greedy.forward_selection(table) == brute_force.forward_selection(rows, 5)
    assert greedy.backward_elimination(table) == brute_force.backward_elimination(
        rows, 5
    )
    assert_irreducible(rows, greedy.find_greedy_reduct(table), 5)


@pytest.mark.parametrize(
    "rows", [SINGLE_LABEL_ROWS, CONFLICTING_ROWS, PARITY_ROWS + SINGLE_LABEL_ROWS]
)
def test_covering_stops_when_no_rule_covers_a_new_row(spark, rows):
    selected_rules = rules.find_covering_rules(decision_table(spark, rows), 10)
    assert selected_rules == brute_force.covering_rules(rows, 10)


def test_greedy_forward_reduct(spark, data_dir):
    expected = brute_force.forward_selection(read_coded_rows(data_dir), 24)
    assert tuples(stepwise.greedy_forward_reduct(spark, data_dir)) == enumerate_steps(
        expected
    )


def test_backward_elimination_reduct(spark, data_dir):
    expected = brute_force.backward_elimination(read_coded_rows(data_dir), 24)
    assert tuples(stepwise.backward_elimination_reduct(spark, data_dir)) == sorted(
        expected
    )


def test_covering_rules(spark, data_dir):
    expected = brute_force.covering_rules(read_coded_rows(data_dir), 10)
    assert tuples(rule_jobs.covering_rules(spark, data_dir)) == enumerate_steps(
        expected
    )


def test_wide_table_reduct(spark, data_dir):
    rows = read_coded_spectra(data_dir)
    (reduct,) = stepwise.wide_table_reduct(spark, data_dir).collect()
    subset = [int(feature) for feature in reduct.subset.split(",")]
    assert_irreducible(rows, subset, 50)
    assert (reduct.n_features, reduct.pos_count) == (
        len(subset),
        brute_force.pos_count(rows, subset),
    )


def test_greedy_cut_selection(spark, data_dir):
    inspections = read_rows(data_dir, "inspections")
    rows = [(row, row["label"]) for row in inspections if row["label"] is not None]
    cuts = {
        (cut["reading"], cut["edge"])
        for cut in read_rows(data_dir, "cut_points")
        if cut["reading"] in READINGS
        and cut["edge"] is not None
        and math.isfinite(cut["edge"])
    }
    expected = brute_force.greedy_cuts(rows, sorted(cuts), 8)
    assert tuples(stepwise.greedy_cut_selection(spark, data_dir)) == enumerate_steps(
        expected
    )


def test_cut_selection_breaks_ties_alphabetically_by_reading(spark, tmp_path):
    readings_schema = ", ".join(f"{name} double" for name in READINGS)
    inspections = [(0.0, 0.0, 0.0, 0.0, "pass"), (9.0, 9.0, 9.0, 0.0, "scrap")]
    cuts = [(name, edge) for name in READINGS for edge in (2.0, 1.0)]
    for name, rows, schema in (
        ("inspections", inspections, f"{readings_schema}, label string"),
        ("cut_points", cuts, "reading string, edge double"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert tuples(stepwise.greedy_cut_selection(spark, str(tmp_path))) == [
        (1, "pressure", 1.0, 0)
    ]


def test_recursive_block_selection(spark, data_dir):
    def format_subset(features):
        return ",".join(map(str, sorted(features)))

    def seeded_hash(*parts):
        return hashlib.md5(":".join(map(str, (42, *parts))).encode()).hexdigest()

    rows, remaining, expected = read_coded_spectra(data_dir), list(range(50)), []
    while len(remaining) > 10:
        iteration = len(expected)
        order = [
            feature
            for _, feature in sorted((seeded_hash(iteration, f), f) for f in remaining)
        ]
        remaining = order[len(order) // 5 * 5 :]
        for block in range(len(order) // 5):
            reducts = brute_force.find_reducts(rows, order[5 * block : 5 * block + 5])
            remaining += min(
                (seeded_hash(iteration, block, format_subset(subset)), subset)
                for subset in reducts
            )[1]
        expected.append((iteration, format_subset(remaining), len(remaining)))
    assert tuples(stepwise.recursive_block_selection(spark, data_dir)) == expected


def test_large_table_search_evaluates_every_feature_at_each_step(spark):
    # Feature 15 has the lowest cardinality and is uninformative until features 0 and 1 are selected.
    rng = random.Random(0)
    cardinalities = [5, 4, *[3] * 13, 2]
    vectors = {tuple(map(rng.randrange, cardinalities)) for _ in range(6000)}
    rows = [(codes, (codes[0] + codes[1] + codes[15]) % 2) for codes in vectors]

    def count_conflicting_pairs(subset):
        counts = Counter(
            (tuple(codes[f] for f in subset), label) for codes, label in rows
        )
        return sum(
            n * counts[key, 1] for (key, label), n in counts.items() if label == 0
        )

    selected = []
    while count_conflicting_pairs(selected):
        selected.append(
            min(
                range(16),
                key=lambda feature: count_conflicting_pairs([*selected, feature]),
            )
        )
    assert (
        greedy.find_greedy_reduct(decision_table(spark, rows))
        == tuple(selected)
        == (0, 1, 15)
    )


def test_greedy_step_does_not_shuffle_rows_per_feature(spark):
    rng = random.Random(2)
    rows = [
        ([rng.randrange(1000) for _ in range(40)], rng.randrange(2))
        for _ in range(1000)
    ]
    table, reduct = decision_table(spark, rows), []
    assert count_shuffled_rows(
        spark, lambda: reduct.extend(greedy.find_greedy_reduct(table))
    ) < 20 * len(rows)
    assert_irreducible(rows, reduct, 40)
