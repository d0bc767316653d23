from collections import Counter
from datetime import date

from roughselect import DecisionTable, Settings, VersionedTable
from roughselect.jobs.validation import backtest_monthly_refits
from roughselect.operators.backtest import backtest
from roughselect.operators.permutation import run_permutation_test, permute_labels
from roughselect.operators.ranking import rank_by_gain
from roughselect.operators.records import Layout
from tests.support import decision_table, tuples

RECORDS_SCHEMA = "period date, reals array<double>, cats array<string>, label string"


def test_gain_ranking_misses_feature_interactions(spark):
    rows = [([7, a, b], a ^ b) for a in (0, 1) for b in (0, 1)]
    ranked = tuples(rank_by_gain(decision_table(spark, rows)))
    assert ranked == [(0, 0.0, 1, 0, True), (1, 0.0, 2, 0, True), (2, 0.0, 3, 4, True)]


def test_permutations_preserve_label_frequencies(spark):
    rows = [([i, 0], i % 7 // 3) for i in range(60)]
    tables = permute_labels(decision_table(spark, rows), 2)
    runs = [tuples(table.rows, "features", "label") for table in tables]
    assert runs[0] != runs[1]
    for run in runs:
        assert Counter(label for _, label in run) == Counter(label for _, label in rows)


def test_backtest_does_not_leak_future_data(spark):
    january, february, march = (date(2025, month, 1) for month in (1, 2, 3))
    rows = [(january, [0.0], [None], "low"), (january, [10.0], [None], "high")]
    rows += [(february, [x], ["new"], "high") for x in (-1.0, 5.0, 99.0, None)]
    rows += [(march, [1e6], ["a"], "low"), (None, [3.0], ["b"], "low")]

    def run_backtest(records):
        return tuples(
            backtest(
                spark.createDataFrame(records, RECORDS_SCHEMA), Layout(1, 1)
            ).outcomes
        )

    assert run_backtest(rows[:2]) == []
    assert (
        run_backtest(rows[:6])
        == run_backtest(rows)[:1]
        == [(february, (0,), 2, 4, 2, 1)]
    )


def test_backtest_saves_a_model_for_every_month(spark, small_data, out):
    results = tuples(
        backtest_monthly_refits(spark, small_data, out), "month_start", "selection"
    )
    models = tuples(VersionedTable(spark, f"{out}/models").latest())
    assert [
        (month, ",".join(map(str, selected))) for month, selected, _ in models
    ] == results
    assert all(list(map(len, edges)) == [10] * 4 for _, _, edges in models)


def test_contributions_are_computed_in_a_single_pass(spark, monkeypatch):
    keyed_calls = []
    original_keyed = DecisionTable.keyed

    def spy_keyed(table, feature_sets, *args):
        keyed_calls.append(list(feature_sets))
        return original_keyed(table, feature_sets, *args)

    monkeypatch.setattr(DecisionTable, "keyed", spy_keyed)
    rows = [([a, b, c], a ^ b) for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    results = tuples(
        run_permutation_test(decision_table(spark, rows), Settings(1, 2), n_runs=1)
    )
    assert results[:3] == [
        (0, 0, 2, True, 16),
        (0, 1, 2, True, 16),
        (0, 2, 0, False, 0),
    ]
    assert keyed_calls == [[(0, 1, 2)]] * 2
