"""Estimates must stay within their error bounds, including on skewed data."""

import math

import pytest
from pyspark.sql import functions as F

from roughselect import DecisionTable, VersionedTable
from roughselect.jobs import estimates as jobs
from roughselect.jobs.measures_sql import DEPENDENCY
from roughselect.operators import estimates, measures
from roughselect.operators.bins import Bins
from roughselect.sources.tables import read_table
from tests import brute_force
from tests.support import read_coded_rows, read_rows, run_sql, tuples


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_class_counts(spark, data_dir):
    rows = read_coded_rows(data_dir)
    expected = []
    for iteration, block, features in tuples(
        read_table(spark, data_dir, "block_plans")
    ):
        n_classes = len(brute_force.classes(rows, features))
        expected.append(
            (iteration, block, 2 ** len(features) - 2, approx_count(n_classes))
        )
    assert tuples(jobs.approx_class_counts(spark, data_dir)) == expected


def test_domain_sizes(spark, data_dir):
    inspections = read_rows(data_dir, "inspections")
    actual = tuples(jobs.approx_domain_sizes(spark, data_dir))
    assert len(actual) == 8
    for column, n_non_null, approx_distinct in actual:
        values = [row[column] for row in inspections if row[column] is not None]
        assert (n_non_null, approx_distinct) == (
            len(values),
            approx_count(len(set(values))),
        )


def test_quantile_edges(spark, data_dir, out):
    arrays = [row["bands"] or [] for row in read_rows(data_dir, "spectra")]
    finite_values = [
        [
            x
            for bands in arrays
            for x in bands[f : f + 1]
            if x is not None and math.isfinite(x)
        ]
        for f in range(50)
    ]
    actual = tuples(jobs.approx_quantile_edges(spark, data_dir, out))
    expected_keys = [
        (feature, k)
        for feature in range(50)
        if finite_values[feature]
        for k in range(1, 10)
    ]
    assert [row[:2] for row in actual] == expected_keys
    for feature, k, n_finite, edge in actual:
        values = finite_values[feature]
        assert n_finite == len(values) and edge in values
        assert sum(x < edge for x in values) <= (k / 10 + 0.01) * n_finite
        assert sum(x <= edge for x in values) >= (k / 10 - 0.01) * n_finite
    saved_bins = Bins.load(spark, VersionedTable(spark, f"{out}/bins").latest_folder())
    assert [edge for edges in saved_bins.edges for edge in sorted(edges)] == [
        row[3] for row in actual
    ]


def test_candidate_dependency(spark, data_dir):
    exact = sorted(
        run_sql(DEPENDENCY, data_dir).to_pylist(), key=lambda row: row["candidate_id"]
    )
    expected = [
        (row["candidate_id"], row["subset"], pytest.approx(row["gamma"], abs=0.03))
        for row in exact
    ]
    assert tuples(jobs.approx_dependency(spark, data_dir)) == expected


@pytest.mark.parametrize("in_batches", [False, True])
def test_detects_single_conflicting_label_in_large_class(
    spark, monkeypatch, in_batches
):
    if in_batches:
        monkeypatch.setattr(estimates, "_MAX_NOMINATIONS", 20_000)
    row_id = F.col("id")
    # Feature 0 yields three large equivalence classes, feature 1 pairs and feature 2 singletons.
    features = F.array(row_id % 3, row_id / 2, row_id).cast("array<int>")
    label = ((row_id == 300) | (row_id % 6 == 1)).cast("int")
    df = spark.range(300_000).withColumns({"features": features, "label": label})
    feature_sets = [(0,), (1,), (2,)]
    exact = tuples(
        measures.compute_dependency(DecisionTable.of(df, 3), feature_sets),
        "set_id",
        "gamma",
    )
    actual, actual_repartitioned = (
        tuples(
            estimates.estimate_dependency(
                DecisionTable.of(input_df, 3), feature_sets, "id", error=0.03
            )
        )
        for input_df in (df, df.repartition(3))
    )
    assert (
        actual
        == actual_repartitioned
        == [(set_id, pytest.approx(gamma, abs=0.03)) for set_id, gamma in exact]
    )
