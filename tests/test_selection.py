"""Tests for settings validation, block planning and ensemble feature selection."""

from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from roughselect import Encoding, Layout, Settings, SettingsError, select
from roughselect.functions.literals import create_literal_df
from roughselect.operators import ensemble, search
from roughselect.runs.requests import run_requests, parse_settings
from tests.support import read_coded_rows, decision_table

# The label is the sum of features 1 and 4 modulo 3, so all other features are uninformative.
KNOWN_REDUCT_ROWS = [
    (list(codes), (codes[1] + codes[4]) % 3) for codes in product(range(3), repeat=6)
]


@pytest.mark.parametrize("seed", [42, -1])
def test_selects_known_reduct(spark, seed):
    assert select(
        decision_table(spark, KNOWN_REDUCT_ROWS), Settings(seed=seed)
    ).features == (1, 4)


def test_constant_label_selects_one_feature_per_block(spark):
    table = decision_table(spark, [(features, 0) for features, _ in KNOWN_REDUCT_ROWS])
    assert sum(select(table, Settings(n_blocks=2, n_iterations=3)).votes) == 6


def test_more_iterations_only_remove_features(spark, small_data):
    table = decision_table(spark, read_coded_rows(small_data))
    short_run, long_run = (
        select(table, Settings(n_blocks=6, n_iterations=n)).features for n in (2, 6)
    )
    assert set(long_run) < set(short_run)


def test_votes_are_independent_of_batch_size(spark, small_data, monkeypatch):
    table = decision_table(spark, read_coded_rows(small_data))
    settings = Settings(4, n_iterations=3)
    expected = select(table, settings).votes
    assert select(table, settings, blocks_per_pass=1).votes == expected
    monkeypatch.setattr(ensemble, "BLOCKS_PER_PASS", 7)
    monkeypatch.setattr(search, "CANDIDATES_PER_JOB", 16)
    assert select(table, settings).votes == expected


def test_accepts_many_iterations_with_wide_blocks(spark):
    # Each row differs from the first in one band and in its label, so every band matters.
    rows = [
        ([float(band == active_band) for band in range(50)], [], str(active_band < 0))
        for active_band in range(-1, 50)
    ]
    records_df = create_literal_df(
        spark, rows, "reals array<double>, cats array<string>, label string"
    )
    settings = Settings(n_blocks=4, n_iterations=257)
    outcome = run_requests(records_df, Layout(50, 0), [settings], max_width=12)[
        settings
    ]
    assert sum(outcome.votes) == 257 * 4 * 11


def test_accepts_single_wide_block_when_pruning_ends_search(spark):
    rows = [
        ([int(feature == active) for feature in range(40)], int(active < 0))
        for active in range(-1, 39)
    ]
    assert select(decision_table(spark, rows)).features == tuple(range(39))


def test_votes_are_invariant_to_row_order_and_recoding(spark, small_data):
    rows = read_coded_rows(small_data)
    recoded_rows = [
        ([100 - 3 * code for code in codes], -label) for codes, label in reversed(rows)
    ]
    settings = Settings(n_blocks=4)
    original, recoded = (
        select(decision_table(spark, data), settings) for data in (rows, recoded_rows)
    )
    assert original.votes == recoded.votes


def test_selects_expected_embedding_dimensions(spark, medium_data):
    records_df = spark.read.parquet(f"{medium_data}/embeddings.parquet").select(
        F.col("embedding").cast("array<double>").alias("reals"),
        F.col("label").cast("string"),
    )
    table = Encoding.fit(records_df, Layout(64, 0)).decision_table(records_df)
    expected = (
        "0,5,9,11,12,13,16,19,21,22,23,24,25,32,34,37,38,44,48,49,50,52,54,55,60,62,63"
    )
    selected = select(table, Settings(n_blocks=8, n_iterations=3)).features
    assert ",".join(map(str, selected)) == expected


@pytest.mark.parametrize(
    ("n_features", "n_blocks", "width"), [(6, 1, 6), (10, 3, 3), (11, 4, 2)]
)
def test_remainder_features_are_dropped_or_spread(caplog, n_features, n_blocks, width):
    settings = Settings(n_blocks, n_iterations=1)
    assert [len(block.features) for block in settings.plan(n_features)] == [
        width
    ] * n_blocks
    assert ("are dropped" in caplog.text) == (n_features % n_blocks > 0)
    spread_plan = replace(settings, remainder="spread").plan(n_features)
    assert sorted(f for block in spread_plan for f in block.features) == list(
        range(n_features)
    )


@pytest.mark.parametrize(
    ("settings", "complaint"),
    [
        (Settings(n_blocks=40), "too few"),
        (Settings(n_blocks=-2), "n_blocks must be positive"),
        (Settings(n_blocks=10, n_iterations=0), "n_iterations must be positive"),
        (Settings(n_blocks=10, n_buckets=0), "n_buckets must be positive"),
        (Settings(n_blocks=10, remainder="keep"), "remainder"),
    ],
)
def test_rejects_invalid_settings(settings, complaint):
    with pytest.raises(SettingsError, match=complaint):
        settings.check(n_features=50)


def test_single_feature_blocks_are_allowed_with_include_full():
    assert len(Settings(n_blocks=5, n_iterations=1, include_full=True).plan(5)) == 5


def test_non_integer_arguments_fall_back_to_defaults():
    assert parse_settings("+16", "-3", "007") == Settings(16, -3, 7)
    assert parse_settings("0", None, "") == Settings(1, 10, 10)
    assert parse_settings(" 7", "2.5", "2147483648") == Settings(1, 10, 10)
    assert parse_settings("9" * 5000, "\u0663", "4\n") == Settings(1, 10, 10)
