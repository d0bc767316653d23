"""Tests for the side outputs that jobs write, read back from their output directories."""

import pytest

from roughselect import RunReport, VersionedTable
from roughselect.jobs import diagnostics, encoding, searches, selection, stepwise
from roughselect.jobs.datasets import READINGS, TEXT_COLUMNS
from roughselect.operators.bins import Bins
from roughselect.operators.dictionaries import Dictionaries
from roughselect.sources.tables import read_table
from tests.support import read_rows, tuples


def open_output_table(spark, output_dir, name):
    return VersionedTable(spark, f"{output_dir}/{name}")


def read_saved_edges(spark, output_dir):
    edges = Bins.load(
        spark, open_output_table(spark, output_dir, "bins").latest_folder()
    ).edges
    return [
        (feature, edge)
        for feature, feature_edges in enumerate(edges)
        for edge in feature_edges
    ]


def test_saves_equal_width_bins(spark, small_data, out):
    returned_edges = tuples(
        encoding.bin_edges(spark, small_data, out), "feature", "edge"
    )
    assert read_saved_edges(spark, out) == returned_edges


def test_saves_selected_cut_points(spark, small_data, out):
    cuts = tuples(
        stepwise.greedy_cut_selection(spark, small_data, out, 3), "reading", "edge"
    )
    assert (
        sorted(
            (READINGS[feature], edge) for feature, edge in read_saved_edges(spark, out)
        )
        == cuts
    )


def test_saves_category_dictionaries(spark, small_data, out):
    encoded_df = encoding.encode_categories(spark, small_data, out)
    dictionaries = Dictionaries.load(
        spark, open_output_table(spark, out, "dictionaries").latest_folder()
    )
    reencoded_df = dictionaries.encode(
        read_table(spark, small_data, "inspections"), TEXT_COLUMNS
    )
    assert tuples(reencoded_df, *encoded_df.columns) == tuples(encoded_df)


def test_saves_label_dictionary_and_quarantine(spark, small_data, out):
    encoded_df = encoding.encode_label(spark, small_data, out)
    entries = tuples(
        open_output_table(spark, out, "dictionaries").latest(), "value", "code"
    )
    assert entries == sorted(set(tuples(encoded_df, "label", "label_code")))
    rows = read_rows(small_data, "spectra")
    unlabelled = sorted(
        (row["sample_id"], "no_label") for row in rows if row["label"] is None
    )
    assert (
        tuples(
            open_output_table(spark, out, "quarantine").latest(), "sample_id", "reason"
        )
        == unlabelled
    )


@pytest.mark.parametrize(
    ("job", "n_features"),
    [
        (searches.find_reducts, 24),
        (searches.find_reducts_complement, 24),
        (searches.float_coded_reducts, 50),
        (stepwise.extend_from_pools, 24),
    ],
)
def test_saves_skipped_candidates(spark, small_data, out, job, n_features):
    job(spark, small_data, out)
    invalid_ids = [
        (row["candidate_id"],)
        for row in read_rows(small_data, "candidate_lists")
        if not (features := row["features"])
        or len({*features} & {*range(n_features)}) < len(features)
    ]
    skipped_df = (
        open_output_table(spark, out, "skipped").latest().where("reason IS NOT NULL")
    )
    assert tuples(skipped_df, "candidate_id") == sorted(invalid_ids) != []


def test_saves_report_for_full_block_selection(spark, small_data, out):
    selected_df = selection.select_features_full_blocks(spark, small_data, out).where(
        "selected"
    )
    expected_selection = ",".join(
        str(feature) for (feature,) in tuples(selected_df, "feature")
    )
    report_df = RunReport(spark, out).read()
    assert tuples(report_df, "remainder", "include_full", "selection") == [
        ("spread", True, expected_selection)
    ]


def test_saves_report_for_block_count_sweep(spark, small_data, out):
    sweep_df = diagnostics.block_count_sweep(
        spark, small_data, out, block_counts=(6, 12)
    )
    columns = "n_blocks", "selection"
    assert tuples(RunReport(spark, out).read(), *columns) == tuples(sweep_df, *columns)
