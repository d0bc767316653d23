"""A change feed must produce the same table and scores regardless of batching, order or replays."""

import shutil
from functools import partial

import pytest
from pyspark.sql import functions as F

from roughselect import SettingsError, VersionedTable
from roughselect.functions.literals import create_literal_df
from roughselect.jobs.changes import merge_coded_changes, rescore_after_changes
from roughselect.jobs.changes_sql import MERGE_CODED_CHANGES
from roughselect.operators.changes import (
    IncrementalScores,
    merge_changes,
    read_merged_rows,
    validate_changes,
)
from roughselect.sources import filesystem
from roughselect.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.support import assert_matches_sql, list_written_buckets, tuples


@pytest.fixture
def base(spark):
    return create_literal_df(
        spark, [(1, [0], 0), (2, [0], 1), (3, [1], 1)], SCHEMAS["coded_rows"]
    )


def make_change_feed(spark, *changes):
    """Build a change feed from ``(change_id, row_id, op, features, label, day)`` tuples."""
    timestamped_rows = [
        (*change[:-1], f"2025-12-{change[-1]:02}T00:00:00") for change in changes
    ]
    return create_literal_df(spark, timestamped_rows, SCHEMAS["coded_changes"])


def test_invalid_changes_are_quarantined_once(spark, out):
    changes_df = make_change_feed(
        spark,
        (0, 1, "delete", None, None, 1),
        (1, 1, "upsert", [0], 0, 1),
        *[(2, 1, "Delete", None, None, 1)] * 2,
        (3, 1, "upsert", [0], None, 1),
        (4, 1, "upsert", None, 0, 1),
        (5, 1, "upsert", [0, 0], 0, 1),
        (6, 1, "upsert", [None], 0, 1),
    )
    quarantine = VersionedTable(spark, out)
    for _ in range(2):
        assert tuples(validate_changes(changes_df, 1, quarantine), "change_id") == [
            (0,),
            (1,),
        ]
    reasons = ["unknown_op", "no_label", "no_features", "wrong_width", "null_code"]
    assert tuples(quarantine.appended(), "change_id", "reason") == list(
        enumerate(reasons, start=2)
    )


def test_late_arriving_upsert_does_not_restore_deleted_row(spark, base, out):
    target_table = VersionedTable(spark, out)
    deletes_df = make_change_feed(spark, (1, 2, "delete", None, None, 9))
    for changes_df in (
        deletes_df,
        deletes_df,
        make_change_feed(spark, (2, 2, "upsert", [5], 5, 8)),
    ):
        assert tuples(merge_changes(target_table, base, changes_df), "row_id") == [
            (1,),
            (3,),
        ]
    assert target_table.versions() == [0]


def test_interrupted_merge_preserves_previous_version(spark, base, out, monkeypatch):
    def raise_interrupt(*_):
        raise InterruptedError

    target_table = VersionedTable(spark, out)
    rows_before = tuples(merge_changes(target_table, base, make_change_feed(spark)))
    changes_df = make_change_feed(spark, (1, 4, "upsert", [5], 5, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "touch", raise_interrupt)
        merge_changes(target_table, base, changes_df)
    assert tuples(read_merged_rows(target_table)) == rows_before
    assert tuples(merge_changes(target_table, base, changes_df)) == [
        *rows_before,
        (4, (5,), 5, 1),
    ]


def test_delete_restores_class_to_positive_region(spark, base, out):
    state_table = VersionedTable(spark, out)
    scorer = IncrementalScores(state_table, base, 1, [(0,)])
    deletes_df = make_change_feed(
        spark, (1, 2, "delete", None, None, 1), (2, 99, "delete", None, None, 1)
    )
    assert scorer.update(deletes_df) == scorer.update(deletes_df) == [2]
    assert scorer.scores(version=0) == [1]
    assert state_table.versions() == [0, 1]
    with pytest.raises(SettingsError, match="another list of feature sets"):
        IncrementalScores(state_table, base, 1, [()]).update(deletes_df)


def test_rejects_scores_from_different_base_table(spark, small_data, medium_data, out):
    def make_scorer(data_dir):
        base_df = read_table(spark, data_dir, "coded_rows")
        return IncrementalScores(VersionedTable(spark, out), base_df, 24, [(0,)])

    make_scorer(small_data).update(make_change_feed(spark))
    with pytest.raises(SettingsError, match="another table"):
        make_scorer(medium_data).update(make_change_feed(spark))


def test_rejects_base_table_overwritten_in_place(
    spark, small_data, medium_data, tmp_path
):
    def make_updaters(source_dir):
        shutil.copyfile(
            f"{source_dir}/coded_rows.parquet", tmp_path / "coded_rows.parquet"
        )
        base_df = read_table(spark, str(tmp_path), "coded_rows")
        yield IncrementalScores(
            VersionedTable(spark, f"{tmp_path}/s"), base_df, 24, [(0,)]
        ).update
        yield partial(merge_changes, VersionedTable(spark, f"{tmp_path}/m"), base_df)

    for apply_changes in make_updaters(small_data):
        apply_changes(make_change_feed(spark))
    for apply_changes in make_updaters(medium_data):
        with pytest.raises(SettingsError, match="another table"):
            apply_changes(make_change_feed(spark))


def test_in_memory_dataframe_is_fingerprinted_by_content(base):
    assert filesystem.fingerprint(base) == filesystem.fingerprint(base.repartition(2))
    assert filesystem.fingerprint(base) != filesystem.fingerprint(base.replace(1, 7))


def test_small_batch_reads_and_rewrites_only_affected_buckets(spark, out, buckets_read):
    columns = "id AS row_id", "array(int(id / 2)) AS features", "int(id % 2) AS label"
    base_df = spark.range(1500).selectExpr(*columns)
    target_table = VersionedTable(spark, out)
    changes_df = make_change_feed(
        spark, *((i, 100 * i, "upsert", [50 * i], 1, 1) for i in range(10))
    )
    assert IncrementalScores(target_table, base_df, 1, [(0,)]).update(changes_df) == [
        20
    ]
    assert [part for part, _ in buckets_read] == ["rows", "counts"]
    for part, buckets in buckets_read:
        assert len(list_written_buckets(target_table, 0, part)) == 30
        assert (
            list_written_buckets(target_table, 1, part) == buckets
            and len(buckets) <= 10
        )

    merged_df = merge_changes(
        target_table, base_df, make_change_feed(spark, (10, 1, "delete", None, None, 2))
    )
    assert (
        len(list_written_buckets(target_table, 2, "rows"))
        == len(buckets_read[-1][1])
        == 1
    )
    expected_labels = [
        (i, int(i % 2 or i in range(0, 1000, 100))) for i in range(1500) if i != 1
    ]
    assert tuples(merged_df, "row_id", "label") == expected_labels


def test_bucket_count_grows_with_table_size(spark, base, out, buckets_read):
    target_table = VersionedTable(spark, out)
    merge_changes(target_table, base, make_change_feed(spark))
    upserts_df = make_change_feed(
        spark, *((i, i, "upsert", [0], 0, 1) for i in range(3, 200))
    )
    assert tuples(merge_changes(target_table, base, upserts_df), "row_id") == [
        (i,) for i in range(1, 200)
    ]
    assert [
        len(list_written_buckets(target_table, version, "rows")) for version in (0, 1)
    ] == [1, 4]


def test_jobs_are_idempotent(spark, small_data, tmp_path):
    for job in (merge_coded_changes, rescore_after_changes):
        output_dir = tmp_path / job.__name__
        first_result = tuples(job(spark, small_data, str(output_dir)))
        files = set(output_dir.rglob("*"))
        assert tuples(job(spark, small_data, str(output_dir))) == first_result
        assert set(output_dir.rglob("*")) == files


def test_overlapping_batches_match_reference_results(spark, awkward_data, out):
    base_df = read_table(spark, awkward_data, "coded_rows")
    quarantine, target_table, scores_table = (
        VersionedTable(spark, f"{out}/{name}") for name in "qms"
    )
    changes_df = validate_changes(
        read_table(spark, awkward_data, "coded_changes"), 24, quarantine
    )
    feature_sets = [(20,), (3, 6, 12), tuple(range(24))]
    for remainder in (0, 2, 1):
        batch_df = changes_df.where(
            (F.col("change_id") % 3 == remainder) | (F.col("change_id") % 7 == 0)
        )
        merged_df = merge_changes(target_table, base_df, batch_df)
        rows = tuples(merged_df, "features", "label")
        updated_scores = IncrementalScores(
            scores_table, base_df, 24, feature_sets
        ).update(batch_df)
        assert updated_scores == [
            brute_force.pos_count(rows, subset) for subset in feature_sets
        ]
    assert_matches_sql(merged_df, MERGE_CODED_CHANGES, awkward_data)
