"""Test that streaming results match batch results across restarts, replays and out-of-order data."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roughselect import DecisionTable, Settings, SettingsError, VersionedTable
from roughselect.jobs import streams, streams_sql
from roughselect.sources import filesystem
from roughselect.sources.tables import stream_table
from roughselect.streaming import monitors, scoring
from roughselect.streaming.ingest import read_ingested_lines
from tests.support import assert_matches_sql, list_written_buckets, read_rows, tuples

N_BATCHES = 3


class BatchedFileSource:
    """A source directory that receives one table in batches, with rows arriving out of order."""

    def __init__(self, source_dir, target_dir, table, n_parts=N_BATCHES):
        self.n_parts = n_parts
        self.rows = pq.read_table(f"{source_dir}/{table}.parquet")
        self.arrivals = target_dir / f"{table}.parquet"
        self.arrivals.mkdir(parents=True)
        self.path = str(target_dir)
        for static_table in ("cut_points", "candidate_lists"):
            shutil.copyfile(
                f"{source_dir}/{static_table}.parquet",
                target_dir / f"{static_table}.parquet",
            )

    def deliver(self, part):
        rows = self.rows.take(list(range(part, len(self.rows), self.n_parts)))
        pq.write_table(rows, self.arrivals / f"{part}.parquet")

    def keep_first(self, static_table, n_rows):
        path = f"{self.path}/{static_table}.parquet"
        pq.write_table(pq.read_table(path)[:n_rows], path)


def crash_at_commit(monkeypatch, run_stream, after_marker):
    original_touch = filesystem.touch

    def failing_touch(spark, path):
        if after_marker:
            original_touch(spark, path)
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "touch", failing_touch)
        with pytest.raises(StreamingQueryException, match="by the test"):
            run_stream()


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_feature_profile", "inspections"),
        ("stream_encode_rows", "inspections"),
        ("stream_weekly_dependency", "inspections"),
        ("stream_conflict_alerts", "inspections"),
        ("stream_reducts", "coded_rows"),
        ("stream_select_features", "coded_rows"),
    ],
)
def test_rows_are_processed_exactly_once_across_crashes(
    spark, awkward_data, tmp_path, out, monkeypatch, name, table
):
    source = BatchedFileSource(awkward_data, tmp_path / "inbox", table)

    def run_stream():
        return getattr(streams, name)(spark, source.path, out)

    source.deliver(0)
    run_stream()
    source.deliver(1)
    crash_at_commit(monkeypatch, run_stream, after_marker=False)
    crash_at_commit(monkeypatch, run_stream, after_marker=True)
    source.deliver(2)
    run_stream()
    assert_matches_sql(run_stream(), getattr(streams_sql, name.upper()), awkward_data)


@pytest.mark.parametrize(
    ("name", "table", "static"),
    [
        ("stream_encode_rows", "inspections", "cut_points"),
        ("stream_weekly_dependency", "inspections", "cut_points"),
        ("stream_conflict_alerts", "inspections", "cut_points"),
        ("stream_reducts", "coded_rows", "candidate_lists"),
    ],
)
def test_restart_rejects_changed_static_tables(
    spark, small_data, tmp_path, out, name, table, static
):
    source = BatchedFileSource(small_data, tmp_path / "inbox", table, n_parts=50)
    source.deliver(0)
    getattr(streams, name)(spark, source.path, out)
    source.keep_first(static, 5)
    with pytest.raises(SettingsError, match="was started with another"):
        getattr(streams, name)(spark, source.path, out)


def test_restart_rejects_changed_seed(spark, small_data, out):
    stream = DecisionTable.of(stream_table(spark, small_data, "coded_rows"), 24)
    scoring.track_selection(stream, Settings(n_blocks=6), VersionedTable(spark, out))
    with pytest.raises(SettingsError, match="another seed"):
        scoring.track_selection(
            stream, Settings(n_blocks=6, seed=7), VersionedTable(spark, out)
        )


@pytest.mark.parametrize(
    ("name", "table", "output"),
    [
        ("stream_reducts", "coded_rows", "scores"),
        ("stream_conflict_alerts", "inspections", "alerts"),
    ],
)
def test_small_batch_reads_only_affected_state_buckets(
    spark, small_data, tmp_path, out, buckets_read, name, table, output
):
    source = BatchedFileSource(small_data, tmp_path / "inbox", table)
    wide_candidate = {
        "candidate_id": [0],
        "list_name": ["wide"],
        "features": [list(range(12))],
    }
    candidates_path = f"{source.path}/candidate_lists.parquet"
    pq.write_table(
        pa.table(wide_candidate, schema=pq.read_schema(candidates_path)),
        candidates_path,
    )
    for part, rows in enumerate([source.rows[3:], source.rows[:3]]):
        pq.write_table(rows, source.arrivals / f"{part}.parquet")
        result_df = getattr(streams, name)(spark, source.path, out)
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), source.path)
    ((_, affected_buckets),) = buckets_read
    state = VersionedTable(spark, f"{out}/{output}")
    assert (
        len(affected_buckets) <= 3 < 10 < len(list_written_buckets(state, 0, "classes"))
    )
    assert list_written_buckets(state, 1, "classes") == affected_buckets


@pytest.mark.parametrize("name", ["stream_weekly_dependency", "stream_conflict_alerts"])
def test_snapshots_retain_unchanged_rows(
    spark, awkward_data, tmp_path, out, monkeypatch, name
):
    monkeypatch.setattr(monitors, "SNAPSHOT_EVERY", 2)
    source = BatchedFileSource(
        awkward_data, tmp_path / "inbox", "inspections", n_parts=6
    )
    for part in range(6):
        source.deliver(part)
        result_df = getattr(streams, name)(spark, source.path, out)
    assert_matches_sql(result_df, getattr(streams_sql, name.upper()), awkward_data)


def test_selection_is_reported_once_per_batch(spark, small_data, tmp_path, out):
    source = BatchedFileSource(small_data, tmp_path / "inbox", "coded_rows")
    for part in range(2):
        source.deliver(part)
        for _ in range(2):
            streams.stream_select_features(spark, source.path, out)
    report_df = VersionedTable(spark, f"{out}/selection").appended("report")
    assert tuples(report_df, "run") == [("batch 0",), ("batch 1",)]


def test_every_line_is_ingested_or_quarantined_once(spark, awkward_data, tmp_path, out):
    source = BatchedFileSource(awkward_data, tmp_path / "inbox", "numeric_lines")
    for part in range(N_BATCHES):
        source.deliver(part)
        for _ in range(2):
            parsed_df = streams.stream_ingest_lines(spark, source.path, out)
    assert_matches_sql(parsed_df, streams_sql.STREAM_INGEST_LINES, awkward_data)
    valid_ids = {line_id for (line_id,) in tuples(parsed_df, "line_id")}
    lines = sorted(
        tuple(row.values()) for row in read_rows(awkward_data, "numeric_lines")
    )
    quarantine_df = read_ingested_lines(spark, f"{out}/lines").where(
        "status IN ('ragged', 'bad_number')"
    )
    assert tuples(quarantine_df, "line_id", "line") == [
        line for line in lines if line[0] not in valid_ids
    ]


def test_stream_leaves_session_config_unchanged(spark, small_data):
    original_conf = spark.conf.getAll
    streams.stream_feature_profile(spark, small_data)
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
