"""Tests for run outputs, interrupted runs and reruns.

The input files defined here, including their malformed lines, are synthetic.
"""

import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from roughselect import (
    ConflictError,
    Encoding,
    InputError,
    ResumableSelection,
    RunReport,
    Settings,
    SettingsError,
    TextFormat,
    VersionedTable,
    cli,
    read_lines,
    reduce_lines,
    select,
    select_from_lines,
)
from roughselect.jobs import catalog, preparation, searches, selection
from roughselect.jobs.datasets import (
    SPECTRA_LAYOUT,
    load_spectra_records,
    load_spectra_table,
)
from roughselect.plans.reuse import map_concurrently
from roughselect.runs import resumable
from tests.support import read_rows, tuples

# The first and third fields jointly determine the label.
VALID_LINES = [
    f"{size}.0;{noise};{colour};{'yes' if (size == 9) == (colour == 'red') else 'no'}"
    for size in (1, 9)
    for noise in (3, 4)
    for colour in ("red", "blue")
]
MALFORMED_LINES = ["1.0;3", "?;3;red;no"]
TEXT_FORMAT = TextFormat(";", n_numeric=2)


@pytest.fixture
def file(tmp_path):
    path = tmp_path / "input.txt"
    path.write_text("\n".join(VALID_LINES + MALFORMED_LINES))
    return str(path)


def latest(spark, path, part=""):
    return VersionedTable(spark, path).latest(part)


def test_uncommitted_version_is_never_read(spark, out):
    table = VersionedTable(spark, out)
    with pytest.raises(InputError):
        table.latest()
    table.write(spark.range(2).selectExpr("id", "'old' AS value"))
    with pytest.raises(InterruptedError), table.commit() as version_dir:
        spark.range(9).selectExpr("id", "'lost' AS value").write.parquet(version_dir)
        raise InterruptedError
    assert tuples(table.latest()) == [(0, "old"), (1, "old")]
    table.write(spark.range(1, 3).selectExpr("id", "'new' AS value"))
    assert table.appended().count() == 4
    assert tuples(table.upserted(["id"])) == [(0, "old"), (1, "new"), (2, "new")]
    assert table.before(1).versions() == [0]


def test_concurrent_commits_to_same_version_raise_conflict(spark, out):
    table = VersionedTable(spark, out)
    with pytest.raises(ConflictError), table.commit() as pending_dir:
        spark.range(5).write.parquet(pending_dir)
        table.write(spark.range(1))
    assert table.versions() == [0]
    assert tuples(table.latest()) == tuples(table.appended()) == [(0,)]


def test_concurrent_appends_are_all_committed(spark, out):
    table = VersionedTable(spark, out)
    map_concurrently(
        spark, lambda n: table.append(spark.range(n, n + 1, 1, 1)), range(4)
    )
    assert table.versions() == [0, 1, 2, 3]
    assert tuples(table.appended()) == [(0,), (1,), (2,), (3,)]


def test_resume_rejects_overwritten_input_file(
    spark, small_data, medium_data, tmp_path, out
):
    def start_run(source_dir):
        shutil.copyfile(f"{source_dir}/spectra.parquet", tmp_path / "spectra.parquet")
        records_df = load_spectra_records(spark, str(tmp_path))
        ResumableSelection(records_df, SPECTRA_LAYOUT, Settings(n_blocks=10), out).run(
            stop_after=0
        )

    start_run(small_data)
    with pytest.raises(SettingsError, match="was started with"):
        start_run(medium_data)


def test_cli_selects_features_and_writes_quarantine_and_report(
    spark, file, out, capsys
):
    args = [file, out, "--separator", ";", "--numeric", "2"]
    assert cli.main([*args, "--iterations", "3", "--buckets", "4"]) == 0
    assert cli.main([*args, "--blocks", "0", "--iterations", "many"]) == 0
    assert capsys.readouterr().out == "0,2\n0,2\n"
    report_df = RunReport(spark, out).read().where("seconds > 0")
    assert tuples(report_df, "n_blocks", "n_iterations", "n_buckets", "selection") == [
        (1, 3, 4, "0,2"),
        (1, 10, 10, "0,2"),
    ]
    quarantine_df = latest(spark, f"{out}/quarantine")
    assert tuples(quarantine_df, "line", "reason") == list(
        zip(MALFORMED_LINES, ["ragged", "bad_number"])
    )


@pytest.mark.parametrize(
    "option", [["--blocks", "2"], ["--iterations", "0"], ["--numeric", "9"]]
)
def test_cli_rejects_invalid_settings_before_writing_output(
    spark, file, tmp_path, option, capsys
):
    assert (
        cli.main([file, f"{tmp_path}/out", "--separator", ";", *option])
        == cli.EXIT_INVALID_INPUT
    )
    assert "refused: " in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "n_rows"), [("feature_ranges", 50), ("union_reducts", 10)]
)
def test_cli_runs_job_by_name(spark, small_data, out, job, n_rows):
    assert catalog.main([job, small_data, out]) == 0
    assert latest(spark, f"{out}/result").count() == n_rows


def test_cli_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        catalog.main(["--help"])
    assert "  core_features\n      Find the coded features" in capsys.readouterr().out


def test_rejects_file_with_no_valid_lines(spark, file, out):
    with pytest.raises(InputError, match="every line was rejected"):
        select_from_lines(read_lines(spark, file), TextFormat(";"), Settings(), out)


def test_rerun_replaces_reduced_file(spark, file, out, tmp_path):
    def read_reduced_lines():
        version_dir = VersionedTable(spark, f"{out}/reduced").latest_folder()
        return [
            line for _, line in tuples(read_lines(spark, f"{version_dir}/text").rows)
        ]

    reduce_lines(read_lines(spark, file), TEXT_FORMAT, Settings(), out, delimiter=";")
    assert read_reduced_lines() == [
        line.replace(";3", "").replace(";4", "") for line in VALID_LINES
    ]
    (tmp_path / "other.txt").write_text("1;3;red;no\n1;4;red;yes\n")
    reduce_lines(
        read_lines(spark, f"{tmp_path}/other.txt"), TEXT_FORMAT, Settings(), out
    )
    assert read_reduced_lines() == ["3,no", "4,yes"]
    selection_df = latest(spark, f"{out}/reduced", "selection")
    assert tuples(selection_df.where("selected"), "feature") == [(1,)]


def test_interrupted_selection_resumes_without_recomputing_iterations(
    spark, small_data, medium_data, out, monkeypatch
):
    searched_batches = []
    original_search = resumable.iteration_selections

    def flaky_search(table, plan, include_full):
        searched_batches.append(sorted({block.iteration for block in plan}))
        if len(searched_batches) == 2:
            raise InterruptedError
        return original_search(table, plan, include_full)

    monkeypatch.setattr(resumable, "iteration_selections", flaky_search)
    settings = Settings(n_blocks=10, n_iterations=5)
    runner = ResumableSelection(
        load_spectra_records(spark, small_data), SPECTRA_LAYOUT, settings, out, 2
    )
    with pytest.raises(InterruptedError):
        runner.run()
    assert runner.run(stop_after=3) is None
    uninterrupted = select(load_spectra_table(spark, small_data), settings)
    assert runner.run().votes == runner.run().votes == uninterrupted.votes
    assert searched_batches == [[0, 1], [2, 3], [2], [3, 4]]
    assert RunReport(spark, out).read().count() == 1
    with pytest.raises(SettingsError, match="was started with"):
        replace(runner, settings=replace(settings, n_buckets=5)).run()
    with pytest.raises(SettingsError, match="was started with"):
        replace(runner, records=load_spectra_records(spark, medium_data)).run()


def test_report_appends_successful_and_rejected_requests(spark, small_data, out):
    for _ in range(2):
        outcomes_df = selection.selection_report(spark, small_data, out)
    report_df = RunReport(spark, out).read()
    assert report_df.count() == 2 * outcomes_df.count()
    assert report_df.where(
        F.col("selection").isNull() == F.col("refusal").isNull()
    ).isEmpty()


def test_decision_table_is_saved_with_its_encoding(spark, small_data, out):
    df = preparation.build_decision_table(spark, small_data, out)
    n_lines = len(read_rows(small_data, "mixed_lines"))
    assert df.count() + latest(spark, f"{out}/quarantine").count() == n_lines
    version_dir = VersionedTable(spark, f"{out}/decision_table").latest_folder()
    encoding = Encoding.load(spark, f"{version_dir}/encoding")
    assert encoding.bins.top_codes == [10] * 8
    assert encoding.n_labels == df.select("label").distinct().count()


def test_unlabelled_rows_are_quarantined(spark, small_data, out):
    selection.select_features_named_columns(spark, small_data, out)
    unlabelled = [
        row for row in read_rows(small_data, "inspections") if row["label"] is None
    ]
    expected = sorted((row["inspection_id"], "no_label") for row in unlabelled)
    assert (
        tuples(latest(spark, f"{out}/quarantine"), "inspection_id", "reason")
        == expected
    )


def test_single_feature_blocks_are_reported_as_skipped(spark, small_data, out):
    searches.union_reducts(spark, small_data, out)
    narrow_blocks = [
        row for row in read_rows(small_data, "block_plans") if len(row["features"]) == 1
    ]
    expected = sorted((row["iteration"], row["block"]) for row in narrow_blocks)
    assert tuples(latest(spark, f"{out}/skipped"), "iteration", "block") == expected
