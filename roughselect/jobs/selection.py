"""End-to-end feature selection jobs, from raw data to the features that best determine the label.

Each job appends its settings, duration and selected features to ``report`` in its output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import format_features, join_with_commas
from roughselect.functions.literals import nested_literal, create_literal_df
from roughselect.jobs.datasets import (
    INSPECTION_COLUMNS,
    SPECTRA_LAYOUT,
    TEXT_FORMATS,
    load_coded_table,
    load_spectra_records,
)
from roughselect.operators.selection import Settings, select
from roughselect.plans.bounds import collect_settings
from roughselect.runs.report import RejectedRun, RunReport
from roughselect.runs.requests import run_requests, parse_settings
from roughselect.runs.resumable import ResumableSelection
from roughselect.runs.text_files import reduce_lines, select_from_lines
from roughselect.runs.typed_tables import select_from_columns
from roughselect.sources.filesystem import resolve_output_folder
from roughselect.sources.lines import load_lines
from roughselect.sources.tables import read_table
from roughselect.sources.versions import VersionedTable

MAX_REQUESTED_BLOCK_WIDTH = 12


def _select_from_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    name: str,
    settings: Settings,
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir, f"select_from_{name}")
    lines = load_lines(spark, data_dir, name)
    return select_from_lines(lines, TEXT_FORMATS[name], settings, folder, name).table(
        spark
    )


def select_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select features from the parcel file's numeric and categorical columns, using 3 blocks."""
    return _select_from_file(
        spark, data_dir, output_dir, "mixed_lines", Settings(n_blocks=3)
    )


def select_features_numeric(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select features from the wide measurement file, using 20 blocks."""
    return _select_from_file(
        spark, data_dir, output_dir, "numeric_lines", Settings(n_blocks=20)
    )


def select_features_categorical(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select features from the ticket file, using a single block.

    Iterations differ only in how they break ties.
    """
    return _select_from_file(spark, data_dir, output_dir, "category_lines", Settings())


def select_features_named_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select features from the inspection readings and categories, using 2 blocks.

    The schema is read from the Parquet files rather than declared, so a missing column or a
    changed data type fails validation.
    """
    folder = resolve_output_folder(spark, output_dir, "select_features_named_columns")
    inspections = spark.read.parquet(f"{data_dir}/inspections.parquet")
    selection = select_from_columns(
        inspections, INSPECTION_COLUMNS, Settings(n_blocks=2), folder, run="inspections"
    )
    column_name = nested_literal(INSPECTION_COLUMNS.features, "array<string>")[
        F.col("feature")
    ]
    return selection.table(spark).select(
        "feature", column_name.alias("column_name"), "votes", "selected"
    )


def select_features_full_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select features from the coded table without forcing any to be dropped.

    Leftover features are distributed across the 5 blocks, and a block may keep all of its features.
    """
    settings = Settings(n_blocks=5, remainder="spread", include_full=True)
    selection = select(load_coded_table(spark, data_dir), settings)
    folder = resolve_output_folder(spark, output_dir, "select_features_full_blocks")
    RunReport(spark, folder).append("coded_rows", selection)
    return selection.table(spark)


def select_features_resumed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: int = 5,
) -> DataFrame:
    """Select bands in two runs, and list the picked and surviving features of each iteration.

    The first run stops after ``stop_after`` iterations. The second resumes from saved state only.
    """
    folder = resolve_output_folder(spark, output_dir, "select_features_resumed")
    records = load_spectra_records(spark, data_dir)
    selection = ResumableSelection(
        records, SPECTRA_LAYOUT, Settings(n_blocks=10), folder
    )
    selection.run(stop_after)
    selection.run()
    return selection.progress().select(
        F.col("iteration").cast("int"),
        join_with_commas("selection").alias("picked"),
        join_with_commas("surviving").alias("surviving"),
    )


def selection_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply defaults to each run request, validate it, and run the valid ones on the spectra.

    A rejected request has a null selection in the result; the reason is written to the report.
    """
    requests = {
        row.request_id: parse_settings(row.n_blocks, row.n_iterations, row.n_buckets)
        for row in collect_settings(
            read_table(spark, data_dir, "run_requests"), "requests"
        )
    }
    records = load_spectra_records(spark, data_dir)
    results = run_requests(
        records, SPECTRA_LAYOUT, requests.values(), MAX_REQUESTED_BLOCK_WIDTH
    )
    report = RunReport(
        spark, resolve_output_folder(spark, output_dir, "selection_report")
    )
    report.append_all(
        (f"request {key}", results[settings]) for key, settings in requests.items()
    )

    rows = []
    for request_id, settings in requests.items():
        result = results[settings]
        selection = (
            None
            if isinstance(result, RejectedRun)
            else format_features(result.features)
        )
        params = settings.n_blocks, settings.n_iterations, settings.n_buckets
        rows.append((request_id, *params, selection))
    schema = "request_id bigint, n_blocks int, n_iterations int, n_buckets int, selection string"
    return create_literal_df(spark, rows, schema)


def write_reduced_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select features from the parcel file and write a copy with only those and the label."""
    folder = resolve_output_folder(spark, output_dir, "write_reduced_file")
    lines = load_lines(spark, data_dir, "mixed_lines")
    reduce_lines(
        lines, TEXT_FORMATS["mixed_lines"], Settings(n_blocks=3), folder, "mixed_lines"
    )
    return VersionedTable(spark, f"{folder}/reduced").latest("lines")
