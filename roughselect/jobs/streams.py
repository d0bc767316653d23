"""Structured Streaming jobs that read a table as a file stream.

Each job processes the available files, stops, and returns its current result. Scheduled runs with
the same ``output_dir`` are incremental and process only new files. A run is rejected if its
candidates, cut points or settings differ from those of the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import join_with_commas
from roughselect.jobs.datasets import (
    CATEGORIES,
    DECLARED_LAYOUTS,
    N_CODED_FEATURES,
    READING_COLUMNS,
    READINGS,
    TEXT_FORMATS,
    load_candidates,
    load_reading_bins,
)
from roughselect.operators.decision_table import DecisionTable
from roughselect.operators.records import filter_labelled, filter_valid_lines
from roughselect.operators.selection import Settings
from roughselect.plans.parallelism import is_underpartitioned, n_cores
from roughselect.sources.filesystem import resolve_output_folder
from roughselect.sources.tables import read_table, stream_table
from roughselect.sources.versions import VersionedTable
from roughselect.streaming import ingest, monitors, scoring
from roughselect.streaming.running import run_available_now


def _read_coded_stream(spark: SparkSession, data_dir: str) -> DecisionTable:
    stream = stream_table(spark, data_dir, "coded_rows")
    if is_underpartitioned(read_table(spark, data_dir, "coded_rows")):
        stream = stream.repartition(n_cores(stream))
    return DecisionTable.of(stream, N_CODED_FEATURES)


def _load_labelled_inspections(
    table: VersionedTable, data_dir: str, *readings: str
) -> DataFrame:
    """Stream labelled inspections, binned into ``codes`` at the cut points pinned in ``table``."""
    bins = load_reading_bins(table.spark, data_dir, readings)
    table.pin(set_of_cut_points=bins.edges)
    inspections = filter_labelled(stream_table(table.spark, data_dir, "inspections"))
    return inspections.withColumn("reals", F.array(*readings)).withColumn(
        "codes", bins.codes()
    )


def stream_ingest_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse new measurement lines into the typed table ``lines``, quarantining invalid ones."""
    folder = f"{resolve_output_folder(spark, output_dir, 'stream_ingest_lines')}/lines"
    separator = TEXT_FORMATS["numeric_lines"].separator
    layout = DECLARED_LAYOUTS["numeric_lines"]
    lines = stream_table(spark, data_dir, "numeric_lines")
    run_available_now(spark, ingest.ingest_lines(lines, separator, layout, folder))
    return filter_valid_lines(ingest.read_ingested_lines(spark, folder)).select(
        "line_id", "reals", "label"
    )


def stream_feature_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ``profile`` used for encoding: ranges, distinct counts and missing counts."""
    folder = resolve_output_folder(spark, output_dir, "stream_feature_profile")
    table = VersionedTable(spark, f"{folder}/profile")
    inspections = stream_table(spark, data_dir, "inspections")
    run_available_now(
        spark, ingest.profile_features(inspections, READINGS, CATEGORIES, table)
    )
    return table.latest()


def stream_encode_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bin new readings at the cut points, and append the deduplicated inspections to ``coded``."""
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir, 'stream_encode_rows')}/coded"
    )
    inspections = stream_table(spark, data_dir, "inspections")
    records = READING_COLUMNS.records(inspections, keep=["inspection_id"]).drop("cats")
    run_available_now(
        spark, ingest.encode_rows(records, load_reading_bins(spark, data_dir), table)
    )
    return table.appended().select("inspection_id", "codes", "label")


def stream_reducts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the candidate ``scores`` and each list's reducts as coded rows arrive."""
    table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir, 'stream_reducts')}/scores"
    )
    candidates = load_candidates(spark, data_dir)
    run_available_now(
        spark,
        scoring.track_reducts(_read_coded_stream(spark, data_dir), candidates, table),
    )
    return table.latest("scores").select("candidate_id", "pos_count", "is_reduct")


def stream_select_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update a 6-block ``selection`` as coded rows arrive, and report it for each micro-batch."""
    folder = resolve_output_folder(spark, output_dir, "stream_select_features")
    table = VersionedTable(spark, f"{folder}/selection")
    stream = _read_coded_stream(spark, data_dir)
    run_available_now(
        spark, scoring.track_selection(stream, Settings(n_blocks=6), table)
    )
    return table.latest("votes")


def stream_weekly_dependency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the label's weekly dependency degree on temperature, vibration, clearance and alarm.

    Weeks are based on event time (``measured_at``), so a late row updates its week no matter how
    late it arrives.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_weekly_dependency")
    table = VersionedTable(spark, f"{folder}/weeks")
    inspections = _load_labelled_inspections(
        table, data_dir, "temperature", "vibration", "clearance"
    )
    rows = inspections.where(F.col("measured_at").isNotNull()).select(
        "inspection_id",
        F.trunc(F.col("measured_at").cast("date"), "week").alias("week_start"),
        "codes",
        "alarm",
        "label",
    )
    run_available_now(
        spark, monitors.track_dependency(rows, "week_start", ["codes", "alarm"], table)
    )
    return monitors.read_current_dependency(table, "week_start")


def stream_conflict_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on conflicting labels for the same machine, temperature bin, vibration bin and alarm."""
    folder = resolve_output_folder(spark, output_dir, "stream_conflict_alerts")
    table = VersionedTable(spark, f"{folder}/alerts")
    events = _load_labelled_inspections(
        table, data_dir, "temperature", "vibration"
    ).select(
        # Put alarm last so it needs no escaping and null stays distinct from the empty string.
        F.concat_ws(":", "machine_id", join_with_commas("codes"), "alarm").alias(
            "class_key"
        ),
        F.col("arrived_at").alias("seen_at"),
        F.col("inspection_id").alias("id"),
        "label",
        "machine_id",
    )
    run_available_now(spark, monitors.track_conflicts(events, table))
    return monitors.read_current_alerts(table).select(
        F.col("first.id").alias("first_id"),
        "first.machine_id",
        F.col("first.label").alias("first_label"),
        F.col("conflict.id").alias("conflict_id"),
        F.col("conflict.label").alias("conflict_label"),
    )
