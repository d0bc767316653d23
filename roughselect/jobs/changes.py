"""Jobs that apply a change data capture (CDC) feed of upserts and deletes to the encoded table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roughselect.functions.literals import create_literal_df
from roughselect.jobs.datasets import N_CODED_FEATURES, load_candidates
from roughselect.operators.changes import (
    IncrementalScores,
    merge_changes,
    validate_changes,
)
from roughselect.plans.parallelism import spread
from roughselect.sources.filesystem import resolve_output_folder
from roughselect.sources.tables import read_table
from roughselect.sources.versions import VersionedTable


def _load_valid_changes(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    changes_df = read_table(spark, data_dir, "coded_changes")
    return validate_changes(
        changes_df, N_CODED_FEATURES, VersionedTable(spark, f"{folder}/quarantine")
    )


def merge_coded_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the ``merged`` table, writing invalid rows to ``quarantine``."""
    folder = resolve_output_folder(spark, output_dir, "merge_coded_changes")
    target_table = VersionedTable(spark, f"{folder}/merged")
    base_df = read_table(spark, data_dir, "coded_rows")
    return merge_changes(
        target_table, base_df, _load_valid_changes(spark, data_dir, folder)
    )


def rescore_after_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each valid candidate's score before and after applying the changes.

    Only the first run scores the full table. Later runs update the saved ``state`` incrementally.
    """
    folder = resolve_output_folder(spark, output_dir, "rescore_after_changes")
    candidates = load_candidates(spark, data_dir)
    base_df = spread(read_table(spark, data_dir, "coded_rows"))
    state_table = VersionedTable(spark, f"{folder}/state")
    state = IncrementalScores(state_table, base_df, N_CODED_FEATURES, candidates.sets)
    updated_scores = state.update(_load_valid_changes(spark, data_dir, folder))
    rows = zip(range(len(updated_scores)), state.scores(version=0), updated_scores)
    scores_df = create_literal_df(
        spark, rows, "set_id int, pos_before bigint, pos_after bigint"
    )
    return candidates.attach(scores_df).select(
        "candidate_id", "pos_before", "pos_after"
    )
