"""Incrementally compute scores, reducts and selections over all rows streamed so far.

The size and label of an equivalence class merge associatively, so the aggregation used by the batch
search also serves as streaming state, and each row is read once. Narrow blocks have few classes,
which are searched in full after each batch. The classes of wide candidates grow with the row count,
so they are hash-bucketed and a batch rescores only the affected buckets.
"""

from __future__ import annotations

import time
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roughselect.operators.candidates import Candidates
from roughselect.operators.decision_table import DecisionTable
from roughselect.operators.ensemble import (
    get_distinct_blocks,
    find_reducts_from_classes,
    union_reducts,
)
from roughselect.operators.measures import score_classes, with_subsets
from roughselect.operators.search import is_reduct
from roughselect.operators.selection import Selection, Settings, count_votes
from roughselect.plans.reuse import cached
from roughselect.runs.report import build_report
from roughselect.sources.buckets import BucketedTable
from roughselect.sources.versions import VersionedTable
from roughselect.streaming.running import commit_batches


def track_reducts(
    stream: DecisionTable, candidates: Candidates, table: VersionedTable
) -> DataStreamWriter:
    """After each batch, commit every candidate's ``pos_count`` and ``is_reduct`` as ``scores``.

    Raises ``SettingsError`` if ``candidates`` differs from the first run.
    """
    proposers = [
        sorted(tuple(entry.values()) for entry in entries)
        for entries in candidates.proposers
    ]
    table.pin(candidate_list=[candidates.sets, proposers])

    def update_scores(batch_df: DataFrame, batch_id: int, folder: str) -> None:
        batch_classes = stream.with_rows(batch_df).classes(candidates.sets)
        state_table = BucketedTable(table, "classes", batch_classes.key)

        def compute_subtotals(classes_df: DataFrame, sign: int = 1) -> DataFrame:
            scores_df = score_classes(batch_classes.with_rows(classes_df))
            return scores_df.select(
                "set_id", (sign * F.col("pos_count")).alias("pos_count")
            )

        with cached(batch_classes.rows):
            if batch_id == 0:
                subtotals_df = compute_subtotals(
                    state_table.create(
                        folder, batch_classes.rows, batch_classes.rows.count()
                    )
                )
            else:
                affected = state_table.touched_by(batch_classes.rows)
                merged = batch_classes.with_rows(
                    affected.rows.unionByName(batch_classes.rows)
                ).merged()
                previous_df = (
                    table.latest("scores").select("set_id", "pos_count").distinct()
                )
                updated_df = compute_subtotals(affected.replace(folder, merged.rows))
                subtotals_df = previous_df.union(
                    compute_subtotals(affected.rows, -1)
                ).union(updated_df)
        totals_df = subtotals_df.groupBy("set_id").agg(
            F.sum("pos_count").alias("pos_count")
        )
        scores_df = candidates.attach(with_subsets(totals_df, candidates.sets))
        scores_df.withColumn("is_reduct", is_reduct(["list_name"])).write.parquet(
            f"{folder}/scores"
        )

    return commit_batches(stream.rows, "append", table, update_scores)


def track_selection(
    stream: DecisionTable, settings: Settings, table: VersionedTable
) -> DataStreamWriter:
    """After each batch, commit the features' ``votes`` and one ``report`` row to ``table``.

    Raises ``SettingsError`` if ``settings`` differs from the first run.
    """
    plan = settings.plan(stream.n_features)
    table.pin(n_features=stream.n_features, **asdict(settings))
    classes = stream.classes(get_distinct_blocks(plan))

    def update_selection(state_df: DataFrame, batch_id: int, folder: str) -> None:
        start_time = time.monotonic()
        reducts_df = find_reducts_from_classes(
            classes.with_rows(state_df), plan, settings.include_full
        )
        votes = count_votes(union_reducts(reducts_df, plan), stream.n_features)
        selection = Selection(settings, votes, time.monotonic() - start_time)
        report_df = build_report(table.spark, [(f"batch {batch_id}", selection)])
        selection.table(table.spark).write.parquet(f"{folder}/votes")
        report_df.write.parquet(f"{folder}/report")

    return commit_batches(classes.rows, "complete", table, update_selection)
