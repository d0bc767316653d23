"""Monitor a deployed feature selection on data that may be late, duplicated or out of order.

Each batch writes only the periods that it affects. A periodic full snapshot bounds the number of
versions that a reader has to scan. The equivalence classes tracked for label conflicts grow with
the data, so they are hash-bucketed and a batch reads and rewrites only the affected buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roughselect.operators.measures import weighted_count_if
from roughselect.plans.joins import lookup_join
from roughselect.plans.reuse import cached
from roughselect.sources.buckets import BucketedTable
from roughselect.sources.versions import VersionedTable
from roughselect.streaming.running import commit_batches, deduplicate_stream

SNAPSHOT_EVERY = 32


def _versions_since_snapshot(table: VersionedTable) -> VersionedTable:
    latest_version = max(table.versions(), default=0)
    return table.since(latest_version - latest_version % SNAPSHOT_EVERY)


def _read_history(
    table: VersionedTable, part: str, batch_id: int, updates_df: DataFrame, key: str
) -> DataFrame:
    """Read earlier batches' rows for the keys in ``updates_df``, or all keys on a snapshot batch."""
    history_df = _versions_since_snapshot(table.before(batch_id)).appended(part)
    if batch_id % SNAPSHOT_EVERY == 0:
        return history_df
    return lookup_join(
        history_df, updates_df.select(key).distinct(), [key], "left_semi"
    )


def track_dependency(
    rows: DataFrame, period: str, features: Sequence[str], table: VersionedTable
) -> DataStreamWriter:
    """Upsert the dependency degree of ``label`` on the ``features`` columns for each ``period``.

    The rows must have an id column, so that only true duplicates are dropped. Read the result with
    :func:`read_current_dependency`.
    """
    group_keys = [period, *features, "label"]
    table.pin(list_of_columns=group_keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int, folder: str) -> None:
        updates_df = batch_df.groupBy(*group_keys).agg(F.count("*").alias("n_rows"))
        with cached(updates_df):
            counts_df = output_df = updates_df
            if batch_id > 0:
                counts_df = updates_df.unionByName(
                    _read_history(table, "counts", batch_id, updates_df, period)
                )
                if batch_id % SNAPSHOT_EVERY == 0:
                    output_df = counts_df.groupBy(*group_keys).agg(
                        F.sum("n_rows").alias("n_rows")
                    )
            output_df.write.parquet(f"{folder}/counts")
            classes_df = counts_df.groupBy(period, *features).agg(
                F.sum("n_rows").alias("n_rows"),
                (F.min("label") == F.max("label")).alias("pure"),
            )
            scores_df = classes_df.groupBy(period).agg(
                F.sum("n_rows").alias("n_rows"),
                weighted_count_if(F.col("pure")).alias("pos_count"),
            )
            gamma = F.col("pos_count") / F.col("n_rows")
            scores_df.withColumn("gamma", gamma).write.parquet(f"{folder}/scores")

    return commit_batches(deduplicate_stream(rows), "update", table, upsert_batch)


def read_current_dependency(table: VersionedTable, period: str) -> DataFrame:
    """Return the latest ``n_rows``, ``pos_count`` and ``gamma`` for each period."""
    return _versions_since_snapshot(table).upserted([period], "scores")


def track_conflicts(events_df: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Maintain an alert for each equivalence class that has conflicting labels.

    ``events_df`` has ``class_key``, ``seen_at``, ``id``, ``label`` and any columns to include in an
    alert. The state holds two events per class: the earliest (``first``) and the earliest with a
    different label (``conflict``). Both can be recomputed from the stored pair and the new events,
    so late-arriving data corrects the alert. Read the result with :func:`read_current_alerts`.
    """
    order_columns = ["seen_at", "id"]
    detail_columns = [
        column
        for column in events_df.columns
        if column not in ("class_key", *order_columns)
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: int, folder: str) -> None:
        updates_df = batch_df.select(
            "class_key", F.struct(*order_columns, *detail_columns).alias("sighting")
        )
        if batch_id == 0:
            _get_classes_table(table).create(
                folder, _find_first_conflict(updates_df), updates_df.count()
            )
            return
        affected = _get_classes_table(table).touched_by(updates_df)
        stored_events = F.explode(F.array_compact(F.array("first", "conflict")))
        history_df = affected.rows.select("class_key", stored_events)
        affected.replace(folder, _find_first_conflict(updates_df.union(history_df)))

    return commit_batches(events_df, "append", table, upsert_batch)


def _get_classes_table(table: VersionedTable) -> BucketedTable:
    return BucketedTable(table, "classes", ["class_key"])


def _find_first_conflict(events_df: DataFrame) -> DataFrame:
    earliest_df = events_df.groupBy("class_key", "sighting.label").agg(
        F.min("sighting").alias("first")
    )
    # Each window partition has only one row per label of the class.
    window = Window.partitionBy("class_key").orderBy("first")
    ranked_df = earliest_df.withColumns(
        {"conflict": F.lead("first").over(window), "place": F.row_number().over(window)}
    )
    return ranked_df.where("place = 1").select("class_key", "first", "conflict")


def read_current_alerts(table: VersionedTable) -> DataFrame:
    """Return the ``first`` and ``conflict`` events of each class that has two or more labels."""
    return _get_classes_table(table).read().where(F.col("conflict").isNotNull())
