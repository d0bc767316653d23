"""Incrementally update a stored decision table and its scores from a change data capture feed.

A change is a row of ``change_id``, ``row_id``, ``op``, ``features``, ``label`` and ``changed_at``.
The latest change per row is applied, with ties broken by the highest ``change_id``. Applied changes
are stored, deletes as tombstones, so stale or duplicate changes have no effect however the feed
is batched. State is hash-bucketed, and a run reads and rewrites only the affected buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import FeatureSet
from roughselect.functions.literals import create_literal_df
from roughselect.operators.decision_table import DecisionTable, KeyedRows
from roughselect.operators.measures import score_classes
from roughselect.plans.joins import shuffle_anti_join, lookup_join
from roughselect.plans.reuse import checkpoint, run_concurrently
from roughselect.sources.buckets import BucketedTable
from roughselect.sources.filesystem import fingerprint
from roughselect.sources.versions import VersionedTable

_ROW_COLUMNS = ["row_id", "features", "label"]
_STORED_COLUMNS = [*_ROW_COLUMNS, "change_id", "changed_at", "op"]


def validate_changes(
    changes: DataFrame, n_features: int, quarantine: VersionedTable
) -> DataFrame:
    """Return valid changes; append the rest to ``quarantine``, deduplicated, with a ``reason``."""
    op, features = F.col("op"), F.col("features")
    rejection_reason = (
        F.when(op == "delete", None)
        .when(~op.eqNullSafe("upsert"), "unknown_op")
        .when(F.col("label").isNull(), "no_label")
        .when(features.isNull(), "no_features")
        .when(F.size(features) != n_features, "wrong_width")
        .when(F.size(F.array_compact(features)) < n_features, "null_code")
    )
    invalid_df = (
        changes.withColumn("reason", rejection_reason)
        .where(rejection_reason.isNotNull())
        .distinct()
    )
    if not quarantine.versions():
        quarantine.write(invalid_df)
    else:
        new_invalid_df = checkpoint(
            shuffle_anti_join(invalid_df, quarantine.appended(), "change_id")
        )
        if not new_invalid_df.isEmpty():
            quarantine.write(new_invalid_df)
    return changes.where(rejection_reason.isNull())


def _change_order_key() -> Column:
    return F.struct("changed_at", "change_id")


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    latest_change = F.max_by(F.struct(*_STORED_COLUMNS), _change_order_key()).alias(
        "winner"
    )
    return checkpoint(changes.groupBy("row_id").agg(latest_change).select("winner.*"))


def _drop_stale_changes(latest_changes: DataFrame, state_df: DataFrame) -> DataFrame:
    """Drop changes that are not newer than the last change applied to their row."""
    applied_df = state_df.where(F.isnotnull("change_id")).select(
        "row_id", _change_order_key()
    )
    is_stale = (F.col("row_id") == F.col("written_row")) & (
        _change_order_key() <= F.col("newest")
    )
    applied_df = applied_df.toDF("written_row", "newest").hint("merge")
    return checkpoint(latest_changes.join(applied_df, is_stale, "left_anti"))


def _apply_changes(state_df: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Upsert at most one change per row. Deleted rows remain as tombstones with op ``delete``."""
    unchanged_df = lookup_join(
        state_df, latest_changes.select("row_id"), ["row_id"], "left_anti"
    )
    return unchanged_df.unionByName(latest_changes)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(F.col("op") == "upsert")


def _to_initial_state(base: DataFrame, changes: DataFrame) -> DataFrame:
    upserts_df = base.select(*_ROW_COLUMNS, F.lit("upsert").alias("op"))
    return (
        changes.select(*_STORED_COLUMNS)
        .limit(0)
        .unionByName(upserts_df, allowMissingColumns=True)
    )


def _get_rows_table(stored: VersionedTable) -> BucketedTable:
    return BucketedTable(stored, "rows", ["row_id"])


def read_merged_rows(stored: VersionedTable) -> DataFrame:
    """Read the current rows with their last applied ``change_id``, null if never changed."""
    return _drop_tombstones(_get_rows_table(stored).read()).select(
        *_ROW_COLUMNS, "change_id"
    )


def merge_changes(
    stored: VersionedTable, base: DataFrame, changes: DataFrame
) -> DataFrame:
    """Merge validated ``changes`` into ``stored``, initialised from ``base``, and return its rows.

    Readers see the previous version until the new one is committed. A ``base`` that differs from
    that of the first run is rejected.
    """
    stored.pin(table=fingerprint(base))
    version = stored.next_version()
    latest_changes = _get_latest_changes(changes)
    if version == 0:
        with stored.commit(version) as version_dir:
            merged_df = _apply_changes(_to_initial_state(base, changes), latest_changes)
            _get_rows_table(stored).create(
                version_dir, merged_df, base.count() + latest_changes.count()
            )
        return read_merged_rows(stored)
    row_buckets = _get_rows_table(stored).touched_by(latest_changes)
    new_changes = _drop_stale_changes(latest_changes, row_buckets.rows)
    if not new_changes.isEmpty():
        with stored.commit(version) as version_dir:
            row_buckets.replace(
                version_dir, _apply_changes(row_buckets.rows, new_changes)
            )
    return read_merged_rows(stored)


@dataclass(frozen=True)
class IncrementalScores:
    """Scores of ``sets`` on ``base`` plus all changes so far, persisted in ``stored``.

    The state holds the rows and their counts per class and label. Unlike a class's min and max
    label, counts can be decremented, so a delete can make a class pure again. ``sets`` and
    ``base`` are rejected if they differ from those of the first run.
    """

    stored: VersionedTable
    base: DataFrame
    n_features: int
    sets: Sequence[FeatureSet]

    def scores(self, version: int | None = None) -> list[int]:
        """Return each set's ``pos_count``, latest or as of ``version``; version 0 is ``base``."""
        self._pin()
        snapshot = self.stored if version is None else self.stored.before(version + 1)
        return [row.pos_count for row in sorted(snapshot.latest("scores").collect())]

    def update(self, changes: DataFrame) -> list[int]:
        """Apply validated ``changes`` and return the updated scores."""
        self._pin()
        if not self.stored.versions():
            self._start(_to_initial_state(self.base, changes))
        version, scores, latest_changes = (
            self.stored.next_version(),
            self.scores(),
            _get_latest_changes(changes),
        )
        row_buckets = _get_rows_table(self.stored).touched_by(latest_changes)
        new_changes = _drop_stale_changes(latest_changes, row_buckets.rows)
        if new_changes.isEmpty():
            return scores

        retracted_df = lookup_join(
            row_buckets.rows, new_changes.select("row_id"), ["row_id"], "left_semi"
        )
        row_deltas_df = retracted_df.selectExpr("*", "-1 AS n_rows").union(
            new_changes.selectExpr("*", "1")
        )
        deltas = self._shares(_drop_tombstones(row_deltas_df)).checkpointed()
        count_buckets = BucketedTable(self.stored, "counts", deltas.key).touched_by(
            deltas.rows
        )
        affected_keys_df = deltas.rows.select(
            *deltas.key, F.lit(True).alias("touched")
        ).distinct()
        flagged_df = lookup_join(
            count_buckets.rows, affected_keys_df, deltas.key, "left"
        )
        old_counts = deltas.with_rows(flagged_df.where("touched").drop("touched"))
        summed_counts = old_counts.with_rows(
            old_counts.rows.unionByName(deltas.rows)
        ).merged(["label"])
        new_counts = summed_counts.with_rows(
            summed_counts.rows.where("n_rows > 0")
        ).checkpointed()

        unchanged_df = flagged_df.where(F.isnull("touched")).drop("touched")
        with self.stored.commit(version) as version_dir:
            old_pos_counts, new_pos_counts, *_ = run_concurrently(
                self.stored.spark,
                lambda: self._certain(old_counts),
                lambda: self._certain(new_counts),
                lambda: row_buckets.replace(
                    version_dir, _apply_changes(row_buckets.rows, new_changes)
                ),
                lambda: count_buckets.replace(
                    version_dir, unchanged_df.unionByName(new_counts.rows)
                ),
            )
            scores = [
                score - old + new
                for score, old, new in zip(scores, old_pos_counts, new_pos_counts)
            ]
            self._save(scores, version_dir)
        return scores

    def _pin(self) -> None:
        self.stored.pin(table=fingerprint(self.base), list_of_feature_sets=self.sets)

    def _start(self, state_df: DataFrame) -> None:
        label_counts = self._shares(state_df).checkpointed()
        counts_table = BucketedTable(self.stored, "counts", label_counts.key)
        with self.stored.commit(0) as version_dir:
            run_concurrently(
                self.stored.spark,
                lambda: _get_rows_table(self.stored).create(
                    version_dir, state_df, state_df.count()
                ),
                lambda: counts_table.create(
                    version_dir, label_counts.rows, label_counts.rows.count()
                ),
                lambda: self._save(self._certain(label_counts), version_dir),
            )

    def _shares(self, df: DataFrame) -> KeyedRows:
        """Count rows per class and label. Keys are not packed, as later changes may add codes."""
        return DecisionTable.of(df, self.n_features).classes(self.sets, by=["label"])

    def _certain(self, label_counts: KeyedRows) -> list[int]:
        pos_counts = dict(
            score_classes(label_counts.merged()).select("set_id", "pos_count").collect()
        )
        return [pos_counts.get(set_id, 0) for set_id in range(len(self.sets))]

    def _save(self, scores: Sequence[int], version_dir: str) -> None:
        rows = [
            (set_id, self.sets[set_id], score) for set_id, score in enumerate(scores)
        ]
        schema = "set_id int, subset array<int>, pos_count bigint"
        create_literal_df(self.stored.spark, rows, schema).write.parquet(
            f"{version_dir}/scores"
        )
