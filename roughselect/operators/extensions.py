"""Score all single-feature extensions of feature sets without replicating rows per feature.

Adding a feature only splits a set's equivalence classes, so the rows of each class are shuffled
once to a single task, which evaluates every candidate feature. A skewed class would overload its
task, so its rows are pre-aggregated map-side for each feature and only the counts are shuffled.
Both paths are exact, so the sampling used to detect skew does not affect the scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import FeatureSet
from roughselect.functions.grouping import (
    flatten_list_column,
    coalesce_batches,
    numbered,
    assign_slots,
    sum_by_key,
    sum_by_position,
)
from roughselect.operators.decision_table import DecisionTable, validate_feature_indices
from roughselect.plans.parallelism import n_cores
from roughselect.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__, numbered.__module__)

NO_FEATURE = -1
_EVERY_FEATURE = -2
_ROWS_PER_GROUP = 1 << 18
_WORDS_PER_GROUP = 1 << 22
_GROUPS_PER_TASK = 16
# A class is skewed if it fills a group, or if it holds at least 1/_CROWD_SHARE of the table and at
# least _SMALLEST_CROWD rows.
_CROWD_SHARE = 128
_SMALLEST_CROWD = 4096
_DRAWS_PER_CROWD = 32
_MAX_DIRECT_BITS = 16
# Sentinel for a null entry. Packed words never use this bit.
_NULL_WORD = -(2**63)
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = ("n_classes", "n_rows", "pos_count", "pairs_confused")
_SCORES = (
    "set_id int, feature int, n_classes bigint, n_rows bigint, pos_count bigint, "
    "pairs_confused decimal(38,0)"
)


def compute_extension_scores(
    table: DecisionTable, sets: Sequence[FeatureSet], pool: FeatureSet
) -> DataFrame:
    """Score each ``set_id`` extended by each ``feature`` of ``pool`` that it does not contain.

    The score columns are ``n_classes``, ``n_rows``, ``pos_count`` and ``pairs_confused``. Scores
    for the base set are returned with ``feature`` set to ``NO_FEATURE``.
    """
    validate_feature_indices(
        {f for features in sets for f in (*features, *pool)}, table.n_features
    )
    n_words = 1 + max((field.entry for field in table.fields), default=0)
    used_entries = {
        table.fields[f].entry for features in (*sets, pool) for f in features
    }
    word_exprs = ", ".join(
        f"coalesce(features[{i}], {_NULL_WORD}L)" if i in used_entries else "0L"
        for i in range(n_words)
    )
    rows = table.rows.selectExpr(
        f"array({word_exprs}) AS words", "label", "bigint(n_rows) AS n_rows"
    )
    group_rows = max(1, min(_ROWS_PER_GROUP, _WORDS_PER_GROUP // n_words))
    n_chunks = math.ceil(table.size / group_rows)
    masks = [_masks(table, features, n_words) for features in sets]
    scorer = _ExtensionScorer(
        fields={NO_FEATURE: (0, 0)}
        | {feature: tuple(table.fields[feature]) for feature in pool},
        masks=masks,
        options=[
            [NO_FEATURE, *(f for f in pool if f not in features)] for features in sets
        ],
        crowds=_find_skewed_classes(rows, table.size, group_rows, masks),
        group_rows=group_rows,
        n_buckets=max(n_chunks, math.ceil(n_cores(rows) / max(1, len(sets)))),
    )
    bucket_schema = (
        "set_id int, feature int, bucket int, words array<bigint>, "
        f"label array<{dict(rows.dtypes)['label']}>, n_rows array<bigint>"
    )
    group_cols = ["set_id", "feature", "bucket"]
    n_tasks = max(
        n_cores(rows), n_chunks * len(sets) * (n_words + 2) // (4 * _GROUPS_PER_TASK)
    )
    bucketed_df = rows.mapInArrow(lambda batches: scorer.deal(batches), bucket_schema)
    groups = bucketed_df.repartition(n_tasks, *group_cols).groupBy(*group_cols)
    scores = groups.applyInArrow(lambda group: scorer.score(group), _SCORES)
    return scores.groupBy("set_id", "feature").agg(
        *(F.sum(name).alias(name) for name in _COUNTS)
    )


def _masks(table: DecisionTable, features: FeatureSet, n_words: int) -> np.ndarray:
    """Return one bitmask per word, selecting the bits that form the class key of ``features``."""
    masks = np.zeros(n_words, np.int64)
    masks[[field.entry for field in table.fields if field.mask >= 0][:1]] = _NULL_WORD
    for entry, mask in (table.fields[feature] for feature in features):
        masks[entry] |= mask | _NULL_WORD
    return masks


def _find_skewed_classes(
    rows: DataFrame, n_rows: int, group_rows: int, masks: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Return the hashes of each set's skewed classes, without collecting the sampled rows."""
    skew_threshold = min(group_rows, max(_SMALLEST_CROWD, n_rows // _CROWD_SHARE))
    fraction = min(1.0, _DRAWS_PER_CROWD / skew_threshold)

    def count_hashes(batches):
        for chunk in coalesce_batches(batches, group_rows):
            words = _to_word_matrix(chunk, len(chunk))
            for set_id, set_masks in enumerate(masks):
                hashes, counts = np.unique(
                    _hash_classes(words, set_masks), return_counts=True
                )
                columns = [np.full(len(hashes), set_id, np.int32), hashes, counts]
                yield pa.record_batch(columns, ["set_id", "hash", "n"])

    skewed_hashes: list[list[int]] = [[] for _ in masks]
    if n_rows > skew_threshold:
        sample_counts = rows.sample(fraction, seed=0).mapInArrow(
            count_hashes, "set_id int, hash bigint, n bigint"
        )
        sizes = sample_counts.groupBy("set_id", "hash").agg(F.sum("n").alias("n"))
        for row in sizes.where(F.col("n") >= skew_threshold * fraction).collect():
            skewed_hashes[row.set_id].append(row.hash)
    return [np.array(hashes, np.int64) for hashes in skewed_hashes]


@dataclass(frozen=True)
class _ExtensionScorer:
    """Map-side bucketing and reduce-side scoring. Sequence fields are indexed by ``set_id``."""

    fields: dict[int, tuple[int, int]]
    masks: Sequence[np.ndarray]
    options: Sequence[Sequence[int]]
    crowds: Sequence[np.ndarray]
    group_rows: int
    n_buckets: int

    def deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bucket rows so that no class of an extended set spans two shuffle groups."""
        for chunk in coalesce_batches(batches, self.group_rows):
            words = _to_word_matrix(chunk, len(chunk))
            weights = chunk["n_rows"].to_numpy()
            encoded = chunk["label"].combine_chunks().dictionary_encode()
            labels = encoded.indices.to_numpy()
            label_values = encoded.dictionary
            for set_id in range(len(self.masks)):
                yield pa.concat_batches(
                    list(self._parcels(set_id, words, labels, weights, label_values))
                )

    def _parcels(
        self,
        set_id: int,
        words: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        label_values: pa.Array,
    ) -> Iterator[pa.RecordBatch]:
        masks = self.masks[set_id]
        skewed_hashes = self.crowds[set_id]
        hashes = _hash_classes(words, masks)
        positions, unique_hashes = numbered(hashes)
        is_skewed = np.isin(unique_hashes, skewed_hashes)[positions]
        regular_idx = np.flatnonzero(~is_skewed)
        skewed_idx = np.flatnonzero(is_skewed)
        payload = (
            words.take(regular_idx, axis=1),
            label_values.take(labels[regular_idx]),
            weights[regular_idx],
        )
        yield _partition_by_bucket(
            set_id, _EVERY_FEATURE, hashes[regular_idx] % self.n_buckets, *payload
        )
        if not len(skewed_idx):
            return
        groups = _ClassLabelGroups(
            words.take(skewed_idx, axis=1),
            labels[skewed_idx],
            weights[skewed_idx],
            masks,
        )
        for feature in self.options[set_id]:
            entry, mask = self.fields[feature]
            row_idx, codes, values, sums = groups.split(entry, mask)
            keys = groups.words.take(row_idx, axis=1) & masks[:, None]
            keys[entry] |= values[codes]
            fill_ratio = min(
                1,
                len(skewed_hashes) * 2 ** (mask % 2**64).bit_count() / self.group_rows,
            )
            buckets = _hash_classes(keys, np.full_like(masks, -1)) % math.ceil(
                self.n_buckets * fill_ratio
            )
            payload = keys, label_values.take(groups.labels[row_idx]), sums
            yield _partition_by_bucket(set_id, feature, buckets, *payload)

    def score(self, bucket_table: pa.Table) -> pa.Table:
        """Compute partial scores for the classes in one shuffle group."""
        set_id = bucket_table["set_id"][0].as_py()
        bucket_feature = bucket_table["feature"][0].as_py()
        features = (
            self.options[set_id]
            if bucket_feature == _EVERY_FEATURE
            else [bucket_feature]
        )
        weights = flatten_list_column(bucket_table, "n_rows").to_numpy()
        labels = (
            flatten_list_column(bucket_table, "label")
            .dictionary_encode()
            .indices.to_numpy()
        )
        groups = _ClassLabelGroups(
            _to_word_matrix(bucket_table, len(weights)),
            labels,
            weights,
            self.masks[set_id],
        )
        scores = [
            (set_id, feature, *groups.scores(*self.fields[feature]))
            for feature in features
        ]
        types = [pa.int32()] * 2 + [pa.int64()] * 3 + [pa.decimal128(38, 0)]
        return pa.table(
            list(map(pa.array, zip(*scores), types)), ["set_id", "feature", *_COUNTS]
        )


class _ClassLabelGroups:
    """Rows grouped by their equivalence class under ``masks`` and by label."""

    def __init__(
        self,
        words: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        masks: np.ndarray,
    ) -> None:
        self.words = words
        self.labels = labels
        self.weights = weights
        self.classes = np.zeros(len(weights), np.int64)
        self.n_classes = 1
        for entry in np.flatnonzero(masks):
            codes, values = numbered(words[entry] & masks[entry])
            n_keys = self.n_classes * len(values)
            self.classes, keys = assign_slots(
                self.classes * len(values) + codes, n_keys
            )
            self.n_classes = len(keys)
        n_labels = int(labels.max()) + 1
        self.shares, keys = assign_slots(
            self.classes * n_labels + labels, self.n_classes * n_labels
        )
        self.members = np.zeros(len(keys), np.int64)
        self.members[self.shares] = np.arange(len(weights))

    def split(self, entry: int, mask: int) -> tuple[np.ndarray, ...]:
        """Split the groups into subgroups by a feature's value.

        Returns four arrays: a representative row index from each subgroup's parent group, each
        subgroup's value code, the packed bits for each code, and each subgroup's total weight.
        """
        if mask >= 0 and mask.bit_count() <= _MAX_DIRECT_BITS:
            shift = mask.bit_length() - mask.bit_count()
            codes = self.words[entry] & mask
            codes >>= shift
            values = np.arange(1 << mask.bit_count()) << shift
        else:
            codes, values = numbered(self.words[entry] & mask)
        n_groups = len(self.members)
        codes *= n_groups
        codes += self.shares
        subgroup_keys, sums = sum_by_key(codes, len(values) * n_groups, self.weights)
        codes = subgroup_keys // n_groups
        return self.members[subgroup_keys - codes * n_groups], codes, values, sums

    def scores(self, entry: int, mask: int) -> tuple[int, int, int, Decimal]:
        """Return ``(n_classes, n_rows, pos_count, pairs_confused)`` after adding a feature."""
        row_idx, codes, values, sums = self.split(entry, mask)
        n_keys = self.n_classes * len(values)
        classes, keys = assign_slots(
            codes * self.n_classes + self.classes[row_idx], n_keys
        )
        sizes = sum_by_position(classes, len(keys), sums)
        other_label_counts = sizes[classes] - sums
        n_rows = int(sums.sum())
        overflow_safe_sums = sums if n_rows < 2**31 else sums.astype(object)
        n_pairs = Decimal(int(overflow_safe_sums @ other_label_counts) // 2)
        return (
            int(np.count_nonzero(sizes)),
            n_rows,
            int(sums @ (other_label_counts == 0)),
            n_pairs,
        )


def _to_word_matrix(rows: pa.Table, n_rows: int) -> np.ndarray:
    """Convert the ``words`` column to a contiguous array of shape ``(n_words, n_rows)``."""
    return np.ascontiguousarray(
        flatten_list_column(rows, "words").to_numpy().reshape(n_rows, -1).T
    )


def _hash_classes(words: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """Hash each row's class key. Only used for partitioning, so collisions never merge classes."""
    hashes = np.zeros(words.shape[1], np.uint64)
    for entry in np.flatnonzero(masks):
        hashes ^= (words[entry] & masks[entry]).view(np.uint64)
        hashes ^= hashes >> np.uint64(32)
        hashes *= _MIXER
    return (hashes >> np.uint64(24)).view(np.int64)


def _partition_by_bucket(
    set_id: int,
    feature: int,
    buckets: np.ndarray,
    words: np.ndarray,
    labels: pa.Array,
    weights: np.ndarray,
) -> pa.RecordBatch:
    """Pack rows into list columns, producing one record per non-empty bucket."""
    sizes = np.bincount(buckets)
    order = np.argsort(buckets.astype(np.min_scalar_type(len(sizes))), kind="stable")
    bucket_ids = np.flatnonzero(sizes).astype(np.int32)
    offsets = np.append(0, np.cumsum(sizes[bucket_ids])).astype(np.int32)
    return pa.record_batch(
        {
            "set_id": np.full_like(bucket_ids, set_id),
            "feature": np.full_like(bucket_ids, feature),
            "bucket": bucket_ids,
            "words": pa.ListArray.from_arrays(
                offsets * len(words), words.T[order].ravel()
            ),
            "label": pa.ListArray.from_arrays(offsets, labels.take(order)),
            "n_rows": pa.ListArray.from_arrays(offsets, weights[order]),
        }
    )
