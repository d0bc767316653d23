"""Decision tables and their indiscernibility classes: the query plan shared by all measures.

Rows with equal values on a feature set form a *class*. Measures need only each class's size and
whether it has a single label, and both aggregates are associative. Any number of feature sets can
therefore share one ``explode`` and one ``groupBy`` with map-side aggregation: a class that holds a
third of the table is shuffled as one row per task, and its members are never collected into a list.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import batched, starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from roughselect.errors import InputError, SettingsError
from roughselect.functions.arrays import pad_or_truncate
from roughselect.functions.feature_sets import FeatureSet
from roughselect.functions.literals import nested_literal
from roughselect.functions.packing import plan_bit_layout, pack_codes
from roughselect.plans.parallelism import (
    fits_one_task,
    repartition_for_key_count,
    max_keys_per_shuffle,
    repartition_aggregate,
)
from roughselect.plans.reuse import checkpoint

_ALL_BITS = -1
_MAX_PLAIN_KEY = 8
_TYPICAL_FEATURES_PER_WORD = 12
# Fewer sets per slice means more rows per task and better map-side aggregation, but a larger plan.
_SETS_PER_SLICE = 8
_MAX_SLICES = 32


class BitField(NamedTuple):
    """Storage location of a feature: an index into the ``features`` array and a bit mask."""

    entry: int
    mask: int

    @property
    def n_bits(self) -> int:
        return (self.mask % 2**64).bit_count()


def unique_label_or_null() -> Column:
    """Aggregate to the label shared by all rows, or null if labels differ or any is null."""
    has_single_label = (F.min("label") == F.max("label")) & F.bool_and(
        F.col("label").isNotNull()
    )
    return F.when(has_single_label, F.min("label"))


def validate_feature_indices(features: Iterable[int], n_features: int) -> None:
    """Raise ``SettingsError`` if any index is out of range for ``n_features`` features."""
    out_of_range = [feature for feature in features if not 0 <= feature < n_features]
    if out_of_range:
        raise SettingsError(
            f"features {out_of_range} are outside the table's 0..{n_features - 1}"
        )


@dataclass(frozen=True)
class DecisionTable:
    """A table with columns ``features``, ``label`` and ``n_rows`` (the row's weight).

    Other columns are passed through and can be used as grouping keys. ``code_ranges`` holds the
    minimum and maximum code of each feature, if known.
    """

    rows: DataFrame
    fields: Sequence[BitField]
    code_ranges: Sequence[tuple[int, int]] | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        n_features: int,
        code_ranges: Sequence[tuple[int, int]] | None = None,
    ) -> DecisionTable:
        """Build a table from the labelled ``rows``, whose ``features`` hold ``n_features`` codes.

        Integer codes must not be null. Floating-point codes are compared by exact numeric value;
        null, NaN and missing elements all map to one additional code.
        """
        features_type = rows.schema["features"].dataType
        code_type = getattr(features_type, "elementType", None)
        if isinstance(code_type, (FloatType, DoubleType)):
            float_codes = pad_or_truncate(F.col("features"), n_features)
            rows = rows.withColumn(
                "features", F.transform(float_codes, _hash_double_to_long)
            )
            code_ranges = None
        elif not isinstance(code_type, IntegralType):
            raise InputError(
                f"features must be an array of codes, not {features_type.simpleString()}"
            )
        if "n_rows" not in rows.columns:
            rows = rows.withColumn("n_rows", F.lit(1).cast("long"))
        fields = [BitField(entry, _ALL_BITS) for entry in range(n_features)]
        return cls(rows.where(F.col("label").isNotNull()), fields, code_ranges)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def n_features(self) -> int:
        return len(self.fields)

    @property
    def all_features(self) -> FeatureSet:
        return tuple(range(self.n_features))

    @cached_property
    def size(self) -> int:
        """The number of stored rows, ignoring weights. Cached after the first count."""
        return self.rows.count()

    @property
    def is_packed(self) -> bool:
        return any(field.mask != _ALL_BITS for field in self.fields)

    def with_rows(self, rows: DataFrame) -> DecisionTable:
        """Return a table with the same layout over other rows, e.g. a filtered or cached copy."""
        return replace(self, rows=rows)

    def where(self, condition: Column) -> DecisionTable:
        return self.with_rows(self.rows.where(condition))

    def packed(self) -> DecisionTable:
        """Return the table with its codes bit-packed, so that wide feature sets get short keys.

        Packing is lossless, unlike hashing, whose collisions would merge classes. It costs an
        extra pass if the code ranges are unknown.
        """
        if self.is_packed:
            return self
        words = plan_bit_layout(self.code_ranges or self._measure_codes())
        fields = [
            BitField(entry, slot.mask << slot.shift)
            for entry, word in enumerate(words)
            for slot in word
        ]
        return DecisionTable(
            self.rows.withColumn("features", pack_codes("features", words)), fields
        )

    def plain(self) -> DecisionTable:
        """Return the table, or raise if it is packed. For operators that need the raw codes."""
        if self.is_packed:
            raise SettingsError(
                "this operator needs the table as it was before packing"
            )
        return self

    def suited_to(self, feature_sets: Sequence[FeatureSet]) -> DecisionTable:
        """Return the table, packed if shorter keys for ``feature_sets`` likely justify the cost."""
        estimated_words = self.n_features // _TYPICAL_FEATURES_PER_WORD
        max_set_size = max(map(len, feature_sets), default=0)
        return (
            self.packed()
            if max_set_size > max(_MAX_PLAIN_KEY, estimated_words)
            else self
        )

    def compacted(self) -> DecisionTable:
        """Aggregate to one weighted row per distinct feature vector and label."""
        aggregated = self.rows.groupBy("features", "label").agg(
            F.sum("n_rows").alias("n_rows")
        )
        return self.with_rows(repartition_aggregate(aggregated))

    def keyed(
        self, feature_sets: Sequence[FeatureSet], sets_per_scan: int | None = None
    ) -> KeyedRows:
        """Explode each row into one row per feature set, with its class key for that set.

        Unless the table is packed, the key columns are the set's codes in the order listed.
        ``sets_per_scan`` limits the number of sets whose classes a task holds during aggregation,
        at the cost of scanning the rows several times.
        """
        validate_feature_indices(
            {feature for features in feature_sets for feature in features},
            self.n_features,
        )
        layouts = [
            _build_masks_by_entry(self.fields, features) for features in feature_sets
        ]
        width = max([1, *map(len, layouts)])
        key_specs = [
            {
                "set_id": set_id,
                "_entries": _pad_with_zeros(layout, width),
                "_masks": _pad_with_zeros(layout.values(), width),
            }
            for set_id, layout in enumerate(layouts)
        ]
        spec_type = "array<struct<set_id:int,_entries:array<int>,_masks:array<bigint>>>"
        key_exprs = [
            f"features[_entries[{i}]] & _masks[{i}] AS key_{i}" for i in range(width)
        ]

        def scan_batch(batch: Sequence[dict]) -> DataFrame:
            rows = self.rows.select("*", F.inline(nested_literal(batch, spec_type)))
            return rows.selectExpr("*", *key_exprs).drop("_entries", "_masks")

        batches = (
            batched(key_specs, sets_per_scan)
            if key_specs and sets_per_scan
            else [key_specs]
        )
        rows = reduce(DataFrame.union, map(scan_batch, batches))
        return KeyedRows(rows, self.fields, [list(layout) for layout in layouts], width)

    def classes(
        self, feature_sets: Sequence[FeatureSet], by: Sequence[str] = ()
    ) -> KeyedRows:
        """Compute the classes of each feature set within each group of the ``by`` columns."""
        return self.keyed(feature_sets).merged(by)

    def sliced_classes(
        self, feature_sets: Sequence[FeatureSet], by: Sequence[str] = ()
    ) -> KeyedRows:
        """Compute :meth:`classes` for high-cardinality sets, with up to one class per row.

        A large table is split into small partitions once and then aggregated a few sets at a time,
        so that the number of classes per task does not grow with the table.
        """
        if len(feature_sets) < 2 or fits_one_task(self.size * len(feature_sets)):
            return self.classes(feature_sets, by)
        max_sets = max_keys_per_shuffle(self.rows) // self.size
        per_slice = max(
            min(max_sets, _SETS_PER_SLICE, len(feature_sets)),
            math.ceil(len(feature_sets) / _MAX_SLICES),
        )
        table = self.with_rows(
            repartition_for_key_count(self.rows, self.size * per_slice, "features")
        )
        slices = [
            table.classes(batch, by) for batch in batched(feature_sets, per_slice)
        ]
        widest = max(slices, key=lambda classes: classes.width)

        def align_slice(number: int, classes: KeyedRows) -> DataFrame:
            padding = dict.fromkeys(
                widest.codes[classes.width :], F.lit(0).cast("long")
            )
            set_id = F.col("set_id") + number * per_slice
            return classes.rows.withColumns({"set_id": set_id, **padding})

        rows = reduce(DataFrame.unionByName, starmap(align_slice, enumerate(slices)))
        entries = [layout for classes in slices for layout in classes.entries]
        return replace(widest, rows=rows, entries=entries)

    def _measure_codes(self) -> list[tuple[int, int]]:
        codes = self.rows.select(F.posexplode("features").alias("feature", "code"))
        agg_exprs = F.min("code"), F.max("code"), F.bool_or(F.col("code").isNull())
        ranges = {}
        for feature, low, high, has_null in (
            codes.groupBy("feature").agg(*agg_exprs).collect()
        ):
            if has_null:
                raise InputError(
                    f"feature {feature} has null codes; use -1 for an unknown value"
                )
            ranges[feature] = (low, high)
        return [ranges.get(feature, (0, 0)) for feature in self.all_features]


@dataclass(frozen=True)
class KeyedRows:
    """Rows with columns ``set_id``, ``key_0..``, ``label`` and ``n_rows``.

    ``set_id`` is the index of a feature set in the list used to key the rows.
    For each set, ``entries`` maps each key column to its source index in ``features``.
    """

    rows: DataFrame
    fields: Sequence[BitField]
    entries: Sequence[Sequence[int]]
    width: int

    @property
    def codes(self) -> list[str]:
        """The key columns that identify a class within one feature set."""
        return [f"key_{i}" for i in range(self.width)]

    @property
    def key(self) -> list[str]:
        """The columns that identify a class."""
        return ["set_id", *self.codes]

    def with_rows(self, rows: DataFrame) -> KeyedRows:
        return replace(self, rows=rows)

    def checkpointed(self) -> KeyedRows:
        """Checkpoint the rows eagerly so that they can be reused without recomputation."""
        return self.with_rows(checkpoint(self.rows))

    def spread(self) -> KeyedRows:
        """Repartition across all cores before a roll-up that greatly expands a small input."""
        return self.with_rows(repartition_aggregate(self.rows))

    def merged(self, by: Sequence[str] = ()) -> KeyedRows:
        """Aggregate to one row per class and ``by`` group; ``label`` is null if labels differ.

        If ``by`` includes ``label``, each class has one row per label instead.
        """
        agg_exprs = [F.sum("n_rows").alias("n_rows")]
        if "label" not in by:
            agg_exprs.append(unique_label_or_null().alias("label"))
        return self.with_rows(self.rows.groupBy(*by, *self.key).agg(*agg_exprs))

    def rolled_up(
        self, subsets: Sequence[tuple[int, FeatureSet]], by: Sequence[str] = ()
    ) -> KeyedRows:
        """Compute the classes of subsets of these feature sets without rescanning the table.

        Each subset is paired with the ``set_id`` of a set that contains it. The cost depends on the
        number of classes, which stops growing once every combination of codes has occurred.
        """
        subset_specs: list[list[dict]] = [[] for _ in self.entries]
        for subset_id, (parent_id, subset) in enumerate(subsets):
            subset_specs[parent_id].append(
                {"_subset_id": subset_id, "_masks": self.masks(parent_id, subset)}
            )
        spec_type = "array<array<struct<_subset_id:int,_masks:array<bigint>>>>"
        rows = (
            self.rows.select(
                "*", F.inline(nested_literal(subset_specs, spec_type)[F.col("set_id")])
            )
            .withColumns(
                dict(zip(self.key, [F.col("_subset_id"), *self.masked_codes("_masks")]))
            )
            .drop("_subset_id", "_masks")
        )
        entries = [self.entries[parent_id] for parent_id, _ in subsets]
        return replace(self, rows=rows, entries=entries).merged(by)

    def masks(self, set_id: int, subset: Iterable[int]) -> list[int]:
        """Return the bit mask that selects ``subset`` from each key column of a feature set."""
        layout = _build_masks_by_entry(self.fields, subset)
        return _pad_with_zeros(
            (layout.get(entry, 0) for entry in self.entries[set_id]), self.width
        )

    def masked_codes(self, masks_col: str) -> list[Column]:
        """Return the key columns masked to a subset whose :meth:`masks` are in ``masks_col``."""
        return [
            F.expr(f"{key_col} & {masks_col}[{i}]")
            for i, key_col in enumerate(self.codes)
        ]


def _hash_double_to_long(number: Column) -> Column:
    """Hash a double to a long. XXH64 is a bijection on one 64-bit word, so it cannot collide."""
    return F.xxhash64(F.coalesce(number + 0.0, F.lit(float("nan"))))


def _build_masks_by_entry(
    fields: Sequence[BitField], features: Iterable[int]
) -> dict[int, int]:
    masks: dict[int, int] = {}
    for feature in features:
        entry, mask = fields[feature]
        masks[entry] = masks.get(entry, 0) | mask
    return masks


def _pad_with_zeros(values: Iterable[int], width: int) -> list[int]:
    values = list(values)
    return values + [0] * (width - len(values))
