"""Fitted bins and dictionaries for encoding records as a decision table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.functions.arrays import take
from roughselect.functions.binning import MISSING_CODE
from roughselect.functions.feature_sets import FeatureSet
from roughselect.functions.literals import nested_literal, create_literal_df
from roughselect.operators.bins import Bins, EqualWidthBins
from roughselect.operators.decision_table import DecisionTable
from roughselect.operators.dictionaries import UNSEEN, Dictionaries
from roughselect.operators.records import Layout, filter_labelled
from roughselect.plans.reuse import run_concurrently

DEFAULT_BUCKETS = 10
_LAYOUT_SCHEMA = "n_numeric int, n_categorical int"


@dataclass(frozen=True)
class Encoding:
    """Bins for the numeric features, and dictionaries for the categorical features and the label.

    The dictionary for categorical feature ``i`` is named ``feature_i``.
    """

    layout: Layout
    bins: Bins | EqualWidthBins
    dictionaries: Dictionaries

    @classmethod
    def fit(
        cls, records: DataFrame, layout: Layout, n_buckets: int = DEFAULT_BUCKETS
    ) -> Encoding:
        """Fit on all ``records``, with one aggregation each for the numeric and string values."""
        # Put the label first so that its position does not depend on the length of ``cats``.
        string_array = F.array("label")
        if layout.n_categorical:
            categories = F.slice(F.coalesce("cats", F.array()), 1, layout.n_categorical)
            string_array = F.concat(string_array, categories)
        fit_jobs = (
            partial(EqualWidthBins.fit, records, layout.n_numeric, n_buckets),
            partial(
                Dictionaries.fit_array,
                records,
                string_array,
                ["label", *_categorical_column_names(layout)],
            ),
        )
        return cls(layout, *run_concurrently(records.sparkSession, *fit_jobs))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoding:
        return cls(
            Layout(
                *spark.read.schema(_LAYOUT_SCHEMA).parquet(f"{path}/layout").first()
            ),
            Bins.load(spark, f"{path}/bins"),
            Dictionaries.load(spark, f"{path}/dictionaries"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        layout_df = create_literal_df(spark, [astuple(self.layout)], _LAYOUT_SCHEMA)
        layout_df.write.parquet(f"{path}/layout")
        self.bins.save(spark, f"{path}/bins")
        self.dictionaries.save(f"{path}/dictionaries")

    @property
    def n_labels(self) -> int:
        return self.dictionaries.sizes.get("label", 0)

    def with_buckets(self, n_buckets: int) -> Encoding:
        """Return a copy with a new bucket count, without a rescan. Not for loaded encodings."""
        return replace(self, bins=replace(self.bins, n_buckets=n_buckets))

    def with_codes(
        self,
        rows: DataFrame,
        output_col: str,
        reals: Column,
        cats: Column,
        features: FeatureSet,
    ) -> DataFrame:
        """Add ``output_col`` with the codes of only ``features``, which must be ascending."""
        n_numeric = self.layout.n_numeric
        numeric = [feature for feature in features if feature < n_numeric]
        categorical = features[len(numeric) :]
        if len(features) < self.layout.n_features:
            reals = take(reals, numeric)
            cats = take(cats, [feature - n_numeric for feature in categorical])
        rows = rows.withColumn("_reals", reals)
        codes = self.bins.only(numeric).codes("_reals")
        if categorical:
            names = [_feature_column_name(feature) for feature in categorical]
            rows = self.dictionaries.encode_array(
                rows.withColumn("_cats", cats), "_cats", names
            )
            codes = F.concat(codes, F.col("_cats").cast("array<int>"))
        return rows.withColumn(output_col, codes).drop("_reals", "_cats")

    def encode_features(self, records: DataFrame) -> DataFrame:
        """Replace ``reals`` and ``cats`` with their codes in ``features``; keep other columns."""
        all_features = tuple(range(self.layout.n_features))
        encoded = self.with_codes(
            records, "features", F.col("reals"), F.col("cats"), all_features
        )
        return encoded.drop("reals", "cats")

    def encode(self, records: DataFrame) -> DataFrame:
        """Return the labelled records with their features and label encoded."""
        encoded = self.dictionaries.encode(
            self.encode_features(filter_labelled(records)), ["label"]
        )
        return encoded.withColumn("label", F.col("label").cast("int"))

    def decision_table(
        self, records: DataFrame, text_labels: bool = False
    ) -> DecisionTable:
        """Build a decision table from the labelled records, for use in measures and searches.

        Encoded labels aggregate faster; set ``text_labels`` when the output includes the label.
        """
        rows = self.encode_features(records) if text_labels else self.encode(records)
        return DecisionTable.of(rows, self.layout.n_features, self._code_ranges())

    def bucket_variants(
        self, records: DataFrame, bucket_counts: Sequence[int]
    ) -> DecisionTable:
        """Bin the numeric features of the labelled records once for each value of ``n_buckets``."""
        variants = F.map_from_arrays(
            nested_literal(list(bucket_counts), "array<int>"),
            F.array(
                *(self.with_buckets(count).bins.codes() for count in bucket_counts)
            ),
        )
        rows = (
            self.dictionaries.encode(filter_labelled(records), ["label"])
            .withColumn("variants", variants)
            .select(F.explode("variants").alias("n_buckets", "features"), "label")
        )
        code_ranges = self.with_buckets(max(bucket_counts))._code_ranges()
        return DecisionTable.of(
            rows, self.layout.n_numeric, code_ranges[: self.layout.n_numeric]
        )

    def _code_ranges(self) -> list[tuple[int, int]]:
        sizes = [
            self.dictionaries.sizes.get(name, 0)
            for name in _categorical_column_names(self.layout)
        ]
        return [(MISSING_CODE, max_code) for max_code in self.bins.top_codes] + [
            (UNSEEN, n - 1) for n in sizes
        ]


def _feature_column_name(feature: int) -> str:
    return f"feature_{feature}"


def _categorical_column_names(layout: Layout) -> list[str]:
    return [
        _feature_column_name(feature)
        for feature in range(layout.n_numeric, layout.n_features)
    ]
