"""Binning of numeric features.

A value's code is the number of its feature's edges strictly below it. Equal-width edges start at
the minimum, so ``B`` buckets give the codes ``0..B``, and only values at or below the minimum get
code 0.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.errors import SettingsError
from roughselect.functions.arrays import pad_or_truncate
from roughselect.functions.binning import MISSING_CODE, bin_codes, equal_width_codes
from roughselect.functions.literals import nested_literal, create_literal_df
from roughselect.functions.numbers import finite_or_null, is_missing
from roughselect.plans.bounds import collect_settings

_MAX_LISTED_BUCKETS = 100


def explode_feature_values(
    records: DataFrame, n_features: int, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode records into one (``feature``, ``value``) row per numeric feature."""
    values = pad_or_truncate(F.col("reals"), n_features)
    return records.select(*keep_cols, F.posexplode(values).alias("feature", "value"))


def feature_ranges(
    records: DataFrame, n_features: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each numeric feature's finite range and its finite, infinite and missing counts."""
    value = F.col("value")
    return (
        explode_feature_values(records, n_features, by)
        .groupBy(*by, "feature")
        .agg(
            F.min(finite_or_null(value)).alias("lo"),
            F.max(finite_or_null(value)).alias("hi"),
            F.count(finite_or_null(value)).alias("n_finite"),
            F.count_if(F.abs(value) == math.inf).alias("n_infinite"),
            F.count_if(is_missing(value)).alias("n_missing"),
        )
    )


@dataclass(frozen=True)
class Bins:
    """Ascending edges for each numeric feature. A feature without edges has the single code 0."""

    edges: Sequence[Sequence[float]]

    @classmethod
    def from_cuts(cls, cuts_df: DataFrame, readings: Sequence[str]) -> Bins:
        """Build bins for ``readings`` from the distinct finite (``reading``, ``edge``) rows."""
        edges_df = cuts_df.where(F.col("reading").isin(*readings)).select(
            "reading", finite_or_null(F.col("edge"))
        )
        edges: dict[str, set[float]] = {reading: set() for reading in readings}
        for reading, edge in collect_settings(edges_df.dropna(), "cut points"):
            edges[reading].add(edge)
        return cls([sorted(edges[reading]) for reading in readings])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Bins:
        rows = collect_settings(spark.read.parquet(path), "binned features")
        return cls([row.edges for row in sorted(rows)])

    def save(self, spark: SparkSession, path: str) -> None:
        self.table(spark).write.parquet(path)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one (``feature``, ``edges``) row per feature."""
        return create_literal_df(
            spark, enumerate(self.edges), "feature int, edges array<double>"
        )

    @property
    def top_codes(self) -> list[int]:
        """The maximum code of each feature."""
        return [len(edges) for edges in self.edges]

    def only(self, features: Sequence[int]) -> Bins:
        """Return the bins for the given features only."""
        return Bins([self.edges[feature] for feature in features])

    def codes(self, reals_col: str = "reals") -> Column:
        """Encode an array column as bin codes, with -1 for null, NaN or absent values."""
        return bin_codes(reals_col, self.edges)

    def intervals(self, records: DataFrame) -> DataFrame:
        """Return one row per non-missing value with its ``feature`` and bin ``(low, high]``."""
        encoded_df = records.select(
            "*", F.posexplode(self.codes()).alias("feature", "code")
        )
        edges = nested_literal(self.edges, "array<array<double>>")[F.col("feature")]
        code = F.col("code")
        bounds = {
            "low": F.coalesce(F.get(edges, code - 1), F.lit(-math.inf)),
            "high": F.coalesce(F.get(edges, code), F.lit(math.inf)),
        }
        return (
            encoded_df.where(code != MISSING_CODE)
            .withColumns(bounds)
            .drop("reals", "code")
        )

    def occupancy(self, records: DataFrame) -> DataFrame:
        """Count the values above each edge ``k`` of each feature as ``n_above``."""
        codes_df = records.select(F.posexplode(self.codes()).alias("feature", "code"))
        histogram_df = (
            codes_df.where(F.col("code") > 0).groupBy("feature", "code").count()
        )
        above_edge_df = histogram_df.withColumn(
            "k", F.explode(F.sequence(F.lit(0), F.col("code") - 1))
        )
        edges_df = self.table(records.sparkSession).select(
            "feature", F.posexplode("edges").alias("k", "edge"), F.lit(0).alias("count")
        )
        return (
            edges_df.unionByName(above_edge_df, allowMissingColumns=True)
            .groupBy("feature", "k")
            .agg(F.max("edge").alias("edge"), F.sum("count").alias("n_above"))
        )


@dataclass(frozen=True)
class EqualWidthBins:
    """``n_buckets`` bins over each feature's range, which is ``None`` if no value is finite."""

    ranges: Sequence[tuple[float, float] | None]
    n_buckets: int

    def __post_init__(self) -> None:
        if self.n_buckets < 1:
            raise SettingsError(f"n_buckets must be positive, not {self.n_buckets}")

    @classmethod
    def fit(cls, records: DataFrame, n_features: int, n_buckets: int) -> EqualWidthBins:
        """Compute all feature ranges in one pass, collecting one row per feature to the driver."""
        ranges: list[tuple[float, float] | None] = [None] * n_features
        if n_features:
            ranges_df = (
                feature_ranges(records, n_features)
                .select("feature", "lo", "hi")
                .dropna()
            )
            for feature, lo, hi in ranges_df.collect():
                ranges[feature] = (lo, hi)
        return cls(ranges, n_buckets)

    def explicit(self) -> Bins:
        """Convert to :class:`Bins` with every edge materialised."""
        return Bins(
            [
                [grid[0] + grid[1] * k for k in range(self.n_buckets)] if grid else []
                for grid in self._grids()
            ]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the edges, to be read by :meth:`Bins.load`."""
        self.explicit().save(spark, path)

    @property
    def top_codes(self) -> list[int]:
        """The maximum code of each feature."""
        return [self.n_buckets if bounds else 0 for bounds in self.ranges]

    def only(self, features: Sequence[int]) -> EqualWidthBins:
        """Return the bins for the given features only."""
        return EqualWidthBins(
            [self.ranges[feature] for feature in features], self.n_buckets
        )

    def codes(self, reals_col: str = "reals") -> Column:
        """Encode like :meth:`Bins.codes`, without materialising edges for large bucket counts."""
        if self.n_buckets <= _MAX_LISTED_BUCKETS:
            return self.explicit().codes(reals_col)
        return equal_width_codes(reals_col, self._grids(), self.n_buckets)

    def _grids(self) -> list[tuple[float, float] | None]:
        """Return each feature's first edge and bin width."""
        return [
            bounds and (bounds[0], (bounds[1] - bounds[0]) / self.n_buckets)
            for bounds in self.ranges
        ]
