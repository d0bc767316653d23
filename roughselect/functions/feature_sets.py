"""Sets of feature indices, in Python and as columns."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

FeatureSet = tuple[int, ...]


def feature_set(features: Iterable[int]) -> FeatureSet:
    """The distinct features in ascending order."""
    return tuple(sorted(set(features)))


def exclude_features(features: Iterable[int], dropped: int) -> FeatureSet:
    """The features other than ``dropped``."""
    return tuple(feature for feature in features if feature != dropped)


def generate_subsets(features: Iterable[int], sizes: Iterable[int]) -> list[FeatureSet]:
    """All subsets of the given sizes, in the order of the sizes."""
    ordered = feature_set(features)
    return [subset for size in sizes for subset in combinations(ordered, size)]


def format_features(features: Iterable[int]) -> str:
    """Indices joined by commas, the form in which results and reports show them."""
    return ",".join(map(str, features))


def join_with_commas(values: Column | str) -> Column:
    """:func:`as_text` for an array column."""
    values = F.col(values) if isinstance(values, str) else values
    return F.array_join(values.cast("array<string>"), ",")
