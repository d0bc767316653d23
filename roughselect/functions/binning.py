"""Discretize arrays of doubles. A value's bin code is the number of edges strictly below it.

Intervals are therefore right-closed, unlike those of ``width_bucket`` and ``Bucketizer``. Values
are compared with the edges because dividing by the bin width misassigns some boundary values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roughselect.functions.arrays import zip_with_padding
from roughselect.functions.literals import nested_literal
from roughselect.functions.numbers import is_missing

MISSING_CODE = -1

# Unrolled comparisons use codegen, which is faster than a lambda. Above this threshold, the
# generated method may exceed the JVM's 8,000-byte limit for JIT compilation.
_MAX_UNROLLED_EDGES = 48
_MAX_SCANNED_EDGES = 24


def bin_codes(values_col: str, edges: Sequence[Sequence[float]]) -> Column:
    """Bin the array column ``values_col`` using each feature's ascending ``edges``.

    Returns one code per feature, with -1 for null, NaN or absent values.
    """
    if sum(len(feature_edges) + 1 for feature_edges in edges) <= _MAX_UNROLLED_EDGES:
        code_exprs = [
            _unrolled_bin_sql(f"get({values_col}, {i})", feature_edges)
            for i, feature_edges in enumerate(edges)
        ]
        return F.expr(f"cast(array({', '.join(code_exprs)}) AS array<int>)")

    max_edges = max(map(len, edges))

    def find_bin(value: Column, feature_edges: Column) -> Column:
        if max_edges <= _MAX_SCANNED_EDGES:
            return _linear_search(value, feature_edges)
        return _binary_search(value, lambda k: F.get(feature_edges, k), max_edges)

    return _encode_values(
        values_col, nested_literal(edges, "array<array<double>>"), len(edges), find_bin
    )


def bin_codes_by_row(values_col: str, edges: Column, n_features: int) -> Column:
    """Like :func:`bin_codes`, but ``edges`` is a column and can vary by row."""
    return _encode_values(values_col, edges, n_features, _linear_search)


def equal_width_codes(
    values_col: str, grids: Sequence[tuple[float, float] | None], n_edges: int
) -> Column:
    """Like :func:`bin_codes`, for edges ``lo + width * k`` too numerous to materialize."""

    def find_bin(value: Column, grid: Column) -> Column:
        return _binary_search(
            value, lambda k: F.when(k < n_edges, grid[0] + grid[1] * k), n_edges
        )

    return _encode_values(
        values_col, nested_literal(grids, "array<array<double>>"), len(grids), find_bin
    )


def _unrolled_bin_sql(value: str, edges: Sequence[float]) -> str:
    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        condition = f"{value} > double('{edges[mid]!r}')"
        return f"if({condition}, {build_search_sql(mid + 1, high)}, {build_search_sql(low, mid)})"

    return f"if({value} IS NULL OR isnan({value}), {MISSING_CODE}, {build_search_sql(0, len(edges))})"


def _encode_values(
    values_col: str,
    models: Column,
    n_features: int,
    find_bin: Callable[[Column, Column], Column],
) -> Column:
    def encode(value: Column, model: Column) -> Column:
        return F.when(is_missing(value), MISSING_CODE).otherwise(find_bin(value, model))

    return zip_with_padding(values_col, models, n_features, encode)


def _linear_search(value: Column, edges: Column) -> Column:
    return F.size(F.filter(edges, lambda edge: value > edge))


def _binary_search(
    value: Column, get_edge: Callable[[Column], Column], n_edges: int
) -> Column:
    """Count the edges below ``value``. ``get_edge`` must return null for out-of-bounds indices."""
    strides = [1 << power for power in reversed(range(n_edges.bit_length()))]

    def advance(lower_index: Column, stride: Column) -> Column:
        probe = lower_index + stride
        return F.when(value > get_edge(probe), probe).otherwise(lower_index)

    return F.aggregate(nested_literal(strides, "array<int>"), F.lit(-1), advance) + 1
