"""Helpers for reshaping array columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from roughselect.functions.literals import nested_literal


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Catalyst inlines a column that is referenced once, even into a lambda, where it would be
    re-evaluated for every element.
    """
    return F.transform(F.array(value), func)[0]


def take(values: Column, indices: Sequence[int]) -> Column:
    """Return the array elements at ``indices``, in that order. Out-of-bounds indices yield null."""
    indices_lit = nested_literal(list(indices), "array<int>")
    return evaluate_once(
        values, lambda array: F.transform(indices_lit, lambda i: F.get(array, i))
    )


def zip_with_padding(
    values_col: str,
    models: Column,
    width: int,
    func: Callable[[Column, Column], Column],
) -> Column:
    """Apply ``func(value, model)`` to each of ``width`` models, padding the values with nulls."""
    return F.slice(
        F.zip_with(F.coalesce(values_col, F.array()), models, func), 1, width
    )


def pad_or_truncate(values: Column, width: int) -> Column:
    """Return an array of exactly ``width`` doubles, truncated or padded with nulls."""
    padding = F.array_repeat(F.lit(None).cast("double"), width)
    return F.coalesce(
        F.slice(F.concat(values.cast("array<double>"), padding), 1, width), padding
    )
