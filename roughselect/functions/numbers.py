"""Column expressions for handling missing and non-finite values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(value: Column) -> Column:
    """Return whether the value is null or NaN."""
    return value.isNull() | F.isnan(value)


def finite_or_null(value: Column) -> Column:
    """Replace non-finite values with null. This covers NaN, which Spark orders above infinity."""
    return F.when(F.abs(value) < math.inf, value)
