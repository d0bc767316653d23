"""Column expressions for parsing fields and numbers from delimited text."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from roughselect.functions.numbers import finite_or_null

# Spark's cast also accepts "1d", "0x1p3" and "inf". Rejecting non-decimal characters restricts
# it to plain decimal notation.
_NOT_DECIMAL = r"[^0-9eE+. -]"


def drop_trailing_empty(fields: Column) -> Column:
    """Remove trailing empty fields from a split line. An empty line keeps its single field."""
    needs_no_trim = (F.element_at(fields, -1) != "") | (F.size(fields) == 1)
    nonempty_positions = F.transform(
        fields, lambda field, index: F.when(field != "", index + 1).otherwise(0)
    )
    return F.when(needs_no_trim, fields).otherwise(
        F.slice(fields, 1, F.array_max(nonempty_positions))
    )


def parse_number(text: Column) -> Column:
    """Parse an ASCII decimal string as a finite double. Return null for any other input."""
    return finite_or_null(F.when(~text.rlike(_NOT_DECIMAL), text.try_cast("double")))


def parse_numbers(texts: Column) -> Column:
    """Parse an array of decimal strings as doubles. Validate the result with :func:`all_finite`."""
    return F.when(
        ~F.array_join(texts, "").rlike(_NOT_DECIMAL), texts.try_cast("array<double>")
    )


def all_finite(numbers: Column) -> Column:
    """Return whether :func:`parse_numbers` parsed every element as a finite number."""
    # array_contains returns null, not false, when the array is null or has a null element.
    has_infinity = F.array_contains(numbers, math.inf) | F.array_contains(
        numbers, -math.inf
    )
    return has_infinity.eqNullSafe(False)
