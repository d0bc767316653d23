"""Helpers for embedding small Python values in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def nested_literal(value: object, data_type: str | ArrayType) -> Column:
    """Convert nested lists and dicts to a single literal of ``data_type``.

    ``lit`` would build one expression per element. This builds a single expression regardless
    of size, and the generated code does not depend on the value, so a loop that only changes
    the value compiles once.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type, {"mode": "FAILFAST"})


def create_literal_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from tuples, so grouping and ranking need no shuffle."""
    row_type = StructType.fromDDL(schema)
    rows = [dict(zip(row_type.names, record, strict=True)) for record in records]
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, ArrayType(row_type)))
    )
