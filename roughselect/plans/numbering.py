"""Consecutive global row numbers without a single-partition window."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.functions.literals import nested_literal
from roughselect.plans.reuse import checkpoint


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, within: str | None = None
) -> DataFrame:
    """Add ``output_col``, a zero-based row number ordered by the unique key ``order_by``.

    Numbering restarts for each value of ``within``, a low-cardinality string column. The rows are
    range-partitioned and sorted; a row's number is its index in its partition plus the sizes of
    the preceding partitions. Only those sizes are collected. Range bounds come from a sample, so
    the sorted rows are checkpointed to make both passes see the same partitions.
    """
    group_cols = [within] if within else []
    group_key = F.col(within) if within else F.lit("")
    sorted_df = checkpoint(
        df.sort(*group_cols, *order_by).withColumns(
            {"_part": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    )
    ranges_df = sorted_df.groupBy("_part", group_key.alias("group")).agg(
        F.min("_place").alias("start"), F.count("*").alias("length")
    )
    offsets: list[dict[str, int]] = []
    running_counts: Counter[str] = Counter()
    for partition_id, group_name, start, length in sorted(
        ranges_df.collect(), key=lambda row: row.start
    ):
        offsets.extend({} for _ in range(partition_id + 1 - len(offsets)))
        offsets[partition_id][group_name] = running_counts[group_name] - start
        running_counts[group_name] += length
    offset = nested_literal(offsets, "array<map<string,bigint>>")[F.col("_part")][
        group_key
    ]
    return sorted_df.withColumn(output_col, F.col("_place") + offset).drop(
        "_part", "_place"
    )
