"""Repartitioning helpers that use all cores on small inputs and bound task size on large ones.

Spark sizes tasks by bytes, but a search performs hundreds of operations per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughselect.sources import filesystem

_SMALL_BYTES_PER_CORE = 32 * 1024 * 1024
# Aggregating this many short keys takes a few hundred megabytes of memory.
KEYS_PER_TASK = 2_000_000


def n_cores(df: DataFrame) -> int:
    """Return the number of cores currently available to the session (its default parallelism)."""
    return df.sparkSession.sparkContext.defaultParallelism


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are too few and too small to use every core."""
    files = df.inputFiles()
    if not 0 < len(files) < n_cores(df):
        return False
    total_bytes = sum(filesystem.file_size(df.sparkSession, file) for file in files)
    return total_bytes < n_cores(df) * _SMALL_BYTES_PER_CORE


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a small scan by each row's position in the files, which is stable on retry."""
    if not is_underpartitioned(scan_df):
        return scan_df
    return scan_df.repartition(n_cores(scan_df), F.monotonically_increasing_id())


def repartition_aggregate(df: DataFrame) -> DataFrame:
    """Hash-partition the distinct rows aggregated from a small scan on all their columns."""
    return df.repartition(n_cores(df), *df.columns) if is_underpartitioned(df) else df


def fits_one_task(n_keys: int) -> bool:
    """Return whether a single task can aggregate ``n_keys`` keys in memory."""
    return n_keys <= KEYS_PER_TASK


def estimate_num_tasks(df: DataFrame, n_keys: int) -> int:
    """Return the number of tasks needed to aggregate ``n_keys`` keys, at least one per core."""
    return max(n_cores(df), math.ceil(n_keys / KEYS_PER_TASK))


def repartition_for_key_count(
    df: DataFrame, n_keys: int, partition_key: Column | str
) -> DataFrame:
    """Repartition ``df``, which will produce ``n_keys`` keys, so each task's keys fit in memory.

    Rows from one partition with the same ``partition_key`` stay together, so partial aggregation
    still combines them.
    """
    if fits_one_task(n_keys):
        return df
    return df.repartition(
        estimate_num_tasks(df, n_keys), F.hash(F.spark_partition_id(), partition_key)
    )


def max_keys_per_shuffle(df: DataFrame) -> int:
    """Return the maximum keys per aggregation for which each reduce task's keys fit in memory."""
    return KEYS_PER_TASK * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
