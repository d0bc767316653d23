"""Helpers for joining a DataFrame to its own aggregates when the join keys may be skewed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughselect.functions.literals import nested_literal
from roughselect.plans.bounds import measure_bytes
from roughselect.plans.reuse import checkpoint

BROADCAST_BYTES_KEY = "spark.roughselect.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_BUCKETS_PER_PARTITION = 16
_MAX_BUCKETS = 1 << 17
# Salted slices are hash-partitioned and can collide, so keep them well below the mean partition size.
_BUCKETS_PER_SLICE = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    ``lookup_df`` is checkpointed and measured. Up to ``spark.roughselect.broadcastBytes`` it is
    broadcast, which avoids shuffling ``df``. Above that both sides are shuffled, with hot keys
    salted across several tasks.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``condition`` is an optional
    extra join predicate on the non-key columns of both sides. Null keys never match.
    """
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    key_aliases = {key: f"_lookup_{position}" for position, key in enumerate(keys)}
    # Equal keys must hash to the same value on both sides, so they need the same type.
    cast_keys = {key: F.col(key).try_cast(df.schema[key].dataType) for key in keys}
    lookup_df = checkpoint(
        lookup_df.withColumns(cast_keys).withColumnsRenamed(key_aliases)
    )
    join_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)

    if measure_bytes(lookup_df) <= broadcast_threshold:
        return df.join(F.broadcast(lookup_df), join_conditions, how).drop(
            *key_aliases.values()
        )

    salt_counts = _compute_salt_counts(df, keys)
    salted_df = df.withColumn(
        "_salt", F.pmod(_row_hash(df), _lookup_salt_count(keys, salt_counts))
    )
    salt_range = F.sequence(
        F.lit(0), _lookup_salt_count(list(key_aliases.values()), salt_counts) - 1
    )
    replicated_df = lookup_df.withColumn("_lookup_salt", F.explode(salt_range))
    join_conditions.append(F.col("_salt") == F.col("_lookup_salt"))
    joined_df = salted_df.join(replicated_df.hint("merge"), join_conditions, how)
    return joined_df.drop("_salt", "_lookup_salt", *key_aliases.values())


def shuffle_anti_join(df: DataFrame, other_df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` are not in ``other_df``. Assumes no key skew.

    Forces a sort-merge join. Spark underestimates the size of compressed text and of ``explode``
    output, and could otherwise try to broadcast a huge table.
    """
    return df.join(other_df.select(*keys).hint("merge"), list(keys), "left_anti")


def _row_hash(df: DataFrame) -> Column:
    """Return a per-row hash that, unlike a counter, is stable when a retry reorders the rows."""
    hashable_cols = [df[name] for name, dtype in df.dtypes if "map<" not in dtype]
    return F.hash(F.spark_partition_id(), *hashable_cols)


def _bucket(keys: Sequence[str], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets)).cast("int")


def _lookup_salt_count(keys: Sequence[str], salt_counts: list[int]) -> Column:
    return nested_literal(salt_counts, "array<int>")[_bucket(keys, len(salt_counts))]


def _compute_salt_counts(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the number of salts for each hash bucket of keys, proportional to its row count.

    Counting buckets instead of keys keeps the result small at any key cardinality. Only lookup
    rows in hot buckets are replicated, and with many buckets per task there are few of those.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(n_partitions * _BUCKETS_PER_PARTITION, _MAX_BUCKETS)
    bucket_sizes = dict(df.groupBy(_bucket(keys, n_buckets)).count().collect())
    slice_size = max(1, _BUCKETS_PER_SLICE * sum(bucket_sizes.values()) / n_buckets)
    return [
        math.ceil(bucket_sizes.get(bucket, 1) / slice_size)
        for bucket in range(n_buckets)
    ]
