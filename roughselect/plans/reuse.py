"""Checkpointing and caching that tolerate executor loss, and concurrent job submission."""

from __future__ import annotations

import operator
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from roughselect.errors import SettingsError

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

MAX_CONCURRENT_RUNS = 4


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="roughselect-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Map ``func`` over ``items`` in threads, so one job's small stages overlap another's large ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_RUNS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *funcs: Callable[[], Outcome]
) -> list[Outcome]:
    """Run independent zero-argument callables using :func:`map_concurrently`."""
    return map_concurrently(spark, operator.call, funcs)
