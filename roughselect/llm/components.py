"""Distributed connected components over an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.llm.batches import batch_by_size
from roughselect.llm.columns import shuffle_join, get_shuffle_partitions
from roughselect.plans.reuse import checkpoint

_EDGE_SCHEMA = "node long, parent long"
_EDGES_PER_TASK = 1 << 20


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` for every linked node except each component's smallest.

    ``links`` has the integer columns ``left`` and ``right``; rows with a null are ignored. Edges
    point from the larger node to the smaller. Each iteration contracts every partition's edges into
    stars and then applies pointer jumping, so the iteration count is logarithmic in the path
    length. Edges are partitioned by their larger endpoint, so a very large star causes no skew.
    """
    edges = checkpoint(
        links.where(F.col("left") != F.col("right")).select(
            F.greatest("left", "right").cast("long").alias("node"),
            F.least("left", "right").cast("long").alias("parent"),
        )
    )
    n_partitions = edges.count() // _EDGES_PER_TASK
    repartition_args = (
        (n_partitions, "node")
        if n_partitions > get_shuffle_partitions(links)
        else ("node",)
    )
    while True:
        edges = checkpoint(
            edges.repartition(*repartition_args).mapInArrow(
                _contract_partition, _EDGE_SCHEMA
            )
        )
        nodes = checkpoint(_find_min_parents(edges))
        unconverged = nodes.where(~F.col("settled"))
        if unconverged.isEmpty():
            return nodes.select("node", F.col("least").alias("component_id"))
        grandparents = unconverged.select(F.col("node").alias("parent"), "least")
        joined = shuffle_join(edges, grandparents, "parent", "left")
        edges = joined.select("node", F.coalesce("least", "parent").alias("parent"))


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract edges into stars that link each non-root node to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        left, right = root[left], root[right]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node = parent = np.empty(0, np.int64)
    for batch_group in batch_by_size(batches, len, _EDGES_PER_TASK):
        node, parent = to_star_edges(
            np.concatenate(
                [node, *(batch["node"].to_numpy() for batch in batch_group)]
            ),
            np.concatenate(
                [parent, *(batch["parent"].to_numpy() for batch in batch_group)]
            ),
        )
    yield pa.record_batch({"node": node, "parent": parent})


def _find_min_parents(edges: DataFrame) -> DataFrame:
    """Find each node's minimum parent (``least``). ``settled`` means one parent and no children."""
    parent_markers = edges.select("parent", F.lit(None))
    is_converged = (F.min("parent") == F.max("parent")) & F.bool_and(
        F.isnotnull("parent")
    )
    by_node = edges.union(parent_markers).groupBy("node")
    return by_node.agg(
        F.min("parent").alias("least"), is_converged.alias("settled")
    ).dropna()
