"""Group similar unit vectors into overlapping shards using hierarchical k-means."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roughselect.llm.batches import values
from roughselect.llm.columns import shuffle_join
from roughselect.plans.joins import lookup_join
from roughselect.plans.reuse import checkpoint

_ASSIGNMENT_SCHEMA = (
    "shard long, node long, vector binary, size long, child long, centrality double"
)
_MAX_CHILDREN = 512
_SAMPLE_ROWS = 8192
_ROWS_PER_SLICE = 4096
_LLOYD_STEPS = 5
_MAX_SHARE_OF_PARENT = 0.75
_ROUNDING_TOLERANCE = 1e-6


def unpack_vectors(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Decode a binary column of equal-length vectors of packed doubles into a matrix."""
    return (
        np.frombuffer(b"".join(values(column))).reshape(len(column), -1).astype(dtype)
    )


def build_overlapping_shards(
    nodes: DataFrame, shard_size: int, overlap: int, min_cosine: float
) -> DataFrame:
    """Return one row per ``node`` and ``shard``, with the node's ``vector`` and the shard's ``size``.

    Starts with one root shard per vector dimensionality. Shards larger than ``shard_size`` are
    split: centroids are fitted on a sample of about 8,192 rows, and each row is assigned to its
    ``overlap`` nearest centroids. ``centrality`` is the row's cosine similarity to the centroid.
    Centroids more similar than ``min_cosine`` are merged to keep near-duplicates together. A shard
    that retains most of its parent's rows is treated as such a group and is not split further.
    """
    members = nodes.select(
        F.length("vector").cast("long").alias("shard"),
        "node",
        "vector",
        F.lit(None).cast("double").alias("centrality"),
        F.lit(None).cast("long").alias("parent_size"),
    )
    has_shrunk = F.col("size") <= _MAX_SHARE_OF_PARENT * F.col("parent_size")
    should_split = (F.col("size") > shard_size) & F.coalesce(has_shrunk, F.lit(True))
    all_leaves = None
    while True:
        sizes = members.groupBy("shard").agg(F.count("*").alias("size"))
        with_sizes = lookup_join(members, sizes, ["shard"])
        leaves = with_sizes.where(~should_split).drop("parent_size")
        all_leaves = leaves if all_leaves is None else all_leaves.unionByName(leaves)
        if with_sizes.where(should_split).isEmpty():
            return all_leaves
        members = checkpoint(
            _split_shards(
                with_sizes.where(should_split), shard_size, overlap, min_cosine
            )
        )


def find_dense_balls(
    shards: DataFrame, shard_size: int, min_cosine: float
) -> DataFrame:
    """Assign a ``ball`` to each ``node`` close to the centroid of an oversized shard.

    A ball's radius is half the angle given by ``min_cosine``. By the triangle inequality, every
    pair of nodes in a ball meets the similarity threshold, so they need not be compared.
    """
    is_central = (
        F.col("centrality") >= math.sqrt((1 + min_cosine) / 2) + _ROUNDING_TOLERANCE
    )
    central_nodes = shards.where((F.col("size") > shard_size) & is_central)
    return checkpoint(central_nodes.groupBy("node").agg(F.min("shard").alias("ball")))


def assign_blocks(shards: DataFrame, balls: DataFrame, shard_size: int) -> DataFrame:
    """Split each shard into ``n_blocks`` blocks of about ``shard_size`` rows.

    Each ball gets its own blocks. A node must be compared against every ``block`` except those of
    its ball, which span the range [``skip_from``, ``skip_to``).
    """
    own_blocks = F.col("own_blocks")
    end = F.col("end")
    if balls.isEmpty():
        n_blocks = F.ceil(F.col("size") / shard_size)
        members = shards.withColumns(
            dict.fromkeys(["own_blocks", "end", "n_blocks"], n_blocks)
        )
        in_ball = F.lit(False)
    else:
        members = shuffle_join(shards, balls, "node", "left")
        members = checkpoint(
            members.withColumn("in_ball", F.isnotnull("ball")).fillna(0, "ball")
        )
        group_keys = ["shard", "in_ball", "ball"]
        shard_window = Window.partitionBy("shard")
        groups = members.groupBy(group_keys).agg(
            F.ceil(F.count("*") / shard_size).alias("own_blocks")
        )
        groups = groups.withColumns(
            {
                "end": F.sum(own_blocks).over(shard_window.orderBy(group_keys)),
                "n_blocks": F.sum(own_blocks).over(shard_window),
            }
        )
        members = lookup_join(members, groups, group_keys)
        in_ball = F.col("in_ball")
    return members.select(
        "shard",
        (end - own_blocks + F.pmod("node", own_blocks)).alias("block"),
        "n_blocks",
        F.when(in_ball, end - own_blocks).otherwise(end).alias("skip_from"),
        end.alias("skip_to"),
        "node",
        "vector",
    )


def _split_shards(
    members: DataFrame, shard_size: int, overlap: int, min_cosine: float
) -> DataFrame:
    def fit_centroids(sample: pa.Table) -> pa.Table:
        size = sample["size"][0].as_py()
        n_children = min(math.ceil(2 * overlap * size / shard_size), _MAX_CHILDREN)
        points = unpack_vectors(sample.sort_by("draw")["vector"], np.float32)
        centroids = _k_means(points, n_children, min_cosine).tobytes()
        return pa.table(
            {"shard": sample["shard"][:1], "size": [size], "centroids": [centroids]}
        )

    def assign_to_centroids(rows: pa.Table, model: pa.Table) -> pa.Table:
        cosines = np.empty((0, 0))
        if len(rows):
            points = unpack_vectors(rows["vector"])
            centroids = np.frombuffer(model["centroids"][0].as_py(), np.float32)
            cosines = points @ centroids.reshape(-1, points.shape[1]).T
        nearest = np.argsort(-cosines, axis=1)[:, :overlap]
        row_idx = np.repeat(np.arange(len(rows)), nearest.shape[1])
        child_idx = nearest.ravel()
        assignments = rows.select(["shard", "node", "vector", "size"]).take(row_idx)
        assignments = assignments.append_column("child", pa.array(child_idx))
        return assignments.append_column(
            "centrality", pa.array(cosines[row_idx, child_idx])
        )

    row_hash = F.xxhash64("node", "shard")
    sampled = members.withColumn("draw", row_hash).where(
        F.pmod("draw", "size") < _SAMPLE_ROWS
    )
    models = sampled.groupBy("shard").applyInArrow(
        fit_centroids, "shard long, size long, centroids binary"
    )
    n_slices = F.ceil(F.col("size") / _ROWS_PER_SLICE)
    models = checkpoint(models).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), n_slices - 1))
    )
    slices = members.withColumn("slice", F.pmod(row_hash, n_slices)).groupBy(
        "shard", "slice"
    )
    assigned = slices.cogroup(models.groupBy("shard", "slice")).applyInArrow(
        assign_to_centroids, _ASSIGNMENT_SCHEMA
    )
    child_shard = F.xxhash64("shard", "child")
    parent_size = F.col("size").alias("parent_size")
    return assigned.select(
        child_shard.alias("shard"), "node", "vector", "centrality", parent_size
    )


def _k_means(points: np.ndarray, n_centroids: int, min_cosine: float) -> np.ndarray:
    centroids = points[:n_centroids]
    for step in range(_LLOYD_STEPS + 1):
        if step:
            # Start from a small multiple of each centroid so empty clusters keep their direction.
            sums = 1e-3 * centroids
            np.add.at(sums, (points @ centroids.T).argmax(1), points)
            centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = centroids[~np.tril(centroids @ centroids.T > min_cosine, -1).any(1)]
    return centroids
