"""Detect near-duplicate embeddings by range search in a robust-pruned graph over overlapping shards.

1. Deduplicate identical vectors into weighted *nodes*, and assign them to overlapping cluster shards.
2. Build a graph on every shard, and merge each node's adjacency lists.
3. In each shard, search the merged graph for every node, starting from the medoids. Candidates are
   verified in double precision. A pair is counted only in the first shard containing both nodes, so
   links are aggregated and contracted within the task and the full edge list is never materialized.
4. Estimate recall by comparing a sample of nodes with all rows, and widen the search if it is low.

A shard that clustering cannot split is a dense cluster of near duplicates. Links within its dense
ball are counted without comparisons. For the rest, it is split into blocks that are searched pairwise.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from roughselect.errors import SettingsError
from roughselect.llm import proximity_graph
from roughselect.llm.batches import values
from roughselect.llm.cluster_shards import (
    assign_blocks,
    build_overlapping_shards,
    find_dense_balls,
    unpack_vectors,
)
from roughselect.llm.columns import shuffle_join, get_shuffle_partitions
from roughselect.llm.components import connected_components, to_star_edges
from roughselect.plans.reuse import checkpoint

logger = logging.getLogger(__name__)

_BLOCK_COLUMNS = ("shard", "block", "n_blocks", "skip_from", "skip_to")
_ADJACENCY_SCHEMA = (
    ", ".join(f"{name} long" for name in (*_BLOCK_COLUMNS, "node"))
    + ", neighbours array<long>"
)
_LINK_SUMMARY_SCHEMA = "node long, n_links long, linked long"
# The search traverses nodes within this multiple of the link distance threshold.
_RANGE_SLACK = 1.5
_AUDIT_BATCH_ROWS = 2048
_SUMMARY_BATCH_ROWS = 128


@dataclass(frozen=True)
class GraphSettings:
    """Tuning parameters for the graph search and its recall audit.

    ``audit_size`` nodes are compared with all rows. While their recall is below ``min_recall``,
    the search is retried with twice the overlap and beam width, up to ``max_attempts`` attempts.
    """

    shard_size: int = 2048
    overlap: int = 3
    degree: int = 16
    beam: int = 16
    alpha: float = 1.2
    audit_size: int = 1024
    min_recall: float = 0.9
    max_attempts: int = 3


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``audited_recall`` for every row.

    No pair below ``min_cosine`` is linked. ``n_links`` counts the other rows linked directly, and
    ``component_id`` is the smallest ``vec_id`` in the connected component. The recall is the same
    in all rows, and is 1 if the audited nodes have no links.

    A row has no links if its ``embedding`` is null, empty or zero or has a null or non-finite
    element, or if its id is null. Vectors of different dimensions are never linked. Duplicate rows
    link to each other, and different vectors with the same id are evaluated separately. Other
    columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_cosine <= 1 or min(settings.overlap, settings.max_attempts) < 1:
        raise SettingsError(
            "min_cosine must be in (0, 1], and overlap and max_attempts positive"
        )
    unit_vector = F.arrow_udf(_normalize, "binary")(
        F.col("embedding").cast("array<double>")
    )
    normalized = checkpoint(
        embeddings.select(F.col("vec_id").cast("long"), unit_vector.alias("vector"))
    )
    is_valid = F.isnotnull("vec_id") & F.isnotnull("vector")
    distinct_vectors = (
        normalized.where(is_valid).groupBy("vector").agg(F.count("*").alias("weight"))
    )
    nodes = checkpoint(distinct_vectors.withColumn("node", F.xxhash64("vector")))

    for attempt in range(1, settings.max_attempts + 1):
        link_summaries = checkpoint(_search_neighbours(nodes, min_cosine, settings))
        degrees = link_summaries.groupBy("node").agg(F.sum("n_links").alias("n_others"))
        recall = _estimate_recall(nodes, degrees, min_cosine, settings.audit_size)
        if recall >= settings.min_recall:
            break
        logger.warning(
            "attempt %d of the graph search has a recall of %.3f", attempt, recall
        )
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )

    roots = connected_components(
        link_summaries.selectExpr("node AS left", "linked AS right")
    )
    joined = shuffle_join(
        shuffle_join(nodes, degrees, "node", "left"), roots, "node", "left"
    )
    node_stats = joined.select(
        "node",
        (F.coalesce("n_others", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component_id", "node").alias("root"),
    )
    members = normalized.where(is_valid).select(
        "vec_id", F.xxhash64("vector").alias("node")
    )
    members = checkpoint(shuffle_join(members, checkpoint(node_stats), "node"))
    component_ids = checkpoint(
        members.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    )
    valid_df = shuffle_join(members, component_ids, "root").select(
        "vec_id", "n_links", "component_id"
    )
    invalid_df = normalized.where(~is_valid).select("vec_id", F.lit(0), "vec_id")
    return valid_df.union(invalid_df).withColumn("audited_recall", F.lit(recall))


def _search_neighbours(
    nodes: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Return, per task and node, the number of linked rows and a node in the same component."""
    shards = build_overlapping_shards(
        nodes, settings.shard_size, settings.overlap, min_cosine
    )
    balls = find_dense_balls(shards, settings.shard_size, min_cosine)
    members = assign_blocks(shards, balls, settings.shard_size)

    def build_graph(table: pa.Table) -> pa.Table:
        return _build_block_graph(table.sort_by("node"), settings)

    def search_block_pair(key: tuple, table: pa.Table) -> pa.Table:
        return _search_blocks(
            table.sort_by("node"), key[1] == key[2], min_cosine, settings
        )

    adjacency = _repartition_and_group(members, "shard", "block").applyInArrow(
        build_graph, _ADJACENCY_SCHEMA
    )
    graph = adjacency.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"),
        F.collect_list("shard").alias("shards"),
        F.collect_list(F.struct(*_BLOCK_COLUMNS)).alias("places"),
    )
    block_nodes = (
        shuffle_join(nodes, graph, "node")
        .select("*", F.inline("places"))
        .drop("places")
    )
    blocks_before = _exclusive_range(F.lit(0), F.col("skip_from"))
    blocks_after = _exclusive_range(F.col("skip_to"), F.col("n_blocks"))
    block_pairs = block_nodes.withColumn(
        "other", F.explode(F.concat(blocks_before, blocks_after))
    ).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    summaries = _repartition_and_group(
        block_pairs, "shard", "low", "high"
    ).applyInArrow(search_block_pair, _LINK_SUMMARY_SCHEMA)
    return (
        summaries
        if balls.isEmpty()
        else summaries.union(_links_within_balls(balls, nodes))
    )


def _links_within_balls(balls: DataFrame, nodes: DataFrame) -> DataFrame:
    members = checkpoint(shuffle_join(balls, nodes.select("node", "weight"), "node"))
    totals = members.groupBy("ball").agg(
        F.sum("weight").alias("total"), F.min("node").alias("hub")
    )
    joined = shuffle_join(members, checkpoint(totals), "ball")
    return joined.select("node", F.col("total") - F.col("weight"), "hub")


def _exclusive_range(start: Column, end: Column) -> Column:
    return F.array_remove(F.sequence(start, end), end)


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count, so AQE cannot coalesce small but CPU-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def _normalize(vectors: pa.Array) -> pa.Array:
    unit_vectors = []
    for components in values(vectors):
        vector = np.array(components or [], np.float64)
        max_abs = np.abs(vector).max(initial=0)
        if 0 < max_abs < np.inf:
            vector /= max_abs
            unit_vectors.append((vector / np.sqrt(vector @ vector) + 0.0).tobytes())
        else:
            unit_vectors.append(None)
    return pa.array(unit_vectors, pa.binary())


def _build_block_graph(table: pa.Table, settings: GraphSettings) -> pa.Table:
    points = unpack_vectors(table["vector"], np.float32)
    graph = proximity_graph.build_graph(
        points, settings.degree, settings.beam, settings.alpha
    )
    nodes = table["node"].to_numpy()
    adjacency = [nodes[row[row != proximity_graph.NO_NODE]] for row in graph]
    block_nodes = table.select([*_BLOCK_COLUMNS, "node"])
    return block_nodes.append_column(
        "neighbours", pa.array(adjacency, pa.list_(pa.int64()))
    )


def _search_blocks(
    table: pa.Table, same_block: bool, min_cosine: float, settings: GraphSettings
) -> pa.Table:
    """Search the graph of the ``high`` block, using the nodes of the ``low`` block as queries."""
    block_ids = table["block"].to_numpy()
    query_rows, target_rows = (
        np.flatnonzero(block_ids == table[side].to_numpy()) for side in ("low", "high")
    )
    links = np.zeros((len(table), len(table)), bool)
    if not len(query_rows) or not len(target_rows):
        return _summarize_links(links, table)
    vectors = unpack_vectors(table["vector"])
    points = vectors[target_rows].astype(np.float32)
    graph = _build_local_graph(table.take(target_rows))
    medoids = proximity_graph.find_medoids(points)
    radius = _RANGE_SLACK * (1 - min_cosine) + 1e-5
    for start in range(0, len(query_rows), proximity_graph.QUERIES_PER_BATCH):
        batch = query_rows[start : start + proximity_graph.QUERIES_PER_BATCH]
        entry_points = np.tile(medoids, (len(batch), 1))
        if same_block:
            entry_points = np.column_stack([entry_points, batch])
        query_idx, node_idx = proximity_graph.range_search(
            points,
            graph,
            vectors[batch].astype(np.float32),
            entry_points,
            settings.beam,
            radius,
        )
        links[batch[query_idx], target_rows[node_idx]] = links[
            target_rows[node_idx], batch[query_idx]
        ] = True
    np.fill_diagonal(links, False)
    _filter_links(
        links,
        vectors,
        table["shards"].to_pylist(),
        table["shard"][0].as_py(),
        min_cosine,
    )
    return _summarize_links(links, table)


def _summarize_links(links: np.ndarray, table: pa.Table) -> pa.Table:
    """Return each linked node's total neighbour weight and the smallest node reachable from it."""
    nodes = table["node"].to_numpy()
    weights = table["weight"].to_numpy()
    n_links = np.zeros(len(table), np.int64)
    root_nodes = nodes.copy()
    leaves = roots = np.empty(0, np.int64)
    for start in range(0, len(table), _SUMMARY_BATCH_ROWS):
        src, dst = np.nonzero(links[start : start + _SUMMARY_BATCH_ROWS])
        src += start
        np.add.at(n_links, src, weights[dst])
        np.add.at(n_links, dst, weights[src])
        leaves, roots = to_star_edges(np.append(leaves, src), np.append(roots, dst))
    root_nodes[leaves] = nodes[roots]
    return pa.table({"node": nodes, "n_links": n_links, "linked": root_nodes}).filter(
        n_links > 0
    )


def _build_local_graph(table: pa.Table) -> np.ndarray:
    """Return the subgraph of the merged graph induced by ``table``, which must be sorted by node."""
    nodes = table["node"].to_numpy()
    adjacency = table["neighbours"].combine_chunks()
    sources = adjacency.value_parent_indices().to_numpy()
    neighbours = adjacency.flatten().to_numpy()
    positions = np.searchsorted(nodes, neighbours) % len(nodes)
    is_local = nodes[positions] == neighbours
    return proximity_graph.build_adjacency_lists(
        sources[is_local], positions[is_local], len(nodes)
    )


def _filter_links(
    links: np.ndarray,
    vectors: np.ndarray,
    node_shards: list[list[int]],
    shard: int,
    min_cosine: float,
) -> None:
    """Deduplicate ``links`` in place, dropping pairs below ``min_cosine`` or in an earlier shard."""
    linked_rows = np.flatnonzero(links.any(1))
    earlier_shard_masks: dict[int, np.ndarray] = {}
    for row in linked_rows:
        for other_shard in node_shards[row]:
            if other_shard < shard:
                earlier_shard_masks.setdefault(other_shard, np.zeros(len(links), bool))[
                    row
                ] = True
    for row in linked_rows:
        links[row, :row] = False
        for other_shard in node_shards[row]:
            if other_shard < shard:
                links[row] &= ~earlier_shard_masks[other_shard]
        candidates = np.flatnonzero(links[row])
        links[row, candidates] = vectors[candidates] @ vectors[row] >= min_cosine


def _estimate_recall(
    nodes: DataFrame, degrees: DataFrame, min_cosine: float, audit_size: int
) -> float:
    """Return the mean recall over the sampled nodes that have at least one true link."""
    sample = (
        nodes.select("node", "vector").orderBy(F.xxhash64("node")).limit(audit_size)
    )
    sample = checkpoint(sample)
    queries = nodes.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in sample.collect()]
    )
    partial_counts = nodes.mapInArrow(
        partial(_count_links, queries, min_cosine), "node long, n_true long"
    )
    ground_truth = partial_counts.groupBy("node").agg(F.sum("n_true").alias("n_true"))
    n_found = F.coalesce("n_others", F.lit(0))
    recall_df = shuffle_join(ground_truth, degrees, "node", "left").agg(
        F.avg(n_found / F.col("n_true"))
    )
    return 1.0 if (recall := recall_df.first()[0]) is None else recall


def _count_links(
    queries: Broadcast, min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count by brute force the rows in a partition that link to each sampled node."""
    query_nodes = np.array([node for node, _ in queries.value], np.int64)
    query_vectors = pa.array([vector for _, vector in queries.value], pa.binary())
    query_lengths = np.array([len(vector) for _, vector in queries.value])
    totals = np.zeros(len(query_nodes), np.int64)
    for batch in batches:
        batch_lengths = np.array([len(vector) for vector in values(batch["vector"])])
        for length in np.intersect1d(query_lengths, batch_lengths):
            query_mask = query_lengths == length
            candidates = batch.filter(batch_lengths == length)
            query_matrix = unpack_vectors(query_vectors.filter(query_mask))
            for start in range(0, len(candidates), _AUDIT_BATCH_ROWS):
                chunk = candidates.slice(start, _AUDIT_BATCH_ROWS)
                is_match = (
                    query_matrix @ unpack_vectors(chunk["vector"]).T >= min_cosine
                )
                is_match &= query_nodes[query_mask, None] != chunk["node"].to_numpy()
                totals[query_mask] += is_match @ chunk["weight"].to_numpy()
    yield pa.record_batch(
        {"node": query_nodes[totals > 0], "n_true": totals[totals > 0]}
    )
