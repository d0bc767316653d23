import numpy as np
import pytest

from roughselect.llm import jobs, proximity_graph
from roughselect.llm.cluster_shards import (
    assign_blocks,
    build_overlapping_shards,
    find_dense_balls,
)
from roughselect.llm.embedding_dedup import GraphSettings, near_duplicate_vectors
from tests.llm.corpus import components, table
from tests.support import to_multiset

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_with_near_duplicates():
    """Generate unrelated vectors, pairs on either side of the threshold, a chain and a dense cluster.

    The cluster holds about a third of the vectors.
    """
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(700, 32)))
    noise = l2_normalize(rng.normal(size=(250, 32))) * rng.uniform(0.7, 1.3, (250, 1))
    perturbed_vectors = base_vectors[:250] + 0.3 * noise
    angles = 0.25 * np.arange(12)[:, None]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    cluster = base_vectors[-1] + 0.01 * rng.normal(size=(450, 32))
    return rng.permutation(
        np.vstack([base_vectors, perturbed_vectors, chain, cluster, cluster[:20]])
    )


def test_graph_has_bounded_degree_and_search_from_medoids_finds_neighbors():
    rng = np.random.default_rng(0)
    points = l2_normalize(rng.normal(size=(800, 24))).astype(np.float32)
    graph = proximity_graph.build_graph(points, degree=16, beam=16, alpha=1.2)
    assert graph.shape == (800, 16) and (graph != np.arange(800)[:, None]).all()
    queries = l2_normalize(points[:300] + 0.03 * rng.normal(size=(300, 24))).astype(
        np.float32
    )
    entry_points = np.tile(proximity_graph.find_medoids(points), (300, 1))
    query_ids, node_ids = proximity_graph.range_search(
        points, graph, queries, entry_points, 16, 0.05
    )
    assert (query_ids == node_ids).all() and len(query_ids) >= 0.95 * 300


@pytest.mark.parametrize("shard_size", [2048, 300])
def test_recall_against_brute_force_without_false_positives(spark, shard_size):
    vectors = vectors_with_near_duplicates()
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = {i: i for i in range(len(vectors))} | components(
        np.argwhere(np.triu(adjacency)).tolist()
    )
    settings = GraphSettings(shard_size=shard_size, audit_size=2000, max_attempts=1)
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    actual = sorted(near_duplicate_vectors(vectors_df, settings=settings).collect())

    n_links = np.array([row.n_links for row in actual])
    n_true_links = adjacency.sum(1)
    assert (n_links <= n_true_links).all()
    for mask in (n_true_links > 100, (n_true_links > 0) & (n_true_links <= 100)):
        assert n_links[mask].sum() >= 0.95 * n_true_links[mask].sum()
    assert all(roots[row.component_id] == roots[row.vec_id] for row in actual)
    assert np.mean([row.component_id == roots[row.vec_id] for row in actual]) > 0.98
    recall = np.mean(n_links[n_true_links > 0] / n_true_links[n_true_links > 0])
    assert actual[0].audited_recall == pytest.approx(recall, abs=0.01)


def test_dense_cluster_skips_cross_block_comparisons(spark):
    vectors = l2_normalize(1 + 0.05 * np.random.default_rng(0).normal(size=(1000, 16)))
    vectors_df = table(spark, enumerate(map(bytes, vectors)), "i long, v binary")
    shards = build_overlapping_shards(
        vectors_df.selectExpr("i AS node", "v AS vector"), 100, 3, 0.95
    )
    blocks_df = assign_blocks(shards, find_dense_balls(shards, 100, 0.95), 100)
    actual = to_multiset(
        blocks_df[["block", "n_blocks", "skip_from", "skip_to"]].collect()
    )
    assert actual == {(block, 10, 0, 10): 100 for block in range(10)}


def test_failed_recall_audit_retries_with_wider_search(spark, caplog):
    vectors_df = table(
        spark, list(enumerate(vectors_with_near_duplicates().tolist())), VECTORS_SCHEMA
    )
    settings = GraphSettings(shard_size=600, overlap=1, min_recall=0.98)
    assert (
        near_duplicate_vectors(vectors_df, settings=settings).first().audited_recall
        >= 0.98
    )
    assert "attempt 1" in caplog.text


def test_job_handles_edge_case_rows(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("inf"), 1],
    ] * 2
    rows = [(100 + i, vector) for i, vector in enumerate(invalid_vectors)]
    rows += [(5, [1, 0]), (3, [1e300, 0]), (4, [2, 0.1]), (4, [2, 0.1]), (6, [-1, 0])]
    rows += [(7, [1, 0, 0]), (8, [1e-300, -0.0, 0]), (None, [1, 0])]
    table(spark, rows, VECTORS_SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(100 + i, 0, 100 + i, True) for i in range(len(invalid_vectors))]
    expected += [(5, 3, 3, False), (3, 3, 3, True), (4, 3, 3, False), (4, 3, 3, False)]
    expected += [
        (6, 0, 6, True),
        (7, 1, 7, True),
        (8, 1, 7, False),
        (None, 0, None, True),
    ]
    result_df = jobs.embedding_components(spark, str(tmp_path)).drop("audited_recall")
    assert to_multiset(result_df.collect()) == to_multiset(expected)


def test_empty_table(spark):
    assert near_duplicate_vectors(table(spark, [], VECTORS_SCHEMA)).collect() == []
