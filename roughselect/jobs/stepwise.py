"""Stepwise feature selection for tables too wide for an exhaustive search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import (
    FeatureSet,
    format_features,
    join_with_commas,
)
from roughselect.functions.literals import nested_literal, create_literal_df
from roughselect.jobs.datasets import (
    READINGS,
    load_block_plan,
    load_coded_table,
    load_reading_bins,
    load_valid_candidates,
    load_spectra_table,
)
from roughselect.operators import greedy, measures
from roughselect.operators.bins import Bins
from roughselect.operators.blocks import with_blocks
from roughselect.operators.records import NamedColumns, filter_labelled
from roughselect.operators.selection import select_recursively
from roughselect.plans.reuse import cached, checkpoint
from roughselect.sources.filesystem import resolve_output_folder
from roughselect.sources.tables import read_table
from roughselect.sources.versions import publish


def forward_candidates(
    spark: SparkSession, data_dir: str, current: FeatureSet = (3, 6, 8)
) -> DataFrame:
    """Score every one-feature extension of the ``current`` subset of the coded table."""
    scores = measures.score_extensions(load_coded_table(spark, data_dir), current)
    return scores.select(
        "feature", join_with_commas("subset").alias("subset"), "pos_count", "gain"
    )


def extend_from_pools(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extend every candidate by each feature of each planned block, and flag the best per block.

    Invalid candidates are written to ``skipped`` with a reason.
    """
    folder = resolve_output_folder(spark, output_dir, "extend_from_pools")
    candidates = load_valid_candidates(spark, data_dir, folder)
    pools = load_block_plan(spark, data_dir)
    table = load_coded_table(spark, data_dir).packed().compacted()
    table = table.with_rows(checkpoint(table.rows))
    pool_features = (feature for pool in pools for feature in pool.features)
    scores = candidates.attach(
        measures.score_set_extensions(table, candidates.sets, pool_features)
    )
    pool_ids_by_feature = [
        [i for i, p in enumerate(pools) if f in p.features] for f in table.all_features
    ]
    pool_id = F.explode(
        nested_literal(pool_ids_by_feature, "array<array<int>>")[F.col("feature")]
    )
    key_cols = ["candidate_id", "iteration", "block"]
    is_best = (
        F.col("gain") == F.max("gain").over(Window.partitionBy(*key_cols))
    ).alias("best")
    block_scores = with_blocks(scores.withColumn("pool", pool_id), pools, "pool")
    return block_scores.select(*key_cols, "feature", "pos_count", "gain", is_best)


def greedy_forward_reduct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily add the best coded feature until the subset reaches the full feature set's score."""
    additions = greedy.forward_selection(load_coded_table(spark, data_dir))
    rows = [(step, *addition) for step, addition in enumerate(additions, start=1)]
    return create_literal_df(spark, rows, "step int, feature int, pos_count bigint")


def backward_elimination_reduct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop each coded feature, from last to first, unless removing it lowers the score."""
    steps = greedy.backward_elimination(load_coded_table(spark, data_dir))
    return create_literal_df(
        spark, steps, "feature int, pos_without bigint, kept boolean"
    )


def wide_table_reduct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a small subset of bands that matches the score of all 50 with no redundant band."""
    table = load_spectra_table(spark, data_dir)
    bands = greedy.find_greedy_reduct(table)
    row = (
        format_features(bands),
        len(bands),
        measures.collect_pos_counts(table, [bands])[bands],
    )
    return create_literal_df(
        spark, [row], "subset string, n_features int, pos_count bigint"
    )


def recursive_block_selection(
    spark: SparkSession, data_dir: str, budget: int = 10, width: int = 5
) -> DataFrame:
    """Repeat the block search on the remaining bands until at most ``budget`` are left."""
    table = load_spectra_table(spark, data_dir)
    with cached(table.rows):
        history = select_recursively(table, budget, width)
    rows = [
        (round_no, format_features(bands), len(bands))
        for round_no, bands in enumerate(history)
    ]
    return create_literal_df(
        spark, rows, "round_no int, surviving string, n_surviving int"
    )


def greedy_cut_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, max_cuts: int = 8
) -> DataFrame:
    """Select up to ``max_cuts`` cut points that best separate the labels, and save them as ``bins``.

    Ties are broken alphabetically by reading name, then by the lower edge.
    """
    readings = sorted(READINGS)
    records = NamedColumns(readings, (), "label").records(
        read_table(spark, data_dir, "inspections")
    )
    cuts = greedy.select_cuts(
        filter_labelled(records), load_reading_bins(spark, data_dir, readings), max_cuts
    )
    edges = [
        sorted(cut.edge for cut in cuts if readings[cut.feature] == name)
        for name in READINGS
    ]
    folder = resolve_output_folder(spark, output_dir, "greedy_cut_selection")
    publish(Bins(edges).table(spark), f"{folder}/bins")
    rows = [
        (step, readings[cut.feature], *cut[1:])
        for step, cut in enumerate(cuts, start=1)
    ]
    schema = (
        f"step int, reading string, edge double, pairs_left {measures.PAIR_COUNT_TYPE}"
    )
    return create_literal_df(spark, rows, schema)
