"""Diagnostic jobs that explain a feature selection and measure its sensitivity to the settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import format_features, join_with_commas
from roughselect.functions.literals import create_literal_df
from roughselect.jobs.datasets import (
    N_BANDS,
    N_CODED_FEATURES,
    READING_COLUMNS,
    load_block_plan,
    load_coded_table,
    load_inspection_table,
    load_reading_records,
    load_spectra_table,
)
from roughselect.operators import measures, pairs, search
from roughselect.operators.blocks import (
    DEFAULT_SEED,
    Block,
    split_into_blocks,
    with_blocks,
)
from roughselect.operators.encoding import Encoding
from roughselect.operators.ensemble import intersect_selections
from roughselect.operators.losses import compute_feature_losses
from roughselect.operators.records import filter_labelled
from roughselect.operators.selection import (
    Settings,
    information_loss,
    iteration_selections,
    select,
)
from roughselect.plans.parallelism import spread
from roughselect.plans.reuse import map_concurrently
from roughselect.runs.report import RunReport
from roughselect.sources.filesystem import resolve_output_folder


def feature_blocks(
    spark: SparkSession, data_dir: str, n_blocks: int = 5, n_iterations: int = 10
) -> DataFrame:
    """Score each full block of a seeded shuffle, plus the remainder that the search skips."""
    features, block_size, plan = (
        range(N_CODED_FEATURES),
        N_CODED_FEATURES // n_blocks,
        [],
    )
    for iteration in range(n_iterations):
        blocks, remainder = split_into_blocks(
            features, n_blocks, block_size, DEFAULT_SEED, iteration
        )
        plan += blocks
        if remainder:
            plan.append(Block(DEFAULT_SEED, iteration, n_blocks, remainder))
    scores_df = measures.compute_dependency(
        load_coded_table(spark, data_dir), [block.features for block in plan]
    )
    return with_blocks(scores_df, plan).select(
        F.col("iteration").cast("int"),
        F.col("block").cast("int"),
        join_with_commas("subset").alias("members"),
        (F.col("block") < n_blocks).alias("searched"),
        "n_classes",
        "pos_count",
    )


def selection_information_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the planned block search's score loss per iteration, relative to all features."""
    return information_loss(
        load_coded_table(spark, data_dir), load_block_plan(spark, data_dir)
    )


def bucket_count_sweep(
    spark: SparkSession,
    data_dir: str,
    bucket_counts: Sequence[int] = (2, 5, 10, 20, 50),
) -> DataFrame:
    """Score every subset of readings for each bucket count, using a single fit and scan."""
    records_df = filter_labelled(load_reading_records(spark, data_dir))
    encoding = Encoding.fit(records_df, READING_COLUMNS.layout)
    table = encoding.bucket_variants(spread(records_df), bucket_counts)
    scores_df = search.score_all_subsets(table, by=["n_buckets"], include_full=True)
    subset = join_with_commas("subset").alias("subset")
    return scores_df.select("n_buckets", subset, "n_classes", "pos_count")


def block_count_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    block_counts: Sequence[int] = (4, 5, 6, 8, 12),
) -> DataFrame:
    """Run and report feature selection for each block count, and compare the sizes and scores."""
    table = load_coded_table(spark, data_dir)
    runs = map_concurrently(
        spark, lambda n_blocks: select(table, Settings(n_blocks)), block_counts
    )
    report = RunReport(
        spark, resolve_output_folder(spark, output_dir, "block_count_sweep")
    )
    report.append_all(("coded_rows", run) for run in runs)
    pos_counts = measures.collect_pos_counts(table, [run.features for run in runs])
    rows = [
        (
            run.settings.n_blocks,
            format_features(run.features),
            len(run.features),
            pos_counts[run.features],
        )
        for run in runs
    ]
    schema = "n_blocks int, selection string, n_selected int, pos_count bigint"
    return create_literal_df(spark, rows, schema)


def selection_seed_stability(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = (42, 43, 44, 45, 46)
) -> DataFrame:
    """Measure how consistently each band is selected across seeds, using a single search."""
    plan = [
        block
        for seed in seeds
        for block in Settings(n_blocks=12, seed=seed).plan(N_BANDS)
    ]
    selections = iteration_selections(load_spectra_table(spark, data_dir), plan)
    return (
        intersect_selections(selections, N_BANDS)
        .groupBy("feature")
        .agg(
            F.sum("votes").cast("int").alias("votes"),
            F.count_if("selected").cast("int").alias("n_seeds"),
        )
    )


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the inspection features in each month by the score lost when each is dropped.

    Unselected features rising in rank indicate that a selection is becoming stale.
    """
    month = F.trunc(F.col("measured_at").cast("date"), "month").alias("month_start")
    table = load_inspection_table(spark, data_dir, keep=[month]).where(
        F.col("month_start").isNotNull()
    )
    losses_df = compute_feature_losses(table, by=["month_start"])
    loss_rank = F.rank().over(Window.partitionBy("month_start").orderBy(F.desc("loss")))
    return losses_df.select(
        "month_start", "feature", "n_rows", "loss", loss_rank.alias("place")
    )


def core_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the coded features that no lossless selection can do without, and what each is worth."""
    losses_df = compute_feature_losses(load_coded_table(spark, data_dir))
    return losses_df.selectExpr("feature", "pos_without", "loss", "loss > 0 AS in_core")


def feature_pair_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find band pairs that determine the label only jointly. Random blocks often separate them."""
    return pairs.compute_pair_synergy(load_spectra_table(spark, data_dir))


def redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find encoded features that are functionally dependent on another feature.

    Such features tie on score, so both can be left out of the selection.
    """
    return pairs.compute_redundancy(load_coded_table(spark, data_dir))
