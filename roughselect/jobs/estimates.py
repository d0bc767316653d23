"""Jobs that compute low-cost estimates before an exact search and measure sampling error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import join_with_commas
from roughselect.functions.literals import nested_literal, create_literal_df
from roughselect.jobs.datasets import (
    N_BANDS,
    TEXT_COLUMNS,
    load_block_plan,
    load_coded_table,
    load_candidates,
    load_spectra_records,
)
from roughselect.operators import ensemble, estimates, measures
from roughselect.operators.blocks import with_blocks
from roughselect.operators.encoding import DEFAULT_BUCKETS
from roughselect.operators.search import count_candidates
from roughselect.plans.parallelism import spread
from roughselect.sources.filesystem import resolve_output_folder
from roughselect.sources.tables import read_table
from roughselect.sources.versions import publish


def approx_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of equivalence classes in each planned block.

    The class count and the candidate count together determine the cost of searching a block.
    """
    plan = load_block_plan(spark, data_dir)
    blocks = [block.features for block in plan]
    n_candidates = nested_literal(
        [count_candidates(len(block)) for block in blocks], "array<bigint>"
    )
    counts = with_blocks(
        estimates.estimate_class_counts(load_coded_table(spark, data_dir), blocks), plan
    )
    return counts.select(
        "iteration",
        "block",
        n_candidates[F.col("set_id")].alias("n_candidates"),
        "est_classes",
    )


def approx_dependency(
    spark: SparkSession, data_dir: str, error: float = 0.03
) -> DataFrame:
    """Estimate each valid candidate's dependency degree to within ``error``, for shortlisting."""
    candidates = load_candidates(spark, data_dir)
    scores = estimates.estimate_dependency(
        load_coded_table(spark, data_dir), candidates.sets, "row_id", error
    )
    candidate_scores = candidates.attach(measures.with_subsets(scores, candidates.sets))
    return candidate_scores.select(
        "candidate_id", join_with_commas("subset").alias("subset"), "est_gamma"
    )


def approx_quantile_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save equal-frequency ``bins``, which suit bands too skewed for equal-width bins."""
    records = spread(load_spectra_records(spark, data_dir))
    bins, finite_counts = estimates.fit_quantile_bins(records, N_BANDS, DEFAULT_BUCKETS)
    folder = resolve_output_folder(spark, output_dir, "approx_quantile_edges")
    edges = publish(bins.table(spark), f"{folder}/bins").select(
        "feature", F.posexplode("edges")
    )
    return edges.select(
        "feature",
        (F.col("pos") + 1).alias("k"),
        nested_literal(finite_counts, "array<bigint>")[F.col("feature")].alias(
            "n_finite"
        ),
        F.col("col").alias("edge"),
    )


def approx_domain_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate inspection column cardinalities to detect keys that would dominate any search."""
    columns = ("inspection_id", "machine_id", "site", *TEXT_COLUMNS)
    return estimates.estimate_cardinalities(
        read_table(spark, data_dir, "inspections"), columns
    )


def sampled_reducts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each planned block's reducts on a 1/8 sample and score them on the full table.

    Rows are sampled by the MD5 hash of the row id, so the sample is deterministic.
    """
    table = load_coded_table(spark, data_dir)
    sample = table.where(F.md5(F.col("row_id").cast("string")) < "2")
    reducts = ensemble.find_block_reducts(sample, load_block_plan(spark, data_dir))
    subsets = [
        tuple(row.subset) for row in reducts.select("subset").distinct().collect()
    ]
    full_scores = measures.collect_pos_counts(table, subsets).items()
    full_scores_df = create_literal_df(
        spark, full_scores, "subset array<int>, full_pos bigint"
    )
    return reducts.join(full_scores_df, "subset").select(
        "iteration",
        "block",
        join_with_commas("subset").alias("subset"),
        F.lit(sample.rows.count()).cast("long").alias("sample_rows"),
        F.col("pos_count").alias("sample_pos"),
        "full_pos",
    )
