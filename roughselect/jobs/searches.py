"""Exact reduct searches over candidate lists, feature blocks or all feature subsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import join_with_commas, feature_set
from roughselect.jobs.datasets import (
    DECLARED_LAYOUTS,
    LINEITEM_COLUMNS,
    N_BANDS,
    N_CODED_FEATURES,
    TEXT_FORMATS,
    load_block_plan,
    load_coded_table,
    fit_decision_table,
    load_inspection_table,
    load_valid_candidates,
)
from roughselect.operators import ensemble, measures, search
from roughselect.operators.blocks import Block, with_blocks
from roughselect.operators.decision_table import DecisionTable
from roughselect.operators.dictionaries import Dictionaries
from roughselect.operators.records import filter_labelled
from roughselect.operators.selection import Settings, iteration_selections
from roughselect.plans.parallelism import spread
from roughselect.runs.quarantine import quarantine
from roughselect.runs.text_files import parsed_records
from roughselect.sources.filesystem import resolve_output_folder
from roughselect.sources.lines import load_lines
from roughselect.sources.tables import read_table


def _subset_column() -> Column:
    return join_with_commas("subset").alias("subset")


def find_reducts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the smallest of the top-scoring subsets in each candidate list.

    Invalid candidates are written to ``skipped`` with a reason.
    """
    folder = resolve_output_folder(spark, output_dir, "find_reducts")
    candidates = load_valid_candidates(spark, data_dir, folder)
    scores = candidates.attach(
        measures.compute_dependency(load_coded_table(spark, data_dir), candidates.sets)
    )
    reducts = search.filter_reducts(scores, ["list_name"])
    return reducts.select(
        "candidate_id", "list_name", _subset_column(), "n_features", "pos_count"
    )


def find_reducts_complement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the smallest of the least informative subsets in each candidate list.

    Same as :func:`find_reducts`, but ranked by the complement score.
    """
    folder = resolve_output_folder(spark, output_dir, "find_reducts_complement")
    table = load_coded_table(spark, data_dir)
    candidates = load_valid_candidates(spark, data_dir, folder)
    scores = measures.with_complement(
        measures.compute_dependency(table, candidates.sets), table
    )
    reducts = search.filter_reducts(
        candidates.attach(scores), ["list_name"], "complement"
    )
    return reducts.select(
        "candidate_id", "list_name", _subset_column(), "n_features", "complement"
    )


def float_coded_reducts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the candidates on raw spectra values, without binning, and flag the reducts.

    Invalid candidates are written to ``skipped`` with a reason.
    """
    folder = resolve_output_folder(spark, output_dir, "float_coded_reducts")
    candidates = load_valid_candidates(spark, data_dir, folder, N_BANDS)
    spectra = filter_labelled(read_table(spark, data_dir, "spectra")).selectExpr(
        "bands AS features", "label"
    )
    encoded = Dictionaries.fit(spectra, ["label"]).encode(spread(spectra), ["label"])
    classes = DecisionTable.of(encoded, N_BANDS).sliced_classes(candidates.sets)
    scores = measures.with_subsets(measures.score_classes(classes), candidates.sets)
    is_reduct = search.is_reduct(["list_name"]).alias("is_reduct")
    return candidates.attach(scores).select(
        "candidate_id", "n_classes", "pos_count", is_reduct
    )


def score_subsets(
    spark: SparkSession, data_dir: str, max_candidates: int = search.MAX_CANDIDATES
) -> DataFrame:
    """Score every non-empty proper subset of the inspection features.

    The number of subsets must not exceed ``max_candidates``.
    """
    scores = search.score_all_subsets(
        load_inspection_table(spark, data_dir), limit=max_candidates
    )
    return scores.select(_subset_column(), "n_features", "pos_count")


def exhaustive_reducts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the smallest subsets of line item columns that best determine the return flag."""
    records = LINEITEM_COLUMNS.records(read_table(spark, data_dir, "lineitem"))
    reducts = search.search_table(
        fit_decision_table(records, LINEITEM_COLUMNS.layout), smallest_only=True
    )
    return reducts.select(_subset_column(), "n_features", "pos_count")


def irreducible_reducts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find all subsets of ticket columns that match the full score with no redundant column.

    Lines with the wrong number of fields are written to ``quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir, "irreducible_reducts")
    lines = load_lines(spark, data_dir, "category_lines")
    separator = TEXT_FORMATS["category_lines"].separator
    layout = DECLARED_LAYOUTS["category_lines"]
    with parsed_records(lines, separator, layout, folder) as records:
        reducts = search.irreducible_reducts(fit_decision_table(records, layout))
    return reducts.select(_subset_column(), "n_features", "pos_count")


def near_reducts(
    spark: SparkSession,
    data_dir: str,
    targets_pct: Sequence[int] = (50, 80, 90, 95, 100),
) -> DataFrame:
    """Find the smallest inspection feature subsets for each target percentage of the full score."""
    reducts = search.find_approximate_reducts(
        load_inspection_table(spark, data_dir), targets_pct
    )
    return reducts.select("target_pct", _subset_column(), "n_features", "pos_count")


def variable_precision_reducts(
    spark: SparkSession, data_dir: str, majority_pct: int = 90
) -> DataFrame:
    """Find the best inspection feature subsets of each size, tolerating some label noise.

    An equivalence class counts if at least ``majority_pct`` percent of its rows share a label.
    """
    top_subsets = search.variable_precision_reducts(
        load_inspection_table(spark, data_dir), majority_pct
    )
    return top_subsets.select(
        _subset_column(), "n_features", "tolerant_count", "is_reduct"
    )


def reducts_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reducts of each site in a single search, using the same bins for all sites."""
    table = load_inspection_table(spark, data_dir, keep=["site"]).where(
        F.col("site").isNotNull()
    )
    reducts = search.find_reducts_per_group(table, ["site"])
    return reducts.select("site", _subset_column(), "pos_count", "n_rows")


def candidate_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and score every non-empty proper subset of each planned block.

    The reduct searches prune most of these. The full list shows how close the next-best subsets
    are, and which high scores only reflect a large number of equivalence classes.
    """
    plan = load_block_plan(spark, data_dir)
    blocks = [block.features for block in plan]
    scores = search.score_all_subsets(load_coded_table(spark, data_dir), blocks)
    block_scores = with_blocks(scores, plan, "block_id")
    return block_scores.select(
        "iteration", "block", _subset_column(), "n_features", "n_classes", "pos_count"
    )


def best_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all proper subsets that tie for the highest score in each planned block."""
    plan = load_block_plan(spark, data_dir)
    blocks = [feature_set(block.features) for block in plan]
    top_subsets = search.find_top_subsets(
        load_coded_table(spark, data_dir).classes(blocks), blocks
    )
    block_subsets = with_blocks(top_subsets, plan, "block_id")
    return block_subsets.select(
        "iteration", "block", _subset_column(), "n_features", "pos_count"
    )


def block_reducts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reducts of each planned block, and flag the selected one."""
    reducts = ensemble.find_block_reducts(
        load_coded_table(spark, data_dir), load_block_plan(spark, data_dir)
    )
    return reducts.select("iteration", "block", _subset_column(), "pos_count", "picked")


def pick_reducts(
    spark: SparkSession, data_dir: str, settings: Settings = Settings(n_blocks=6)
) -> DataFrame:
    """Return the selected reduct and the number of tied reducts for each block of a seeded run.

    When ``n_tied`` is greater than 1, the choice depends on the seed rather than the data.
    """
    reducts = ensemble.find_block_reducts(
        load_coded_table(spark, data_dir),
        settings.plan(N_CODED_FEATURES),
        settings.include_full,
    )
    return reducts.groupBy("iteration", "block").agg(
        F.max(F.when(F.col("picked"), join_with_commas("subset"))).alias("subset"),
        F.max("pos_count").alias("pos_count"),
        F.count("*").cast("int").alias("n_tied"),
    )


def _load_valid_plan(spark: SparkSession, data_dir: str, folder: str) -> list[Block]:
    plan = load_block_plan(spark, data_dir)
    quarantine(ensemble.get_narrow_blocks(spark, plan), folder, "skipped")
    return plan


def _union_selections(reducts: DataFrame, plan: Sequence[Block]) -> DataFrame:
    return ensemble.union_reducts(reducts, plan).select(
        "iteration",
        join_with_commas("selection").alias("selection"),
        F.size("selection").alias("n_selected"),
    )


def union_reducts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the union of the planned blocks' selected reducts for each iteration.

    Blocks with too few features to search are written to ``skipped``.
    """
    plan = _load_valid_plan(
        spark, data_dir, resolve_output_folder(spark, output_dir, "union_reducts")
    )
    return _union_selections(
        ensemble.find_block_reducts(load_coded_table(spark, data_dir), plan), plan
    )


def union_reducts_complement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the union of the planned blocks' least informative subsets for each iteration.

    Same as :func:`union_reducts`, but ranked by the complement score.
    """
    folder = resolve_output_folder(spark, output_dir, "union_reducts_complement")
    plan = _load_valid_plan(spark, data_dir, folder)
    return _union_selections(
        ensemble.find_complement_block_reducts(load_coded_table(spark, data_dir), plan),
        plan,
    )


def intersect_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the features selected in every planned iteration.

    For each remaining feature, report the first iteration that did not select it.
    """
    selections = iteration_selections(
        load_coded_table(spark, data_dir), load_block_plan(spark, data_dir)
    )
    return ensemble.intersect_selections(selections, N_CODED_FEATURES).drop("seed")
