"""Tune feature selection settings by cross-validated accuracy.

Each fold fits its own encoding, selection and classifier. Unlike ``CrossValidator``, work is
reused across settings within a fold: one encoding fit covers all bucket counts, one search covers
all iteration counts, and one aggregation of the training rows fits every selection's classifier.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughselect.errors import InputError, SettingsError
from roughselect.functions.feature_sets import FeatureSet
from roughselect.ml.classifier import fit_classifier
from roughselect.ml.comparison import count_correct
from roughselect.ml.selector import RoughSetSelector
from roughselect.operators.decision_table import DecisionTable
from roughselect.operators.encoding import Encoding
from roughselect.operators.ensemble import with_surviving_features
from roughselect.operators.records import Layout, filter_labelled
from roughselect.operators.selection import Settings, iteration_selections
from roughselect.plans.reuse import checkpoint, map_concurrently


class FoldScore(NamedTuple):
    """Metrics for one grid entry on one held-out fold."""

    n_rows: int
    n_correct: int
    n_selected: int


@dataclass(frozen=True)
class Evaluation:
    """Scores for one grid entry across all folds."""

    settings: Settings
    folds: Sequence[FoldScore]

    @property
    def accuracy(self) -> float:
        return sum(fold.n_correct for fold in self.folds) / sum(
            fold.n_rows for fold in self.folds
        )

    @property
    def worst_fold_accuracy(self) -> float:
        return min(fold.n_correct / fold.n_rows for fold in self.folds)

    @property
    def mean_selected(self) -> float:
        return fmean(fold.n_selected for fold in self.folds)


def assign_fold(n_folds: int) -> Column:
    """Assign a fold by hashing the features, so duplicate records cannot leak across folds."""
    return F.pmod(F.xxhash64("reals", "cats"), F.lit(n_folds))


def evaluate_settings(
    records: DataFrame, layout: Layout, grid: Sequence[Settings], n_folds: int = 3
) -> list[Evaluation]:
    """Cross-validate ``grid`` and sort by highest accuracy, then by fewest selected features."""
    if not grid:
        raise SettingsError("there are no settings to choose from")
    for settings in grid:
        settings.check(layout.n_features)
    spark = records.sparkSession
    records = filter_labelled(records).withColumn("fold", assign_fold(n_folds))
    folds = sorted(row.fold for row in records.select("fold").distinct().collect())
    if len(folds) < 2:
        raise InputError("there are too few distinct records to cross-validate")

    def fit_encoding(fold: int) -> Encoding:
        return Encoding.fit(records.where(F.col("fold") != fold), layout)

    encodings = dict(zip(folds, map_concurrently(spark, fit_encoding, folds)))

    def score_task(task: tuple[int, int]) -> dict[Settings, FoldScore]:
        fold, n_buckets = task
        encoded_df = checkpoint(encodings[fold].with_buckets(n_buckets).encode(records))
        is_held_out = F.col("fold") == fold
        train_table = DecisionTable.of(
            encoded_df.where(~is_held_out), layout.n_features
        )
        subgrid = [settings for settings in grid if settings.n_buckets == n_buckets]
        return _score_fold(train_table, encoded_df.where(is_held_out), subgrid)

    tasks = product(folds, sorted({settings.n_buckets for settings in grid}))
    task_scores = map_concurrently(spark, score_task, tasks)
    evaluations = [
        Evaluation(
            settings, [scores[settings] for scores in task_scores if settings in scores]
        )
        for settings in grid
    ]
    return sorted(
        evaluations, key=lambda result: (-result.accuracy, result.mean_selected)
    )


def _score_fold(
    train_table: DecisionTable, test_df: DataFrame, grid: Sequence[Settings]
) -> dict[Settings, FoldScore]:
    """Select features on ``train_table``, then fit and test a classifier per distinct selection."""
    selections = _select_for_grid(train_table, grid)
    unique_selections = sorted(set(selections))
    counts = dict(
        zip(
            unique_selections,
            count_correct(unique_selections, train_table.rows, test_df),
        )
    )
    return {
        settings: FoldScore(*counts[features], len(features))
        for settings, features in zip(grid, selections)
    }


def _select_for_grid(
    table: DecisionTable, grid: Sequence[Settings]
) -> list[FeatureSet]:
    """Return the selection for each grid entry, reusing longer runs for lower iteration counts."""
    selections: dict[Settings, FeatureSet] = {}
    for settings in sorted(grid, key=lambda settings: -settings.n_iterations):
        if settings not in selections:
            plan = settings.plan(table.n_features)
            iterations_df = with_surviving_features(
                iteration_selections(table, plan, settings.include_full)
            )
            for row in iterations_df.collect():
                iteration_settings = replace(settings, n_iterations=row.iteration + 1)
                selections[iteration_settings] = tuple(row.surviving)
    return [selections[settings] for settings in grid]


def fit_model(records: DataFrame, settings: Settings) -> PipelineModel:
    """Fit a selector and classifier pipeline on all ``records``; it outputs ``predicted``."""
    estimator = RoughSetSelector.from_settings(
        settings, realsCol="reals", catsCol="cats"
    )
    selector = estimator.fit(records)
    classifier = fit_classifier(selector.transform(filter_labelled(records)))
    return PipelineModel([selector, *classifier.stages])
