"""Train and evaluate classifiers for many feature selections in two passes.

Naive Bayes depends on the training data only through the row counts per feature, code and label,
so these are aggregated once. Each selection's model is then fitted from the counts of its own
features, with its own vocabulary and smoothing, and matches the model from ``fit_classifier``.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughselect.errors import InputError
from roughselect.functions.arrays import evaluate_once, take
from roughselect.functions.feature_sets import FeatureSet, feature_set
from roughselect.functions.literals import nested_literal
from roughselect.ml.classifier import fit_and_predict

_MODELS_TYPE = (
    "array<struct<prior: array<double>, "
    "parts: array<struct<feature: int, lowest: long, weights: array<array<double>>>>>>"
)


class _NaiveBayesCounts(NamedTuple):
    """Row counts per label, plus each feature's minimum code and code-by-label count matrix."""

    labels: list[int]
    n_rows: np.ndarray
    features: dict[int, tuple[int, np.ndarray]]


def count_correct(
    selections: Sequence[FeatureSet],
    train_df: DataFrame,
    test_df: DataFrame,
    literal_weights: int = 100_000,
) -> list[tuple[int, int]]:
    """Return the test row count and the number of correct predictions for each selection.

    Both DataFrames hold integer codes in ``features`` and ``label``. Above ``literal_weights``
    (code, label) pairs, the models are too large to inline in the query plan and are trained
    individually instead.
    """
    counts = _collect_counts(
        train_df, feature_set(chain.from_iterable(selections)), literal_weights
    )
    agg_exprs = F.count("*"), F.count_if(F.col("guess") == F.col("label"))
    if counts is None:
        predictions = (
            fit_and_predict(features, train_df, test_df, "guess")
            for features in selections
        )
        return [
            tuple(predictions_df.agg(*agg_exprs).first())
            for predictions_df in predictions
        ]

    models = nested_literal(
        [_fit_naive_bayes(counts, features) for features in selections], _MODELS_TYPE
    )
    labels = nested_literal(counts.labels, "array<long>")
    predictions = F.transform(models, lambda model: labels[_predict_label_index(model)])
    predictions_df = test_df.select(
        "label", F.posexplode(predictions).alias("model", "guess")
    )
    results = {
        row[0]: row[1:]
        for row in predictions_df.groupBy("model").agg(*agg_exprs).collect()
    }
    return [results.get(model_index, (0, 0)) for model_index in range(len(selections))]


def _collect_counts(
    train_df: DataFrame, features: FeatureSet, max_cells: int
) -> _NaiveBayesCounts | None:
    """Collect the counts for ``features``, or return ``None`` if they exceed ``max_cells``."""
    # Append a constant code so that the same aggregation also counts the rows per label.
    codes = F.array_append(take(F.col("features"), features), 0)
    exploded_df = train_df.select(F.posexplode(codes).alias("slot", "code"), "label")
    count_rows = (
        exploded_df.groupBy("slot", "code", "label")
        .count()
        .limit(max_cells + 1)
        .collect()
    )
    if not count_rows:
        raise InputError("there are no training rows")
    if len(count_rows) > max_cells:
        return None
    cells_by_slot = defaultdict(list)
    for slot, *cell in sorted(count_rows):
        cells_by_slot[slot].append(cell)
    _, labels, n_rows = np.array(cells_by_slot.pop(len(features))).T
    code_spans = [cells[-1][0] - cells[0][0] + 1 for cells in cells_by_slot.values()]
    if sum(code_spans) * len(labels) > max_cells:
        return None

    feature_counts = {}
    for feature, code_span, cells in zip(features, code_spans, cells_by_slot.values()):
        code, label, count = np.array(cells).T
        matrix = np.zeros((code_span, len(labels)))
        matrix[code - code[0], np.searchsorted(labels, label)] = count
        feature_counts[feature] = int(code[0]), matrix
    return _NaiveBayesCounts(labels.tolist(), n_rows, feature_counts)


def _fit_naive_bayes(counts: _NaiveBayesCounts, features: FeatureSet) -> dict:
    """Fit multinomial naive Bayes with add-one smoothing. Unseen codes get zero weight."""
    selected_counts = {feature: counts.features[feature] for feature in features}
    vocab_size = sum(matrix.any(1).sum() for _, matrix in selected_counts.values())
    feature_weights = []
    for feature, (min_code, matrix) in selected_counts.items():
        weights = np.log(matrix + 1) - np.log(
            counts.n_rows * len(features) + vocab_size
        )
        weights[~matrix.any(1)] = 0
        feature_weights.append(
            {"feature": feature, "lowest": min_code, "weights": weights.tolist()}
        )
    return {"prior": np.log(counts.n_rows + 1).tolist(), "parts": feature_weights}


def _predict_label_index(model: Column) -> Column:
    """Return the label index that ``model`` predicts from ``features``, the lowest on ties."""

    def add_feature_weights(acc: Column, part: Column) -> Column:
        code_offset = F.col("features")[part["feature"]] - part["lowest"]
        weights = F.get(part["weights"], code_offset.try_cast("int"))
        return F.coalesce(F.zip_with(acc, weights, lambda a, b: a + b), acc)

    scores = F.aggregate(model["parts"], model["prior"], add_feature_weights)
    return evaluate_once(
        scores, lambda values: F.array_position(values, F.array_max(values)) - 1
    )
