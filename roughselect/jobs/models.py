"""Jobs that fit reusable feature selection models and evaluate them with a classifier."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.functions.arrays import pad_or_truncate
from roughselect.functions.feature_sets import format_features
from roughselect.functions.literals import create_literal_df
from roughselect.jobs.datasets import (
    N_BANDS,
    TEXT_FORMATS,
    load_coded_table,
    is_held_out,
)
from roughselect.ml import RoughSetSelector, RoughSetSelectorModel
from roughselect.ml.classifier import fit_and_predict
from roughselect.ml.tuning import evaluate_settings, fit_model
from roughselect.operators.selection import Settings, select
from roughselect.runs.text_files import parsed_records
from roughselect.sources.filesystem import resolve_output_folder
from roughselect.sources.lines import load_lines
from roughselect.sources.tables import read_table
from roughselect.sources.versions import VersionedTable, publish


def selector_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a binning and feature selection ``model``, then transform the held-out spectra."""
    spectra = read_table(spark, data_dir, "spectra")
    spectra = spectra.withColumn("bands", pad_or_truncate(F.col("bands"), N_BANDS))
    held_out = is_held_out("sample_id")
    fitted_model = RoughSetSelector(realsCol="bands", nBlocks=10).fit(
        spectra.where(~held_out)
    )
    folder = resolve_output_folder(spark, output_dir, "selector_model")
    with VersionedTable(spark, f"{folder}/model").commit() as model_path:
        fitted_model.save(model_path)
    model = RoughSetSelectorModel.load(model_path)
    selection = F.lit(format_features(model.features)).alias("selection")
    return model.transform(spectra.where(held_out)).select(
        "sample_id", selection, "codes"
    )


def classifier_on_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the held-out encoded rows with naive Bayes, using all and only selected features.

    Feature selection and fitting use only the training rows. Writes the ``predictions`` and an
    ``accuracy`` table with each model's feature count and accuracy.
    """
    folder = resolve_output_folder(spark, output_dir, "classifier_on_selection")
    table = load_coded_table(spark, data_dir)
    held_out = is_held_out("row_id")
    train_table = table.where(~held_out)
    selected_features = select(train_table, Settings(n_blocks=4)).features
    features_by_model = {
        "predicted_all": table.all_features,
        "predicted_selected": selected_features,
    }

    test_df = table.rows.where(held_out)
    for prediction_col, features in features_by_model.items():
        test_df = fit_and_predict(features, train_table.rows, test_df, prediction_col)
    test_df = test_df.select(
        "row_id",
        "label",
        F.lit(format_features(selected_features)).alias("selection"),
        *features_by_model,
    )
    predictions = publish(test_df, f"{folder}/predictions")

    summaries = [
        F.struct(
            F.lit(prediction_col).alias("model"),
            F.lit(len(features)).alias("n_features"),
            F.avg((F.col(prediction_col) == F.col("label")).cast("int")).alias(
                "accuracy"
            ),
        )
        for prediction_col, features in features_by_model.items()
    ]
    accuracy = predictions.agg(F.array(*summaries).alias("models")).select(
        F.inline("models")
    )
    publish(accuracy, f"{folder}/accuracy")
    return predictions


def tune_selection_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    block_counts: Sequence[int] = (3, 5),
    iteration_counts: Sequence[int] = (2, 10),
    bucket_counts: Sequence[int] = (5, 10),
) -> DataFrame:
    """Grid search the selection settings for the parcel file by three-fold cross-validated accuracy.

    Returns one row per combination, with ``selection`` set only for the best. The best combination
    is refitted on all valid lines and saved as ``model``, a ``PipelineModel`` that predicts labels
    from parsed records.
    """
    folder = resolve_output_folder(spark, output_dir, "tune_selection_settings")
    lines = load_lines(spark, data_dir, "mixed_lines")
    text_format = TEXT_FORMATS["mixed_lines"]
    layout = text_format.layout_of(lines)
    grid = [
        Settings(*counts)
        for counts in product(block_counts, iteration_counts, bucket_counts)
    ]
    with parsed_records(lines, text_format.separator, layout, folder) as records:
        best, *others = evaluate_settings(records, layout, grid)
        model = fit_model(records, best.settings)
        with VersionedTable(spark, f"{folder}/model").commit() as model_path:
            model.save(model_path)

    rows = [
        (
            evaluation.settings.n_buckets,
            evaluation.settings.n_blocks,
            evaluation.settings.n_iterations,
            evaluation.accuracy,
            evaluation.worst_fold_accuracy,
            evaluation.mean_selected,
            evaluation is best,
            format_features(model.stages[0].features) if evaluation is best else None,
        )
        for evaluation in (best, *others)
    ]
    schema = (
        "n_buckets int, n_blocks int, n_iterations int, accuracy double, "
        "worst_fold_accuracy double, mean_selected double, is_best boolean, selection string"
    )
    return publish(create_literal_df(spark, rows, schema), f"{folder}/evaluations")
