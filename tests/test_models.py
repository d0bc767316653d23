"""Tests for saving and loading fitted models, and for their accuracy on held-out data."""

from collections import Counter
from itertools import product

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from roughselect import InputError, Layout, Settings, VersionedTable
from roughselect.functions.literals import create_literal_df
from roughselect.jobs import models
from roughselect.jobs.datasets import DECLARED_LAYOUTS
from roughselect.jobs.datasets_sql import selection
from roughselect.ml import RoughSetSelector
from roughselect.ml.classifier import fit_and_predict
from roughselect.ml.comparison import count_correct
from roughselect.ml.tuning import evaluate_settings, fit_model, assign_fold
from roughselect.operators.records import parse_lines, filter_valid_lines
from roughselect.operators.rules import RuleClassifier
from roughselect.plans.reuse import checkpoint
from roughselect.sources.tables import read_table
from tests.support import decision_table, run_sql, tuples


def majority_class_fraction(labels):
    return max(Counter(labels).values()) / len(labels)


def test_selector_works_after_pipeline_save_and_load(spark, out):
    rows = [
        ([noise, size], [colour, "same"], "kept", (size == 9) == (colour == "red"))
        for noise, size, colour in product((3, 4), (1, 9), ("red", "blue"))
    ]
    schema = (
        "numbers array<double>, words array<string>, features string, verdict boolean"
    )
    selector = RoughSetSelector(
        realsCol="numbers", catsCol="words", labelCol="verdict", nBuckets=2
    )
    Pipeline(stages=[selector]).save(f"{out}/pipeline")
    Pipeline.load(f"{out}/pipeline").fit(create_literal_df(spark, rows, schema)).save(
        f"{out}/model"
    )

    model = PipelineModel.load(f"{out}/model")
    assert model.stages[0].features == (1, 2)
    assert model.stages[0].settings == Settings(n_buckets=2)
    unseen_rows = [([0, 100], ["red", "x"], "a", None), (None, ["pink"], "b", None)]
    reduced_df = model.transform(create_literal_df(spark, unseen_rows, schema))
    assert reduced_df.columns == ["numbers", "words", "features", "verdict", "codes"]
    assert tuples(reduced_df, "features", "codes") == [("a", (2, 1)), ("b", (-1, -2))]


def test_rejects_empty_training_set(spark):
    empty_table = decision_table(spark, [], n_features=2)
    with pytest.raises(InputError, match="no training rows"):
        RuleClassifier.fit(empty_table, (0,))
    with pytest.raises(InputError, match="no training rows"):
        fit_and_predict((0,), empty_table.rows, empty_table.rows, "predicted")


def test_empty_selection_predicts_majority_class(spark):
    table = decision_table(spark, [([0], 70), ([1], 70), ([2], -3)])
    assert (
        tuples(fit_and_predict((), table.rows, table.rows, "guess"), "guess")
        == [(70,)] * 3
    )
    assert (
        tuples(RuleClassifier.fit(table, ()).predict(table.rows), "predicted")
        == [(70,)] * 3
    )
    tied_table = decision_table(spark, [([0], 10), ([1], 9)])
    assert (
        tuples(fit_and_predict((), tied_table.rows, tied_table.rows, "guess"), "guess")
        == [(9,)] * 2
    )


def test_both_classifiers_beat_majority_class_baseline(spark, medium_data, out):
    rows = models.classifier_on_selection(spark, medium_data, out).collect()
    train_cte = "decisions AS (SELECT * FROM coded_rows WHERE row_id % 5 <> 0)"
    sql = f"WITH {train_cte}, {selection(4)} SELECT feature FROM votes WHERE selected ORDER BY 1"
    selected = run_sql(sql, medium_data)["feature"].to_pylist()
    assert {row.selection for row in rows} == {",".join(map(str, selected))}

    expected = [
        (
            name,
            n_features,
            pytest.approx(sum(row[name] == row.label for row in rows) / len(rows)),
        )
        for name, n_features in (
            ("predicted_all", 24),
            ("predicted_selected", len(selected)),
        )
    ]
    reported = tuples(VersionedTable(spark, f"{out}/accuracy").latest())
    assert reported == expected
    baseline = majority_class_fraction([row.label for row in rows])
    assert all(accuracy > baseline + 0.05 for _, _, accuracy in reported)


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_data, tmp_path):
    masked_label = F.when(F.col("row_id") % 5 == 0, 99).otherwise(F.col("label"))
    masked_df = read_table(spark, awkward_data, "coded_rows").withColumn(
        "label", masked_label
    )
    masked_df.write.parquet(f"{tmp_path}/coded_rows.parquet")
    original_predictions, masked_predictions = (
        tuples(models.classifier_on_selection(spark, data_dir).drop("label"))
        for data_dir in (awkward_data, str(tmp_path))
    )
    assert original_predictions == masked_predictions


def test_tuning_prefers_bucket_count_that_separates_classes(spark):
    signal = F.col("id") % 100 + 0.5
    noise = F.col("id") % 7 + 0.0
    label_col = (F.floor(signal / 10) % 2).cast("string").alias("label")
    records_df = spark.range(700).select(
        F.array(signal, noise).alias("reals"),
        F.array().cast("array<string>").alias("cats"),
        label_col,
    )
    grid = [Settings(n_iterations=2, n_buckets=n_buckets) for n_buckets in (1, 10)]
    best, worst = evaluate_settings(records_df, Layout(2, 0), grid)
    assert best.settings.n_buckets == 10
    assert best.accuracy > 0.9 > 0.6 > worst.accuracy
    assert sum(fold.n_rows for fold in best.folds) == 700


def test_fold_scores_match_models_fitted_per_fold(spark, small_data):
    layout = DECLARED_LAYOUTS["mixed_lines"]
    records_df = filter_valid_lines(
        parse_lines(read_table(spark, small_data, "mixed_lines"), ",", layout)
    )
    records_df = checkpoint(records_df)
    for evaluation in evaluate_settings(
        records_df, layout, [Settings(3, 2), Settings(5, 1)], n_folds=2
    ):
        for fold, score in enumerate(evaluation.folds):
            model = fit_model(
                records_df.where(assign_fold(2) != fold), evaluation.settings
            )
            held_out_df = records_df.where(assign_fold(2) == fold)
            predictions = tuples(model.transform(held_out_df), "label", "predicted")
            n_correct = sum(label == predicted for label, predicted in predictions)
            assert score == (len(predictions), n_correct, len(model.stages[0].features))


def test_classifiers_from_shared_counts_match_individually_trained_classifiers(spark):
    codes_expr = "array(id % 4 - 1, pmod(hash(id), 40) * 3, id % 7 + id % 3, id DIV 90)"
    label_expr = "int(if(pmod(hash(id, 1), 4) = 0, id % 5, id % 4 DIV 2))"
    df = spark.range(900).selectExpr(
        "id", f"{codes_expr} AS features", f"{label_expr} AS label"
    )
    # The test rows have codes below, between and above those of the training rows.
    train_df = df.where("id BETWEEN 200 AND 700 AND features[1] != 30")
    selections = [(), (0,), (1, 3), (1, 2, 3)]
    shared_scores = count_correct(selections, train_df, df)
    assert shared_scores == count_correct(selections, train_df, df, literal_weights=10)
    assert len(set(shared_scores)) == len(selections) and {
        n_rows for n_rows, _ in shared_scores
    } == {900}
    assert count_correct([(0,)], train_df, df.limit(0)) == [(0, 0)]


def test_high_cardinality_codes_do_not_collide(spark):
    df = spark.range(20_000).selectExpr(
        "array(int(id)) AS features", "int(id % 2) AS label"
    )
    assert fit_and_predict((0,), df, df, "guess").where("guess != label").isEmpty()


def test_tuned_model_generalises_to_another_dataset(
    spark, medium_data, small_data, out
):
    evaluations = models.tune_selection_settings(spark, medium_data, out).collect()
    (best,) = [row for row in evaluations if row.is_best]
    assert len(evaluations) == 8
    assert best.accuracy == max(row.accuracy for row in evaluations)

    model = PipelineModel.load(VersionedTable(spark, f"{out}/model").latest_folder())
    assert model.stages[0].settings == Settings(
        best.n_blocks, best.n_iterations, best.n_buckets
    )
    lines_df = read_table(spark, small_data, "mixed_lines")
    records_df = filter_valid_lines(
        parse_lines(lines_df, ",", DECLARED_LAYOUTS["mixed_lines"])
    )
    predictions = tuples(model.transform(records_df), "label", "predicted")
    accuracy = sum(label == predicted for label, predicted in predictions) / len(
        predictions
    )
    assert (
        accuracy > majority_class_fraction([label for label, _ in predictions]) + 0.05
    )
