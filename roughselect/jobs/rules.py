"""Jobs that induce decision rules to explain and predict the encoded table's label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roughselect.functions.feature_sets import FeatureSet
from roughselect.functions.literals import create_literal_df
from roughselect.jobs.datasets import coded_rows, load_coded_table, is_held_out
from roughselect.operators import rules
from roughselect.operators.rules import RuleClassifier
from roughselect.sources.filesystem import resolve_output_folder
from roughselect.sources.versions import VersionedTable, publish

SELECTION = (0, 1, 3, 6, 8, 12)
WIDER_SELECTION = (0, 1, 3, 5, 6, 8, 12)


def decision_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: FeatureSet = SELECTION,
) -> DataFrame:
    """Write the certain and possible ``rules`` over ``features``, with support and confidence."""
    rules_df = rules.decision_rules(coded_rows(spark, data_dir), features)
    return publish(
        rules_df, f"{resolve_output_folder(spark, output_dir, 'decision_rules')}/rules"
    )


def minimal_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: FeatureSet = WIDER_SELECTION,
) -> DataFrame:
    """Write all certain ``rules`` over ``features`` that have no redundant conditions."""
    rules_df = rules.minimal_rules(coded_rows(spark, data_dir), features)
    return publish(
        rules_df, f"{resolve_output_folder(spark, output_dir, 'minimal_rules')}/rules"
    )


def covering_rules(
    spark: SparkSession, data_dir: str, max_rules: int = 10
) -> DataFrame:
    """Greedily select short, certain rules, maximizing the newly covered rows at each step."""
    selected_rules = rules.find_covering_rules(
        load_coded_table(spark, data_dir), max_rules
    )
    rows = [(step, *rule) for step, rule in enumerate(selected_rules, start=1)]
    schema = (
        "step int, conditions string, label int, support bigint, newly_covered bigint"
    )
    return create_literal_df(spark, rows, schema)


def rule_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: FeatureSet = WIDER_SELECTION,
) -> DataFrame:
    """Learn rules from the training rows, save the ``model``, and classify the held-out rows."""
    table = coded_rows(spark, data_dir)
    held_out = is_held_out("row_id")
    model = RuleClassifier.fit(table.where(~held_out), features)
    folder = resolve_output_folder(spark, output_dir, "rule_classifier")
    with VersionedTable(spark, f"{folder}/model").commit() as model_path:
        model.save(model_path)
    predictions = RuleClassifier.load(spark, model_path).predict(
        table.rows.where(held_out)
    )
    return predictions.select("row_id", "label", "predicted", "basis")
