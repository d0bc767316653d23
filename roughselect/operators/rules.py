"""If-then rules derived from the equivalence classes of a decision table.

A rule's conditions are formatted as ``feature=code``, sorted by feature and joined by commas. A
rule is *certain* if all matching rows have the same label.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from roughselect.errors import InputError
from roughselect.functions.feature_sets import FeatureSet, feature_set, generate_subsets
from roughselect.functions.literals import nested_literal, create_literal_df
from roughselect.operators.decision_table import DecisionTable, KeyedRows
from roughselect.operators.measures import with_class_size, with_subsets
from roughselect.operators.pairs import feature_pairs
from roughselect.operators.search import (
    MAX_CANDIDATES,
    check_candidate_limit,
    count_candidates,
)
from roughselect.plans.joins import shuffle_anti_join, lookup_join
from roughselect.plans.reuse import cached, checkpoint


def _format_conditions(features: Column, keyed_rows: KeyedRows) -> Column:
    """Format a rule's conditions, skipping key columns that have no entry in ``features``."""
    terms = [
        F.concat(F.get(features, i), F.lit("="), code)
        for i, code in enumerate(keyed_rows.codes)
    ]
    return F.concat_ws(",", *terms).alias("conditions")


def decision_rules(table: DecisionTable, features: FeatureSet) -> DataFrame:
    """Return one rule, certain or possible, per equivalence class of ``features`` and label in it.

    ``confidence`` is ``support`` divided by the class size, and ``coverage`` is ``support`` divided
    by the number of rows with that label.
    """
    features = feature_set(features)
    class_label_counts = table.plain().classes([features], by=["label"]).checkpointed()
    label_sizes = class_label_counts.rows.groupBy("label").agg(
        F.sum("n_rows").alias("label_size")
    )
    support = F.col("n_rows")
    return lookup_join(
        with_class_size(class_label_counts), label_sizes, ["label"]
    ).select(
        _format_conditions(nested_literal(features, "array<int>"), class_label_counts),
        "label",
        support.alias("support"),
        (support / F.col("class_size")).alias("confidence"),
        (support / F.col("label_size")).alias("coverage"),
        (support == F.col("class_size")).alias("certain"),
    )


def minimal_rules(
    table: DecisionTable, features: FeatureSet, limit: int = MAX_CANDIDATES
) -> DataFrame:
    """Return all certain rules over ``features`` from which no condition can be dropped.

    Adding conditions to a certain rule keeps it certain, so it is enough to look up the rules with
    one condition fewer. Subset IDs are bitmasks, which simplifies that lookup. Every subset is
    enumerated, so this raises ``SettingsError`` if there are more than ``limit`` of them.
    """
    features = feature_set(features)
    check_candidate_limit(count_candidates(len(features), include_full=True), limit)
    masked_features = [
        [feature if mask >> i & 1 else None for i, feature in enumerate(features)]
        for mask in range(2 ** len(features))
    ]
    subsets = [
        tuple(feature for feature in masked if feature is not None)
        for masked in masked_features
    ]
    # Roll up half of the features at a time so that classes merge between the two steps.
    n_low_masks = 1 << len(features) // 2
    intermediate_candidates = [
        (0, subset) for subset in subsets[n_low_masks - 1 :: n_low_masks]
    ]
    classes = (
        table.plain().classes([features]).spread().rolled_up(intermediate_candidates)
    )
    classes = classes.rolled_up(
        [(mask // n_low_masks, subset) for mask, subset in enumerate(subsets)]
    )
    mask = F.col("set_id")
    certain_rules = classes.rows.where(F.col("label").isNotNull() & (mask > 0))
    certain_rules = checkpoint(
        certain_rules.withColumn("rule_id", F.monotonically_increasing_id())
    )

    dropped_bit = F.col("dropped")
    bits = [1 << i for i in range(len(features))]
    remaining_codes = {
        code: F.when(dropped_bit == bit, 0).otherwise(F.col(code))
        for bit, code in zip(bits, classes.codes)
    }
    generalized_rules = (
        certain_rules.withColumn(
            "dropped", F.explode(nested_literal(bits, "array<int>"))
        )
        .where(mask.bitwiseAND(dropped_bit) > 0)
        .withColumns({"set_id": mask - dropped_bit, **remaining_codes})
    )
    reducible_rules = lookup_join(
        generalized_rules, certain_rules.select(*classes.key), classes.key, "left_semi"
    )
    return shuffle_anti_join(
        certain_rules, reducible_rules.select("rule_id").distinct(), "rule_id"
    ).select(
        _format_conditions(
            nested_literal(masked_features, "array<array<int>>")[mask], classes
        ),
        F.bit_count(mask).alias("n_conditions"),
        "label",
        F.col("n_rows").alias("support"),
    )


class CoveringRule(NamedTuple):
    """A selected rule, its support, and the number of its rows that no earlier rule covers."""

    conditions: str
    label: int
    support: int
    newly_covered: int


def find_covering_rules(table: DecisionTable, max_rules: int) -> list[CoveringRule]:
    """Greedily select the certain one- or two-condition rules that cover the most uncovered rows.

    Ties are broken by fewest conditions, then by condition string. Support is computed once for all
    rules. Each iteration then subtracts only the newly covered rows, avoiding a full recount.
    """
    subsets = [
        *generate_subsets(table.all_features, [1]),
        *feature_pairs(table.plain()),
    ]
    classes = table.classes(subsets)
    # From here on a rule's n_rows counts only the rows that are not covered yet.
    rules = classes.rows.where(F.col("label").isNotNull()).withColumn(
        "support", F.col("n_rows")
    )
    selected_rules: list[Row] = []
    with cached(table.rows):
        while len(selected_rules) < max_rules:
            rules = checkpoint(rules)
            formatted_rules = with_subsets(rules, subsets).select(
                "*", _format_conditions(F.col("subset"), classes)
            )
            best_rule = formatted_rules.sort(
                F.desc("n_rows"), "n_features", "conditions"
            ).first()
            if best_rule is None:
                break
            selected_rules.append(best_rule)
            covered_df = (
                table.where(_matches_only_last_rule(selected_rules)).keyed(subsets).rows
            )
            rules = _subtract_covered_counts(
                rules, covered_df.select(*classes.key, "n_rows"), classes.key
            )
    return [
        CoveringRule(rule.conditions, rule.label, rule.support, rule.n_rows)
        for rule in selected_rules
    ]


def _matches_only_last_rule(rules: Sequence[Row]) -> Column:
    """Build a predicate for rows that match the last of ``rules`` and no earlier one."""
    conditions = [
        [(feature, rule[f"key_{i}"]) for i, feature in enumerate(rule.subset)]
        for rule in rules
    ]
    matches = F.transform(
        nested_literal(conditions, "array<array<array<int>>>"),
        lambda rule: F.forall(rule, lambda term: F.col("features")[term[0]] == term[1]),
    )
    return matches == nested_literal(
        [False] * (len(rules) - 1) + [True], "array<boolean>"
    )


def _subtract_covered_counts(
    rules: DataFrame, covered_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    negated_counts = covered_df.withColumn("n_rows", -F.col("n_rows"))
    return (
        rules.unionByName(negated_counts, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.max("label").alias("label"),
            F.max("support").alias("support"),
            F.sum("n_rows").alias("n_rows"),
        )
        .where(F.col("n_rows") > 0)
    )


@dataclass(frozen=True)
class RuleClassifier:
    """Predicts the majority training label of a row's equivalence class, the lowest on ties."""

    features: FeatureSet
    default_label: int
    rules: DataFrame

    @classmethod
    def fit(cls, table: DecisionTable, features: FeatureSet) -> RuleClassifier:
        """Learn one rule per class of ``features``. Raises ``InputError`` if the table is empty."""
        class_label_counts = (
            table.plain().classes([features], by=["label"]).checkpointed()
        )
        label_sizes = class_label_counts.rows.groupBy("label").agg(
            F.sum("n_rows").alias("n_rows")
        )
        majority_row = label_sizes.sort(F.desc("n_rows"), "label").first()
        if majority_row is None:
            raise InputError("there are no training rows")
        rules = class_label_counts.rows.groupBy(*class_label_counts.codes).agg(
            F.min_by("label", F.struct(-F.col("n_rows"), "label")).alias("predicted"),
            F.when(F.count("*") == 1, "certain").otherwise("majority").alias("basis"),
            F.max("n_rows").alias("support"),
        )
        return cls(features, majority_row.label, rules)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RuleClassifier:
        features, default_label = spark.read.parquet(f"{path}/default").first()
        return cls(tuple(features), default_label, spark.read.parquet(f"{path}/rules"))

    def save(self, path: str) -> None:
        self.rules.write.parquet(f"{path}/rules")
        metadata = [(self.features, self.default_label)]
        schema = "features array<int>, default_label int"
        create_literal_df(self.rules.sparkSession, metadata, schema).write.parquet(
            f"{path}/default"
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` and its ``basis``: ``certain``, ``majority`` or ``default``."""
        codes = {
            f"key_{i}": F.col("features")[feature]
            for i, feature in enumerate(self.features)
        }
        join_keys = {
            name: code.cast("long")
            for name, code in (codes or {"key_0": F.lit(0)}).items()
        }
        joined_df = lookup_join(
            df.withColumns(join_keys),
            self.rules.drop("support"),
            list(join_keys),
            "left",
        )
        return joined_df.drop(*join_keys).fillna(
            {"predicted": self.default_label, "basis": "default"}
        )
