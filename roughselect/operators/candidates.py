"""Validate and deduplicate user-supplied candidate feature sets for comparison."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import FeatureSet, feature_set
from roughselect.functions.literals import nested_literal
from roughselect.plans.bounds import collect_settings


def _rejection_reason(features: Column, n_features: int) -> Column:
    return (
        F.when(features.isNull() | (F.size(features) == 0), "no_features")
        .when(F.size(F.array_compact(features)) < F.size(features), "null_index")
        .when(
            (F.array_min(features) < 0) | (F.array_max(features) >= n_features),
            "out_of_range",
        )
        .when(F.size(F.array_distinct(features)) < F.size(features), "repeated_index")
    )


@dataclass(frozen=True)
class Candidates:
    """Distinct valid ``sets``, the ``proposers`` of each, and ``skipped`` rows with a reason."""

    sets: Sequence[FeatureSet]
    proposers: Sequence[Sequence[dict]]
    skipped: DataFrame

    @classmethod
    def screen(cls, candidates_df: DataFrame, n_features: int) -> Candidates:
        """Validate rows of ``candidate_id``, ``list_name`` and ``features``.

        A candidate is valid if it lists one or more distinct, in-range feature indices. Feature
        sets are deduplicated so that each is scored only once.
        """
        validated_df = candidates_df.withColumn(
            "reason", _rejection_reason(F.col("features"), n_features)
        )
        proposers: dict[FeatureSet, list[dict]] = {}
        for row in collect_settings(
            validated_df.where(F.col("reason").isNull()), "candidates"
        ):
            proposer = {"candidate_id": row.candidate_id, "list_name": row.list_name}
            proposers.setdefault(feature_set(row.features), []).append(proposer)
        feature_sets = sorted(proposers)
        skipped_df = validated_df.where(F.col("reason").isNotNull())
        return cls(
            feature_sets, [proposers[features] for features in feature_sets], skipped_df
        )

    def attach(self, scores_df: DataFrame) -> DataFrame:
        """Explode each score row into one row per candidate that proposed its ``set_id``."""
        proposer_type = "array<array<struct<candidate_id:bigint,list_name:string>>>"
        proposers = nested_literal(self.proposers, proposer_type)[F.col("set_id")]
        return scores_df.select("*", F.inline(proposers))
