"""Naive Bayes on encoded features, used as a baseline classifier to evaluate feature selection.

It trains in one aggregation, needs no tuning, and treats codes as categorical rather than numeric.
Each (feature, code) pair seen in training is a separate term; unseen pairs are ignored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.errors import InputError
from roughselect.functions.arrays import take
from roughselect.functions.feature_sets import FeatureSet
from roughselect.functions.literals import nested_literal
from roughselect.plans.bounds import collect_settings

# A row without codes gets one constant term, so its prediction depends only on the class priors.
_TERMS_SQL = """
    SELECT *, if(size(codes) = 0, array(''), transform(codes, (code, i) -> i || ':' || code)) terms
    FROM __THIS__
"""
_MAX_VOCAB_SIZE = 2**31 - 1


def fit_classifier(train_df: DataFrame) -> PipelineModel:
    """Fit a model that maps ``codes`` to ``predicted``, a training label cast to string.

    Ties resolve to the lowest label.
    """
    label_str = F.col("label").cast("string")
    distinct_labels = collect_settings(
        train_df.select("label", label_str).distinct(), "labels"
    )
    labels = [name for _, name in sorted(distinct_labels)]
    if not labels:
        raise InputError("there are no training rows")
    stages = [
        SQLTransformer(statement=_TERMS_SQL),
        CountVectorizer(
            inputCol="terms", outputCol="term_counts", vocabSize=_MAX_VOCAB_SIZE
        ),
        NaiveBayes(featuresCol="term_counts", labelCol="label_index"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
    ]
    label_index = (
        F.array_position(nested_literal(labels, "array<string>"), label_str) - 1
    )
    return Pipeline(stages=stages).fit(
        train_df.select("codes", label_index.alias("label_index"))
    )


def fit_and_predict(
    features: FeatureSet, train_df: DataFrame, test_df: DataFrame, output_col: str
) -> DataFrame:
    """Train on the given encoded ``features`` of ``train_df`` and add predictions to ``test_df``."""
    codes = take(F.col("features"), features)
    model = fit_classifier(train_df.select(codes.alias("codes"), "label"))
    predicted = (
        F.col("predicted").cast(train_df.schema["label"].dataType).alias(output_col)
    )
    return model.transform(test_df.withColumn("codes", codes)).select(
        *test_df.columns, predicted
    )
