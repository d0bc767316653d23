"""Jobs that validate a selection with a baseline ranking, a permutation test and a backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import join_with_commas
from roughselect.jobs.datasets import (
    INSPECTION_COLUMNS,
    load_coded_table,
    load_spectra_table,
)
from roughselect.operators.backtest import backtest
from roughselect.operators.permutation import run_permutation_test
from roughselect.operators.ranking import rank_by_gain
from roughselect.operators.selection import Settings
from roughselect.sources.filesystem import resolve_output_folder
from roughselect.sources.tables import read_table
from roughselect.sources.versions import publish


def information_gain_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the bands by information gain, and show how many top bands reach the full score."""
    return rank_by_gain(load_spectra_table(spark, data_dir))


def shuffled_label_control(
    spark: SparkSession, data_dir: str, n_runs: int = 5
) -> DataFrame:
    """Run the selection on true and shuffled labels to detect high-cardinality feature bias."""
    return run_permutation_test(
        load_coded_table(spark, data_dir), Settings(n_blocks=4), n_runs
    )


def backtest_monthly_refits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the bins and selection before each arrival month, and evaluate them on that month.

    Each month's bin edges and selected features are saved to ``models``.
    """
    month = F.trunc(F.col("arrived_at").cast("date"), "month").alias("period")
    records = INSPECTION_COLUMNS.records(
        read_table(spark, data_dir, "inspections"), [month]
    )
    result = backtest(records, INSPECTION_COLUMNS.layout)
    publish(
        result.models, f"{resolve_output_folder(spark, output_dir, 'backtest')}/models"
    )
    outcomes = result.outcomes.withColumnRenamed("period", "month_start")
    return outcomes.withColumn("selection", join_with_commas("selection"))
