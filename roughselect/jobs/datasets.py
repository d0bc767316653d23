"""Layouts, feature and label definitions, and loaders for the tables in a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.operators.bins import Bins
from roughselect.operators.blocks import Block, read_plan
from roughselect.operators.candidates import Candidates
from roughselect.operators.decision_table import DecisionTable
from roughselect.operators.encoding import Encoding
from roughselect.operators.records import (
    Layout,
    NamedColumns,
    TextFormat,
    filter_labelled,
)
from roughselect.plans.parallelism import spread
from roughselect.runs.quarantine import quarantine
from roughselect.sources.tables import read_table

TEXT_FORMATS = {
    "mixed_lines": TextFormat(",", n_numeric=8),
    "numeric_lines": TextFormat(" "),
    "category_lines": TextFormat("[;|]", n_numeric=0),
}

# For jobs that enforce a declared layout instead of inferring it from the first line.
DECLARED_LAYOUTS = {
    "mixed_lines": Layout(n_numeric=8, n_categorical=7),
    "numeric_lines": Layout(n_numeric=82, n_categorical=0),
    "category_lines": Layout(n_numeric=0, n_categorical=8),
}

READINGS = ("temperature", "vibration", "pressure", "clearance")
CATEGORIES = ("alarm", "material", "shift", "firmware")
TEXT_COLUMNS = (*CATEGORIES, "lot_code")
INSPECTION_COLUMNS = NamedColumns(READINGS, CATEGORIES, "label")
READING_COLUMNS = NamedColumns(READINGS, (), "label")

LINEITEM_COLUMNS = NamedColumns(
    numeric=("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
    categorical=("l_linenumber", "l_linestatus"),
    label="l_returnflag",
)

N_BANDS = 50
SPECTRA_LAYOUT = Layout(n_numeric=N_BANDS, n_categorical=0)
N_CODED_FEATURES = 24


def fit_decision_table(
    records_df: DataFrame, layout: Layout, text_labels: bool = False
) -> DecisionTable:
    """Fit ten equal-width bins and category dictionaries on labelled records and encode them."""
    records_df = filter_labelled(records_df)
    return Encoding.fit(records_df, layout).decision_table(
        spread(records_df), text_labels
    )


def load_inspection_table(
    spark: SparkSession,
    data_dir: str,
    keep: Sequence[str | Column] = (),
    text_labels: bool = False,
) -> DecisionTable:
    """Load the labelled inspections, with readings as features 0-3 and categories as 4-7."""
    records_df = INSPECTION_COLUMNS.records(
        read_table(spark, data_dir, "inspections"), keep
    )
    return fit_decision_table(records_df, INSPECTION_COLUMNS.layout, text_labels)


def load_reading_records(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Load the readings and label of every inspection."""
    return READING_COLUMNS.records(read_table(spark, data_dir, "inspections"), keep)


def load_reading_bins(
    spark: SparkSession, data_dir: str, readings: Sequence[str] = READINGS
) -> Bins:
    """Load the manually defined bin edges for ``readings``."""
    return Bins.from_cuts(read_table(spark, data_dir, "cut_points"), readings)


def load_spectra_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all spectra as records, including their ``sample_id``."""
    empty_categories = F.array().cast("array<string>").alias("cats")
    spectra_df = read_table(spark, data_dir, "spectra")
    return spectra_df.select(
        "sample_id", F.col("bands").alias("reals"), empty_categories, "label"
    )


def load_spectra_table(spark: SparkSession, data_dir: str) -> DecisionTable:
    """Load the labelled spectra, with the bands as features."""
    return fit_decision_table(load_spectra_records(spark, data_dir), SPECTRA_LAYOUT)


def coded_rows(spark: SparkSession, data_dir: str) -> DecisionTable:
    """Load the pre-encoded decision table."""
    return DecisionTable.of(read_table(spark, data_dir, "coded_rows"), N_CODED_FEATURES)


def load_coded_table(spark: SparkSession, data_dir: str) -> DecisionTable:
    """Load :func:`coded_rows` partitioned across all cores, to score many feature sets per row."""
    table = coded_rows(spark, data_dir)
    return table.with_rows(spread(table.rows))


def load_candidates(spark: SparkSession, data_dir: str) -> Candidates:
    """Load the user-supplied candidate feature sets for the encoded table."""
    return Candidates.screen(
        read_table(spark, data_dir, "candidate_lists"), N_CODED_FEATURES
    )


def load_valid_candidates(
    spark: SparkSession, data_dir: str, folder: str, n_features: int = N_CODED_FEATURES
) -> Candidates:
    """Load the candidate feature sets, quarantining invalid ones to ``skipped`` in ``folder``."""
    candidates = Candidates.screen(
        read_table(spark, data_dir, "candidate_lists"), n_features
    )
    quarantine(candidates.skipped, folder, "skipped")
    return candidates


def load_block_plan(spark: SparkSession, data_dir: str) -> list[Block]:
    """Load the user-supplied block plan for the encoded table."""
    return read_plan(read_table(spark, data_dir, "block_plans"))


def is_held_out(id_column: str) -> Column:
    """Return whether a row is in the test split (id divisible by 5). Other rows are for training."""
    return F.col(id_column) % 5 == 0
