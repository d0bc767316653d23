"""Jobs that parse raw lines into a decision table and project it onto feature subsets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import FeatureSet, join_with_commas
from roughselect.jobs.datasets import (
    DECLARED_LAYOUTS,
    N_CODED_FEATURES,
    TEXT_FORMATS,
    load_block_plan,
    load_coded_table,
)
from roughselect.operators import projections
from roughselect.operators.blocks import with_blocks
from roughselect.operators.records import OK, profile_fields, split_lines
from roughselect.plans.numbering import number_rows
from roughselect.plans.parallelism import spread
from roughselect.plans.reuse import map_concurrently
from roughselect.runs.text_files import parsed_records, store_decision_table
from roughselect.sources.filesystem import resolve_output_folder
from roughselect.sources.lines import TextFiles, load_lines
from roughselect.sources.tables import read_table
from roughselect.sources.versions import VersionedTable, publish


def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ticket line into fields on ``;`` or ``|``, without validation.

    The source may be a table or a folder of text files. Text file lines are numbered from 0.
    """
    lines = load_lines(spark, data_dir, "category_lines")
    rows = lines.rows
    if isinstance(lines, TextFiles):
        rows = number_rows(rows, ["line_id"], "line_id")
    fields_df = split_lines(rows, TEXT_FORMATS["category_lines"].separator)
    return fields_df.select("line_id", "fields", F.size("fields").alias("n_fields"))


def infer_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column roles of the three files and profile how well the lines match the layout.

    Run this before a long selection job to catch a wrong separator or numeric column count.
    """

    def profile_source(source: str) -> DataFrame:
        lines = load_lines(spark, data_dir, source)
        text_format = TEXT_FORMATS[source]
        layout = text_format.layout_of(lines)
        profile_df = profile_fields(spread(lines.rows), text_format.separator, layout)
        return profile_df.select(F.lit(source).alias("source"), "*")

    return reduce(
        DataFrame.union, map_concurrently(spark, profile_source, TEXT_FORMATS)
    )


def split_roles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the parcel lines into numeric, categorical and label fields, with a status per line.

    Valid records are written to ``records`` and invalid lines to ``quarantine``.
    """
    folder = resolve_output_folder(spark, output_dir, "split_roles")
    lines = load_lines(spark, data_dir, "mixed_lines")
    separator = TEXT_FORMATS["mixed_lines"].separator
    layout = DECLARED_LAYOUTS["mixed_lines"]
    with parsed_records(lines, separator, layout, folder, keep=["line_id"]) as records:
        valid_df = publish(records, f"{folder}/records")
    rejected_df = VersionedTable(spark, f"{folder}/quarantine").latest()
    return valid_df.select(
        "line_id", F.lit(OK).alias("status"), "reals", "cats", "label"
    ).unionByName(
        rejected_df.select("line_id", F.col("reason").alias("status")),
        allowMissingColumns=True,
    )


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based row ids to all parcel lines in file order."""
    lines = load_lines(spark, data_dir, "mixed_lines").rows
    return number_rows(lines, ["line_id"], "row_id").select("line_id", "row_id", "line")


def build_decision_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the valid parcel lines, assign row ids and save them with the bins and dictionaries."""
    folder = resolve_output_folder(spark, output_dir, "build_decision_table")
    lines = load_lines(spark, data_dir, "mixed_lines")
    return store_decision_table(lines, TEXT_FORMATS["mixed_lines"], folder)


def project_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: FeatureSet = (12, 3, 6, 0, 21),
) -> DataFrame:
    """Project the encoded table onto ``features``, in the given order, and write the result."""
    rows = read_table(spark, data_dir, "coded_rows")
    projected_df = projections.project_features(rows, features, N_CODED_FEATURES)
    return publish(
        projected_df,
        f"{resolve_output_folder(spark, output_dir, 'project_features')}/reduced",
    )


def project_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the table onto each planned block and count rows per distinct sub-vector and label."""
    plan = load_block_plan(spark, data_dir)
    blocks = [block.features for block in plan]
    counts = with_blocks(
        projections.project_blocks(load_coded_table(spark, data_dir), blocks), plan
    )
    codes = join_with_commas("codes").alias("codes")
    return counts.select("iteration", "block", codes, "label", "n_rows")
