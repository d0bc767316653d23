"""Jobs that fit, save and apply numeric bins and category dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.functions.literals import nested_literal
from roughselect.jobs.datasets import (
    CATEGORIES,
    INSPECTION_COLUMNS,
    N_BANDS,
    READINGS,
    TEXT_COLUMNS,
    load_reading_bins,
    load_reading_records,
    load_spectra_records,
)
from roughselect.operators import bins, dictionaries
from roughselect.operators.bins import EqualWidthBins
from roughselect.operators.dictionaries import Dictionaries
from roughselect.operators.encoding import DEFAULT_BUCKETS, Encoding
from roughselect.operators.records import filter_labelled, filter_unlabelled
from roughselect.plans.parallelism import spread
from roughselect.runs.quarantine import quarantine
from roughselect.sources.filesystem import resolve_output_folder
from roughselect.sources.tables import read_table
from roughselect.sources.versions import VersionedTable, publish


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per distinct value of each inspection text column."""
    return dictionaries.count_category_values(
        read_table(spark, data_dir, "inspections"), TEXT_COLUMNS
    )


def encode_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the inspection text columns as dense integer codes and save the ``dictionaries``.

    ``lot_code`` is nearly unique, apart from one very frequent value, so it uses 64-bit codes.
    """
    inspections = read_table(spark, data_dir, "inspections").select(
        "inspection_id", *TEXT_COLUMNS
    )
    encoder = Dictionaries.fit(inspections, TEXT_COLUMNS)
    publish(
        encoder.entries,
        f"{resolve_output_folder(spark, output_dir, 'encode_categories')}/dictionaries",
    )
    encoded_df = encoder.encode(inspections, TEXT_COLUMNS)
    return encoded_df.withColumns(
        {name: F.col(name).cast("int") for name in CATEGORIES}
    )


def encode_label(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the spectrum labels, save the dictionary and write unlabelled rows to ``quarantine``."""
    folder = resolve_output_folder(spark, output_dir, "encode_label")
    spectra = read_table(spark, data_dir, "spectra")
    quarantine(filter_unlabelled(spectra), folder)
    encoder = Dictionaries.fit(spectra, ["label"])
    publish(encoder.entries, f"{folder}/dictionaries")
    encoded_df = encoder.encode(
        filter_labelled(spectra).withColumn("text", F.col("label")), ["label"]
    )
    return encoded_df.selectExpr(
        "sample_id", "text AS label", "int(label) AS label_code"
    )


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each band's finite min and max, and count its finite, infinite and missing values."""
    return bins.feature_ranges(load_spectra_records(spark, data_dir), N_BANDS)


def bin_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save equal-width ``bins`` for the bands, and count the rows above each edge."""
    records = load_spectra_records(spark, data_dir)
    fitted_bins = EqualWidthBins.fit(records, N_BANDS, DEFAULT_BUCKETS).explicit()
    publish(
        fitted_bins.table(spark),
        f"{resolve_output_folder(spark, output_dir, 'bin_edges')}/bins",
    )
    return fitted_bins.occupancy(spread(records))


def bin_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to its ``(low, high]`` interval using the engineer-defined cut points."""
    records = load_reading_records(spark, data_dir, keep=["inspection_id"])
    reading = nested_literal(READINGS, "array<string>")[F.col("feature")].alias(
        "reading"
    )
    intervals = load_reading_bins(spark, data_dir).intervals(records)
    return intervals.select("inspection_id", reading, "low", "high")


def discretize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit equal-width bins on all spectra and replace each band value with its bin code."""
    records = load_spectra_records(spark, data_dir)
    fitted_bins = EqualWidthBins.fit(records, N_BANDS, DEFAULT_BUCKETS)
    return records.select("sample_id", fitted_bins.codes().alias("codes"))


def apply_saved_encoding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fit_before: str = "2025-04-01",
) -> DataFrame:
    """Fit and save an ``encoding``, then reload it and apply it to later inspections.

    The encoding is fitted on inspections that arrived before ``fit_before``. Readings outside the
    fitted range fall in the outer bins, and unseen categories are encoded as -2.
    """
    inspections = read_table(spark, data_dir, "inspections")
    in_fit_period = F.col("arrived_at") < F.lit(fit_before).cast("timestamp_ntz")
    train_records = INSPECTION_COLUMNS.records(inspections.where(in_fit_period))
    encoding = Encoding.fit(train_records, INSPECTION_COLUMNS.layout)
    folder = resolve_output_folder(spark, output_dir, "apply_saved_encoding")
    with VersionedTable(spark, f"{folder}/encoding").commit() as encoding_path:
        encoding.save(spark, encoding_path)
    new_records = INSPECTION_COLUMNS.records(
        inspections.where(~in_fit_period), keep=["inspection_id"]
    )
    return (
        Encoding.load(spark, encoding_path)
        .encode_features(new_records)
        .select("inspection_id", "features")
    )


def extend_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each month's new values to the stored ``dictionaries``, preserving existing codes.

    Earlier months are backfilled in one merge, then the latest month is merged incrementally.
    """
    folder = resolve_output_folder(spark, output_dir, "extend_dictionaries")
    dictionary_table = VersionedTable(spark, f"{folder}/dictionaries")
    month = F.trunc(F.col("arrived_at").cast("date"), "month")
    inspections = read_table(spark, data_dir, "inspections").withColumn("month", month)
    latest_month = inspections.agg(F.max("month").cast("string")).first()[0]
    is_backfill = F.col("arrived_at") < F.lit(latest_month).cast("timestamp_ntz")
    for batch in (inspections.where(is_backfill), inspections.where(~is_backfill)):
        dictionaries.extend_dictionaries(dictionary_table, batch, TEXT_COLUMNS, "month")
    return dictionary_table.appended()
