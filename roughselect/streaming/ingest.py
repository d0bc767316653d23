"""Streaming jobs that parse, encode and profile incoming rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from roughselect.functions.numbers import finite_or_null, is_missing
from roughselect.operators.bins import Bins
from roughselect.operators.records import OK, Layout, parse_lines
from roughselect.sources.tables import LINES_SCHEMA
from roughselect.sources.versions import VersionedTable
from roughselect.streaming.running import commit_batches, deduplicate_stream


def ingest_lines(
    lines: DataFrame, separator: str, layout: Layout, folder: str
) -> DataStreamWriter:
    """Append parsed lines to a Parquet table in ``folder`` that is partitioned by ``status``.

    The ``ok`` partition holds the typed records. The other partitions are the quarantine and retain
    the raw text. A single commit covers both, so each line is written exactly once, to one of them.
    """
    VersionedTable(lines.sparkSession, folder).pin(
        separator=separator, layout=asdict(layout)
    )
    parsed_df = parse_lines(lines, separator, layout)
    output_df = parsed_df.withColumn(
        "line", F.when(F.col("status") != OK, F.col("line"))
    )
    writer = output_df.writeStream.format("parquet").partitionBy("status")
    return writer.options(path=folder, checkpointLocation=f"{folder}/_checkpoint")


def read_ingested_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines, valid or rejected, that :func:`ingest_lines` has committed to ``folder``."""
    schema = f"{LINES_SCHEMA}, reals array<double>, cats array<string>, label string, status string"
    return spark.read.schema(schema).parquet(folder)


def encode_rows(
    records: DataFrame, bins: Bins, table: VersionedTable
) -> DataStreamWriter:
    """Append deduplicated records to ``table``, replacing ``reals`` with ``codes``.

    The records must have an id column, so that only true duplicates are dropped. Raises
    ``SettingsError`` if ``bins`` differs from the first run.
    """
    table.pin(set_of_cut_points=bins.edges)
    encoded_df = records.withColumn("codes", bins.codes()).drop("reals")

    def append_batch(batch_df: DataFrame, _batch_id: int, folder: str) -> None:
        batch_df.write.parquet(folder)

    return commit_batches(deduplicate_stream(encoded_df), "update", table, append_batch)


def profile_features(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    table: VersionedTable,
) -> DataStreamWriter:
    """Maintain each column's missing count, and its min/max or distinct count, in ``table``.

    The streaming state has one entry per numeric column and one per distinct category.
    """
    table.pin(list_of_columns=[numeric, categorical])
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    column_values = [
        (name, null_string, F.col(name).cast("double")) for name in numeric
    ]
    column_values += [
        (name, F.col(name).cast("string"), null_double) for name in categorical
    ]
    structs = [
        F.struct(
            F.lit(name).alias("column_name"), text.alias("text"), number.alias("number")
        )
        for name, text, number in column_values
    ]
    number = F.col("number")
    state_df = (
        df.select(F.inline(F.array(*structs)))
        .groupBy("column_name", "text")
        .agg(
            F.count_if(F.col("text").isNull() & is_missing(number)).alias("n_missing"),
            F.min(finite_or_null(number)).alias("lo"),
            F.max(finite_or_null(number)).alias("hi"),
        )
    )

    def write_profile(batch_df: DataFrame, _batch_id: int, folder: str) -> None:
        batch_df.groupBy("column_name").agg(
            F.sum("n_missing").alias("n_missing"),
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
            F.when(F.col("column_name").isin(*categorical), F.count("text")).alias(
                "n_values"
            ),
        ).coalesce(1).write.parquet(folder)

    return commit_batches(state_df, "complete", table, write_profile)
