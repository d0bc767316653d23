"""Batch and streaming readers for the Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "line_id bigint, line string"

SCHEMAS = {
    "mixed_lines": LINES_SCHEMA,
    "numeric_lines": LINES_SCHEMA,
    "category_lines": LINES_SCHEMA,
    "inspections": (
        "inspection_id bigint, machine_id bigint, site string, measured_at timestamp_ntz, "
        "arrived_at timestamp_ntz, temperature double, vibration double, pressure double, "
        "clearance double, alarm string, material string, shift string, firmware string, "
        "lot_code string, label string"
    ),
    "spectra": "sample_id bigint, bands array<double>, label string",
    "coded_rows": "row_id bigint, features array<int>, label int",
    "coded_changes": (
        "change_id bigint, row_id bigint, op string, features array<int>, label int, "
        "changed_at timestamp_ntz"
    ),
    "candidate_lists": "candidate_id bigint, list_name string, features array<int>",
    "block_plans": "iteration bigint, block bigint, features array<int>",
    "cut_points": "reading string, edge double",
    "run_requests": "request_id bigint, n_blocks string, n_iterations string, n_buckets string",
}

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir``, inferring the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, with micro-batches sized to the cluster's parallelism."""
    batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    # The file source needs a folder or a glob; the braces make a glob that also matches a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(pattern)
