"""Test helpers for comparing results and building small inputs."""

import math
import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from roughselect import DecisionTable
from roughselect.functions.literals import create_literal_df


def run_sql(sql, data_dir):
    """Run ``sql`` in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return pa.table(connection.sql(sql))


def _normalize_nan(value):
    if isinstance(value, list):
        return tuple(map(_normalize_nan, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def to_multiset(rows):
    return Counter(tuple(map(_normalize_nan, row)) for row in rows)


def assert_matches_sql(result_df, sql, data_dir):
    """Assert that the schema and rows match the DuckDB result, with no floating-point tolerance."""
    expected = run_sql(sql, data_dir)
    assert (
        result_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = to_multiset(result_df.collect())
    expected_rows = to_multiset(row.values() for row in expected.to_pylist())
    assert (
        list(actual_rows - expected_rows)[:5]
        == list(expected_rows - actual_rows)[:5]
        == []
    )


def tuples(rows, *columns):
    """Collect a DataFrame as a sorted list of tuples, converting arrays to tuples."""
    return sorted(
        to_multiset((rows.select(*columns) if columns else rows).collect()).elements()
    )


def decision_table(spark, rows, n_features=None):
    """Build a three-partition decision table from ``(features, label)`` pairs, adding ``row_id``."""
    indexed_rows = [
        (row_id, features, label) for row_id, (features, label) in enumerate(rows)
    ]
    df = create_literal_df(
        spark, indexed_rows, "row_id bigint, features array<int>, label int"
    )
    return DecisionTable.of(df.repartition(3), n_features or len(rows[0][0]))


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_coded_rows(data_dir):
    return [
        (row["features"], row["label"]) for row in read_rows(data_dir, "coded_rows")
    ]


def get_physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def list_written_buckets(table, version, part):
    """Return the names of the bucket directories written by one version of a ``VersionedTable``."""
    part_dir = Path(table.before(version + 1).latest_folder()) / part
    return {path.name for path in part_dir.glob("_bucket=*")}


def collect_stage_metrics(spark, action):
    """Call ``action`` and return Spark's aggregate metrics for each stage it executes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_ids = [
        stage_id
        for stage_id in sorted(stage_ids)
        if sc.statusTracker().getStageInfo(stage_id)
    ]
    return list(map(sc._jsc.sc().statusStore().lastStageAttempt, tracked_ids))


def count_shuffled_rows(spark, action):
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def max_shuffled_rows_per_task(spark, action):
    """Return the highest per-stage average of shuffle records written per task."""
    stages = collect_stage_metrics(spark, action)
    return max(
        stage.shuffleWriteRecords() / max(1, stage.numTasks()) for stage in stages
    )
