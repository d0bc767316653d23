"""Tests for floating-point codes, where nearly every row forms its own equivalence class."""

from roughselect.functions.literals import create_literal_df
from roughselect.jobs.searches import float_coded_reducts
from roughselect.sources.tables import SCHEMAS
from tests.support import max_shuffled_rows_per_task, tuples


def test_scoring_raw_values_limits_shuffled_rows_per_task(
    spark, small_tasks, tmp_path, out
):
    spectra_df = spark.range(4000, numPartitions=1).selectExpr(
        "id AS sample_id",
        "array_repeat(id / 7, 50) AS bands",
        "string(id % 2) AS label",
    )
    spectra_df.write.parquet(f"{tmp_path}/spectra.parquet")
    candidate_rows = [(band, "singles", [band]) for band in range(48)]
    candidates_df = create_literal_df(spark, candidate_rows, SCHEMAS["candidate_lists"])
    candidates_df.write.parquet(f"{tmp_path}/candidate_lists.parquet")

    def run_job():
        results.extend(tuples(float_coded_reducts(spark, str(tmp_path), out)))

    results = []
    assert max_shuffled_rows_per_task(spark, run_job) <= small_tasks
    assert results == [(band, 4000, 4000, True) for band in range(48)]
