"""Tests for backtesting on tables with too many keys for a single task."""

from pyspark.sql import functions as F

from roughselect.operators.backtest import backtest
from roughselect.operators.records import Layout
from tests.support import max_shuffled_rows_per_task, tuples


def test_refit_merge_and_search_limit_shuffled_rows_per_task(spark, request):
    numeric_features = F.array(
        *((F.hash("id", F.lit(i)) % 100).cast("double") for i in range(5))
    )
    records_df = spark.range(20_000, numPartitions=1).select(
        F.expr("make_date(2025, 1 + int(id % 4), 1) AS period"),
        numeric_features.alias("reals"),
        F.expr("array(string(id % 7)) AS cats"),
        F.expr("string(id % 3) AS label"),
    )

    def run_backtest():
        results.append(tuples(backtest(records_df, Layout(5, 1)).outcomes))

    results = []
    run_backtest()
    task_row_limit = request.getfixturevalue("small_tasks")
    assert max_shuffled_rows_per_task(spark, run_backtest) < 3 * task_row_limit
    assert results[0] == results[1] and len(results[0]) == 3
