import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from roughselect.plans.joins import BROADCAST_BYTES_KEY
from roughselect.sources.buckets import BUCKET_ROWS_KEY, BucketedTable
from tests.awkward_data import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def get_test_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_data():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_data), data_dir)
    return str(data_dir)


@pytest.fixture
def nothing_broadcast(spark):
    """Disable broadcast joins to exercise the code paths for large tables."""
    settings = {BROADCAST_BYTES_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def buckets_read(spark, monkeypatch):
    """Use small state buckets and record the table part and buckets read by each update."""
    reads = []
    original_touched_by = BucketedTable.touched_by

    def spy_touched_by(table, incoming_df):
        touched = original_touched_by(table, incoming_df)
        reads.append(
            (table.part, {file.split("/")[-2] for file in touched.rows.inputFiles()})
        )
        return touched

    monkeypatch.setattr(BucketedTable, "touched_by", spy_touched_by)
    spark.conf.set(BUCKET_ROWS_KEY, "50")
    yield reads
    spark.conf.unset(BUCKET_ROWS_KEY)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the per-task key limit so that small tables are processed like large ones."""
    limit = 10_000
    monkeypatch.setattr("roughselect.plans.parallelism.KEYS_PER_TASK", limit)
    return limit
