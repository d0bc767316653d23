"""Tests for skew handling, size limits and physical plans."""

import re
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from roughselect import Encoding, Layout, Settings, SettingsError, select
from roughselect.jobs import diagnostics, encoding, measures, preparation, searches
from roughselect.jobs.datasets import load_coded_table
from roughselect.operators import dictionaries
from roughselect.operators.measures import score_classes
from roughselect.plans.bounds import (
    MAX_SETTINGS_ROWS_KEY,
    collect_settings,
    measure_bytes,
)
from roughselect.plans.joins import lookup_join
from roughselect.plans.numbering import number_rows
from roughselect.plans.reuse import cached, checkpoint, get_shared_folder
from tests.support import get_physical_plan, tuples


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def skewed_tables(spark):
    """Return a DataFrame with a skewed join key and a lookup table.

    Half of the rows have key 0, a few have a null key, and the lookup lacks the highest keys.
    """
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 101 > 0, F.col("id") % 1000
    )
    df = spark.range(20_000, numPartitions=16).withColumn("key", key)
    return df, spark.range(900).selectExpr("id AS key", "-id AS value")


def test_small_lookup_is_broadcast(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(*skewed_tables(spark), ["key"])
    )


@pytest.mark.usefixtures("nothing_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    df, lookup_df = skewed_tables(spark)
    salted_df = lookup_join(df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert tuples(salted_df) == tuples(
        df.join(lookup_df, "key", how), *salted_df.columns
    )


@pytest.mark.usefixtures("nothing_broadcast")
def test_salted_join_matches_int_and_bigint_keys(spark):
    df, lookup_df = skewed_tables(spark)
    int_lookup_df = lookup_df.withColumn("key", F.col("key").cast("int"))
    assert (
        lookup_join(df, int_lookup_df, ["key"]).count()
        == df.join(lookup_df, "key").count()
    )


@pytest.mark.usefixtures("nothing_broadcast", "fixed_partitions")
@pytest.mark.parametrize("n_partitions", [1, 16])
def test_hot_key_is_spread_across_partitions(spark, n_partitions):
    df, lookup_df = skewed_tables(spark)
    joined_df = lookup_join(df.coalesce(n_partitions), lookup_df, ["key"])
    joined_df = joined_df.withColumn("task", F.spark_partition_id())
    assert joined_df.where("key = 0").select("task").distinct().count() >= 3


@pytest.mark.usefixtures("fixed_partitions")
def test_row_numbers_span_partitions_and_restart_per_group(spark):
    df = spark.range(1000).selectExpr("-id AS key", "if(id < 700, 'a', 'b') AS kind")
    numbered_df = number_rows(df.repartition(5), ["key"], "number", within="kind")
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 2
    expected = [("a", i - 699, i) for i in range(700)] + [
        ("b", i - 999, i) for i in range(300)
    ]
    assert tuples(numbered_df, "kind", "key", "number") == expected


def test_measure_bytes_includes_string_byte_length(spark):
    assert measure_bytes(spark.range(2).selectExpr("repeat('é', 500) AS text")) > 2000


def test_oversized_settings_are_rejected_not_truncated(spark):
    with pytest.raises(SettingsError, match="more than 3 blocks"):
        collect_settings(spark.range(4), "blocks", limit=3)
    spark.conf.set(MAX_SETTINGS_ROWS_KEY, "2")
    try:
        with pytest.raises(SettingsError, match="more than 2 blocks"):
            collect_settings(spark.range(4), "blocks")
    finally:
        spark.conf.unset(MAX_SETTINGS_ROWS_KEY)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_results_survive_executor_loss(spark, small_data, monkeypatch):
    def drop_shuffles_and_caches():
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    def score_after_executor_loss(classes):
        drop_shuffles_and_caches()
        return score_classes(classes)

    jobs = searches.best_subsets, preparation.assign_row_ids, encoding.encode_categories
    expected = [tuples(job(spark, small_data)) for job in jobs]
    monkeypatch.setattr(
        "roughselect.operators.search.score_classes", score_after_executor_loss
    )
    results = [job(spark, small_data) for job in jobs]
    drop_shuffles_and_caches()
    assert list(map(tuples, results)) == expected


def test_cached_does_not_unpersist_existing_cache(spark):
    df = spark.range(77)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


@pytest.mark.parametrize(
    "job",
    [
        preparation.project_blocks,
        encoding.encode_categories,
        measures.dependency,
        measures.indiscernibility_classes,
        measures.missing_value_dependency,
        searches.score_subsets,
        diagnostics.core_features,
        diagnostics.feature_pair_synergy,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partition_shuffles(
    spark, small_data, job
):
    forbidden_operators = "Python|Pandas|Cartesian|NestedLoop|Exchange SinglePartition"
    assert not re.search(forbidden_operators, get_physical_plan(job(spark, small_data)))


def test_score_subsets_uses_single_scan_with_pushdown_and_column_pruning(
    spark, small_data
):
    plan = get_physical_plan(searches.score_subsets(spark, small_data))
    (scan,) = [line for line in plan.splitlines() if "FileScan" in line]
    assert "PushedFilters: [IsNotNull(label)]" in scan
    assert "lot_code" not in scan and "inspection_id" not in scan


@pytest.mark.usefixtures("fixed_partitions")
@pytest.mark.parametrize(
    "layout", [Layout(4, 4), Layout(4, 16), Layout(8, 7), Layout(82, 0)]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, layout, capsys):
    records_df = spark.range(100).select(
        F.array_repeat(F.col("id") / 7, layout.n_numeric).alias("reals"),
        F.array_repeat((F.col("id") % 5).cast("string"), layout.n_categorical).alias(
            "cats"
        ),
        (F.col("id") % 2).cast("string").alias("label"),
    )
    records_df = checkpoint(records_df)
    table = Encoding.fit(records_df, layout).decision_table(records_df).packed()
    table.classes([table.all_features]).rows.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def count_jobs(spark, action):
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    action()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def test_spark_job_count_does_not_grow_with_iterations(spark, small_data):
    def count_selection_jobs(n_iterations):
        settings = Settings(n_blocks=6, n_iterations=n_iterations)
        return count_jobs(
            spark, lambda: select(load_coded_table(spark, small_data), settings)
        )

    assert count_selection_jobs(2) == count_selection_jobs(40) > 0


@pytest.mark.usefixtures("fixed_partitions")
@pytest.mark.parametrize("max_inline", [100, dictionaries.MAX_INLINE_VALUES])
def test_spark_job_count_does_not_grow_with_categorical_columns(
    spark, monkeypatch, max_inline
):
    def count_encoding_jobs(n_columns):
        columns = [f"c{i}" for i in range(n_columns)]
        df = spark.range(600).selectExpr(
            *(f"string(id % 300) AS {name}" for name in columns)
        )
        fit = dictionaries.Dictionaries.fit
        return count_jobs(spark, lambda: fit(df, columns).encode(df, columns).collect())

    monkeypatch.setattr(dictionaries, "MAX_INLINE_VALUES", max_inline)
    assert count_encoding_jobs(5) == count_encoding_jobs(50) > 0
