"""Start streaming queries and commit their micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roughselect.sources.versions import VersionedTable

# Arbitrarily late data must be counted, so no watermark bounds the state. Unless the session
# overrides it, keep state on disk in RocksDB and upload only the changelog after each batch.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` with the RocksDB state store defaults, leaving the session config unchanged."""
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    query = start(spark, writer.trigger(availableNow=True))
    try:
        query.awaitTermination()
    finally:
        query.stop()


def commit_batches(
    stream_df: DataFrame,
    output_mode: str,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, int, str], None],
) -> DataStreamWriter:
    """Commit each batch as one version of ``table`` via ``write_batch(batch_df, batch_id, folder)``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in table.versions():
            # Replayed batch: already committed, but Spark's state advances only if it is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with table.commit(batch_id) as folder:
            write_batch(batch_df, batch_id, folder)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{table.folder}/_checkpoint")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Requires ``update`` mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; an aggregation combines
    them map-side. ``current_timestamp`` is constant within a batch and preserved on replay, so a row
    is new exactly when its first and last batch timestamps are equal.
    """
    flagged_df = (
        stream_df.withColumn("_batch", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch") == F.max("_batch")).alias("_new"))
    )
    return flagged_df.where("_new").drop("_new")
