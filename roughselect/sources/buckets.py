"""Hash-bucketed state, where an update reads and rewrites only the affected buckets.

Rows are partitioned by a hash of their key. Each version contains the buckets that it rewrote, and
a manifest that points to the current copy of every bucket::

    table/00000000-3fa85f64/rows/_bucket=0/  _bucket=1/  _bucket=2/
    table/00000001-c07e4a15/rows/_bucket=1/
    table/00000001-c07e4a15/rows.json

When the table has doubled in size, it is rewritten once with more buckets. This bounds the bucket
size, so the cost of an update does not depend on the size of the table.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roughselect.sources import filesystem
from roughselect.sources.versions import VersionedTable

BUCKET_ROWS_KEY = "spark.roughselect.stateBucketRows"
DEFAULT_BUCKET_ROWS = 250_000


class _Bucket(NamedTuple):
    version: str
    n_rows: int


class _Manifest(NamedTuple):
    schema: StructType
    n_buckets: int
    buckets: Mapping[int, _Bucket]


@dataclass(frozen=True)
class BucketedTable:
    """The sub-table ``part`` of the versioned table ``stored``, hash-bucketed by ``keys``."""

    stored: VersionedTable
    part: str
    keys: Sequence[str]

    def create(self, folder: str, rows: DataFrame, n_rows: int) -> DataFrame:
        """Write the initial ``rows`` to a commit ``folder``. ``n_rows`` is the estimated row count."""
        return self._write(folder, rows, self._buckets_for(n_rows), {})

    def read(self) -> DataFrame:
        """Read the current rows of all buckets."""
        manifest = self._listing()
        return self._read(manifest, manifest.buckets)

    def touched_by(self, updates_df: DataFrame) -> AffectedBuckets:
        """Return the buckets for the keys in ``updates_df``. Collects one count per bucket."""
        manifest = self._listing()
        keys_df = updates_df.select(
            *(F.col(k).cast(manifest.schema[k].dataType) for k in self.keys)
        )
        counts = dict(
            keys_df.groupBy(self._bucket(manifest.n_buckets)).count().collect()
        )
        n_stored = sum(bucket.n_rows for bucket in manifest.buckets.values())
        target_n_buckets = self._buckets_for(n_stored + sum(counts.values()))
        if target_n_buckets > 2 * manifest.n_buckets:
            return AffectedBuckets(
                self, self._read(manifest, manifest.buckets), target_n_buckets, {}
            )
        unchanged = {
            bucket_id: bucket
            for bucket_id, bucket in manifest.buckets.items()
            if bucket_id not in counts
        }
        return AffectedBuckets(
            self, self._read(manifest, counts), manifest.n_buckets, unchanged
        )

    def _buckets_for(self, n_rows: int) -> int:
        rows_per_bucket = int(
            self.stored.spark.conf.get(BUCKET_ROWS_KEY, str(DEFAULT_BUCKET_ROWS))
        )
        return max(1, math.ceil(n_rows / rows_per_bucket))

    def _bucket(self, n_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(n_buckets)).cast("int")

    def _listing(self) -> _Manifest:
        path = f"{self.stored.latest_folder()}/{self.part}.json"
        schema, n_buckets, raw_buckets = json.loads(
            filesystem.read_text(self.stored.spark, path)
        )
        buckets = {
            int(bucket_id): _Bucket(*bucket)
            for bucket_id, bucket in raw_buckets.items()
        }
        return _Manifest(StructType.fromJson(schema), n_buckets, buckets)

    def _read(self, manifest: _Manifest, bucket_ids: Iterable[int]) -> DataFrame:
        paths = [
            f"{self.stored.folder}/{manifest.buckets[bucket_id].version}/{self.part}/_bucket={bucket_id}"
            for bucket_id in bucket_ids
            if bucket_id in manifest.buckets
        ]
        return self.stored.spark.read.schema(manifest.schema).parquet(*paths)

    def _write(
        self,
        folder: str,
        rows: DataFrame,
        n_buckets: int,
        unchanged: Mapping[int, _Bucket],
    ) -> DataFrame:
        spark = self.stored.spark
        path = f"{folder}/{self.part}"
        bucketed_df = rows.withColumn("_bucket", self._bucket(n_buckets))
        rebalanced_df = (
            bucketed_df.hint("rebalance", "_bucket") if n_buckets > 1 else bucketed_df
        )
        rebalanced_df.write.partitionBy("_bucket").parquet(path)

        written_df = spark.read.schema(bucketed_df.schema).parquet(path)
        counts = written_df.groupBy("_bucket").count().collect()
        version = folder.rsplit("/", 1)[1]
        buckets = {
            **unchanged,
            **{bucket_id: _Bucket(version, n_rows) for bucket_id, n_rows in counts},
        }
        manifest_json = json.dumps([rows.schema.jsonValue(), n_buckets, buckets])
        filesystem.write_text(spark, f"{path}.json", manifest_json)
        return written_df.drop("_bucket")


@dataclass(frozen=True)
class AffectedBuckets:
    """The ``rows`` of the buckets that an update may change."""

    table: BucketedTable
    rows: DataFrame
    n_buckets: int
    others: Mapping[int, _Bucket]

    def replace(self, folder: str, rows: DataFrame) -> DataFrame:
        """Rewrite the affected buckets with ``rows`` in a commit ``folder`` and read them back."""
        return self.table._write(folder, rows, self.n_buckets, self.others)
