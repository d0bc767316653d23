"""Append-only, versioned Parquet output that an interruption or a rerun cannot corrupt.

Each write goes to a new numbered folder and becomes visible once its commit marker exists::

    table/00000000-3fa85f64/part-*.parquet
    table/00000001-9b2c11de/part-*.parquet     interrupted write: no marker, never read
    table/00000001-c07e4a15/part-*.parquet
    table/_committed/00000000-3fa85f64
    table/_committed/00000000                  lock file, contains "00000000-3fa85f64"
    table/_committed/00000001-c07e4a15
    table/_committed/00000001

Unlike a folder rename, file creation is atomic on object stores too. If two writers commit the
same version, the one that creates the lock file succeeds and the other fails.
"""

from __future__ import annotations

import hashlib
import json
import sys
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.errors import ConflictError, InputError, SettingsError
from roughselect.sources import filesystem


@dataclass(frozen=True)
class VersionedTable:
    """A folder of committed versions, read with snapshot, append or upsert semantics.

    A version may contain several sub-tables that are committed atomically; ``part`` selects one.
    """

    spark: SparkSession
    folder: str
    visible: range = range(sys.maxsize)

    def before(self, version: int) -> VersionedTable:
        """Return a view of the table before ``version``, which is what a replayed batch must read."""
        return replace(self, visible=range(self.visible.start, version))

    def since(self, version: int) -> VersionedTable:
        """Return a view of the table that excludes the versions before ``version``."""
        return replace(self, visible=range(version, self.visible.stop))

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return [version for version, _ in self._committed()]

    def next_version(self) -> int:
        """Return the next version number. An update gets it before reading and commits under it."""
        return max(self.versions(), default=-1) + 1

    def pin(self, **settings: object) -> None:
        """Record the settings the table depends on. Raise ``SettingsError`` if they have changed."""
        markers = filesystem.list_names(self.spark, f"{self.folder}/_settings")
        for name, value in settings.items():
            digest = hashlib.sha256(
                json.dumps(value, sort_keys=True).encode()
            ).hexdigest()
            existing_markers = [
                marker for marker in markers if marker.startswith(f"{name}-")
            ]
            if not existing_markers:
                filesystem.touch(self.spark, f"{self.folder}/_settings/{name}-{digest}")
            elif existing_markers != [f"{name}-{digest}"]:
                display_name = name.replace("_", " ")
                raise SettingsError(
                    f"{self.folder} was started with another {display_name}"
                )

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[str]:
        """Yield a new output folder and commit it as a version if the block exits without an error.

        Raises ``ConflictError`` if a concurrent writer has already committed that version.
        """
        if version is None:
            version = self.next_version()
        name = f"{version:08d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.folder}/{name}"
        filesystem.touch(self.spark, f"{self.folder}/_committed/{name}")
        if not filesystem.try_create_lock_file(self.spark, self._claim(version), name):
            raise ConflictError(
                f"another writer has committed version {version} of {self.folder}"
            )

    def write(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the next version and read it back."""
        with self.commit() as path:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, df: DataFrame) -> DataFrame:
        """Like :meth:`write`, but retry on conflict. ``df`` must not depend on other versions."""
        while True:
            with suppress(ConflictError):
                return self.write(df)

    def latest_folder(self) -> str:
        """Return the path of the latest version."""
        return self._folders()[-1]

    def latest(self, part: str = "") -> DataFrame:
        """Read the latest version."""
        return self.spark.read.parquet(f"{self.latest_folder()}/{part}")

    def appended(self, part: str = "") -> DataFrame:
        """Read the union of all versions."""
        return self.spark.read.parquet(
            *(f"{folder}/{part}" for folder in self._folders())
        )

    def upserted(self, keys: Sequence[str], part: str = "") -> DataFrame:
        """Return the latest row for each key across all versions."""
        df = self.appended(part)
        value_columns = [column for column in df.columns if column not in keys]
        latest_values = F.max_by(
            F.struct(*value_columns), F.col("_metadata.file_path")
        ).alias("_newest")
        return (
            df.groupBy(*keys)
            .agg(latest_values)
            .select(*keys, "_newest.*")
            .select(*df.columns)
        )

    def _claim(self, version: int) -> str:
        return f"{self.folder}/_committed/{version:08d}"

    def _committed(self) -> list[tuple[int, str]]:
        markers = defaultdict(list)
        for name in filesystem.list_names(self.spark, f"{self.folder}/_committed"):
            version_prefix, is_marker, _ = name.partition("-")
            if is_marker and int(version_prefix) in self.visible:
                markers[int(version_prefix)].append(name)
        return [
            (version, self._winner(version, names))
            for version, names in markers.items()
        ]

    def _winner(self, version: int, names: Sequence[str]) -> str:
        if len(names) > 1 and filesystem.exists(self.spark, self._claim(version)):
            return filesystem.read_text(self.spark, self._claim(version)) or names[0]
        return names[0]

    def _folders(self) -> list[str]:
        folders = [f"{self.folder}/{name}" for _, name in self._committed()]
        if not folders:
            raise InputError(f"nothing has been committed to {self.folder}")
        return folders


def publish(df: DataFrame, folder: str) -> DataFrame:
    """Commit ``df`` as the latest version of the table in ``folder`` and read it back."""
    return VersionedTable(df.sparkSession, folder).append(df)
