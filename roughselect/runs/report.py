"""The run report: a table with one row per completed or rejected selection run."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.functions.feature_sets import format_features
from roughselect.functions.literals import create_literal_df
from roughselect.operators.selection import Selection, Settings
from roughselect.sources.versions import VersionedTable

_REPORT_SCHEMA = (
    "run string, n_blocks int, n_iterations int, n_buckets int, seed bigint, remainder string, "
    "include_full boolean, seconds double, selection string, refusal string"
)


@dataclass(frozen=True)
class RejectedRun:
    """The settings of a rejected run and the reason it was rejected."""

    settings: Settings
    reason: str


def build_report(
    spark: SparkSession, results: Iterable[tuple[str, Selection | RejectedRun]]
) -> DataFrame:
    """Build the report DataFrame from ``(run name, result)`` pairs."""
    rows = [
        (
            (run_name, *astuple(result.settings), None, None, result.reason)
            if isinstance(result, RejectedRun)
            else (
                run_name,
                *astuple(result.settings),
                result.seconds,
                format_features(result.features),
                None,
            )
        )
        for run_name, result in results
    ]
    return create_literal_df(spark, rows, _REPORT_SCHEMA).withColumn(
        "reported_at", F.current_timestamp()
    )


class RunReport:
    """An append-only report table stored in the ``report`` subdirectory of ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = VersionedTable(spark, f"{output_dir}/report")

    def append(self, run_name: str, result: Selection | RejectedRun) -> None:
        self.append_all([(run_name, result)])

    def append_all(
        self, results: Iterable[tuple[str, Selection | RejectedRun]]
    ) -> None:
        self.table.append(build_report(self.table.spark, results))

    def read(self) -> DataFrame:
        return self.table.appended()

    def has(self, run_name: str) -> bool:
        """Return whether the report contains a run with this name."""
        return (
            bool(self.table.versions())
            and not self.read().where(F.col("run") == run_name).isEmpty()
        )
