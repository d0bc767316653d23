"""Long-running feature selection that checkpoints its progress and resumes after an interruption."""

from __future__ import annotations

import json
import time
from dataclasses import asdict, dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.errors import SettingsError
from roughselect.functions.literals import create_literal_df
from roughselect.operators.encoding import Encoding
from roughselect.operators.ensemble import with_surviving_features
from roughselect.operators.records import Layout, filter_labelled
from roughselect.operators.selection import (
    Selection,
    Settings,
    count_votes,
    iteration_selections,
)
from roughselect.plans.parallelism import spread
from roughselect.runs.report import RunReport
from roughselect.sources.filesystem import fingerprint
from roughselect.sources.versions import VersionedTable

_RUN_NAME = "resumable"


@dataclass(frozen=True)
class ResumableSelection:
    """Feature selection on ``records`` that persists all of its state in ``output_dir``.

    Each scan of the records computes ``iterations_per_pass`` iterations and then checkpoints them.
    Lower values lose less work on an interruption; higher values need fewer scans.
    """

    records: DataFrame
    layout: Layout
    settings: Settings
    output_dir: str
    iterations_per_pass: int = 5

    def run(self, stop_after: int | None = None) -> Selection | None:
        """Run the pending iterations, limited to those below ``stop_after`` if it is given.

        Once all are complete, add the run to the report if it is missing and return the selection.
        """
        settings = self.settings
        n_features = self.layout.n_features
        settings.check(n_features)
        decision_table = self._encoding().decision_table(spread(self.records))
        iterations_table = self._table("iterations")
        n_completed = (
            iterations_table.appended().count() if iterations_table.versions() else 0
        )
        pending = range(settings.n_iterations)[n_completed:stop_after]
        for iterations in batched(pending, self.iterations_per_pass):
            start_time = time.monotonic()
            plan = settings.plan(n_features, iterations)
            selections_df = iteration_selections(
                decision_table, plan, settings.include_full
            )
            seconds = (time.monotonic() - start_time) / len(iterations)
            iterations_table.write(selections_df.withColumn("seconds", F.lit(seconds)))
        return (
            self._finish()
            if n_completed + len(pending) == settings.n_iterations
            else None
        )

    def progress(self) -> DataFrame:
        """Return each saved ``iteration``, its ``selection`` and the features ``surviving`` so far."""
        return with_surviving_features(self._table("iterations").appended().coalesce(1))

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.records.sparkSession, f"{self.output_dir}/{name}")

    def _signature(self) -> str:
        """Serialize what the checkpoints depend on: settings, layout and input fingerprint."""
        input_fingerprint = fingerprint(self.records)
        return json.dumps(
            asdict(self.settings) | asdict(self.layout) | {"files": input_fingerprint}
        )

    def _encoding(self) -> Encoding:
        """Load the saved encoding, or fit and save a new one on the first run."""
        setup_table = self._table("setup")
        spark = setup_table.spark
        signature = self._signature()
        if setup_table.versions():
            saved_signature = setup_table.latest("settings").first().settings
            if saved_signature != signature:
                raise SettingsError(
                    f"{self.output_dir} was started with {saved_signature}, not {signature}"
                )
            return Encoding.load(spark, f"{setup_table.latest_folder()}/encoding")
        encoding = Encoding.fit(
            filter_labelled(self.records), self.layout, self.settings.n_buckets
        )
        with setup_table.commit() as folder:
            create_literal_df(spark, [(signature,)], "settings string").write.parquet(
                f"{folder}/settings"
            )
            encoding.save(spark, f"{folder}/encoding")
        return encoding

    def _finish(self) -> Selection:
        iterations_df = self._table("iterations").appended().coalesce(1)
        votes = count_votes(iterations_df, self.layout.n_features)
        selection = Selection(
            self.settings, votes, iterations_df.agg(F.sum("seconds")).first()[0]
        )
        report = RunReport(iterations_df.sparkSession, self.output_dir)
        if not report.has(_RUN_NAME):
            report.append(_RUN_NAME, selection)
        return selection
