"""Pipelines that take a table with named, typed columns as input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roughselect.errors import InputError
from roughselect.operators.encoding import Encoding
from roughselect.operators.records import (
    NamedColumns,
    filter_labelled,
    filter_unlabelled,
)
from roughselect.operators.selection import Selection, Settings, select
from roughselect.plans.parallelism import spread
from roughselect.runs.quarantine import quarantine
from roughselect.runs.report import RunReport


def select_from_columns(
    df: DataFrame,
    columns: NamedColumns,
    settings: Settings,
    output_dir: str,
    run: str = "table",
) -> Selection:
    """Select features from ``columns`` and report the run. Unlabelled rows go to ``quarantine``."""
    records = filter_labelled(columns.records(df))
    settings.check(columns.layout.n_features)
    quarantine(filter_unlabelled(df, columns.label), output_dir)
    encoding = Encoding.fit(records, columns.layout, settings.n_buckets)
    if not encoding.n_labels:
        raise InputError("the table has no labelled rows")
    selection = select(encoding.decision_table(spread(records)), settings)
    RunReport(df.sparkSession, output_dir).append(run, selection)
    return selection
