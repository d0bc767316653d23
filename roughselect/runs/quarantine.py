"""Quarantine rejected rows so they are not silently dropped."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from roughselect.sources.versions import publish

log = logging.getLogger(__name__)


def quarantine(
    rejected_df: DataFrame, output_dir: str, table_name: str = "quarantine"
) -> None:
    """Write rejected rows, each with its ``reason``, to ``table_name`` and log the row count."""
    path = f"{output_dir}/{table_name}"
    if n_rows := publish(rejected_df, path).count():
        log.warning("%d rows were set aside in %s", n_rows, path)
