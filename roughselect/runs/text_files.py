"""Pipelines that take a delimited text file as input."""

from __future__ import annotations

import logging
from collections.abc import Container, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roughselect.errors import InputError
from roughselect.functions.arrays import take
from roughselect.operators.encoding import DEFAULT_BUCKETS, Encoding
from roughselect.operators.records import (
    OK,
    Layout,
    TextFormat,
    parse_lines,
    filter_rejected_lines,
    filter_valid_lines,
)
from roughselect.operators.selection import Selection, Settings, select
from roughselect.plans.numbering import number_rows
from roughselect.plans.parallelism import spread
from roughselect.plans.reuse import cached
from roughselect.runs.quarantine import quarantine
from roughselect.runs.report import RunReport
from roughselect.sources.lines import Lines, write_lines
from roughselect.sources.versions import VersionedTable

log = logging.getLogger(__name__)


@contextmanager
def parsed_records(
    lines: Lines,
    separator: str,
    layout: Layout,
    output_dir: str,
    keep: Container[str] = (),
) -> Iterator[DataFrame]:
    """Parse and cache the lines, write rejected ones to ``quarantine`` and yield the valid records.

    The ``line_id`` and ``line`` columns are dropped unless they are listed in ``keep``.
    """
    drop_columns = [column for column in lines.rows.columns if column not in keep]
    null_if_valid = {
        column: F.when(F.col("status") != OK, F.col(column)) for column in drop_columns
    }
    parsed_df = parse_lines(spread(lines.rows), separator, layout).withColumns(
        null_if_valid
    )
    with cached(parsed_df):
        quarantine(filter_rejected_lines(parsed_df), output_dir)
        yield filter_valid_lines(parsed_df).drop(*drop_columns)


def _fit_encoding(records: DataFrame, layout: Layout, n_buckets: int) -> Encoding:
    encoding = Encoding.fit(records, layout, n_buckets)
    if not encoding.n_labels:
        raise InputError("every line was rejected; the quarantine has the reasons")
    return encoding


def _fit_and_select(
    records: DataFrame, layout: Layout, settings: Settings
) -> Selection:
    return select(
        _fit_encoding(records, layout, settings.n_buckets).decision_table(records),
        settings,
    )


def select_from_lines(
    lines: Lines,
    text_format: TextFormat,
    settings: Settings,
    output_dir: str,
    run: str = "lines",
) -> Selection:
    """Select features from a delimited file and append the run to the report in ``output_dir``."""
    layout = text_format.layout_of(lines)
    settings.check(layout.n_features)
    with parsed_records(lines, text_format.separator, layout, output_dir) as records:
        selection = _fit_and_select(records, layout, settings)
    RunReport(lines.rows.sparkSession, output_dir).append(run, selection)
    return selection


def reduce_lines(
    lines: Lines,
    text_format: TextFormat,
    settings: Settings,
    output_dir: str,
    run: str = "lines",
    delimiter: str = ",",
) -> Selection:
    """Like :func:`select_from_lines`, but also write a copy with only the selected features and label.

    Each call commits a new version of ``reduced`` that supersedes the previous one. It contains the
    ``text`` files, the same ``lines`` as a table with their ids, and the ``selection``. Field values
    are copied verbatim.
    """
    spark = lines.rows.sparkSession
    separator = text_format.separator
    layout = text_format.layout_of(lines)
    settings.check(layout.n_features)
    with parsed_records(
        lines, separator, layout, output_dir, keep=["line_id", "line"]
    ) as records:
        selection = _fit_and_select(records, layout, settings)
        selected_fields = take(
            F.split("line", separator), [*selection.features, layout.n_features]
        )
        reduced_df = records.select(
            "line_id", F.array_join(selected_fields, delimiter).alias("reduced")
        )
        with VersionedTable(spark, f"{output_dir}/reduced").commit() as folder:
            reduced_df.write.parquet(f"{folder}/lines")
            written_df = spark.read.schema(reduced_df.schema).parquet(f"{folder}/lines")
            write_lines(written_df, f"{folder}/text", "reduced")
            selection.table(spark).write.parquet(f"{folder}/selection")
    log.info("the reduced file is in %s/text", folder)
    RunReport(spark, output_dir).append(run, selection)
    return selection


def store_decision_table(
    lines: Lines,
    text_format: TextFormat,
    output_dir: str,
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Encode the valid lines, assign row ids, and save the ``rows`` with their ``encoding``."""
    spark = lines.rows.sparkSession
    output_table = VersionedTable(spark, f"{output_dir}/decision_table")
    layout = text_format.layout_of(lines)
    with parsed_records(
        lines, text_format.separator, layout, output_dir, ["line_id"]
    ) as records:
        encoding = _fit_encoding(records, layout, n_buckets)
        encoded_df = number_rows(encoding.encode(records), ["line_id"], "row_id")
        with output_table.commit() as folder:
            encoded_df.select("line_id", "row_id", "features", "label").write.parquet(
                f"{folder}/rows"
            )
            encoding.save(spark, f"{folder}/encoding")
    return output_table.latest("rows")
