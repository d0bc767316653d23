"""Read and write headerless text, stored as text files or as a table with one row per line."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.errors import InputError
from roughselect.sources import filesystem
from roughselect.sources.tables import LINES_SCHEMA


@dataclass(frozen=True)
class Lines:
    """Rows of ``line`` and ``line_id``, a unique key that increases in file order."""

    rows: DataFrame

    def first(self) -> str:
        """Return the first line, which sets the field count. Raise ``InputError`` on empty input."""
        line = self._first()
        if line is None:
            raise InputError("the input has no lines")
        return line

    def _first(self) -> str | None:
        min_line_id = self.rows.agg(F.min("line_id")).first()[0]
        if min_line_id is None:
            return None
        return self.rows.where(F.col("line_id") == min_line_id).first().line


class TextFiles(Lines):
    """Lines read from text files, ordered by file name.

    Sequential line numbers would need an extra scan, so ``line_id`` is a position struct instead:
    the file path, the offset of the input split, and a counter that increases within the split.
    """

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TextFiles:
        """Read the file, folder or glob pattern at ``path``."""
        position = F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("counter"),
        )
        return cls(
            spark.read.text(path).select(position, "value").toDF("line_id", "line")
        )

    def _first(self) -> str | None:
        spark = self.rows.sparkSession
        for uri in sorted(self.rows.inputFiles(), key=unquote):
            lines_df = TextFiles.read(spark, filesystem.to_literal_path(uri)).rows
            first_row = lines_df.where(F.col("line_id.offset") == 0).first()
            if first_row is not None:
                return first_row.line
        return None


def read_lines(spark: SparkSession, path: str) -> Lines:
    """Read ``path`` as a Parquet table if it ends in ``.parquet``, otherwise as text files."""
    if path.rstrip("/").endswith(".parquet"):
        return Lines(spark.read.schema(LINES_SCHEMA).parquet(path))
    return TextFiles.read(spark, path)


def load_lines(spark: SparkSession, data_dir: str, name: str) -> Lines:
    """Load ``name.parquet`` from ``data_dir``, falling back to the text files at ``name``."""
    table_path = f"{data_dir}/{name}.parquet"
    return read_lines(
        spark,
        table_path if filesystem.exists(spark, table_path) else f"{data_dir}/{name}",
    )


def write_lines(df: DataFrame, folder: str, text_column: str = "line") -> None:
    """Write ``text_column`` as text files that read back in ``line_id`` order."""
    df.sort("line_id").select(text_column).write.text(folder)
