"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roughselect.llm.batches import values

ROW_KEY = ("id", "tag")


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def utf8_bytes(col_name: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty(col_name).cast("binary")


def row_key(id_col: str, *content_cols: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns, the join key for matching results back to input rows.

    The key is never null and is deterministic across retries. A unique id is enough to identify a
    row; a hash of ``content_cols`` distinguishes rows with null or duplicate ids.
    """
    row_id = F.col(id_col).cast("long")
    null_flags = [F.isnull(name) for name in (id_col, *content_cols)]
    return [
        F.coalesce(row_id, F.lit(0)).alias("id"),
        F.hash(*null_flags, *content_cols).alias("tag"),
    ]


def zstd_compress(data: Column) -> Column:
    """Compress a binary column with Zstandard. Shuffled prose is about 60% of its size with LZ4."""

    def compress(column: pa.Array) -> pa.Array:
        return pa.array(
            map(zstandard.ZstdCompressor(1).compress, values(column)), pa.binary()
        )

    return F.arrow_udf(compress, "binary")(data)


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both scale with the corpus and must not be broadcast.

    Adaptive query execution splits a skewed key of ``left`` across tasks, but only if ``right`` is
    not the direct result of an aggregation on that key. Checkpoint such a table first.
    """
    return left.join(
        right.hint("merge"), [on] if isinstance(on, str) else list(on), how
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
