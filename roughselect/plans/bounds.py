"""Size checks to run before collecting or broadcasting a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from roughselect.errors import SettingsError

MAX_SETTINGS_ROWS_KEY = "spark.roughselect.maxSettingsRows"
DEFAULT_MAX_SETTINGS_ROWS = 1_000_000
_FIELD_BYTES = 8


def collect_settings(
    df: DataFrame, description: str, limit: int | None = None
) -> list[Row]:
    """Collect a settings table, raising rather than truncating if it exceeds ``limit`` rows.

    The limit defaults to ``spark.roughselect.maxSettingsRows``.
    """
    if limit is None:
        limit = int(
            df.sparkSession.conf.get(
                MAX_SETTINGS_ROWS_KEY, str(DEFAULT_MAX_SETTINGS_ROWS)
            )
        )
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise SettingsError(
            f"more than {limit:,} {description}; split them over several runs"
        )
    return rows


def measure_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of a DataFrame of scalar columns, measured rather than estimated."""
    row_bytes: Column = F.lit(_FIELD_BYTES * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name!r}")
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
