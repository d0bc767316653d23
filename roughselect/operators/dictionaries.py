"""Dictionary encoding of string columns as dense integer codes.

Codes follow the byte order of the values, so they do not depend on row order or partitioning.
Small and mid-sized dictionaries are inlined in the query plan as hash tables. Dictionaries of
high-cardinality columns remain distributed, and all such columns share one lookup join.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from roughselect.functions.arrays import take, zip_with_padding
from roughselect.functions.binning import MISSING_CODE
from roughselect.functions.literals import nested_literal, create_literal_df
from roughselect.plans.joins import shuffle_anti_join, lookup_join
from roughselect.plans.numbering import number_rows
from roughselect.plans.reuse import checkpoint
from roughselect.sources.versions import VersionedTable

UNSEEN = -2

# Dictionaries with at most MAX_INLINE_VALUES values are inlined in the plan, smallest first, as
# long as their total size stays within MAX_INLINE_BYTES. The rest are joined.
MAX_INLINE_VALUES = 4096
MAX_INLINE_BYTES = 4 * 1024 * 1024
# Dictionaries up to this size use linear search, most frequent value first; larger ones are hashed.
MAX_SEARCHED_VALUES = 256
_VALUES_PER_BUCKET = 8
_ENTRY_BYTES = 16
# Up to this many lookups are unrolled for codegen. More would bloat the code, so they use a lambda.
MAX_UNROLLED_COLUMNS = 4

_ENTRY_SCHEMA = "column_name string, value string, code bigint, n_rows bigint"
_INLINE_TYPE = "struct<known:array<string>,codes:array<bigint>>"


def _aggregate_by_value(
    rows: DataFrame, string_array: Column, names: Sequence[str], agg_expr: Column
) -> DataFrame:
    """Unpivot an array with element ``names`` and aggregate by ``column_name`` and ``value``."""
    exploded = rows.select("*", F.posexplode(string_array).alias("_position", "_value"))
    name = nested_literal(names, "array<string>")[F.col("_position")]
    return (
        exploded.where(F.col("_value").isNotNull())
        .groupBy("_position", "_value")
        .agg(agg_expr)
        .withColumn("_position", name)
        .withColumnsRenamed({"_position": "column_name", "_value": "value"})
    )


def count_category_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``n_rows`` for each distinct non-null value of the string ``columns`` in one scan."""
    return _aggregate_by_value(
        rows, F.array(*columns), columns, F.count("*").alias("n_rows")
    )


@dataclass(frozen=True)
class Dictionaries:
    """Dictionary encoder backed by a table of ``column_name``, ``value``, ``code`` and ``n_rows``.

    ``sizes`` holds each column's cardinality, and ``inline`` the entries of the small dictionaries.
    Null is encoded as -1, and a value not seen during fitting as -2.
    """

    entries: DataFrame
    sizes: Mapping[str, int]
    inline: Mapping[str, Sequence[Row]]

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> Dictionaries:
        """Fit one dictionary for each of the string ``columns``."""
        return cls.fit_array(rows, F.array(*columns), columns)

    @classmethod
    def fit_array(
        cls, rows: DataFrame, string_array: Column, names: Sequence[str]
    ) -> Dictionaries:
        """Fit one dictionary for each position of ``string_array``, using the given ``names``."""
        value_counts = checkpoint(
            _aggregate_by_value(rows, string_array, names, F.count("*").alias("n_rows"))
        )
        sizes, small_domains = _split_by_size(value_counts)
        inline = {
            name: [
                Row(column_name=name, value=row.value, code=code, n_rows=row.n_rows)
                for code, row in enumerate(sorted(domain))
            ]
            for name, domain in small_domains.items()
        }
        if len(inline) == len(sizes):
            table = create_literal_df(
                rows.sparkSession, chain(*inline.values()), _ENTRY_SCHEMA
            )
        else:
            numbered = number_rows(
                value_counts, ["value"], "code", within="column_name"
            )
            table = numbered.select("column_name", "value", "code", "n_rows")
        return cls(table, sizes, inline)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Dictionaries:
        table = spark.read.schema(_ENTRY_SCHEMA).parquet(path)
        return cls(table, *_split_by_size(table))

    def save(self, path: str) -> None:
        self.entries.write.parquet(path)

    def encode(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace the values in each of ``columns`` with their codes."""
        large_columns = [column for column in columns if self._is_large(column)]
        codes = {}
        for column in columns:
            if column in large_columns:
                codes[column] = F.col("_joined")[large_columns.index(column)]
            elif len(buckets := self._buckets(column)) > 1:
                hash_table = nested_literal(buckets, f"array<{_INLINE_TYPE}>")
                codes[column] = _lookup_code_hashed(F.col(column), hash_table)
            else:
                codes[column] = _lookup_code(
                    F.col(column), nested_literal(buckets[0], _INLINE_TYPE)
                )
        if large_columns:
            rows = self._join(rows, {column: F.col(column) for column in large_columns})
        return rows.withColumns(codes).drop("_joined")

    def encode_array(
        self, rows: DataFrame, column: str, names: Sequence[str]
    ) -> DataFrame:
        """Encode the array ``column`` in place; ``names`` gives the dictionary at each position."""
        width = len(names)
        hash_tables = [self._buckets(name) for name in names]
        linear_lookups = nested_literal(
            [buckets[0] for buckets in hash_tables], f"array<{_INLINE_TYPE}>"
        )
        if any(len(buckets) > 1 for buckets in hash_tables):
            hash_lookups = nested_literal(hash_tables, f"array<array<{_INLINE_TYPE}>>")
            codes = zip_with_padding(column, hash_lookups, width, _lookup_code_hashed)
        elif width <= MAX_UNROLLED_COLUMNS:
            codes = F.array(
                *(
                    _lookup_code(F.get(column, i), linear_lookups[i])
                    for i in range(width)
                )
            )
        else:
            codes = zip_with_padding(column, linear_lookups, width, _lookup_code)
        codes = codes.cast("array<bigint>")

        large_indices = [i for i, name in enumerate(names) if self._is_large(name)]
        if not large_indices:
            return rows.withColumn(column, codes)
        rows = self._join(rows, {names[i]: F.get(column, i) for i in large_indices})
        joined_positions = {
            i: position for position, i in enumerate(large_indices, start=width)
        }
        ordered_codes = take(
            F.concat(codes, "_joined"),
            [joined_positions.get(i, i) for i in range(width)],
        )
        return rows.withColumn(column, ordered_codes).drop("_joined")

    def decode(self, rows: DataFrame, column: str) -> DataFrame:
        """Replace the codes in ``column`` with their values."""
        lookup = self._of(column).select("code", "value").toDF(column, "_value")
        decoded = lookup_join(rows, lookup, [column], "left")
        return decoded.withColumn(column, F.col("_value")).drop("_value")

    def _is_large(self, name: str) -> bool:
        return name in self.sizes and name not in self.inline

    def _buckets(self, name: str) -> list[dict[str, list]]:
        """Split an inline dictionary into hash buckets, each sorted by descending frequency."""
        entries = sorted(self.inline.get(name, ()), key=lambda row: -row.n_rows)
        n_buckets = (
            len(entries) // _VALUES_PER_BUCKET
            if len(entries) > MAX_SEARCHED_VALUES
            else 1
        )
        buckets = [{"known": [], "codes": []} for _ in range(n_buckets)]
        for row in entries:
            bucket = buckets[zlib.crc32(row.value.encode()) % n_buckets]
            bucket["known"].append(row.value)
            bucket["codes"].append(row.code)
        return buckets

    def _join(self, rows: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add ``_joined``, an array of the codes of ``values``, which is keyed by dictionary name.

        Multiple columns are unpivoted so that they all share a single lookup join.
        """
        position = F.array_position(
            nested_literal(list(values), "array<string>"), F.col("column_name")
        )
        lookup = self.entries.where(position > 0).select(position - 1, "value", "code")
        lookup = lookup.toDF("_position", "_value", "_code")
        code = F.coalesce("_code", _fallback_code(F.col("_value"))).alias("code")
        if len(values) == 1:
            keyed = rows.withColumn("_value", *values.values())
            joined = lookup_join(keyed, lookup.drop("_position"), ["_value"], "left")
            return joined.withColumn("_joined", F.array(code)).drop("_value", "_code")

        rows_with_id = checkpoint(
            rows.withColumn("_row", F.monotonically_increasing_id())
        )
        unpivot_expr = F.posexplode(F.array(*values.values())).alias(
            "_position", "_value"
        )
        unpivoted = lookup_join(
            rows_with_id.select("_row", unpivot_expr),
            lookup,
            ["_position", "_value"],
            "left",
        )
        ordered_codes = F.sort_array(F.collect_list(F.struct("_position", code)))
        codes_by_row = unpivoted.groupBy("_row").agg(
            ordered_codes["code"].alias("_joined")
        )
        return rows_with_id.join(codes_by_row.hint("merge"), "_row").drop("_row")

    def _of(self, name: str) -> DataFrame:
        return self.entries.where(F.col("column_name") == name)


def _fallback_code(value: Column) -> Column:
    return F.when(value.isNull(), MISSING_CODE).otherwise(UNSEEN)


def _lookup_code(value: Column, dictionary: Column) -> Column:
    position = F.array_position(dictionary["known"], value).cast("int") - 1
    return F.coalesce(F.get(dictionary["codes"], position), _fallback_code(value))


def _lookup_code_hashed(value: Column, buckets: Column) -> Column:
    bucket_index = F.crc32(value.cast("binary")) % F.size(buckets)
    return _lookup_code(value, buckets[bucket_index.cast("int")])


def _split_by_size(entries: DataFrame) -> tuple[dict[str, int], dict[str, list[Row]]]:
    """Return each column's cardinality and the entries of dictionaries small enough to inline."""
    n_bytes = F.sum(F.octet_length("value") + _ENTRY_BYTES).alias("n_bytes")
    # Invalid UTF-8 would not round-trip through Python, so dictionaries containing it are joined.
    agg_exprs = n_bytes, F.count("*"), F.bool_and(F.is_valid_utf8("value"))
    column_stats = entries.groupBy("column_name").agg(*agg_exprs).collect()
    inline_entries: dict[str, list[Row]] = {}
    remaining_bytes = MAX_INLINE_BYTES
    for column, size, n_values, is_valid in sorted(
        column_stats, key=lambda row: row.n_bytes
    ):
        if is_valid and n_values <= MAX_INLINE_VALUES and size <= remaining_bytes:
            inline_entries[column], remaining_bytes = [], remaining_bytes - size
    if inline_entries:
        for row in entries.where(F.col("column_name").isin(*inline_entries)).collect():
            inline_entries[row.column_name].append(row)
    return {column: n_values for column, _, n_values, _ in column_stats}, inline_entries


def extend_dictionaries(
    table: VersionedTable, batch: DataFrame, columns: Sequence[str], month_col: str
) -> None:
    """Append the values in ``batch`` that are missing from ``table``, using the next free codes.

    New values are numbered by their earliest ``month_col`` and then by byte order, so a multi-month
    batch gives the same codes as loading those months one at a time. Existing entries are never
    rewritten, and once the table exists, a batch without new values writes nothing.
    """
    first_month = F.min(month_col).alias("first_month")
    new_values = _aggregate_by_value(batch, F.array(*columns), columns, first_month)
    table_exists = bool(table.versions())
    existing_counts = {}
    if table_exists:
        existing_entries = table.appended()
        new_values = shuffle_anti_join(
            new_values, existing_entries, "column_name", "value"
        )
        existing_counts = dict(
            existing_entries.groupBy("column_name").count().collect()
        )
    new_values = checkpoint(new_values)
    if table_exists and new_values.isEmpty():
        return
    numbered = number_rows(
        new_values, ["first_month", "value"], "code", within="column_name"
    )
    code_offset = F.try_element_at(
        nested_literal(existing_counts, "map<string,bigint>"), F.col("column_name")
    )
    table.write(
        numbered.withColumn("code", F.col("code") + F.coalesce(code_offset, F.lit(0)))
    )
