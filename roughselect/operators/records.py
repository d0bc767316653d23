"""Turning raw input into records: ``reals array<double>, cats array<string>, label string``.

Features are numbered from 0, numeric ones first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType

from roughselect.errors import InputError, SettingsError
from roughselect.functions.literals import create_literal_df
from roughselect.functions.text import (
    all_finite,
    drop_trailing_empty,
    parse_number,
    parse_numbers,
)
from roughselect.sources.lines import Lines

OK = "ok"
RAGGED = "ragged"
BAD_NUMBER = "bad_number"


@dataclass(frozen=True)
class Layout:
    """The number of numeric and categorical features in a record."""

    n_numeric: int
    n_categorical: int

    @property
    def n_features(self) -> int:
        return self.n_numeric + self.n_categorical

    @property
    def width(self) -> int:
        """The number of fields in a valid line: the features plus the label."""
        return self.n_features + 1


@dataclass(frozen=True)
class TextFormat:
    """A delimited file without header or quoting: numeric fields, categorical fields, then label.

    ``separator`` is a regular expression. ``n_numeric=None`` makes every feature numeric.
    """

    separator: str = ","
    n_numeric: int | None = None

    def layout_of(self, lines: Lines) -> Layout:
        """Infer the layout from the number of fields in the first line."""
        first_line_df = create_literal_df(
            lines.rows.sparkSession, [(lines.first(),)], "line string"
        )
        n_features = len(split_lines(first_line_df, self.separator).first().fields) - 1
        if n_features < 0:
            raise InputError("the first line has no fields")
        n_numeric = n_features if self.n_numeric is None else self.n_numeric
        if not 0 <= n_numeric <= n_features:
            raise SettingsError(
                f"{n_numeric} numeric columns do not fit a first line of {n_features} features"
            )
        return Layout(n_numeric, n_features - n_numeric)


def split_lines(lines: DataFrame, separator: str) -> DataFrame:
    """Split ``line`` on a regular expression into ``fields``, dropping trailing empty fields."""
    split_df = lines.withColumn("fields", F.split("line", separator))
    return split_df.withColumn("fields", drop_trailing_empty(F.col("fields")))


def parse_lines(lines: DataFrame, separator: str, layout: Layout) -> DataFrame:
    """Add each line's ``status`` and, if it is ``ok``, the parsed record. Supports streaming."""
    fields = F.col("fields")
    has_expected_width = F.size(fields) == layout.width
    numbers = F.when(
        has_expected_width, parse_numbers(F.slice(fields, 1, layout.n_numeric))
    )
    status = (
        F.when(~has_expected_width, RAGGED)
        .when(all_finite(F.col("numbers")), OK)
        .otherwise(BAD_NUMBER)
    )
    split_df = split_lines(lines, separator)
    validated_df = split_df.withColumn("numbers", numbers).withColumn("status", status)
    is_valid = F.col("status") == OK
    return validated_df.select(
        *lines.columns,
        "status",
        F.when(is_valid, F.col("numbers")).alias("reals"),
        F.when(
            is_valid, F.slice(fields, layout.n_numeric + 1, layout.n_categorical)
        ).alias("cats"),
        F.when(is_valid, F.element_at(fields, -1)).alias("label"),
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that parsed successfully."""
    return parsed_df.where(F.col("status") == OK).drop("status")


def filter_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their raw text and rejection ``reason``."""
    return parsed_df.where(F.col("status") != OK).selectExpr(
        "line_id", "line", "status AS reason"
    )


def profile_fields(lines: DataFrame, separator: str, layout: Layout) -> DataFrame:
    """Return each field's role and its numeric and empty counts over lines of the expected width.

    ``n_ragged`` counts the lines of any other width. They are replaced with a row of nulls, so one
    scan produces all the counts.
    """
    null_fields = F.array_repeat(F.lit(None).cast("string"), layout.width)
    fields = F.when(F.size("fields") == layout.width, F.col("fields")).otherwise(
        null_fields
    )
    exploded_df = split_lines(lines, separator).select(
        F.posexplode(fields).alias("field_index", "text")
    )
    index, text = F.col("field_index"), F.col("text")
    kind = (
        F.when(index == layout.n_features, "label")
        .when(index < layout.n_numeric, "numeric")
        .otherwise("categorical")
    )
    return exploded_df.groupBy(index).agg(
        kind.alias("kind"),
        F.count_if(text.isNull()).alias("n_ragged"),
        F.count(parse_number(text)).alias("n_numbers"),
        F.count_if(text == "").alias("n_empty"),
    )


@dataclass(frozen=True)
class NamedColumns:
    """The names of the numeric feature, categorical feature and label columns of a typed table."""

    numeric: Sequence[str]
    categorical: Sequence[str]
    label: str

    @property
    def features(self) -> list[str]:
        """The feature column names, ordered by feature index."""
        return [*self.numeric, *self.categorical]

    @property
    def layout(self) -> Layout:
        return Layout(len(self.numeric), len(self.categorical))

    def check(self, df: DataFrame) -> None:
        """Raise if a column is listed twice, is missing or has the wrong type for its role."""
        names = [*self.features, self.label]
        if len(set(names)) < len(names):
            raise SettingsError(f"a column has more than one role among {names}")
        types = {field.name: field.dataType for field in df.schema}
        for name in names:
            if name not in types:
                raise InputError(f"the table has no column {name!r}")
            actual_type = types[name].simpleString()
            if name in self.numeric and not isinstance(types[name], NumericType):
                raise InputError(f"column {name!r} must be numeric, not {actual_type}")
            if not isinstance(types[name], AtomicType):
                raise InputError(f"column {name!r} must be scalar, not {actual_type}")

    def records(self, df: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
        """Convert every row, labelled or not, to a record preceded by the columns in ``keep``."""
        self.check(df)
        return df.select(
            *keep,
            _array_of(self.numeric, "double").alias("reals"),
            _array_of(self.categorical, "string").alias("cats"),
            _quoted_col(self.label).cast("string").alias("label"),
        )


def filter_labelled(records: DataFrame) -> DataFrame:
    """Return the records with a non-null label."""
    return records.where(F.col("label").isNotNull())


def filter_unlabelled(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Return the rows with a null label, with ``reason`` set to ``no_label``."""
    return df.where(_quoted_col(label_col).isNull()).withColumn(
        "reason", F.lit("no_label")
    )


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _array_of(names: Sequence[str], element_type: str) -> Column:
    elements = [_quoted_col(name).cast(element_type) for name in names]
    return F.array(*elements).cast(f"array<{element_type}>")
