"""Tests for binning, dictionary encoding and named column validation."""

import math
from bisect import bisect_left
from datetime import date

import pytest
from pyspark.sql import functions as F

from roughselect import (
    Encoding,
    InputError,
    Layout,
    NamedColumns,
    SettingsError,
    VersionedTable,
)
from roughselect.functions.literals import create_literal_df
from roughselect.operators.bins import Bins, EqualWidthBins
from roughselect.operators.dictionaries import (
    MAX_INLINE_VALUES,
    MAX_SEARCHED_VALUES,
    Dictionaries,
    extend_dictionaries,
)
from tests.support import tuples

RECORDS_SCHEMA = "id int, reals array<double>, cats array<string>, label string"


def numeric(spark, arrays):
    return create_literal_df(
        spark, [(i, reals, [], "x") for i, reals in enumerate(arrays)], RECORDS_SCHEMA
    )


def codes(records_df, bins):
    return [row[0] for row in records_df.sort("id").select(bins.codes()).collect()]


def fit_and_encode(spark, values, n_buckets):
    records_df = numeric(spark, [[value] for value in values])
    return [
        code
        for (code,) in codes(records_df, EqualWidthBins.fit(records_df, 1, n_buckets))
    ]


def test_bins_are_right_closed_with_separate_bin_for_minimum(spark):
    assert fit_and_encode(spark, [0, 1, 2, 2.5, 4, 8, 9, 10], 5) == [
        0,
        1,
        1,
        2,
        2,
        4,
        5,
        5,
    ]


def test_values_on_bin_edges_are_binned_correctly(spark):
    assert fit_and_encode(spark, [i / 100 for i in range(11)], 10) == list(range(11))


def test_missing_and_infinite_values_do_not_affect_bin_edges(spark):
    values = [0, 10, 5, None, math.nan, math.inf, -math.inf]
    assert fit_and_encode(spark, values, 2) == [0, 2, 1, -1, -1, 2, 0]


def test_constant_and_non_finite_features_have_code_zero(spark):
    assert fit_and_encode(spark, [3, 3], 10) == [0, 0]
    assert fit_and_encode(spark, [math.inf, None], 10) == [0, -1]


@pytest.mark.parametrize(
    ("n_features", "n_buckets"), [(2, 10), (30, 10), (3, 64), (2, 1000), (2, 2**31 - 1)]
)
def test_all_binning_strategies_match_bisect_left(spark, n_features, n_buckets):
    lo, hi = -0.3, 0.7

    def get_edge(k):
        return lo + ((hi - lo) / n_buckets) * k

    edge_values = [get_edge(k) for k in (0, 1, 7, n_buckets - 1)]
    values = [
        *edge_values,
        *(math.nextafter(x, 1) for x in edge_values),
        hi,
        5,
        -math.inf,
        math.inf,
    ]
    bins = EqualWidthBins([None] + [(lo, hi)] * (n_features - 1), n_buckets)
    arrays = [[value] * (n_features + 1) for value in values] + [
        None,
        [],
        [math.nan, None],
    ]
    expected = [
        [0] + [bisect_left(range(n_buckets), value, key=get_edge)] * (n_features - 1)
        for value in values
    ]
    assert codes(numeric(spark, arrays), bins) == expected + [[-1] * n_features] * 3


def test_intervals(spark):
    records_df = numeric(spark, [[0, 1], [2, None], [2.5, math.nan], [math.inf]])
    intervals_df = Bins([[0.0, 2.0], []]).intervals(records_df)
    assert tuples(intervals_df, "id", "feature", "low", "high") == [
        (0, 0, -math.inf, 0),
        (0, 1, -math.inf, math.inf),
        (1, 0, 0, 2),
        (2, 0, 2, math.inf),
        (3, 0, 2, math.inf),
    ]


def test_reloaded_encoding_handles_numeric_and_categorical_features(spark, out):
    rows = [
        ([0, 10], ["red", "s"], "no"),
        ([2, 20], ["red", "m"], "no"),
        ([5, 30], ["blue", "s"], "yes"),
        ([6, 10], ["blue", "m"], "yes"),
        ([10, 30], ["red", "s"], "yes"),
        ([4, 20], ["green", "m"], "no"),
    ]
    records_df = create_literal_df(
        spark, [(i, *row) for i, row in enumerate(rows)], RECORDS_SCHEMA
    )
    Encoding.fit(records_df, Layout(2, 2), n_buckets=2).save(spark, out)
    unseen_df = create_literal_df(
        spark, [(6, [99, None], ["pink", None], "maybe")], RECORDS_SCHEMA
    )
    encoded_df = Encoding.load(spark, out).encode(records_df.union(unseen_df))
    assert tuples(encoded_df, "id", "features", "label") == [
        (0, (0, 0, 2, 1), 0),
        (1, (1, 1, 2, 0), 0),
        (2, (1, 2, 0, 1), 1),
        (3, (2, 0, 0, 0), 1),
        (4, (2, 2, 2, 1), 1),
        (5, (1, 1, 1, 0), 0),
        (6, (2, -1, -2, -1), -2),
    ]


@pytest.mark.parametrize("n_extra", [0, MAX_SEARCHED_VALUES, MAX_INLINE_VALUES])
def test_codes_follow_byte_order_for_search_hash_and_join_lookups(spark, n_extra):
    values = ["", "1", "1.0", "B", "a", "\uffff", "😀", "x" * 70_000]
    values += [f"v{i}" for i in range(n_extra)]
    df = create_literal_df(
        spark, [(v, v) for v in values * 2], "text string, column string"
    )
    dictionaries = Dictionaries.fit(df.repartition(3), ["column"])
    assert bool(dictionaries.inline) == (n_extra < MAX_INLINE_VALUES)
    unseen_df = create_literal_df(
        spark, [("null", None), ("new", "new")], "text string, column string"
    )
    expected = {
        value: code for code, value in enumerate(sorted(values, key=str.encode))
    }
    actual = dict(dictionaries.encode(df.union(unseen_df), ["column"]).collect())
    assert actual == expected | {"null": -1, "new": -2}


@pytest.mark.parametrize("width", [3, 40])
@pytest.mark.parametrize("n_rows", [MAX_SEARCHED_VALUES + 1, MAX_INLINE_VALUES + 1])
def test_encodes_high_cardinality_features_in_narrow_and_wide_tables(
    spark, width, n_rows
):
    def make_categories(i):
        return [
            f"{i:04}",
            *(f"{i % size:02}" for size in range(2, width)),
            f"{9999 - i}",
        ]

    records_df = create_literal_df(
        spark, [(i, [], make_categories(i), "x") for i in range(n_rows)], RECORDS_SCHEMA
    )
    incomplete_df = create_literal_df(
        spark, [(-1, None, None, "x"), (-2, [], ["new"], "x")], RECORDS_SCHEMA
    )
    encoded_df = Encoding.fit(records_df, Layout(0, width)).encode(
        records_df.union(incomplete_df)
    )
    expected = [(-2, (-2, *[-1] * (width - 1))), (-1, (-1,) * width)]
    expected += [
        (i, (*map(int, make_categories(i)[:-1]), n_rows - 1 - i)) for i in range(n_rows)
    ]
    assert tuples(encoded_df, "id", "features") == expected


def test_non_utf8_strings_get_distinct_codes(spark):
    latin1 = F.unhex(F.concat(F.lit("E"), F.col("id").cast("string"))).cast("string")
    df = spark.range(3).withColumn("column", latin1)
    encoded_df = Dictionaries.fit(df, ["column"]).encode(df, ["column"])
    assert tuples(encoded_df) == [(0, 0), (1, 1), (2, 2)]


def test_extending_dictionaries_preserves_existing_codes_and_is_idempotent(spark, out):
    dictionary_table = VersionedTable(spark, out)

    def merge_batch(month, *values):
        batch_df = create_literal_df(
            spark, [(month, value) for value in values], "month date, lot string"
        )
        extend_dictionaries(dictionary_table, batch_df, ["lot"], "month")

    merge_batch("2025-01-01", "z", "m", "m", None)
    merge_batch("2025-02-01", "z", "b", "a")
    merge_batch("2025-02-01", "z", "b", "a")
    january = date(2025, 1, 1)
    february = date(2025, 2, 1)
    assert dictionary_table.versions() == [0, 1]
    assert tuples(dictionary_table.appended(), "code", "value", "first_month") == [
        (0, "m", january),
        (1, "z", january),
        (2, "a", february),
        (3, "b", february),
    ]


def test_named_columns_are_validated(spark):
    schema = "`x.y` int, kind string, list array<int>, y int"
    df = create_literal_df(spark, [(1, "a", [1], 2)], schema)
    assert tuples(NamedColumns(["x.y"], ["kind"], "y").records(df)) == [
        ((1.0,), ("a",), "2")
    ]
    with pytest.raises(InputError, match="no column 'z'"):
        NamedColumns(["z"], [], "y").check(df)
    with pytest.raises(InputError, match="must be numeric"):
        NamedColumns(["kind"], [], "y").check(df)
    with pytest.raises(InputError, match="must be scalar"):
        NamedColumns([], ["list"], "y").check(df)
    with pytest.raises(SettingsError, match="more than one role"):
        NamedColumns(["y"], [], "y").check(df)
