"""Test line splitting and parsing. The malformed lines are synthetic test data."""

import gzip

import pytest

from roughselect import InputError, Layout, SettingsError, TextFormat, read_lines
from roughselect.functions.literals import create_literal_df
from roughselect.jobs.preparation import infer_layout, scan_delimited
from roughselect.operators.records import parse_lines, split_lines
from roughselect.plans.numbering import number_rows
from roughselect.sources.lines import Lines
from roughselect.sources.tables import LINES_SCHEMA
from tests.support import tuples


def make_lines_df(spark, *texts):
    return create_literal_df(spark, enumerate(texts), LINES_SCHEMA)


@pytest.mark.parametrize(
    ("line", "separator", "fields"),
    [
        ("a,b,,", ",", ["a", "b"]),
        (",a,,b", ",", ["", "a", "", "b"]),
        (",,", ",", []),
        ("", ",", [""]),
        ("a  b", " ", ["a", "", "b"]),
        ("a  b", " +", ["a", "b"]),
        ('"a;b"|c', "[;|]", ['"a', 'b"', "c"]),
    ],
)
def test_split_lines(spark, line, separator, fields):
    assert split_lines(make_lines_df(spark, line), separator).first().fields == fields


def test_only_finite_decimals_parse_as_numbers(spark):
    valid = {
        "1": 1.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E2": 100.0,
        "1e-999": 0.0,
    }
    invalid = ["", " ", "?", "NaN", "Infinity", "1e999", "1d", "0x10"]
    invalid += ["1_0", "1 2", "--1", "e5", "\t1", "\u0661"]
    lines_df = make_lines_df(spark, *(f"{text},a,yes" for text in [*valid, *invalid]))
    parsed = parse_lines(lines_df, ",", Layout(1, 1)).sort("line_id").collect()
    assert [row.reals for row in parsed] == [[x] for x in valid.values()] + [
        None
    ] * len(invalid)
    assert [row.status for row in parsed] == ["ok"] * len(valid) + ["bad_number"] * len(
        invalid
    )


def test_field_count_is_validated_before_numeric_values(spark):
    lines_df = make_lines_df(spark, "x,a", "1,a,", "1,a,yes,,", "1,a,b,yes", "")
    parsed_df = parse_lines(lines_df, ",", Layout(1, 1)).sort("line_id")
    statuses = [row.status for row in parsed_df.collect()]
    assert statuses == ["ragged", "ragged", "ok", "ragged", "ragged"]


def test_layout_is_inferred_from_first_line(spark):
    lines = Lines(
        create_literal_df(spark, [(9, "1,2"), (3, "1,2,a,yes")], LINES_SCHEMA)
    )
    assert TextFormat().layout_of(lines) == Layout(3, 0)
    assert TextFormat(n_numeric=2).layout_of(lines) == Layout(2, 1)
    with pytest.raises(SettingsError, match="4 numeric"):
        TextFormat(n_numeric=4).layout_of(lines)


def test_infer_layout_rejects_empty_file(spark, tmp_path):
    for name in ("mixed_lines", "numeric_lines", "category_lines"):
        (tmp_path / name).write_text("")
    with pytest.raises(InputError, match="no lines"):
        infer_layout(spark, str(tmp_path))


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path):
    texts = [f"line {i}" for i in range(400)]
    (tmp_path / "a.txt").write_text("")
    (tmp_path / "b [1].txt").write_text("\n".join(texts[:3]))
    (tmp_path / "c.txt").write_text("\r\n".join(texts[3:390]) + "\r\n")
    (tmp_path / "d.txt.gz").write_bytes(gzip.compress("\n".join(texts[390:]).encode()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = read_lines(spark, str(tmp_path))
        assert lines.first() == "line 0"
        numbered_df = number_rows(lines.rows, ["line_id"], "number")
        assert tuples(numbered_df, "number", "line") == list(enumerate(texts))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_scan_delimited_reads_directory_of_text_files(spark, tmp_path):
    (tmp_path / "category_lines").mkdir()
    (tmp_path / "category_lines" / "1.txt").write_text("a;b|c\n\n")
    (tmp_path / "category_lines" / "2.txt").write_text(";;\n")
    scanned_df = scan_delimited(spark, str(tmp_path))
    assert tuples(scanned_df) == [(0, ("a", "b", "c"), 3), (1, ("",), 1), (2, (), 0)]
