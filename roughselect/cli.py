"""CLI for selecting features from a delimited file and writing a run report."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from roughselect.errors import InputError, SettingsError
from roughselect.functions.feature_sets import format_features
from roughselect.operators.blocks import DEFAULT_SEED
from roughselect.operators.records import TextFormat
from roughselect.runs.requests import parse_int_or_default, parse_settings
from roughselect.runs.text_files import reduce_lines, select_from_lines
from roughselect.sources.lines import read_lines

EXIT_INVALID_INPUT = 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="roughselect",
        description="Find the columns of a delimited file that best determine its last column.",
    )
    add = parser.add_argument
    add("input", help="headerless text files, or a .parquet table of line_id and line")
    add("output", help="folder for the run report and the quarantine of rejected lines")
    add(
        "--separator",
        default=",",
        help="regular expression between fields (default: a comma)",
    )
    add("--blocks", help="blocks of features per iteration (default: 1)")
    add("--iterations", help="iterations that must all pick a feature (default: 10)")
    add("--buckets", help="equal-width bins per numeric column (default: 10)")
    add("--numeric", help="how many leading columns are numeric (default: all)")
    add("--seed", type=int, default=DEFAULT_SEED, help="fixes shuffles and ties")
    add(
        "--remainder",
        choices=["drop", "spread"],
        default="drop",
        help="for leftover features",
    )
    add(
        "--include-full",
        action="store_true",
        help="let a block keep all of its features",
    )
    add(
        "--write-reduced",
        action="store_true",
        help="write the file with the selection only",
    )
    add(
        "--delimiter",
        default=",",
        help="text between the fields of that file (default: a comma)",
    )
    return parser


def run_command(action: Callable[[SparkSession], None]) -> int:
    """Call ``action`` with a SparkSession and return the exit code.

    Input and settings errors are printed to stderr as a single line.
    """
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("roughselect").setLevel(logging.INFO)
    try:
        action(SparkSession.builder.appName("roughselect").getOrCreate())
    except (InputError, SettingsError) as exc:
        print(f"refused: {exc}", file=sys.stderr)
        return EXIT_INVALID_INPUT
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run feature selection and print the selected features."""
    args = _build_parser().parse_args(argv)
    settings = replace(
        parse_settings(args.blocks, args.iterations, args.buckets),
        seed=args.seed,
        remainder=args.remainder,
        include_full=args.include_full,
    )
    text_format = TextFormat(args.separator, parse_int_or_default(args.numeric, None))
    select_fn = select_from_lines
    if args.write_reduced:
        select_fn = partial(reduce_lines, delimiter=args.delimiter)

    def run_selection(spark: SparkSession) -> None:
        lines_df = read_lines(spark, args.input)
        print(
            format_features(
                select_fn(
                    lines_df, text_format, settings, args.output, run=args.input
                ).features
            )
        )

    return run_command(run_selection)
