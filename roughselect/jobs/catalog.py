"""CLI for listing the named jobs, or running one and saving its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roughselect.cli import run_command
from roughselect.jobs import (
    changes,
    diagnostics,
    encoding,
    estimates,
    measures,
    models,
    preparation,
    rules,
    searches,
    selection,
    stepwise,
    streams,
    validation,
    vocabulary,
)
from roughselect.sources.versions import publish

Job = Callable[..., DataFrame]

_MODULES = (
    selection,
    preparation,
    encoding,
    measures,
    searches,
    stepwise,
    diagnostics,
    rules,
    estimates,
    changes,
    models,
    streams,
    validation,
    vocabulary,
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, write its output to ``result`` and show the first rows."""
    jobs = all_jobs()
    job_summaries = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="python -m roughselect.jobs",
        description="Run a named job on a folder of tables.",
        epilog="\n".join(["jobs:", *job_summaries]).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="folder that holds the tables")
    parser.add_argument(
        "output_dir", help="this job's own folder, for its result and its state"
    )
    args = parser.parse_args(argv)

    def run_job(spark: SparkSession) -> None:
        job = jobs[args.job]
        accepts_output_dir = "output_dir" in inspect.signature(job).parameters
        result_df = (
            job(spark, args.data_dir, args.output_dir)
            if accepts_output_dir
            else job(spark, args.data_dir)
        )
        publish(result_df, f"{args.output_dir}/result").show()

    return run_command(run_job)
