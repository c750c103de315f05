"""CLI entry point: ``python -m tablewash list`` and ``python -m tablewash run JOB IN OUT``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash import jobs, streaming
from tablewash.jobs.scorecard import clean_all_datasets
from tablewash.session import get_session
from tablewash.sources.output import JobOutput

Jobs = Mapping[str, Callable[..., DataFrame]]


def get_module_jobs(module: ModuleType) -> Jobs:
    """Return the module's public functions whose first parameters are ``(spark, input_dir)``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def find_jobs() -> Jobs:
    """Discover the jobs in the ``jobs`` and ``streaming`` packages, sorted by name."""
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs_by_name |= get_module_jobs(importlib.import_module(module_info.name))
    return dict(sorted(jobs_by_name.items()))


def main(argv: Sequence[str] | None = None, available: Jobs | None = None) -> int:
    """Run a command. Return exit code 1 if a dataset fails its checks, or 2 for bad arguments."""
    available = available or find_jobs()
    args = _build_parser(list(available)).parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0] for name, job in available.items()
        }
        sys.stdout.write(
            "".join(f"{name}: {summary}\n" for name, summary in summaries.items())
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablewash").setLevel(logging.INFO)
    job = available[args.job]
    try:
        result = _run(
            job, args.input_dir, args.output_dir, dict(args.options), args.master
        )
    except (ValueError, FileExistsError, AnalysisException) as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 2
    result.show(args.show, truncate=40)
    return int(
        job is clean_all_datasets and not result.filter(~F.col("passed")).isEmpty()
    )


def _run(
    job: Callable[..., DataFrame],
    input_dir: str,
    output_dir: str,
    options: dict[str, Any],
    master: str | None,
) -> DataFrame:
    parameters = list(inspect.signature(job).parameters)[2:]
    allowed = [name for name in parameters if name != "output_dir"]
    if unknown := sorted(options.keys() - allowed):
        raise ValueError(f"unknown options {unknown}; the options are {allowed}")
    spark = get_session(master)
    if "output_dir" in parameters:
        return job(spark, input_dir, output_dir, **options)
    output = JobOutput(spark, output_dir, job.__name__)
    output.write("result", job(spark, input_dir, **options))
    output.publish(options=options)
    return output.read("result")


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tablewash", description="Profile, repair and score tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument(
        "job", choices=job_names, metavar="job", help="a name from `tablewash list`"
    )
    run_parser.add_argument("input_dir", help="the folder of <table>.parquet inputs")
    run_parser.add_argument("output_dir", help="results go to <output_dir>/<job>")
    run_parser.add_argument(
        "--set",
        dest="options",
        action="append",
        default=[],
        type=_option,
        metavar="NAME=VALUE",
        help="a further argument of the job, as JSON or plain text",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    run_parser.add_argument(
        "--show", type=int, default=20, help="how many result rows to print"
    )
    return parser


def _option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
