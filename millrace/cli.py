"""Command-line interface with one subcommand per job and a flag for each of its paths and parameters."""

import argparse
import dataclasses
import inspect
import json
import pkgutil
from collections.abc import Sequence

from millrace.functions.geo import Grid
from millrace.operators.lookups import Service
from millrace.plans.catalog import Job, is_streaming, discover_jobs
from millrace.session import build_session
from millrace.sources.parquet_folders import write_table
from millrace.streaming.job import Run

# argparse options by parameter type. Parameters of other types, such as callables, can only be passed from Python.
_FLAG_OPTIONS = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    float: {"type": float},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[int]: {"type": int, "nargs": "+"},
    Grid: {"type": lambda text: Grid(**json.loads(text)), "metavar": "JSON"},
    Service: {"type": pkgutil.resolve_name, "metavar": "MODULE:NAME"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. If the job doesn't write its own tables, write its result to ``<output>/result``."""
    args = vars(_parser().parse_args(argv))
    job = discover_jobs()[args["job"]]
    job_kwargs = {
        parameter.name: args[parameter.name] for parameter in _get_job_parameters(job)
    }
    spark = build_session(job.__name__, args["master"])
    data_dir = args["data"]
    output = args["output"]

    if is_streaming(job):
        run_config = Run(
            **{field.name: args[field.name] for field in dataclasses.fields(Run)}
        )
        result = job(spark, data_dir, run_config, **job_kwargs)
    elif "output" in inspect.signature(job).parameters:
        result = job(spark, data_dir, output=output, **job_kwargs)
    else:
        result = write_table(job(spark, data_dir, **job_kwargs), f"{output}/result")
    if args["show"]:
        result.show(args["show"], truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millrace", description="Event-time analytics jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = _format_job_description(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the input"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the job's tables"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not started by spark-submit"
        )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print this many rows of the result",
        )
        if is_streaming(job):
            _add_run_arguments(subparser)
        for parameter in _get_job_parameters(job):
            flag = f"--{parameter.name.replace('_', '-')}"
            options = _FLAG_OPTIONS[parameter.annotation]
            subparser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )
    return parser


def _format_job_description(job: Job) -> str:
    """Return the job's docstring with parameter names replaced by their metavars from the usage line."""
    description = inspect.getdoc(job)
    for parameter in _get_job_parameters(job):
        description = description.replace(
            f"``{parameter.name}``", parameter.name.upper()
        )
    return description.replace("``data_dir``", "DATA").replace("``", "")


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("streaming")
    group.add_argument(
        "--checkpoint",
        help="the folder for progress and state; default: OUTPUT/checkpoint",
    )
    group.add_argument(
        "--interval",
        help="keep running and look for new files this often, e.g. '1 minute'",
    )
    group.add_argument(
        "--files-per-batch",
        type=int,
        help="the most files that a micro-batch takes from each input",
    )
    group.add_argument(
        "--keep-open",
        action="store_true",
        help="stop after the stored input, with windows left open",
    )


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.kind is parameter.KEYWORD_ONLY and parameter.name != "output"
        if parameter.annotation in _FLAG_OPTIONS
    ]
