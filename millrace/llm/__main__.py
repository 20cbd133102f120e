"""The command line of the corpus jobs: ``python -m millrace.llm JOB --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from millrace.llm import jobs
from millrace.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result as Parquet to a new directory."""
    parser = argparse.ArgumentParser(prog="millrace.llm", description=jobs.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(
        jobs, lambda member: inspect.getmodule(member) is jobs
    ):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not started by spark-submit"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(args.job.__name__, args.master), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
