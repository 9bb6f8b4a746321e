"""Run a job from the command line: ``python -m tablewright JOB INPUT_DIR [--output-dir DIR]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from tablewright.catalog import Job, discover_jobs
from tablewright.session import start_session

_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
}


def _add_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Add the job's scalar parameters as CLI arguments: positional if required, otherwise options."""
    for name, parameter in inspect.signature(job).parameters.items():
        kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
            parameter.annotation.removesuffix(" | None")
        )
        if kwargs is None:
            continue
        if parameter.default is inspect.Parameter.empty:
            subparser.add_argument(name, **kwargs)
        else:
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=parameter.default, **kwargs
            )
    subparser.add_argument(
        "--save", metavar="PATH", help="write the result as a new Parquet table"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    subparser.set_defaults(job=job)


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered`` (default: the full catalog)."""
    parser = argparse.ArgumentParser(
        prog="python -m tablewright", description="Run one job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_arguments(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Run the job specified on the command line and print the first rows of its result."""
    arguments = vars(build_parser(offered).parse_args(argv))
    job = arguments.pop("job")
    save_path = arguments.pop("save")
    num_rows = arguments.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    spark = start_session(f"tablewright {job.__name__}")
    result_df = job(spark, **arguments)
    if save_path is not None:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    result_df.show(num_rows)


if __name__ == "__main__":
    main()
