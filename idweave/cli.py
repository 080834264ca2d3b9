"""Command-line interface: one subcommand per job, with its keyword-only arguments as options."""

from __future__ import annotations

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from idweave.catalog import JOBS
from idweave.session import build_session
from idweave.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    default = parameter.default
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
        return
    defaults = default if isinstance(default, tuple) else (default,)
    value_type = type(defaults[0])
    parser.add_argument(
        flag,
        type=datetime.date.fromisoformat if value_type is datetime.date else value_type,
        nargs="+" if isinstance(default, tuple) else None,
        default=default,
        help=f"default: {' '.join(map(str, defaults)) or 'none'}",
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build the parser for ``python -m idweave <job> --input <folder> --output <folder>``."""
    parser = argparse.ArgumentParser(
        "idweave", description="Run a job on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("%", "%%")
        subparser = subparsers.add_parser(name, help=description.splitlines()[0])
        subparser.description = inspect.getdoc(job)
        subparser.add_argument(
            "--input", required=True, help="folder that holds the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder in which runs are published"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def run_job(
    spark: SparkSession, job: Job, input_dir: str, output_dir: str, **options
) -> None:
    """Run a job. If it takes no ``output_dir``, publish its result as a table named after it."""
    if "output_dir" in inspect.signature(job).parameters:
        job(spark, input_dir, output_dir, **options)
    else:
        OutputFolder(spark, output_dir).publish(
            job.__name__, job(spark, input_dir, **options)
        )


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run the job selected on the command line. Return 0 on success and 1 on failure."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, input_dir, output_dir = (
        options.pop(key) for key in ("job", "input", "output")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("idweave").setLevel(logging.INFO)
    try:
        run_job(
            build_session(f"idweave {name}"),
            jobs[name],
            input_dir,
            output_dir,
            **options,
        )
    except Exception:
        log.exception("%s failed", name)
        return 1
    return 0
